"""URL rules, quality rules and decontamination, on rows made up for the tests."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pytest

from seatrack.llm import quality_rules
from seatrack.llm.decontaminate import Letters, drop_contaminated, find_items, passage_edits, unsearched_items
from seatrack.llm.quality_rules import keep_good, quality_verdicts, tail
from seatrack.llm.url_filter import build_cascade, filter_urls
from tests.llm import plain

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("example.com", "/de/news", "allow"),
    ("org", "", "block"),
    ("a.org", "/", "allow"),
]


def test_url_verdicts_equal_the_plain_version(spark):
    hosts = ["example.net", "x.Example.NET", "myexample.net", "net", "a.b.example.com", "a.org", "org", ".org", "", "h.xyz:80"]
    paths = ["", "/", "/en/1", "/en", "/de/1?x=/en/", "/de/news/2#/", "?q=1", "#/en/", "/EN/3"]
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "://", "x://y://", "") for h in hosts for p in paths]
    urls += [None, "", "no url", "http://", "a\nb://example.net/en/", "http://" + "a." * 300 + "net/" + "p" * 5000]
    rows = [(k, u, "host", "verdict") for k, u in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = {tuple(r) for r in filter_urls(pages, rules).collect()}
    assert got == {(k, *plain.url_verdict(u, RULES)) for k, u, _, _ in rows}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    assert [tuple(r) for r in filter_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")]
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(30_000).selectExpr("id", "xxhash64(id) AS h1", "xxhash64(1, id) AS h2").cache()
    cascade = build_cascade(*(keys.where(x).select("h1", "h2") for x in ("id % 7 = 0", "id % 7 != 0")))
    rows = keys.toPandas()
    listed = cascade.listed(*(rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2")))
    assert len(cascade) > 2
    assert (listed == (rows["id"] % 7 == 0)).all()


def test_text_counts_equal_the_plain_version(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices("abcdefg#*é!\n\t", k=r.randint(0, 200))) for _ in range(200)]
    texts += [None, "", "\n\n", "a", "a b", "a b c", "a b c a b c", "a " * 7, "x\n x\nx\n \n ", "\u00a0|<>", "w " * 40_000]
    docs = spark.createDataFrame([(k, t, None, 5) for k, t in enumerate(texts)], "doc_id int, text string, lang string, n_words int")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_verdicts(docs, labels).collect():
        counts = tuple(row[n] for n in names)
        assert counts == plain.text_counts(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert row.kept == (not row.base_failed)  # without labels no cutoff is proven


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark):
    r = random.Random(3)

    def text(mark):
        return " ".join(f"w{r.randrange(10_000)}{mark if r.random() < 0.7 else ''}" for _ in range(60))

    # Made-up labelled documents: bad ones carry symbols; one language has too few labels.
    rows = [(k, text("#$" if k % 10 == 0 else ""), "few" if k % 100 < 2 else "many", int(k % 10 > 0)) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    result = quality_verdicts(docs.drop("quality"), docs.select("doc_id", "quality")).join(docs.select("doc_id", "quality"), "doc_id")
    kept = {(x.lang, x.quality): x["avg(kept)"] for x in result.selectExpr("*", "int(kept) AS k").groupBy("lang", "quality").agg({"k": "avg"}).withColumnRenamed("avg(k)", "avg(kept)").collect()}
    assert kept == {("many", 0): 0.0, ("many", 1): 1.0, ("few", 0): 1.0, ("few", 1): 1.0}


def test_few_labels_suffice_and_small_languages_share_a_cutoff(spark):
    r = random.Random(8)

    def text(mark):
        return " ".join(f"w{r.randrange(10_000)}{mark}" for _ in range(60))

    # Made-up documents: 700 good ones in one language, 700 in ten others and without a language.
    langs = ["large" if k % 2 else [None, *"abcdefghij"][k // 2 % 11] for k in range(1400)]
    rows = [(k, text(""), lang, 1) for k, lang in enumerate(langs)]
    rows += [(2000 + k, text("#$"), lang, 0) for k, lang in enumerate(["large", None, "a", "unlabelled"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    result = quality_verdicts(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id < 2000"))
    assert {x.doc_id for x in result.where("kept").collect()} == set(range(1400))


def test_binomial_tail():
    for k, n, rate in [(0, 10, 0.1), (3, 50, 0.02), (20, 100, 0.3), (50, 50, 0.5)]:
        exact = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert tail(k, n, rate) == pytest.approx(exact)


def words(r, n):
    return [f"{r.choice('bcdfgh')}{r.choice('aeiou')}{r.randrange(3000)}" for _ in range(n)]


def test_items_are_found_whole_and_edited(spark):
    r = random.Random(4)
    items = [" ".join(words(r, n)) for n in (12, 15, 22, 40, 70, 150) for _ in range(20)]
    docs, planted = [], {}
    for k in range(600):
        text = words(r, r.randint(0, 400))
        if k % 2:
            item = r.randrange(len(items))
            part = items[item].split()
            if k % 4 == 1:  # one word in twelve replaced, dropped or added
                for _ in range(len(part) // 12):
                    at = r.randrange(len(part))
                    part[at : at + r.randint(0, 1)] = words(r, r.randint(0, 1))
            planted[k] = (item, k % 4 == 1)
            at = r.randint(0, len(text))
            text[at:at] = part
        docs.append((k, ", ".join(text).upper() if k % 3 == 0 else " ".join(text), "x"))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    found = {(x.doc_id, x.item_id) for x in find_items(table, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert found <= {(k, item) for k, (item, _) in planted.items()}
    whole = {(k, item) for k, (item, edited) in planted.items() if not edited}
    assert whole <= found
    assert len(found) >= 0.95 * len(planted)


@pytest.mark.parametrize("shortest, longest, count", [(15, 60, 400), (200, 1000, 60)])
def test_most_items_with_the_most_edits_are_found(spark, shortest, longest, count):
    r = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    items = [r.choices(vocabulary, k=r.randint(shortest, longest)) for _ in range(count)]
    docs = []
    for item in items:
        part = list(item)
        for at in sorted(r.sample(range(len(part)), len(part) // 5), reverse=True):
            part[at : at + r.randint(0, 1)] = r.choices(vocabulary, k=r.randint(0, 1))
        docs.append(" ".join(r.choices(vocabulary, k=100) + part + r.choices(vocabulary, k=100)))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    sought = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in find_items(table, sought).collect()}
    assert len(found & {(k, k) for k in range(len(items))}) >= 0.9 * len(items)


def test_odd_items_and_documents(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank"
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, ""), (None, "too short")], "item_id long, text string")
    rows = [(7, item), (7, item), (None, f"so {item.lower()}!"), (8, None), (9, ""), (10, "too short"), (11, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.item_id, x.edits) for x in find_items(docs, items).collect())
    assert found == [(0, 1, 0), (0, 2, 0), (7, 1, 0), (7, 1, 0), (7, 2, 0), (7, 2, 0)]
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0
    assert sorted(x.doc_id for x in drop_contaminated(docs.where("doc_id IS NOT NULL"), items).collect()) == [8, 9, 10, 11]


def test_passage_edits():
    pairs = [("kitten", "a sitting cat", 2), ("abc", "", 3), ("abc", "xxabcxx", 0), ("abcdef", "xabdefx", 1)]
    for sought, text, edits in pairs:
        assert passage_edits(*(np.array([ord(x) for x in t]) for t in (sought, text))) == edits
        assert Letters(sought, 0.8).edits(text) == edits


def test_unspaced_scripts_and_changed_letters(spark):
    chinese, thai = "水是由氢和氧两种元素组成的化合物", "น้ำประกอบด้วยไฮโดรเจนและออกซิเจน"
    english = "photosynthesis converts sunlight carbon dioxide together with water into glucose molecules"
    # Made-up misspellings: one letter in four of eleven words.
    changed = english.replace("molecules", "moleculus").replace("glucose", "glucoze").replace("into", "intu").replace("water", "watar")
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, english)], "item_id long, text string")
    rows = [(1, f"问题{chinese}。"), (2, f"x {thai}"), (3, f"so {changed} then"), (4, "今天天气很好我们去公园散步吧")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(x.doc_id, x.item_id) for x in find_items(docs, items).collect()} == {(1, 1), (2, 2), (3, 3)}


def test_items_that_are_not_searched_are_named(spark):
    rows = [(1, "one two three four five six"), (2, "five - words, are too . few"), (3, None), (4, ""), (5, "漢字漢字漢字")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert {r.item_id for r in unsearched_items(items).collect()} == {2, 3, 4}


def test_documents_are_kept_by_their_verdicts(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    kept = {r.doc_id for r in quality_verdicts(docs, labels).where("kept").collect()}
    result = keep_good(docs.withColumn("n_words", docs.source), labels)
    assert result.columns == [*docs.columns, "n_words"]
    assert {r.doc_id for r in result.collect()} == kept and len(kept) < docs.count()
    assert keep_good(docs.limit(0), labels).count() == 0


def test_all_labelled_documents_set_the_cutoffs(spark, monkeypatch):
    texts = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(400)]
    texts.append(" ".join("#" * 3 + str(i) for i in range(60)))
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(400)], "doc_id long, quality int")
    for sent in (1_000, 10):
        monkeypatch.setattr(quality_rules, "LABELLED", sent)
        assert {r.doc_id for r in keep_good(docs, labels).collect()} == set(range(400))

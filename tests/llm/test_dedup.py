"""Duplicate removal against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatrack.operators.components import connected_components
from seatrack.llm.line_dedup import drop_repeated_lines
from seatrack.llm.simhash import connect_close, simhash_groups
from seatrack.llm.window_dedup import FREQUENT, drop_repeated_windows
from tests.llm import plain

SCHEMA = "doc_id long, text string, component_id string, n_lines string"


def made_up_docs():
    """Random words with copies, near copies, shared lines, odd white space and empty texts."""
    r = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["É", "Straße", "A B", " "]
    texts = ["\n".join(" ".join(r.choices(words, k=r.randint(0, 30))) for _ in range(r.randint(1, 6))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5] + " end", "X " + texts[7], texts[7].upper(), " ".join(texts[8:12])]
    texts += [None, "", "", " \t\n\x0b\f\r ", "one", "one two", "one two three", "a b " * 3000, "a b " * 3000 + "c"]
    shared = "This line stands in many documents"
    texts += [f"{shared}\n{k}\n  {shared.upper()} \n{shared}" for k in range(20)]
    order = r.sample(range(1000), len(texts))
    return list(zip(order, texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t, "x", "y") for d, t in made_up_docs()], SCHEMA).repartition(5)


def test_near_duplicates_equal_the_plain_version(docs):
    rows = simhash_groups(docs).collect()
    assert {tuple(r) for r in rows} == plain.simhash_groups(made_up_docs())
    assert len(rows) == len(made_up_docs())


def test_kept_lines_equal_the_plain_version(docs):
    result = drop_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "component_id", "n_lines", "n_dropped"]
    got = {(r.doc_id, r.n_lines, r.n_dropped, plain.digest(r.text)) for r in result.collect()}
    assert got == plain.kept_lines(made_up_docs())


def test_kept_words_equal_the_plain_version(docs):
    got = {(r.doc_id, r.n_words, r.n_removed, plain.digest(r.kept)) for r in drop_repeated_windows(docs).collect()}
    assert got == plain.kept_words(made_up_docs())


def test_a_very_frequent_line_is_dropped_like_others(spark):
    line = "the very same line again"
    rows = [(d, f"{line}\nown line number {d}") for d in range(300)]
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in result.where("n_dropped = 0").collect()} == {0}


def test_only_ascii_space_is_trimmed_from_line_keys(spark):
    """Other line ends count as text, and a long run of spaces inside a line takes no time."""
    wide = "left" + " " * 100_000 + "right"
    rows = [(1, "other words here"), (2, "other words here \x85"), (3, "\t\x0b Other words here\f\r "), (4, wide), (5, f" {wide} ")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped for r in found} == {1: 0, 2: 0, 3: 1, 4: 0, 5: 1}


@pytest.mark.parametrize("step", [simhash_groups, drop_repeated_lines, drop_repeated_windows])
def test_empty_tables_repeated_rows_and_null_ids(spark, step):
    assert step(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(f"word{k}" for k in range(20))
    rows = [(1, text), (1, text), (None, text), (None, None)]
    result = step(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in result) == [0, 0, 1, 1]
    for r in result:  # a document's own repeats and rows without an id lose nothing
        assert not getattr(r, "n_dropped", 0) and not getattr(r, "n_removed", 0)


def test_bit_sliced_links_equal_comparing_all_pairs():
    r = np.random.default_rng(1)
    for _ in range(40):
        n, radius = int(r.integers(1, 300)), int(r.integers(0, 4))
        group = np.sort(r.integers(0, max(1, n // int(r.integers(1, 60))), n))
        bits = r.integers(0, 1 << 63, 5, np.uint64)[r.integers(0, 5, n)]
        for _ in range(3):
            bits = bits ^ (np.uint64(1) << r.integers(0, 64, n).astype(np.uint64))
        close = [
            (i, j) for i in range(n) for j in range(i) if group[i] == group[j] and int(bits[i] ^ bits[j]).bit_count() <= radius
        ]
        want = plain.components(range(n), close)
        assert connect_close(bits, group, radius).tolist() == [want[i] for i in range(n)]


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 40)] + [(500, 400), (500, 400)]
    odd = [(None, 3), (7, None), (600, 600)]
    result = connected_components(spark.createDataFrame(links + odd, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    want = plain.components(nodes, links)
    assert {r.node: r.component for r in result} == {n: c for n, c in want.items() if n != c}


def test_a_very_frequent_passage_is_removed_like_others(spark):
    passage = " ".join(f"p{k}" for k in range(15))
    docs = spark.range(70_000).selectExpr("id AS doc_id", f"concat('own', id, ' {passage} end', id) AS text")
    result = drop_repeated_windows(docs).select("doc_id", "n_removed").distinct()
    assert {(r.doc_id > 0, r.n_removed) for r in result.collect()} == {(False, 0), (True, 15)}


def test_a_passage_in_very_many_documents_stays_in_the_first(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    n = FREQUENT + 100
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit(f" {passage}")).alias("text"))
    left = drop_repeated_windows(docs).groupBy("n_removed").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).collect()
    assert {(x.n_removed, x.n, x.first) for x in left} == {(0, 1, 0), (13, n - 1, 1)}

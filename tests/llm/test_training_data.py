"""Hard negatives, texts for filling in the middle, and byte-level tokens against plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from seatrack.llm import byte_bpe, hard_negatives, queries
from seatrack.llm.fill_middle import Marks, fill_in_middle, original_text
from seatrack.llm.hard_negatives import mine_negatives

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts with what tokenizers trip over.
ODD_TEXTS = [
    None, "", " ", "\n\n x", "don't 'tis we'll  they're\t'd", "naïve Straße 12½ 漢字かな 😀!", "'", "a" * 5000,
    "xyz" * 700 + "́", "tab\t\tend  ", "<P> and <M>", "\x1c\x1d 'S 's's",
]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)


@pytest.fixture(scope="module")
def tokenizer(ranks) -> tiktoken.Encoding:
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, draws string")


# ---------------------------------------------------------------- byte-level tokens


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark, ranks, tokenizer):
    docs = texts(spark, [(i, x, "", "") for i, x in enumerate(ODD_TEXTS)] + [(None, "a b", "", ""), (1, "a", "", "")])
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    expected = [(d.doc_id, tokenizer.encode_ordinary(d.text or ""), (d.text or "").encode()) for d in docs.collect()]
    assert sorted(map(repr, [(r.doc_id, r.ids, bytes(r.decoded)) for r in rows])) == sorted(map(repr, expected))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("'strevmld  \n\t　aÉ9²!漢😀́\x1c") | st.characters(exclude_categories=["Cs"]))))
def test_any_text_is_cut_and_encoded_like_the_tokenizer_does(given_texts):
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    codec, words = byte_bpe._codec(path), byte_bpe.split_words(pa.array(given_texts, pa.string()))
    ids, ends = words.replace(codec.encode(words.spellings.cast(pa.large_binary()).to_pylist()))
    for text, start, end in zip(given_texts, ends, ends[1:]):
        assert ids[start:end].tolist() == _tokenizer(path).encode_ordinary(text)


def _tokenizer(path: str, made: dict = {}) -> tiktoken.Encoding:
    if path not in made:
        with open(path, "rb") as lines:
            tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        made[path] = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
    return made[path]


def test_unknown_ids_fail(spark, ranks):
    with pytest.raises(Exception, match="no token has the id 99999999"):
        byte_bpe.decode(spark.createDataFrame([([99999999],)], "ids array<int>"), ranks).collect()


def test_empty_tables(spark, ranks):
    none = texts(spark, [])
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).collect() == []
    assert fill_in_middle(none).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_negatives(vectors, vectors.vec_id == 0).collect() == []


def test_token_digests_of_the_documents(spark, small, tokenizer):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.byte_tokens(spark, small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = tokenizer.encode_ordinary(docs[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(docs[r.doc_id])


# ---------------------------------------------------------------- filling in the middle


def plain_fill(doc_id: int | None, text: str | None, units: list[str]) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "line"])
def test_parts_are_put_in_their_places(spark, unit):
    some = [*ODD_TEXTS, "one\ntwo\n\nthree", "\n", "é\n" * 500, "< P ><S", "no break"]
    docs = texts(spark, [(i, x, "", "") for i, x in enumerate(some * 4)] + [(None, "no id", "", "")] * 2)
    split = (lambda x: list(x)) if unit == "character" else (lambda x: [y for y in x.replace("\n", "\n\0").split("\0") if y])
    result = fill_in_middle(docs, unit=unit)
    expected = [plain_fill(d.doc_id, d.text, split(d.text or "")) for d in docs.collect()]
    assert sorted(map(repr, map(tuple, result.collect()))) == sorted(map(repr, expected))
    restored = result.select("doc_id", original_text(result.output, result.form).alias("text")).collect()
    assert sorted(map(repr, map(tuple, restored))) == sorted(repr((d.doc_id, d.text or "")) for d in docs.collect())


def test_marks_that_could_be_misread_are_refused():
    for marks in (("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("aba", "<S>", "<M>")):
        with pytest.raises(ValueError, match="told apart"):
            Marks(*marks)


def test_middle_digests_of_the_documents(spark, small):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.fill_middle_texts(spark, small).collect()
    assert len(rows) == len(docs) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        expected = plain_fill(r.doc_id, docs[r.doc_id], list(docs[r.doc_id]))
        assert tuple(r) == (*expected[:5], sha(expected[5]), sha(docs[r.doc_id]))


# ---------------------------------------------------------------- hard negatives


def plain_negatives(rows: list[tuple], is_anchor) -> list[tuple]:
    """Every anchor against every row; ``rows`` are id, components times 256 and label."""
    found = []
    for anchor, a, label in rows:
        if not is_anchor(anchor):
            continue
        near = sorted((-int(a @ v), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [x for x in near if x[2] == label][:5]:
            fits = [x for x in near if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def usable_vectors(rows) -> list[tuple]:
    return [
        (r.vec_id, np.array([math.floor(256 * x) for x in r.embedding], np.int64), r.label)
        for r in rows
        if None not in (r.vec_id, r.label, r.embedding) and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_negatives_of_the_embeddings(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 4)
    rows = usable_vectors(spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect())
    rows = [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    found = queries.hard_negatives(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, lambda i: i % 50 == 0)


def test_trees_leave_nothing_out(spark):
    """Clusters, many copies of one vector, different lengths and ties, on trees of several levels."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 6))
    vectors = centres[random.integers(0, 12, 3000)] * random.choice([0.5, 1.0, 2.0], (3000, 1)) + random.normal(size=(3000, 6)) * 0.05
    vectors[::3] = centres[0]
    labels = random.integers(0, 4, 3000)
    data = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(9001, None, 1), (9002, [1.0] * 5 + [None], 1), (9003, [float("nan")] * 6, 1), (9004, [float("inf")] * 6, 1),
           (9005, [1.0] * 6, None), (None, [1.0] * 6, 1), (9006, [1.0] * 4, 1), (9007, [], 1)]
    rows = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    plain = [x for x in usable_vectors(rows.collect()) if len(x[1]) == 6]
    found = mine_negatives(rows, rows.vec_id % 100 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(plain, lambda i: i % 100 == 0)


def test_searches_leave_out_far_subtrees():
    random = np.random.default_rng(5)
    vectors = np.floor(256 * (random.normal(size=(40, 8))[random.integers(0, 40, 20_000)] + random.normal(size=(20_000, 8)) * 0.01)).astype(np.int64)
    ids, labels, squares = np.arange(20_000), np.zeros(20_000, np.int64), float((vectors**2).sum(1).max())
    limit = np.full(20, np.iinfo(np.int64).max)
    best = hard_negatives.Best(hard_negatives.Search(ids[:20], labels[:20], vectors[:20], squares, -limit, limit), 5)
    scored = []
    add = best.add
    best.add = lambda anchors, rows, *rest: (scored.append(len(anchors) * len(rows)), add(anchors, rows, *rest))
    hard_negatives.Tree(vectors, squares).search(np.arange(20), best, ids, labels)
    assert sum(scored) < 20 * 20_000 / 4

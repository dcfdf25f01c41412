"""The pipeline's stages, one after another, on rows made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_every_decision_takes_effect(spark, tmp_path):
    r = random.Random(1)

    def text(n=120):
        return " ".join(f"w{r.randrange(100_000)}" for _ in range(n))

    item, line = text(20), "a line that two documents share"
    kept = {k: text() for k in range(10)}
    rows = [*kept.items(), (10, f"{text()}\n{line}"), (11, f"{line}\n{text()}"), (12, kept[3]), (13, f"{text()} {item} {text()}")]
    rows += [(14, "short"), (15, "again and again " * 40), (16, None)]
    docs = spark.createDataFrame([(d, t, "en", "s", 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {x.doc_id: x for x in docs.collect()}
    assert set(left) == {*range(13)}
    assert left[12].text == ""  # a copy of a one-line document has lost its line
    assert line in left[10].text and line not in left[11].text
    assert left[11].n_chars == len(left[11].text)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in packed} == set(left)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for x in packed:  # no text is longer than a piece
        assert np.frombuffer(x.ids, "<u4").tolist() == [*tokenizer.encode(left[x.doc_id].text).ids, 1]


def test_rows_without_or_with_the_same_id_follow_their_own_verdict(spark, tmp_path):
    r = random.Random(2)
    good = [" ".join(f"w{r.randrange(100_000)}" for _ in range(120)) for _ in range(5)]
    item = " ".join(good[4].split()[20:40])
    rows = [(None, good[0]), (None, good[1]), (None, "short"), (7, good[2]), (7, "too short"), (7, good[3]), (8, good[3]), (None, good[3])]
    rows += [(None, good[4]), (7, good[4] + " more")]
    docs = spark.createDataFrame([(d, t, "en") for d, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_copies):
        docs = stage(spark, docs, str(tmp_path))
    left = sorted((x.doc_id or 0, x.text) for x in docs.collect())
    assert left == sorted([(0, good[0]), (0, good[1]), (7, good[2]), (7, good[3])])

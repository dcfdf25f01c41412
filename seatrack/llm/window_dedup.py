"""Remove long word sequences that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.llm.text import Words, blocks, words_of

#: Counters of the sketch, which give two filters of 32 MB at any corpus size, and of each part
#: that is merged by itself.
CELLS, PART = 1 << 28, 1 << 16
#: A window in more documents than this is not gathered in one task.
FREQUENT = (1 << 16) - 2
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def windows_of(words: Words, size: int, multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    hashes = words.hashes()
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(multiplier) + hashes[k : k + n]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    return total ^ (total >> np.uint64(29)), np.arange(size, n + size) <= ends


def anchors_of(words: Words, size: int) -> np.ndarray:
    """For each window of ``size`` words, the least hash of the shorter windows inside it.

    Equal windows have equal anchors, and neighbours mostly share theirs, so counting a run of
    equal anchors once takes a quarter of the counters and still misses no repeated window.
    """
    short = size // 2 + 1
    hashes, _ = windows_of(words, short, _MIX[1])
    n = max(0, len(words.codes) - size + 1)
    least = hashes[:n].copy()
    for k in range(1, size - short + 1):
        np.minimum(least, hashes[k : k + n], out=least)
    return least * np.uint64(_MIX[0]) >> np.uint64(64 - CELLS.bit_length() + 1)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A partition's sketch: for each part its cells and their counts, 16 bits each."""
    found = []
    for batch in blocks(batches, "text"):
        words = words_of(batch.column("text"))
        _, inside = windows_of(words, size, _MIX[0])
        cells, text = anchors_of(words, size)[inside], words.text_of()[: len(inside)][inside]
        once = text.astype(np.uint64) * np.uint64(CELLS) + cells  # each text counts a cell once
        once = np.unique(once[np.flatnonzero(np.diff(once, prepend=once[:1] + np.uint64(1)))])
        found.append((once % np.uint64(CELLS)).astype(np.uint32))
    if found:
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        packed = cells % np.uint32(PART) | np.minimum(counts, FREQUENT + 1).astype(np.uint32) << np.uint32(16)
        cuts = np.searchsorted(cells, np.arange(0, CELLS + 1, PART))
        parts = [packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "cells": parts})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of the cells with repeated and with frequent windows; rows come sorted by part."""
    part, counts = None, np.zeros(PART, np.int64)

    def merged() -> pa.RecordBatch:
        bits = [[np.packbits(counts > most, bitorder="little").tobytes()] for most in (1, FREQUENT)]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *map(pa.array, bits)], ["part", "repeated", "frequent"])

    for batch in batches:
        for row in range(batch.num_rows):
            if (now := batch.column("part")[row].as_py()) != part:
                if part is not None:
                    yield merged()
                part, counts = now, np.zeros(PART, np.int64)
            packed = np.frombuffer(batch.column("cells")[row].as_buffer(), np.uint32)
            counts[packed % np.uint32(PART)] += packed >> np.uint32(16)
    if part is not None:
        yield merged()


def merged_sketch(texts: DataFrame, size: int) -> np.ndarray:
    """Two bitmaps of cells: those that may hold a repeated window, and a frequent one."""
    sketches = texts.mapInArrow(lambda x: _sketch(x, size), "part int, cells binary")
    merged = sketches.repartition("part").sortWithinPartitions("part")
    bitmaps = np.zeros((2, CELLS // PART, PART // 8), np.uint8)
    for row in merged.mapInArrow(_merge, "part int, repeated binary, frequent binary").toLocalIterator():
        bitmaps[0, row.part] = np.frombuffer(row.repeated, np.uint8)
        bitmaps[1, row.part] = np.frombuffer(row.frequent, np.uint8)
    return bitmaps.reshape(2, -1)


def _marked(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 > 0


def repeated_windows(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Starts of windows that begin in a document with a smaller id too: ``doc_id``, ``starts``.

    Windows are ``size`` consecutive words of one document. A count-min sketch of all windows
    is merged from the partitions' sketches. It overestimates, so no repeated window is lost,
    and only the windows it takes for repeated are grouped, by 96-bit hashes. A fuller sketch
    lets more windows through and changes no result. Windows in up to 65,534 documents meet
    in one task; the first document of a more frequent one is combined before the shuffle and
    joined back, so that it doesn't fill a task. Texts are only searched for those if the sketch has any.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    sketches = merged_sketch(named.select("text"), size)
    sketch = docs.sparkSession.sparkContext.broadcast(sketches)

    def candidates(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = words_of(batch.column("text"))
            first, inside = windows_of(words, size, _MIX[0])
            cells = anchors_of(words, size)
            at = np.flatnonzero(inside & _marked(sketch.value[0], cells))
            at = at[_marked(sketch.value[1], cells[at]) == frequent]
            second, _ = windows_of(words, size, _MIX[1])
            row = words.text_of()[at]
            columns = {
                "h1": first[at].view(np.int64),
                "h2": (second[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": (at - words.bounds[row]).astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict(columns)

    # Windows are found anew for each use, as that is cheaper than keeping them.
    rare, frequent = (
        named.mapInArrow(lambda x, f=f: candidates(x, f), "h1 long, h2 int, doc_id long, start int") for f in (False, True)
    )
    found = rare.withColumn("first_doc", F.min("doc_id").over(Window.partitionBy("h1", "h2")))
    if sketches[1].any():
        firsts = frequent.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"))
        found = found.unionByName(frequent.join(firsts, ["h1", "h2"]))
    later = found.where("doc_id > first_doc")
    return later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def drop_repeated_windows(docs: DataFrame, size: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that repeated windows cover: ``doc_id``, ``kept`` (the
    other words joined by a space), ``n_words``, ``n_removed``.

    Windows are judged on the input, not on what is left. Words are compared as they are. A null
    text has no words. Rows that share an id count as one document and lose the same places;
    rows without an id keep all their words.
    """
    starts = repeated_windows(docs, size, doc_id, text).withColumnRenamed("doc_id", "id")
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    joined = named.join(starts, named.doc_id == starts.id, "left").drop("id")

    def without(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(frames, "text"):
            kept, n_words, n_removed = [], [], []
            for text_, starts_ in zip(batch.column("text"), batch.column("starts")):
                words = (text_.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts_.is_valid:
                    # +1 where a window begins and -1 behind it: covered while the sum is positive.
                    steps = np.zeros(len(words) + size + 1, np.int64)
                    at = starts_.values.to_numpy()
                    at = at[at < len(words)]
                    steps[at] += 1
                    steps[at + size] -= 1
                    covered = np.cumsum(steps)[: len(words)] > 0
                    words = [w for w, gone in zip(words, covered.tolist()) if not gone]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(kept).cast(pa.string()), pa.array(n_words, pa.int64())]
            columns.append(pa.array(n_removed, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_words", "n_removed"])

    return joined.mapInArrow(without, "doc_id long, kept string, n_words long, n_removed long")

"""Score documents by how much better a model of wanted text predicts them than a model of the
whole corpus does.

The counts of a large corpus fit into no single task. So each task adds up the words and pairs of
words of a group of documents and asks for their counts in all groups, one task for each range of hashes adds
those up, and the sums go back to the groups. Many pairs are in one group only, which knows their
counts itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.text import Words, blocks, words_of
from seatrack.session import new_work_dir

#: Bytes of text that are cut into words at once, that make a group, and for each range of hashes.
BLOCK, GROUP, RANGE = 1 << 20, 12 << 20, 4 << 20
#: Bits of a word's or pair's hash. Of a billion different ones, seven in a million share a hash, and so their
#: counts, with another.
HASH_BITS = 48
#: Up to so many target ids are sent to every task; more are joined by a shuffle.
SENT_IDS = 5_000_000

_ASKED = {"part": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
_STORED = "group long, doc_id long, wanted boolean, text string, part long, keys binary, counts binary"
_ANSWERED = "group long, part long, n_keys long, shared binary, counts binary, vocabulary long, n long, n_target long"
_SCORED = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, and so on: small or
    sorted numbers compress well that way."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps from each to the next."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpacked(planes: bytes) -> np.ndarray:
    return np.cumsum(_numbers(planes).view(np.uint64))


class Keys:
    """The distinct words and pairs of some texts as sorted hashes, odd for words.

    ``word`` has each word's place in them, and ``pair`` that of each word with the one before it.
    The first word of a text is in no pair; ``later`` are the numbers of the others. ``counts`` tells
    how often each key occurs in all texts, and in those that are ``wanted``.
    """

    def __init__(self, words: Words, wanted: np.ndarray):
        now = words.hashes()
        first = np.zeros(len(now) + 1, bool)
        first[words.bounds] = True
        self.later = np.flatnonzero(~first[:-1])
        mixed = (now[self.later - 1] * np.uint64(0xBF58476D1CE4E5B9) ^ now[self.later]) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(31)
        hashes = np.concatenate([now, mixed * np.uint64(0x9E3779B97F4A7C15)]) >> np.uint64(65 - HASH_BITS) << np.uint64(1)
        hashes[: len(now)] |= np.uint64(1)
        self.sorted, places = np.unique(hashes, return_inverse=True)
        places = places.astype(np.int32)
        self.word, self.pair = places[: len(now)], places[len(now) :]
        chosen = wanted[words.text_of()]
        chosen = places[np.concatenate([chosen, chosen[self.later]])]
        self.counts = np.stack([np.bincount(x, minlength=len(self.sorted)).astype(np.int32) for x in (places, chosen)])


def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, Keys]:
    """Where the words of each text of a batch begin and end, and their keys."""
    words = words_of(batch.column("text"))
    return words.bounds, Keys(words, batch.column("wanted").to_numpy(zero_copy_only=False))


def add_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of several sorted lists of distinct keys, and the sums of their counts."""
    # Sorted, not np.unique, which hashes the keys and takes forty times as long.
    every = np.sort(np.concatenate([keys for keys, _ in counted]))
    every = every[np.concatenate([[True], every[1:] != every[:-1]])[: len(every)]]
    sums = np.zeros((len(counted[0][1]), len(every)), np.int64)
    for keys, counts in counted:
        sums[:, np.searchsorted(every, keys)] += counts
    return every, sums


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The documents with the number of their group, and a row with the keys and counts of each group in
    each of the 2 ** ``bits`` ranges of hashes that it has keys in."""
    group, size, counted, schema = TaskContext.get().partitionId() << 32, 0, [], None

    def question() -> pa.RecordBatch:
        keys, counts = add_up(counted)
        parts = keys >> np.uint64(HASH_BITS - bits)
        starts = np.flatnonzero(np.diff(parts, prepend=~parts[:1]))
        cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
        columns = {
            "group": pa.array([group] * len(cuts), pa.int64()),
            "part": pa.array(parts[starts].astype(np.int64)),
            "keys": pa.array([_packed(keys[a:b]) for a, b in cuts], pa.binary()),
            "counts": pa.array([_planes(counts[:, a:b].ravel()) for a, b in cuts], pa.binary()),
        }
        return pa.RecordBatch.from_arrays([columns.get(x.name, pa.nulls(len(cuts), x.type)) for x in schema], schema=schema)

    for batch in blocks(batches, "text", BLOCK):
        columns = {"group": pa.array([group] * len(batch), pa.int64())}
        columns |= {name: batch.column(name) for name in ("doc_id", "wanted", "text")}
        columns |= {name: pa.nulls(len(batch), kind) for name, kind in _ASKED.items()}
        schema = schema or pa.schema([(name, column.type) for name, column in columns.items()])
        yield pa.RecordBatch.from_arrays(list(columns.values()), schema=schema)
        _, keys = keys_of(batch)
        if len(keys.sorted):
            counted.append((keys.sorted, keys.counts))
        size += batch.column("text").nbytes
        if size >= GROUP:
            if counted:
                yield question()
            group, size, counted = group + 1, 0, []
    if counted:
        yield question()


def _answer(asked: pa.Table) -> pa.Table:
    """The sums over all groups for each group's keys in one range of hashes, if another group has the
    key too; a bit for each key says so. With the number of distinct words in the range and of their
    occurrences, which the first row has."""
    keys = [_unpacked(x.as_py()) for x in asked.column("keys")]
    counts = [_numbers(x.as_py()).reshape(2, -1) for x in asked.column("counts")]
    distinct, sums = add_up([(k, np.vstack([c, np.ones_like(c[:1])])) for k, c in zip(keys, counts)])
    is_word, rest = distinct & np.uint64(1) == 1, [0] * (len(keys) - 1)
    totals = [int(is_word.sum()), *sums[:2, is_word].sum(1).tolist()]
    shared, answers = [], []
    for asked_keys in keys:
        places = np.searchsorted(distinct, asked_keys)
        others = sums[2, places] > 1
        shared.append(np.packbits(others).tobytes())
        answers.append(_planes(sums[:2, places[others]].ravel()))
    columns = [asked.column("group"), asked.column("part"), pa.array(map(len, keys), pa.int64())]
    columns += [pa.array(x, pa.binary()) for x in (shared, answers)]
    columns += [pa.array([x, *rest], pa.int64()) for x in totals]
    return pa.table(columns, ["group", "part", "n_keys", "shared", "counts", "vocabulary", "n", "n_target"])


def word_losses(keys: Keys, counts: np.ndarray, total: int, vocabulary: int, smoothing: float = 4.0) -> np.ndarray:
    """Negative log-probability of each word after the one before it.

    A pair's relative frequency is mixed with the word's own, which counts as ``smoothing``
    occurrences, and that with equal shares for all words. The first word of a text has only its own.
    """
    chance = (counts[keys.word] + 1) / (total + vocabulary)
    before = counts[keys.word[keys.later - 1]]
    chance[keys.later] = (counts[keys.pair] + smoothing * chance[keys.later]) / (before + smoothing)
    return -np.log(chance)


def score_documents(
    docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Losses of every document: ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``
    and ``score``, their difference per token. The lower the score, the more a document is like
    the target.

    ``target_ids`` (``doc_id``) names documents of the wanted kind, which all train the target
    model; the background model learns from all documents. Both are bigram models with the counts of
    all words and pairs (exact but for shared hashes), over one vocabulary, all words of ``docs``, and
    with the same smoothing, so their losses can be compared token by token. A null or empty text has
    no tokens and scores 0;
    repeated rows are scored alike; without targets the target model knows nothing and gives
    every word the same chance. The documents are stored once in a work folder, with their counts.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chosen = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    chosen = chosen.withColumn("found", F.lit(True))
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    flagged = named.join(chosen, "doc_id", "left").select("doc_id", "text", F.col("found").isNotNull().alias("wanted"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(HASH_BITS - 1, (size // RANGE).bit_length())
    path = new_work_dir(spark, "scored-texts")
    flagged.mapInArrow(lambda x: _ask(x, bits), _STORED).write.parquet(path, compression="zstd")
    stored = spark.read.parquet(path)
    texts = stored.where("part IS NULL").select("group", "doc_id", "wanted", "text")
    asked = stored.where("part IS NOT NULL").select("group", "part", "keys", "counts")

    path = new_work_dir(spark, "word-counts")
    asked.groupBy("part").applyInArrow(_answer, _ANSWERED).write.parquet(path, compression="zstd")
    answers = spark.read.parquet(path)
    vocabulary, *totals = (x or 0 for x in answers.agg(F.sum("vocabulary"), F.sum("n"), F.sum("n_target")).first())

    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        held = [(batch.column("doc_id"), *keys_of(batch)) for batch in blocks(texts.to_batches(), "text", BLOCK)]
        every, sums = add_up([(keys.sorted, keys.counts) for _, _, keys in held])
        if len(every):
            answers = answered.sort_by("part")
            sizes = answers.column("n_keys").to_pylist()
            shared = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(answers.column("shared"), sizes)]
            found = [_numbers(x.as_py()).reshape(2, -1) for x in answers.column("counts")]
            sums[:, np.concatenate(shared).astype(bool)] = np.concatenate(found, 1)
        scored = []
        for ids, bounds, keys in held:
            n, counts = np.diff(bounds), sums[:, np.searchsorted(every, keys.sorted)]
            row = np.repeat(np.arange(len(n)), n)
            background, target = (
                np.bincount(row, word_losses(keys, count, total, vocabulary), len(n)) / np.maximum(n, 1)
                if len(row) else np.zeros(len(n))
                for count, total in zip(counts, totals)
            )
            columns = [ids, *map(pa.array, (n, target, background, target - background))]
            scored.append(pa.table(columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]))
        return pa.concat_tables(scored)

    answers = answers.select("group", "part", "n_keys", "shared", "counts")
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(score, _SCORED)

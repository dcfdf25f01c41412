"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatrack.llm.text import Words, blocks, words_of

#: Words whose ids a task remembers; a full memory is emptied.
REMEMBERED = 300_000
#: Tokens that one packing task places; each task leaves at most a few sequences part-filled.
TOKENS_PER_TASK = 1 << 26
#: A word with marks after it, which are tokens of their own. Its last letter is one that stays a single letter when
#: a tokenizer changes it: a capital dotted I, say, becomes a letter and a dot, which joins the marks.
MARKED = rf"^\p{{L}}*[A-Za-z\x{{00c0}}-\x{{00d6}}\x{{00d8}}-\x{{00f6}}\x{{00f8}}-\x{{00ff}}][{re.escape(string.punctuation)}]+$"


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Token ids without special tokens, as little-endian unsigned 32-bit numbers.

    Texts repeat words. Where a tokenizer gives a word the same ids in every text, each is tokenized
    once and remembered.
    """

    #: Texts that only a tokenizer which ignores case and white space encodes word by word.
    TRIALS = ("Two  words, apart.\n", " don't 1st\tW\u00d6RTER, x2.. (\u00e9t\u00e9.)", "Gr\u00fc\u00dfe$$$ aus##, so&-_ [K\u00f6ln]!")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = True
        self.by_word = self.encode(pa.array(self.TRIALS)) == [self.whole(x) for x in self.TRIALS]

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. New ones are tokenized together, and their ids told apart by where
        the tokens begin."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in dict.fromkeys(words) if x not in self.known]
        for group in (new[i : i + 1000] for i in range(0, len(new), 1000)):
            # One text at a time: the tokenizer's own threads would compete with Spark's other tasks.
            found = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            starts = np.cumsum([0, *[len(x) + 1 for x in group]])
            word = np.searchsorted(starts, [start for start, _ in found.offsets], "right") - 1
            ids, ends = _packed(found.ids), (4 * np.cumsum(np.bincount(word, minlength=len(group)))).tolist()
            self.known.update(zip(group, [ids[start:end] for start, end in zip([0, *ends], ends)]))
        return [self.known[x] for x in words]

    def spellings(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after another, and where each word starts and ends in them.

        ASCII words are looked up in small letters, and letters without the marks after them, as most of
        these are known. In other words a mark may join a small letter but not its capital.
        """
        words = pa.compute.if_else(pa.compute.string_is_ascii(words), pa.compute.ascii_lower(words), words)
        marked = pa.compute.match_substring_regex(words, MARKED)
        stems = pa.compute.if_else(marked, pa.compute.utf8_rtrim(words, string.punctuation), words).dictionary_encode()
        marks = pa.compute.replace_substring_regex(words.filter(marked), r"^\p{L}+", "").dictionary_encode()
        marked = marked.to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.cumsum(1 + marked)])
        parts = np.empty(bounds[-1], np.int64)
        parts[bounds[:-1]] = stems.indices.to_numpy()
        parts[bounds[1:][marked] - 1] = len(stems.dictionary) + marks.indices.to_numpy()
        distinct = pa.concat_arrays([stems.dictionary, marks.dictionary])
        return Words(parts, distinct, bounds).replace(self.words(distinct.to_numpy(zero_copy_only=False).tolist()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; a null one has none."""
        if not self.by_word:
            return [self.whole(x or "") for x in texts.to_pylist()]
        words = words_of(texts)
        ids, ends = words.put(*self.spellings(words.spellings))
        data, ends = ids.tobytes(), (4 * ends).tolist()
        encoded = [data[start:end] for start, end in zip(ends, ends[1:])]
        for token in self.added:
            for row in np.flatnonzero(pa.compute.match_substring(texts, token).fill_null(False)).tolist():
                encoded[row] = self.whole(texts[row].as_py())
        return encoded


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """A worker's encoder, which later tasks of the worker use again."""
    return Encoder(path)


def tokenize(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents as pieces of token ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Each text's ids (little-endian unsigned 32-bit numbers in a binary column) end with
    ``end_id``; a null or empty text is that id alone. Only longer documents are cut, into
    pieces of ``max_length`` ids, the last of which may be shorter; ``start`` counts the ids
    before a piece. ``tokenizer`` is the path of a tokenizer file that executors can read.
    A repeated or null id gets pieces for every row; an empty table gives none.
    """
    end, size = _packed([end_id]), 4 * max_length

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in blocks(batches, "text"):
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                rows += [(row, k, ids[k * size : (k + 1) * size]) for k in range(-(-len(ids) // size))]
            row, piece, ids = zip(*rows)
            piece = pa.array(piece, pa.int32())
            start = pa.compute.multiply(piece.cast(pa.int64()), max_length)
            length = pa.array([len(x) // 4 for x in ids], pa.int64())
            columns = [batch.column("doc_id").take(pa.array(row)), piece, start, length, pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, max_length: int = 4096, open_sequences: int = 1 << 14) -> DataFrame:
    """Place pieces in sequences: the columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``max_length``); it is read twice,
    so it should be a stored or checkpointed table without the token ids. A hash deals the pieces
    to tasks of about 64 million tokens, so the number of tasks grows with the corpus and a
    task's memory does not. There they arrive from long to short, and each goes to the open
    sequence that it fills best. When ``open_sequences`` are open and none has room, the
    fullest closes.
    An empty table gives an empty result; equal pieces are placed one by one.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    order = F.xxhash64("doc_id", "piece")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(max_length, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(x) for x in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            columns = [*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.repartition(max(1, round(total / TOKENS_PER_TASK)), order)
        .sortWithinPartitions(F.desc("length"), order, "doc_id", "piece")
        .mapInArrow(place, f"{schema}, sequence_id long, offset long")
    )


class OpenSequences:
    """A fixed number of open sequences, found by free space through a bitset.

    Bit f of ``spaces`` is set while a sequence with f free places is open.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.spaces = 0
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = self.next = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence with the least sufficient space, or a new one, and the place in it."""
        fitting = self.spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            free, sequence = self.length, self.next
            self.next += 1
        if left := free - size:
            self.open[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.length - free

    def _take(self, free: int) -> int:
        sequence = self.open[free].pop()
        if not self.open[free]:
            self.spaces ^= 1 << free
        self.count -= 1
        return sequence

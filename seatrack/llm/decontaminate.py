"""Find benchmark items in a corpus, also slightly edited ones.

The CGK embedding walks over a window word by word. At each step a random bit that depends on
the step and the current word says whether to move on. Two windows with few edits between them
fall into step again after each edit, so their edit distance becomes a Hamming distance between
the words seen at each step, and sampling a few steps gives a locality-sensitive hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.llm.text import Words, blocks, words_of

#: Words of items that one pass over the corpus searches, some 300 bytes of index each; more take more
#: passes.
WORDS_PER_PASS = 200_000
#: Steps that one hash samples.
SAMPLED_STEPS = 5
#: Hashes of each window of up to 16 words, and of each longer one. Few long windows lie in an item,
#: so they need more: together these find nine in ten items with the most edits allowed.
REPETITIONS, LONG_REPETITIONS = 4, 10
#: Words of the longest windows. Longer walks fall out of step too often; a long item holds many windows.
LONGEST = 32
_FILTER_BITS = 22
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def find_items(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = 0.8,
    min_words: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Items found in documents: ``doc_id``, ``item_id``, ``start`` (word number), ``edits``.

    ``items`` has ``item_id`` and ``text``. Texts are compared without ASCII punctuation and
    case (A-Z); each letter of a script without spaces is a word. An item is found where some passage
    of a document differs from it in at most 1 - ``min_similarity`` of the item's words or of its
    letters, insertions, deletions and substitutions counted alike; the passage of each document with
    the fewest edited words is returned. Candidates come from hashes
    that find an unchanged item always, and nine in ten with the most edits allowed; each is verified exactly, so nothing else is returned.

    Items under ``min_words`` words and null texts are not searched; they would match by
    chance. Equal items are each found, repeated rows and rows without an id are searched like
    others, and an empty table on either side gives an empty result.
    """
    found = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, item_id long, start long, edits long"
    results = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, min_words, min_similarity):
        results = results.union(found.mapInArrow(lambda x, s=index: _search(x, s.value), schema))
    return results


def unsearched_items(items: DataFrame, min_words: int = 6) -> DataFrame:
    """The items that :func:`find_items` leaves out: those without text or with too few words."""
    unspaced = UNSPACED.replace(r"\p{", r"\p{Is")  # Java's names of scripts
    letters = F.regexp_replace(F.coalesce("text", F.lit("")), unspaced, " $1 ")
    words = F.regexp_count(letters, F.lit(r"[^\x20\x09-\x0D\p{Punct}]+"))
    return items.where(words < min_words)


def _indexes(items: DataFrame, min_words: int, min_similarity: float) -> Iterator[Broadcast]:
    """The items in parts of about ``WORDS_PER_PASS`` words, each sent to all tasks."""
    words = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0
    passes = 1 + words // WORDS_PER_PASS
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = ItemIndex.of(part.select("item_id", "text").toArrow(), min_words, min_similarity)
        yield items.sparkSession.sparkContext.broadcast(index)
        del index


@dataclass
class Walks:
    """Windows of one length, which begin at every ``stride``-th word, and their hashes."""

    window: int
    stride: int

    @staticmethod
    def fitting(words: int) -> Walks:
        """The longest power of two up to 7/10 of the item's words and ``LONGEST``; the stride lets a
        window lie wholly inside the item wherever the item begins."""
        window = min(LONGEST, 1 << max(1, int(words * 0.7)).bit_length() - 1)
        return Walks(window, max(1, window * 3 // 7))

    def hashes(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """One hash of every window for each repetition; ``symbols`` ends with padding."""
        steps = self.window * 3 // 2
        for repetition in range(REPETITIONS if self.window <= 16 else LONG_REPETITIONS):
            random = np.random.default_rng([self.window, repetition])
            sampled = set(random.choice(steps, min(steps, SAMPLED_STEPS), replace=False).tolist())
            factors = random.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
            at, result = starts.copy(), np.full(len(starts), repetition, np.uint64)
            for step in range(max(sampled) + 1):
                symbol = symbols[at]
                if step in sampled:
                    result = (result ^ symbol) * np.uint64(0x9E3779B97F4A7C15)
                    result ^= result >> np.uint64(32)
                at += (symbol * factors[step] >> np.uint64(63)).astype(np.int64)
            yield result


def _words(texts: pa.Array) -> Words:
    return words_of(pa.compute.replace_substring_regex(texts, UNSPACED, r" \1 "), folded=True)


def _spelled(words: Words, first: int, end: int) -> str:
    return " ".join(words.spellings.take(pa.array(words.codes[first:end])).to_pylist())


def _padded(hashes: np.ndarray, window: int) -> np.ndarray:
    return np.concatenate([hashes, np.zeros(2 * window, np.uint64)])


class Letters:
    """An item's letters, to find passages that differ in few of them."""

    def __init__(self, text: str, min_similarity: float):
        self.length, self.allowed = len(text), int(len(text) * (1 - min_similarity) + 1e-9)
        self.triples = [text[i : i + 3] for i in range(len(text) - 2)]
        self.places: dict[str, int] = {}
        for place, letter in enumerate(text):
            self.places[letter] = self.places.get(letter, 0) | 1 << place

    def in_passage(self, text: str) -> bool:
        # An edit changes three triples at most.
        there = {text[i : i + 3] for i in range(len(text) - 2)}
        return sum(x not in there for x in self.triples) <= 3 * self.allowed and self.edits(text) <= self.allowed

    def edits(self, text: str) -> int:
        """The least edit distance to any part of ``text``, by Myers' algorithm: the bits of a number
        say where a column of the distance table goes up or down."""
        every, last = (1 << self.length) - 1, self.length - 1
        up, down, now, best = every, 0, self.length, self.length
        for letter in text:
            same = self.places.get(letter, 0) | down
            diagonal = ((up + (same & up)) ^ up) | same
            right_up, right_down = (down | ~(up | diagonal)) & every, up & diagonal
            now += (right_up >> last & 1) - (right_down >> last & 1)
            best = min(best, now)
            right_up, right_down = right_up << 1 & every, right_down << 1 & every
            up, down = (right_down | ~(right_up | diagonal)) & every, right_up & diagonal
        return best


@dataclass
class ItemIndex:
    """The searched items, and for each window length their hashes with item and offset."""

    ids: list[int | None]
    words: list[np.ndarray]
    letters: list[Letters]
    tables: list[tuple[Walks, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    min_similarity: float

    @staticmethod
    def of(items: pa.Table, min_words: int, min_similarity: float) -> ItemIndex:
        column = items.column("text").combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        words = _words(column)
        n_words, symbols = np.diff(words.bounds), words.hashes()
        by_walk: dict[tuple[int, int], list[int]] = {}
        for item, n in enumerate(n_words.tolist()):
            if n >= min_words:
                walks = Walks.fitting(n)
                by_walk.setdefault((walks.window, walks.stride), []).append(item)
        tables = []
        for (window, stride), members in sorted(by_walk.items()):
            walks = Walks(window, stride)
            # The windows of an item at all offsets, as one of them is where the corpus looks.
            offsets = [np.arange(n_words[i] - window + 1) for i in members]
            item = np.repeat(members, [len(x) for x in offsets])
            offset = np.concatenate(offsets)
            hashes = list(walks.hashes(_padded(symbols, window), words.bounds[item] + offset))
            order = np.argsort(every := np.concatenate(hashes))
            every = every[order]
            marks = np.zeros(1 << _FILTER_BITS, bool)
            marks[every >> np.uint64(64 - _FILTER_BITS)] = True
            item, offset = np.tile(item, len(hashes))[order], np.tile(offset, len(hashes))[order]
            tables.append((walks, marks, every, item, offset))
        by_item = np.split(symbols, words.bounds[1:-1])
        letters = [Letters(_spelled(words, a, b), min_similarity) for a, b in zip(words.bounds, words.bounds[1:])]
        return ItemIndex(items.column("item_id").to_pylist(), by_item, letters, tables, min_similarity)

    def candidates(self, words: Words, hashes_of_words: np.ndarray) -> np.ndarray:
        """Distinct rows of text, item and the word that the item would begin at."""
        text_of, found = words.text_of(), [np.zeros((0, 3), np.int64)]
        for walks, marks, hashes, items, offsets in self.tables:
            symbols, starts = _padded(hashes_of_words, walks.window), np.arange(0, len(words.codes), walks.stride)
            for seen in walks.hashes(symbols, starts):
                hit = np.flatnonzero(marks[seen >> np.uint64(64 - _FILTER_BITS)])
                low, high = (np.searchsorted(hashes, seen[hit], side) for side in ("left", "right"))
                count = high - low
                entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                start = np.repeat(starts[hit], count)
                found.append(np.stack([text_of[start], items[entry], start - offsets[entry]], 1))
        return np.unique(np.concatenate(found), axis=0)


def _matches(texts: pa.Array, index: ItemIndex) -> dict[tuple[int, int], tuple[int, int]]:
    """For each text and item found in it: the edits, and the word that the passage starts at."""
    words = _words(texts)
    symbols, bounds = words.hashes(), words.bounds.tolist()
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for text, item, begin in index.candidates(words, symbols).tolist():
        if best.get((text, item), (1, 0))[0] == 0:
            continue
        sought = index.words[item]
        allowed = int(len(sought) * (1 - index.min_similarity) + 1e-9)
        # Words too many or too few before the hashed ones shift the passage.
        first, end = max(begin - allowed, bounds[text]), min(begin + len(sought) + allowed, bounds[text + 1])
        passage = symbols[first:end]
        few = np.isin(sought, passage).sum() >= len(sought) - allowed
        edits = passage_edits(sought, passage) if few else len(sought)
        if edits <= allowed or index.letters[item].in_passage(_spelled(words, first, end)):
            edits = edits if few else passage_edits(sought, passage)
            found = edits, max(begin - bounds[text], 0)
            best[text, item] = min(best.get((text, item), found), found)
    return best


def _search(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        best = _matches(batch.column("text"), index)
        rows = [(text, index.ids[item], start, edits) for (text, item), (edits, start) in best.items()]
        text, item, start, edits = zip(*rows) if rows else ([], [], [], [])
        numbers = [pa.array(x, pa.int64()) for x in (item, start, edits)]
        doc = batch.column("doc_id").take(pa.array(text, pa.int64()))
        yield pa.RecordBatch.from_arrays([doc, *numbers], ["doc_id", "item_id", "start", "edits"])


def passage_edits(sought: np.ndarray, text: np.ndarray) -> int:
    """The least edit distance between ``sought`` and any part of ``text``."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for symbol in sought:
        changed = row[:-1] + (text != symbol)
        row = np.minimum(np.concatenate([row[:1] + 1, changed]), row + 1)
        # A symbol too many in the text costs one, from the best place to the left.
        row = np.minimum.accumulate(row - place) + place
    return int(row.min())


def drop_contaminated(
    docs: DataFrame, items: DataFrame, min_similarity: float = 0.8, min_words: int = 6, text: str = "text"
) -> DataFrame:
    """``docs`` without the documents that hold an item, as :func:`find_items` finds them.

    Each document is searched and passed on by the same task, so neither ids nor a join are needed.
    """

    def clean(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            kept = np.ones(len(batch), bool)
            kept[[found for found, _ in _matches(batch.column(text), index.value)]] = False
            yield batch.filter(pa.array(kept))

    for index in _indexes(items, min_words, min_similarity):
        docs = docs.mapInArrow(lambda x, s=index: clean(x, s), docs.schema)
    return docs

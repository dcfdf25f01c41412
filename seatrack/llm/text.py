"""Words of Arrow text columns as numpy arrays, for tasks that read whole texts.

A word is a run of characters other than ``\\x20`` and ``\\x09-\\x0D``. Texts are cut into words
inside the Arrow buffers, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute

#: The same words as a regular expression, for Spark SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes as they are, and with A-Z lower-cased and ASCII punctuation turned into spaces.
_SAME = np.arange(256, dtype=np.uint8)
_FOLDED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(128)], np.uint8)
_FOLDED = np.concatenate([_FOLDED, _SAME[128:]])


@dataclass
class Words:
    """The words of some texts, one after another."""

    #: Number of each word's distinct spelling, and those spellings.
    codes: np.ndarray
    spellings: pa.Array
    #: Text i has the words from bounds[i] up to bounds[i + 1].
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task and run."""
        if not len(self.codes):
            return np.zeros(0, np.uint64)
        distinct = self.spellings.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]

    def replace(self, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The texts with each word replaced by its spelling's token ids, and where each text starts
        and ends in them. ``ids`` has unsigned 32-bit numbers for every spelling."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return self.put(np.frombuffer(b"".join(ids), np.uint32), np.concatenate([[0], np.cumsum(lengths // 4)]))

    def put(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``replace``; spelling i has the ids from bounds[i] up to bounds[i + 1]."""
        first, count = bounds[:-1][self.codes], np.diff(bounds)[self.codes]
        ends = np.concatenate([[0], np.cumsum(count)])
        return ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)], ends[self.bounds]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text, or list elements, one row
    at least."""
    for batch in batches:
        values = batch.column(column)
        length = pa.compute.list_value_length if pa.types.is_list(values.type) else pa.compute.binary_length
        lengths = length(values).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lengths)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def words_of(texts: pa.Array, folded: bool = False) -> Words:
    """Cut every text into its words; a null text has none.

    ``folded`` lower-cases A-Z and reads ASCII punctuation as spaces.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return Words(np.zeros(0, np.int32), pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    if folded:
        data = _FOLDED[data]
    offsets = offsets - offsets[0]
    # A word starts at a character after a space or at the start of a text, and ends likewise.
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    if not len(starts):
        return Words(np.zeros(0, np.int32), pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    # The words without what lies between them, as one Arrow array.
    inside = data[solid]
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths)])
    column = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(inside)]
    )
    encoded = column.dictionary_encode()
    return Words(
        encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, np.searchsorted(starts, offsets)
    )

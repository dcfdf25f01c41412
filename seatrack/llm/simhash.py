"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: bit b of many fingerprints lies in one machine word, so a
few word operations per bit update many distances at once, held in carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatrack.operators.components import connected_components

BITS = 64
#: Bits in one of the bands that a fingerprint is cut into.
BAND = 8
#: Fingerprints in a block, whose comparison ends once all its distances exceed the radius.
BLOCK = 4096
#: Rows that a task compares at a time; more if one key has more.
CHUNK = 1 << 17


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, the ``carried`` columns, ``fingerprint``,
    ``component_id``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. A fingerprint bit is
    set if it is set in over half of the XXH64 hashes (seed 42) of the text's word shingles,
    repeats included. A shorter text is one shingle; a null text and one without words have
    fingerprint zero, linked like any other. Fingerprints that differ in at most
    ``max_distance`` bits are linked, and ``component_id`` is the smallest id reachable over
    links. Rows stay as they are: a repeated id gets a row each, a null id takes part with its
    text only, and an empty table gives an empty result.

    Two linked fingerprints agree in all but ``max_distance`` of eight bands, so each
    distinct fingerprint goes to every choice of agreeing bands (28 for two bits), and only
    fingerprints that share one are compared. Such a group has at most 2 ** (8 * max_distance)
    distinct members, whatever the number of documents; a group's links leave a task as a tree.
    """
    if not 0 <= max_distance < 4:
        raise ValueError("max_distance must be 0 to 3")
    bits = fingerprint(F.col(text), shingle_words).alias("bits")
    marked = docs.select(F.col(doc_id).alias("doc_id"), *carried, bits).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    masks = band_masks(max_distance)
    keyed = (
        distinct.where("node IS NOT NULL")
        .select("bits", "node", F.posexplode(F.array(*map(F.lit, masks))).alias("bands", "mask"))
        .select("bands", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits", "node")
        .repartition("bands", "shared")
        .sortWithinPartitions("bands", "shared", "node")
    )
    links = keyed.mapInPandas(lambda frames: _links(frames, max_distance), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "member")
    found = distinct.join(groups, distinct.node == groups.member, "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(found, "bits").select(
        "doc_id", *carried, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x or "", shingle_words) for x in texts], dtype="int64")

    return of(text)


def simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[start : start + CHUNK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def band_masks(max_distance: int) -> list[int]:
    """For each choice of bands that two linked fingerprints may agree in, their bits."""
    bands = range(BITS // BAND)
    masks = [sum(((1 << BAND) - 1) << BAND * b for b in agree) for agree in combinations(bands, len(bands) - max_distance)]
    return [m - (1 << BITS) if m >= 1 << BITS - 1 else m for m in masks]


def _links(frames: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links that connect what is connected within each key; rows come sorted by key."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        kept.append(frame)
        if sum(map(len, kept)) >= CHUNK:
            rows = pd.concat(kept, ignore_index=True)
            key = rows[["bands", "shared"]].to_numpy()
            # The last key may go on in the next frame.
            whole = len(rows) - int((key[::-1] == key[-1]).all(1).cumprod().sum())
            yield _linked(rows[:whole], max_distance)
            kept = [rows[whole:]]
    if kept:
        yield _linked(pd.concat(kept, ignore_index=True), max_distance)


def _linked(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    bands, shared = rows["bands"].to_numpy(), rows["shared"].to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = (bands[1:] != bands[:-1]) | (shared[1:] != shared[:-1])
    node = rows["node"].to_numpy()
    root = connect_close(rows["bits"].to_numpy().view(np.uint64), np.cumsum(new) - 1, max_distance)
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})


def connect_close(bits: np.ndarray, group: np.ndarray, max_distance: int) -> np.ndarray:
    """The first row that each row is connected to over close pairs of its group.

    ``group`` is ascending. Row i is compared with row i + shift for all i at once, for every
    shift that some group is long enough for. Groups that are connected or done drop out
    whenever the shift has doubled, so a group costs at most the square of its own size.
    """
    root = np.arange(len(bits))
    rows, shift = root.copy(), 1
    while True:
        if shift & (shift - 1) == 0:
            size = np.bincount(group[rows], minlength=1)
            roots = np.bincount(group[rows], weights=_find(root, rows) == rows, minlength=1)
            rows = rows[((size > shift) & (roots > 1))[group[rows]]]
            planes = bit_planes(bits[rows])
        if len(rows) <= shift:
            return _find(root, np.arange(len(root)))
        first = close_at(planes, group[rows], shift, max_distance)
        _unite(root, rows[first], rows[first + shift])
        shift += 1


def bit_planes(bits: np.ndarray) -> np.ndarray:
    """Bit b of row i as bit i % 64 of word i // 64 of plane b."""
    padded = np.zeros(-len(bits) % BLOCK + len(bits) + BLOCK, np.uint64)
    padded[: len(bits)] = bits
    square = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.ascontiguousarray(np.packbits(square.T, axis=1, bitorder="little")).view(np.uint64)


def close_at(planes: np.ndarray, group: np.ndarray, shift: int, max_distance: int) -> np.ndarray:
    """Rows i of the same group as row i + shift whose fingerprints are close."""
    n, width = len(group), BLOCK // 64
    same = np.zeros(planes.shape[1] * 64, np.uint8)
    same[: n - shift] = group[: n - shift] == group[shift:]
    open_ = np.packbits(same, bitorder="little").view(np.uint64).reshape(-1, width)
    block = np.flatnonzero(open_.any(1))
    open_ = open_[block]
    counters = [np.zeros_like(open_) for _ in range(2)]
    words, by = shift // 64, np.uint64(shift % 64)
    at = (block[:, None] * width + np.arange(width)).ravel()
    last = planes.shape[1] - 1
    for b, plane in enumerate(planes):
        other = plane[np.minimum(at + words, last)]
        if by:
            other = (other >> by) | (plane[np.minimum(at + words + 1, last)] << (np.uint64(64) - by))
        # Add the differing bit to each lane's two-bit count; beyond the radius a lane closes.
        carry = (plane[at] ^ other).reshape(-1, width)
        ones, twos = counters
        carry, ones = ones & carry, ones ^ carry
        over, twos = twos & carry, twos ^ carry
        beyond = {0: ones | twos, 1: twos, 2: ones & twos, 3: np.zeros_like(over)}[max_distance]
        open_ &= ~(over | beyond)
        counters = [ones, twos]
        if b % 8 == 7:  # go on only with blocks in which some pair is still close
            alive = open_.any(1)
            if not alive.all():
                block, open_ = block[alive], open_[alive]
                counters = [c[alive] for c in counters]
                at = at.reshape(-1, width)[alive].ravel()
            if not len(block):
                return np.zeros(0, np.int64)
    lanes = np.unpackbits(open_.view(np.uint8), bitorder="little").reshape(len(block), BLOCK)
    which, lane = np.nonzero(lanes)
    return block[which] * BLOCK + lane


def _find(root: np.ndarray, rows: np.ndarray) -> np.ndarray:
    found = root[rows]
    while (root[found] != found).any():
        found = root[found]
    root[rows] = found
    return found


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _find(root, a), _find(root, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))

"""Allow or block URLs by rules held in Bloom filter cascades.

A cascade is exact for every key of the corpus: its first filter holds the listed keys, the
second the other keys that pass the first, the third the listed keys that pass the second, and
so on until nothing passes wrongly. A key is listed if the filter it fails first is one of the
other keys', so membership takes a few bit tests and no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter that is broadcast, in bits (128 MB); longer lists raise an error.
MOST_BITS = 1 << 30


@dataclass
class Level:
    """One Bloom filter; ``number`` sets its hash functions."""

    number: int
    hashes: int
    bits: np.ndarray

    def places(self, h1: np.ndarray, h2: np.ndarray) -> list[np.ndarray]:
        """The bits of each key, given by two 64-bit hashes."""
        step = h2 * np.uint64(2 * self.number + 3) | np.uint64(1)
        start = (h1 ^ (h2 >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15 + 2 * self.number)
        mixed = [start + np.uint64(k) * step for k in range(self.hashes)]
        mixed = [(x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) for x in mixed]
        return [(x ^ (x >> np.uint64(32))) % np.uint64(len(self.bits) * 64) for x in mixed]

    def passes(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        inside = np.ones(len(h1), bool)
        for place in self.places(h1, h2):
            inside &= self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
        return inside


class Cascade(list[Level]):
    def listed(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each of the keys that the cascade was built for is listed."""
        result = np.full(len(h1), len(self) % 2 == 1)
        rest = np.arange(len(h1))
        for level in self:
            inside = level.passes(h1[rest], h2[rest])
            result[rest[~inside]] = level.number % 2 == 1
            rest = rest[inside]
        return result


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` keys from ``others``: disjoint tables of ``h1``, ``h2``.

    The first filter lets through about as many other keys as are listed, and later ones halve
    what is left. So its size depends on the list, and on the corpus only by a logarithm.
    """
    cascade = Cascade()
    inside, outside = listed, others
    n_inside, n_outside = inside.count(), outside.count()
    while n_inside:
        rate = 0.5 if cascade or not n_outside else min(0.5, 0.7 * n_inside / n_outside)
        level = _fill(inside, n_inside, len(cascade), max(1, round(-math.log2(rate))))
        cascade.append(level)
        wrong = outside.where(_passes(outside, level)).checkpoint()
        inside, outside = wrong, inside
        n_inside, n_outside = wrong.count(), n_inside
    return cascade


def _fill(keys: DataFrame, count: int, number: int, hashes: int) -> Level:
    words = -(-int(count * hashes * 1.45) // 64) + 1
    if words * 64 > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of {words * 64} bits")
    level = Level(number, hashes, np.zeros(words, np.uint64))
    sized = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("array<long>")
    def places(h1: pd.Series, h2: pd.Series) -> pd.Series:
        at = sized.value.places(h1.to_numpy().view(np.uint64), h2.to_numpy().view(np.uint64))
        return pd.Series(list(np.stack(at, 1).astype(np.int64)))

    bit = F.expr("shiftleft(1L, int(place % 64))")
    placed = keys.select(F.explode(places("h1", "h2")).alias("place"))
    for row in placed.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        level.bits[row.word] = row.bits & 0xFFFFFFFFFFFFFFFF
    return level


def _passes(keys: DataFrame, level: Level) -> Column:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(shared.value.passes(h1.to_numpy().view(np.uint64), h2.to_numpy().view(np.uint64)))

    return passes("h1", "h2")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased,
    and from there up to ``?``, ``#`` or the end; both empty for a null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def filter_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page by its URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule fits its host
    and all subdomains if the URL's path starts with the rule's. The longest fitting rule
    decides, of equally long ones that with the longer host, and of equal ones an allowing one.
    A URL that no rule fits is not listed, so it is allowed, as are null and malformed ones.
    Repeated pages are judged alike; empty rules allow everything.

    A URL's keys are its host's domains, each followed by the path's beginnings in the lengths
    that rules' paths have. One cascade, built over all keys of all pages, tells which are
    rules; a second one, over the rules alone, which of these block.
    """
    rules = (
        rules.groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.min("action").alias("action"))
        .where("host != ''")
    )
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("keys", _keys(lengths)).select(
        "*",
        F.transform("keys", lambda key: F.xxhash64(key)).alias("h1"),
        F.transform("keys", lambda key: F.xxhash64(F.lit(1), key)).alias("h2"),
    )
    every = keyed.select(F.explode(F.arrays_zip("h1", "h2")).alias("key")).select("key.*").distinct()
    key = F.concat("host", "path")
    listed = rules.select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "action").checkpoint()
    blocking = listed.where("action = 'block'").select("h1", "h2")
    allowing = listed.where("action != 'block'").select("h1", "h2")
    others = every.join(listed, ["h1", "h2"], "left_anti").checkpoint()
    cascades = build_cascade(listed.select("h1", "h2"), others), build_cascade(blocking, allowing)
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("int")
    def deciding(h1: pd.Series, h2: pd.Series) -> pd.Series:
        """Number of the first key that is a rule, from 1; negative if it blocks, 0 if none is."""
        is_rule, blocks = shared.value
        row = np.repeat(np.arange(len(h1)), h1.str.len())
        flat1, flat2 = (np.concatenate([[], *x]).astype(np.int64) if len(row) == 0 else np.concatenate(list(x)) for x in (h1, h2))
        flat1, flat2 = flat1.view(np.uint64), flat2.view(np.uint64)
        at = np.flatnonzero(is_rule.listed(flat1, flat2))
        rows, first = np.unique(row[at], return_index=True)
        at = at[first]
        result = np.zeros(len(h1), np.int32)
        number = at - np.searchsorted(row, rows) + 1
        result[rows] = np.where(blocks.listed(flat1[at], flat2[at]), -number, number)
        return pd.Series(result)

    judged = keyed.withColumn("decided", deciding("h1", "h2"))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("decided") != 0, F.get("keys", F.abs("decided") - 1)).alias("rule"),
        F.when(F.col("decided") < 0, "block").otherwise("allow").alias("verdict"),
    )


def _keys(lengths: list[int]) -> Column:
    """The strings of all rules that would fit ``host`` and ``path``, the longest first."""
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))

    def of(domain: Column) -> Column:
        return F.transform(
            fitting,
            lambda n: F.struct(
                (-F.length(domain) - n).alias("length"), n.alias("n"), F.concat(domain, F.substring("path", F.lit(1), n)).alias("key")
            ),
        )

    ordered = F.array_sort(F.flatten(F.transform(F.filter(domains, lambda x: x != ""), of)))
    return F.transform(ordered, lambda x: x["key"])

"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two id columns, ``a`` and ``b``. Links with a null end, links of a node to
    itself and repeated links change nothing; without links the result is empty.

    Each round hangs a node's neighbours onto the smallest node known near it (the large-star
    and small-star steps), so the number of rounds grows with the logarithm of the longest
    path. A node's neighbours are never gathered in one row or task: their minimum is
    combined before the shuffle and joined back. Rounds end in a checkpoint, which survives
    lost executors.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a != b")
        .distinct()
        .checkpoint()
    )
    state = None
    while (now := _summary(edges)) != state:
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select("node", F.col("near").alias("component"))


def _summary(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "near").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def _hang(edges: DataFrame) -> DataFrame:
    """Each edge of a node with the smallest of the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("near").alias("smallest"))
    return edges.join(smallest, "node").select("node", "near", F.least("node", "smallest").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    larger = _hang(both).where("near > node")
    return larger.select(F.col("near").alias("node"), F.col("smallest").alias("near")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _hang(edges)
    own = hung.select("node", F.col("smallest").alias("near"))
    others = hung.where("near != smallest").select(F.col("near").alias("node"), F.col("smallest").alias("near"))
    return own.union(others).distinct()

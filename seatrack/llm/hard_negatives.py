"""Hard negatives for training embeddings: rows of another label that are nearly as close as a positive.

Tasks put their rows into trees of split points. Each split point stores how near and how far the
rows under every sibling are, so a search leaves out whole subtrees that the triangle inequality
puts outside its window of distances, and scores the rows of the others exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrack.session import new_work_dir

#: Anchors that one pass over the rows serves, and rows that a task puts into one tree.
ANCHORS_PER_PASS, ROWS_PER_TREE = 4096, 1 << 16
#: Split points of a node, and the most rows that are scored at once.
FANOUT, LEAF = 16, 512


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` rows of its label with the highest scores;
    for each, the ``negatives`` rows of other labels with the highest scores from ``least`` to ``most``
    percent of the positive's are returned, ranked from 1. The smaller id goes first at equal scores.
    All results are exact.

    Rows without id, label or vector, with a component that is null or not finite, or with another number of
    components than most rows take no part. Rows that share an id are never matched with each
    other and otherwise count as rows of their own. An empty table gives an empty result; other columns don't matter.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    given = rows.select(
        F.col(row_id).cast("long").alias("id"),
        F.col(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    path = new_work_dir(spark, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    given.where("id IS NOT NULL AND label IS NOT NULL").where(finite).withColumns(
        {"vector": whole, "label": F.xxhash64("label")}
    ).withColumn("squares", squares).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max("squares").alias("squares"), F.sum(F.col("is_anchor").cast("int")).alias("anchors")
    )
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if usual is None or not usual["anchors"]:
        return spark.createDataFrame([], schema)
    stored = stored.where(F.size("vector") == usual["size"])
    output = new_work_dir(spark, "negatives")
    passes = -(-usual["anchors"] // ANCHORS_PER_PASS)
    for number in range(passes):
        part = stored.where("is_anchor").where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number)
        anchors = part.select("id", "label", "vector").toArrow().combine_chunks().to_batches()
        if anchors:
            search = Search.of(anchors[0], usual["squares"])
            near = _best(stored, search, positives).toPandas()
            windows = search.around(near["anchor"].to_numpy(), near["score"].to_numpy(), least, most)
            found = _best(stored, windows, negatives)
            pairs = spark.createDataFrame(
                pa.table(
                    {
                        "anchor": np.arange(len(near)),
                        "anchor_id": windows.ids,
                        "positive_id": near["id"].to_numpy(),
                        "positive_score": near["score"].to_numpy(),
                    }
                )
            )
            found.join(F.broadcast(pairs), "anchor").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.mode("append").parquet(output)
    return spark.read.schema(schema).parquet(output)


def _best(rows: DataFrame, search: Search, most: int) -> DataFrame:
    """anchor, rank, id, score: the best rows for each of the searched windows."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, most)
        for ids, labels, vectors in _trees(batches):
            Tree(vectors, shared.value.squares).search(np.arange(len(best.search.ids)), best, ids, labels)
        yield best.rows()

    partial = rows.select("id", "label", "vector").mapInArrow(found, "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _matrix(vectors: pa.ListArray, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, labels and vectors of up to ``ROWS_PER_TREE`` rows at a time."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in batches:
        vectors = _matrix(batch.column("vector"), batch.num_rows)
        held.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors))
        if sum(len(ids) for ids, _, _ in held) >= ROWS_PER_TREE:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


@dataclass
class Search:
    """Anchors, and the scores between ``low`` and ``high`` that are searched for each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: The largest squared length of any row.
    squares: float
    low: np.ndarray
    high: np.ndarray
    same_label: bool = True

    @staticmethod
    def of(anchors: pa.RecordBatch, squares: float) -> Search:
        """All rows of each anchor's label."""
        limit = np.full(anchors.num_rows, np.iinfo(np.int64).max)
        return Search(
            anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"], anchors.num_rows),
            squares, -limit, limit,
        )

    def around(self, anchors: np.ndarray, scores: np.ndarray, least: int, most: int) -> Search:
        """For each of these anchors, the rows of other labels within some percent of its score."""
        low, high = -(-least * scores // 100), most * scores // 100
        return Search(self.ids[anchors], self.labels[anchors], self.vectors[anchors], self.squares, low, high, False)

    def scores(self, vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products: floating point is faster, where it has room for them."""
        if self.squares < 2**53:
            return (self.vectors[anchors].astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return self.vectors[anchors] @ vectors.T


@dataclass
class Best:
    """The best rows that a task has found so far, from high to low scores."""

    search: Search
    most: int
    anchors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self) -> None:
        #: Lower scores are of no use for an anchor.
        self.floor = self.search.low.copy()

    def add(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score some rows for some anchors, and keep those that are among the best."""
        search = self.search
        scores = search.scores(vectors, anchors)
        fits = (scores >= self.floor[anchors, None]) & (scores <= search.high[anchors, None])
        fits &= (search.labels[anchors, None] == labels) == search.same_label
        fits &= search.ids[anchors, None] != ids
        anchor, row = np.nonzero(fits)
        if not len(anchor):
            return
        every = np.append(self.anchors, anchors[anchor]), np.append(self.ids, ids[row]), np.append(self.scores, scores[anchor, row])
        order = np.lexsort((every[1], -every[2], every[0]))
        anchor, found, score = (x[order] for x in every)
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = rank < self.most
        self.anchors, self.ids, self.scores = anchor[kept], found[kept], score[kept]
        last = rank == self.most - 1
        self.floor[anchor[last]] = score[last]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors), pa.array(self.ids), pa.array(self.scores)], ["anchor", "id", "score"]
        )


class Tree:
    """Rows under split points, each row under the nearest, down to ``LEAF`` rows.

    Distances are those after one more component makes all rows equally long (an anchor's is 0). Then
    the distance from an anchor depends on the score alone: the higher it is, the nearer.
    """

    def __init__(self, vectors: np.ndarray, squares: float, rows: np.ndarray | None = None):
        self.vectors, self.squares = vectors, squares
        self.rows = np.arange(len(vectors)) if rows is None else rows
        self.children: list[Tree] = []
        if len(self.rows) > LEAF:
            self._split()

    def _raised(self, rows: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows].astype(float)
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.squares - (vectors**2).sum(1)))])

    def _split(self) -> None:
        # Split points far from each other, out of evenly spread rows.
        some = self._raised(self.rows[:: -(-len(self.rows) // (4 * FANOUT))])
        chosen, nearest = [0], _distances(some, some[:1])[:, 0]
        while len(chosen) < FANOUT and nearest.max() > 1e-3 * np.sqrt(self.squares):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(some, some[chosen[-1:]])[:, 0])
        points = some[chosen]
        apart = np.concatenate(
            [_distances(self._raised(self.rows[i : i + 4096]), points) for i in range(0, len(self.rows), 4096)]
        )
        under = apart.argmin(1)
        own = np.unique(under)
        if len(own) > 1:
            groups = [np.flatnonzero(under == k) for k in own]
            self.points, self.own = points, own
            self.near = np.array([apart[group].min(0) for group in groups])
            self.far = np.array([apart[group].max(0) for group in groups])
            self.children = [Tree(self.vectors, self.squares, self.rows[group]) for group in groups]

    def search(self, anchors: np.ndarray, best: Best, ids: np.ndarray, labels: np.ndarray) -> None:
        """Add the rows that can be among the best for these anchors."""
        if not self.children:
            for i in range(0, len(self.rows), LEAF):
                rows = self.rows[i : i + LEAF]
                best.add(anchors, ids[rows], labels[rows], self.vectors[rows])
            return
        vectors = best.search.vectors[anchors].astype(float)
        lengths = (vectors**2).sum(1)
        apart = _distances(np.column_stack([vectors, np.zeros(len(vectors))]), self.points)
        home = apart[:, self.own].argmin(1)
        slack = 1e-6 * np.sqrt(self.squares + lengths.max(initial=0)) + 1e-6

        def radius(score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, lengths + self.squares - 2.0 * score))

        # Each anchor visits its likeliest child first, which narrows its window for the others.
        for at_home in (True, False):
            for k, child in enumerate(self.children):
                outer = (radius(best.floor[anchors]) + slack)[:, None]
                inner = (radius(best.search.high[anchors]) - slack)[:, None]
                possible = (self.near[k] <= apart + outer) & (self.far[k] >= apart - outer) & (self.far[k] >= inner - apart)
                chosen = possible.all(1) & ((home == k) == at_home)
                if chosen.any():
                    child.search(anchors[chosen], best, ids, labels)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))

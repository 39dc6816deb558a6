"""Nearest neighbours by stable random projections indexed with kd-trees.

Vectors are projected to a few dimensions by Gaussian weights.  For a vector at distance ``d``
from a query, the squared distance of their projections divided by ``d**2`` follows a chi-square
law.  A query therefore visits projected vectors from near to far and computes true distances,
until the law says that a vector beyond the current k-th distance is all that can be left.

The projected space is cut into cells by a kd-tree fitted on a bounded sample; every vector is
indexed in its cell.  A query searches its own cell first, which bounds its k-th distance, and
then the other cells that the stopping test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import settled

# Projected dimensions; an even number, for which the chi-square law has a closed form.
DIMENSIONS = 8
# A search stops when a nearer vector would have shown itself by now with this chance.
CERTAINTY = 0.99
# Vectors of a cell, and of a leaf of its tree.
CELL_ROWS, LEAF_ROWS = 20_000, 64
# Vectors that fit the cells' borders; all vectors are indexed.
SAMPLE_ROWS = 50_000
# Queries searched by one task of a cell; more are dealt over several.
QUERY_ROWS = 20_000


def chi_square(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The distribution function of the chi-square law for an even number of dimensions."""
    half = np.minimum(np.asarray(x, float) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(dimensions // 2))


def projection(size: int) -> np.ndarray:
    """Fixed Gaussian weights from ``size`` to the projected dimensions."""
    return np.random.RandomState(7).standard_normal((size, DIMENSIONS))


def split(points: np.ndarray, leaf_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Cut points at medians of their widest dimension: the rows of each leaf, and the leaves' boxes.

    The boxes (lowest and highest corner) tile the whole space.
    """
    todo = [(np.arange(len(points)), np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    leaves, boxes = [], []
    while todo:
        rows, low, high = todo.pop()
        own = points[rows]
        if len(rows) > leaf_rows:
            wide = int(np.ptp(own, axis=0).argmax())
            middle = np.median(own[:, wide])
            left = own[:, wide] < middle
            if left.any():
                below, above = high.copy(), low.copy()
                below[wide] = above[wide] = middle
                todo += [(rows[left], low, below), (rows[~left], above, high)]
                continue
        leaves.append(rows)
        boxes.append((low, high))
    return leaves, np.array(boxes)


def gaps(point: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distances from a point to each box."""
    return (np.maximum(0, np.maximum(boxes[:, 0] - point, point - boxes[:, 1])) ** 2).sum(1)


class Cell:
    """The vectors of one cell with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves, self.boxes = split(vectors @ weights, LEAF_ROWS)
        self.weights = weights

    def search(self, query_id: int, query: np.ndarray, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors found, without the query's own; ``bound``: a k-th distance known."""
        near = gaps(query @ self.weights, self.boxes)
        ids, found = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(near, kind="stable"):
            if bound == 0 and near[leaf] > 0 or 0 < bound < np.inf and chi_square(near[leaf] / bound**2) > CERTAINTY:
                break
            rows = self.leaves[leaf]
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            found = np.concatenate([found, np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))])
            best = np.lexsort([ids, found])[:k]
            ids, found = ids[best], found[best]
            if len(found) == k:
                bound = min(bound, found[-1])
        return ids, found


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def _usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, as far as the search finds them.

    Both tables have an integer ``key`` and an array ``vector`` of one common length.  Vectors that
    are null, all zero, or hold a null or non-finite component take no part, on either side, nor do
    rows without a key.  A query's own key is no neighbour.  A key that repeats among the queries is
    asked once, with the smallest of its vectors; among ``vectors`` each row counts.  Returns ``query_id, rank, <key>, score``: ranks from 1, the
    nearest first, equal distances by smaller key.  Of equal vectors only the ``k + 1`` smallest
    keys can be among the nearest, so the others are left out of the index.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = _usable(vectors, key, vector).withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1).drop("n")
    vectors = settled(vectors, "vectors")
    found = "query_id long, id long, score double"
    total = vectors.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")

    share = min(1.0, 1.2 * SAMPLE_ROWS / total)
    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(SAMPLE_ROWS)
    points = _matrix(sample.select("vector").toArrow(), "vector")
    weights = projection(points.shape[1])
    _, boxes = split(points @ weights, max(1, CELL_ROWS * len(points) // total))

    def cells_of(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            own = _matrix(pa.Table.from_batches([batch]), "vector") @ weights
            cells = [int(gaps(p, boxes).argmin()) for p in own]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], [*batch.schema.names, "cell"])

    def other_cells(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            own = _matrix(pa.Table.from_batches([batch]), "vector") @ weights
            rows, cells = [], []
            for i, (p, home, bound) in enumerate(zip(own, batch.column("cell").to_pylist(), batch.column("bound").to_pylist(), strict=True)):
                near = gaps(p, boxes)
                may = near == 0 if bound == 0 else chi_square(near / bound**2) <= CERTAINTY
                may[home] = False
                cells += np.flatnonzero(may).tolist()
                rows += [i] * int(may.sum())
            taken = batch.select(["id", "vector", "bound"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cells, pa.int32())], [*taken.schema.names, "cell"])

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        ids, scores, owners = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        if len(asked) and len(indexed):
            cell = Cell(indexed["id"].to_numpy(), _matrix(indexed, "vector"), weights)
            for query_id, query, bound in zip(asked["id"].to_pylist(), _matrix(asked, "vector"), asked["bound"].to_pylist(), strict=True):
                near, score = cell.search(query_id, query, k, bound)
                ids.append(near)
                scores.append(score)
                owners.append(np.full(len(near), query_id))
        return pa.table({"query_id": np.concatenate(owners), "id": np.concatenate(ids), "score": np.concatenate(scores)})

    indexed = settled(vectors.mapInArrow(cells_of, "id long, vector array<double>, cell int"), "cells")
    asked = _usable(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.mapInArrow(cells_of, "id long, vector array<double>, cell int")
    asked = settled(asked.withColumn("bound", F.lit(float("inf"))), "queries")
    slices = max(1, -(-asked.count() // QUERY_ROWS))
    by = ["cell", "slice"]
    index = indexed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def searched(queries: DataFrame) -> DataFrame:
        dealt = queries.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
        return dealt.groupBy(*by).cogroup(index.groupBy(*by)).applyInArrow(search, found)

    first = settled(searched(asked), "neighbours")
    bounds = first.groupBy("query_id").agg(F.max("score").alias("last"), F.count("*").alias("n")).filter(F.col("n") == k)
    wider = asked.drop("bound").join(bounds.select(F.col("query_id").alias("id"), F.col("last").alias("bound")), "id", "left").fillna(float("inf"), ["bound"])
    wider = wider.select("id", "vector", "cell", "bound").mapInArrow(other_cells, "id long, vector array<double>, bound double, cell int")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = first.unionByName(searched(wider)).withColumn("rank", ranked).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")

"""Mine hard negatives: for an anchor and one of its positives, the best-scoring rows of other labels
that score a little below the positive.

Rows are dealt to the cells of a multiway hyperplane tree, whose split points come from a bounded
sample and whose distance ranges cover every row.  Anchors are searched in blocks: a block goes to all
tasks, each of which compares it with its part of the rows, cell by cell, and leaves out the cells
that the ranges rule out.  Cells are compared exactly, so every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.hyperplane_tree import WAYS, HyperplaneTree
from tidewater.llm.tables import settled
from tidewater.session import new_work_dir

# Components are counted in steps of 1 / SCALE.
SCALE = 256
# Numbers in the sample that the split points are taken from, and rows of a cell, about.
SAMPLE_NUMBERS, CELL_ROWS = 1_000_000, 20_000
# Anchors in a block, and rows compared with them at a time.
BLOCK_ROWS, SLICE_ROWS = 2_000, 2_000


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of the ``k`` highest scores of each row; of equal ones the first."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    finite = scores[np.isfinite(scores)]
    if not len(finite) or (np.abs(finite).max() + 1) * n < 2.0**53:
        return np.argpartition(scores * n - np.arange(n), n - k, axis=1)[:, n - k :]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


class Best:
    """The best rows so far for each anchor and window: scores, highest first, and ids."""

    def __init__(self, anchors: int, windows: int, k: int):
        self.k = k
        self.scores = np.full((anchors, windows, k), -np.inf)
        self.ids = np.zeros((anchors, windows, k), np.int64)

    def add(self, anchors: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some anchors (rows) with vectors sorted by id (columns)."""
        columns = best_columns(scores, self.k)
        scores = np.concatenate([self.scores[anchors, window], np.take_along_axis(scores, columns, 1)], 1)
        ids = np.concatenate([self.ids[anchors, window], ids[columns]], 1)
        order = np.lexsort([ids, -scores], axis=1)[:, : self.k]
        self.scores[anchors, window] = np.take_along_axis(scores, order, 1)
        self.ids[anchors, window] = np.take_along_axis(ids, order, 1)


def _search(index: DataFrame, tree: HyperplaneTree, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """``anchor, window, id, score``: the ``k`` best rows for each window of scores of each anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each of its windows.  Rows of the
    anchor's label count if ``same``, else those of other labels.
    """
    queries, labels, own = _matrix(anchors["vector"], len(anchors)), anchors["label"].to_numpy(), anchors["id"].to_numpy()
    shared = index.sparkSession.sparkContext.broadcast((tree, queries, labels, own, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, queries, labels, own, low, high = shared.value
        best = Best(*low.shape, k)
        for batch in batches:
            cells = batch.column(3).to_numpy()
            # What is found already raises the least score worth looking for.
            least = np.maximum(low, best.scores[:, :, -1])
            live = tree.live(queries, np.where(least <= high, least, np.inf).min(1), high.max(1))
            for cell in np.unique(cells):
                asked = np.flatnonzero(live[:, cell])
                rows = np.flatnonzero(cells == cell)
                rows = rows[np.argsort(batch.column(0).to_numpy()[rows], kind="stable")]
                for first in range(0, len(rows) if len(asked) else 0, SLICE_ROWS):
                    some = batch.take(pa.array(rows[first : first + SLICE_ROWS]))
                    ids = some.column(0).to_numpy()
                    scores = queries[asked] @ _matrix(some.column(2), len(some)).T
                    fits = ((labels[asked][:, None] == some.column(1).to_numpy()) == same) & (own[asked][:, None] != ids)
                    for w in range(low.shape[1]):
                        inside = fits & (scores >= low[asked, w][:, None]) & (scores <= high[asked, w][:, None])
                        best.add(asked, w, np.where(inside, scores, -np.inf), ids)
        anchor, window, place = np.nonzero(best.scores > -np.inf)
        found = [own[anchor], window, best.ids[anchor, window, place], best.scores[anchor, window, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor", "window", "id", "score"])

    found = index.mapInArrow(run, "anchor long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _with_ranges(index: DataFrame, tree: HyperplaneTree) -> HyperplaneTree:
    """Let the tree's ranges cover the whole index: one row per range comes back, however many rows there are."""
    shared = index.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            own.widen(_matrix(batch.column(0), len(batch)))
        at = np.flatnonzero(own.high.ravel() > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, own.low.ravel()[at], own.high.ravel()[at])], ["at", "low", "high"])

    ranges = index.select("vector").mapInArrow(run, "at long, low double, high double")
    ranges = ranges.groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    at = np.unravel_index(ranges["at"].to_numpy(), (len(tree.points), WAYS + 1, WAYS)) if len(ranges) else ([], [], [])
    tree.low[at], tree.high[at] = ranges["low"].to_numpy(), ranges["high"].to_numpy()
    return tree


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and each of its best positives.

    Both tables have an integer ``key``, an integer ``label`` and an array ``vector``.  A component ``x``
    counts as ``floor(256 x)``, and a row's score is its inner product with the anchor, which is exact
    below ``2 ** 53``.  An anchor's positives are its ``positives`` best-scoring other rows of the same
    label.  For each of them come the ``negatives`` best-scoring rows of other labels from
    ``least_percent`` hundredths of the positive's score up to that score.  Equal scores go by key.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows with a
    null key, label or vector, or a null or non-finite component, take no part.  Shorter vectors
    are filled with zeros.  Rows that repeat a key each count, but never for an anchor of that key; an
    anchor that repeats is asked once, with its smallest vector.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

    def usable(table: DataFrame) -> DataFrame:
        numbers = F.col(vector).cast("array<double>")
        rows = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("vector")).dropna()
        rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(SCALE * x).cast("double")))

    def filled(table: DataFrame) -> DataFrame:
        return table.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))

    rows, asked = settled(usable(vectors), "vectors"), usable(anchors).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own"))
    asked = settled(asked.select("id", "own.label", "own.vector"), "anchors")
    total, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(size or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    blocks = -(-asked.count() // BLOCK_ROWS)
    if not total or not blocks:
        return spark.createDataFrame([], schema)

    most = max(1, SAMPLE_NUMBERS // size)
    share = int(min(1.0, 1.2 * most / total) * (1 << 20)) + 1
    sample = filled(rows).filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share).limit(most).select("vector").toArrow()
    tree = HyperplaneTree(_matrix(sample["vector"], len(sample)), max(1, CELL_ROWS * len(sample) // total))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.place(_matrix(batch.column(2), len(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    index = filled(rows).mapInArrow(place, "id long, label long, vector array<double>, cell long")
    # By range, so that a cell with very many rows is spread over several files.
    index = settled(index.repartitionByRange("cell", "id").sortWithinPartitions("cell"), "index")
    tree = _with_ranges(index, tree)

    path = new_work_dir(spark, "hard_negatives")
    for block in range(blocks):
        own = filled(asked).filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if not len(own):
            continue
        all_scores = np.full((len(own), 1), np.inf)
        best = _search(index, tree, own, -all_scores, all_scores, True, positives).toArrow()
        anchor, rank, score = np.searchsorted(own["id"].to_numpy(), best["anchor"].to_numpy()), best["rank"].to_numpy() - 1, best["score"].to_numpy()
        # Windows without a positive are empty.
        low, high = np.full((len(own), positives), np.inf), np.full((len(own), positives), -np.inf)
        low[anchor, rank], high[anchor, rank] = -(-least_percent * score // 100), score
        positive = spark.createDataFrame(best.select(["anchor", "rank", "id", "score"]))
        positive = positive.select(F.col("anchor"), (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = _search(index, tree, own, low, high, False, negatives).join(F.broadcast(positive), ["anchor", "window"])
        found = found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.write.parquet(f"{path}/block={block}")
    return spark.read.schema(schema).parquet(f"{path}/block=*")

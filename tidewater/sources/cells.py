"""A wide-column cell store kept as Parquet files ordered by row key.

A cell is ``row_key, family, qualifier, value, version``; a later version of the same cell
wins.  Writes append range-partitioned, sorted files, so each file covers a narrow key
range and a key-range scan reads only the files whose Parquet statistics overlap it.
String order in Spark is UTF-8 byte order, the order a wide-column store compares keys in
(``rowkey 10`` sorts before ``rowkey 2``).

The range partitioning key includes ``version``, so a single hot row key (a key rewritten
very often) spreads over several files and tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import path_exists, shuffle_partitions

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")
CELL_KEY = ("row_key", "family", "qualifier", "version")
# Cells per range partition (and so per written file) when the caller gives no count.
ROWS_PER_FILE = 5_000_000


def cells_from_columns(
    df: DataFrame, key: str, family: str, cols: Sequence[str], version: str
) -> DataFrame:
    """Turn a table into cells: one cell per non-null value of ``cols`` in ``family``.

    Values are written as text; a null value writes no cell.
    """
    cells = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.col(version).cast("bigint").alias("version"),
        *[F.col(c).cast("string").alias(c) for c in cols],
    ).unpivot(["row_key", "version"], list(cols), "qualifier", "value")
    return cells.filter(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value", "version"
    )


def cells_to_store(writes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells as they are stored: null writes dropped, retried writes (same row key, family,
    qualifier and version) kept once, range-partitioned and sorted by the cell key.

    The deduplication reuses the range partitioning, so the whole step is one shuffle.
    """
    cells = writes.filter(F.col("value").isNotNull()).select(*CELL_COLUMNS)
    # Files of at most about ROWS_PER_FILE cells unless the caller fixes the count.
    n = partitions or max(shuffle_partitions(writes.sparkSession), -(-cells.count() // ROWS_PER_FILE))
    return (
        cells.repartitionByRange(n, *CELL_KEY)
        .dropDuplicates(list(CELL_KEY))
        .sortWithinPartitions(*CELL_KEY)
    )


def cells_put(writes: DataFrame, store: str, partitions: int | None = None) -> None:
    """Add the cells of ``writes`` to the store at ``store``, except those that it holds already."""
    spark = writes.sparkSession
    if path_exists(spark, store):
        held = spark.read.parquet(store).select(*CELL_KEY)
        writes = writes.join(held, list(CELL_KEY), "left_anti")
    cells_to_store(writes, partitions).write.mode("append").parquet(store)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """Every stored cell version."""
    return spark.read.parquet(store).select(*CELL_COLUMNS)


def cells_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Every row key with the newest value of ``family:qualifier``, or null when the key has
    no such cell.  Versions are compared, never arrival order."""
    wanted = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells.groupBy("row_key").agg(
        F.max_by(F.col("value"), F.when(wanted, F.col("version"))).alias("value")
    )


def cells_range_scan(cells: DataFrame, start: str, stop: str, family: str, qualifier: str) -> DataFrame:
    """Row keys in ``[start, stop)`` (byte order) with a cell in ``family``, each with the
    newest value of ``family:qualifier`` or null.

    The key range and family are plain comparisons, pushed into the Parquet scan.
    """
    in_range = (F.col("row_key") >= start) & (F.col("row_key") < stop) & (F.col("family") == family)
    return cells_scan(cells.filter(in_range), family, qualifier)

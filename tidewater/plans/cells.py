"""Jobs over ``cell_puts``, the log of writes to a wide-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.history import value_periods
from tidewater.session import new_work_dir, read_table
from tidewater.sources.cells import cells_put as append_cells
from tidewater.sources.cells import cells_range_scan as range_scan
from tidewater.sources.cells import cells_scan, read_cells


def cell_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_puts")


def stored_cells(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The cells of a given store, or of a fresh one filled with the logged writes."""
    if store is None:
        store = new_work_dir(spark, "cell_store")
        append_cells(cell_puts(spark, folder), store)
    return read_cells(spark, store)


def cells_put(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the logged writes; returns a row per (row_key, family, qualifier, version) with a value."""
    store = store or new_work_dir(spark, "cell_store")
    append_cells(cell_puts(spark, folder), store)
    return read_cells(spark, store)


def cells_latest_scan(
    spark: SparkSession, folder: str, family: str = "cf1", qualifier: str = "c1", store: str | None = None
) -> DataFrame:
    """Every stored row key with the newest value of ``family:qualifier`` (null if absent)."""
    return cells_scan(stored_cells(spark, folder, store), family, qualifier)


def cell_value_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The periods in which a cell kept one value, to read the table as it stood at any version:
    ``row_key, family, qualifier, value, from_version, to_version, writes``.

    A cell had ``value`` at a version ``v`` when ``from_version <= v`` and ``v < to_version``, or
    ``to_version`` is null.  Null writes store nothing, so they end no period.
    """
    return value_periods(stored_cells(spark, folder, store), ["row_key", "family", "qualifier"])


def cells_range_scan(
    spark: SparkSession,
    folder: str,
    start: str = "rowkey 2",
    stop: str = "rowkey 4",
    family: str = "cf1",
    qualifier: str = "c2",
    store: str | None = None,
) -> DataFrame:
    """Row keys in ``[start, stop)`` with a ``family`` cell, each with the newest value of
    ``family:qualifier`` (null if absent)."""
    return range_scan(stored_cells(spark, folder, store), start, stop, family, qualifier)


# Reference SQL (DuckDB).
STORED_CELLS_SQL = """
SELECT DISTINCT row_key, family, qualifier, value, version FROM cell_puts WHERE value IS NOT NULL
"""

CELLS_PUT_SQL = STORED_CELLS_SQL

CELLS_LATEST_SCAN_SQL = f"""
SELECT row_key, arg_max(value, version) FILTER (WHERE family = 'cf1' AND qualifier = 'c1') AS value
FROM ({STORED_CELLS_SQL}) GROUP BY row_key
"""

CELLS_RANGE_SCAN_SQL = f"""
SELECT row_key, arg_max(value, version) FILTER (WHERE qualifier = 'c2') AS value
FROM ({STORED_CELLS_SQL})
WHERE family = 'cf1' AND row_key::BLOB >= 'rowkey 2'::BLOB AND row_key::BLOB < 'rowkey 4'::BLOB
GROUP BY row_key
"""

CELL_VALUE_HISTORY_SQL = """
WITH cells AS (SELECT DISTINCT * FROM cell_puts WHERE value IS NOT NULL),
marked AS (
  SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS begins
  FROM cells),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS period FROM marked),
periods AS (
  SELECT row_key, family, qualifier, value, min(version) AS from_version, count(*)::BIGINT AS writes
  FROM numbered GROUP BY row_key, family, qualifier, value, period)
SELECT row_key, family, qualifier, value, from_version,
  lead(from_version) OVER (PARTITION BY row_key, family, qualifier ORDER BY from_version) AS to_version, writes
FROM periods
"""

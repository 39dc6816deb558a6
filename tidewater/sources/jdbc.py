"""Database tables through Spark's JDBC data source.

Reads can be split into parallel range reads over a numeric column (rows whose column is
null go to the first range, so every row is read once); writes go through the JDBC writer
in batches.  Connection details are always arguments, never built into the code, and SQL is
passed as text to the database, never concatenated from row values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

Props = Mapping[str, str] | None


def _reader(spark: SparkSession, url: str, properties: Props):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Props = None) -> DataFrame:
    """Read a whole table in one partition."""
    return _reader(spark, url, properties).option("dbtable", table).load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Props = None) -> tuple:
    """Smallest and largest value of ``column``, computed inside the database (one row)."""
    row = (
        _reader(spark, url, properties)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row[0], row[1]


def jdbc_read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Props = None,
) -> DataFrame:
    """Read a whole table as ``num_partitions`` parallel range reads over numeric ``column``.

    The bounds come from the database; they only shape the ranges, no row is filtered out.
    """
    lo, hi = jdbc_bounds(spark, url, table, column, properties)
    if lo is None:
        return jdbc_read(spark, url, table, properties)
    return (
        _reader(spark, url, properties)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", num_partitions)
        .load()
    )


def jdbc_subquery(
    spark: SparkSession, url: str, sql: str, custom_schema: str | None = None, properties: Props = None
) -> DataFrame:
    """Run ``sql`` as a subquery inside the database, optionally overriding column types
    (``customSchema``, e.g. ``"id STRING, age BIGINT"``)."""
    reader = _reader(spark, url, properties).option("dbtable", f"({sql}) subquery")
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    return reader.load()


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: Props = None) -> DataFrame:
    """Result of a SELECT statement with column labels turned to lower case."""
    df = _reader(spark, url, properties).option("query", sql).load()
    return df.toDF(*[c.lower() for c in df.columns])


def _writer(df: DataFrame, url: str, table: str, mode: str, properties: Props):
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    return writer


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Props = None, column_types: str | None = None) -> None:
    """Replace ``table`` (dropped and created again) with the rows of ``df``."""
    writer = _writer(df, url, table, "overwrite", properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def jdbc_create(df: DataFrame, url: str, table: str, column_types: str, properties: Props = None) -> None:
    """Create ``table`` with declared column types (e.g. ``"id CHAR(20), name CHAR(30)"``)
    and fill it; fails, leaving the table unchanged, when it already exists."""
    _writer(df, url, table, "errorifexists", properties).option("createTableColumnTypes", column_types).save()


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    cols: Sequence[str] | None = None,
    batch_size: int = 1000,
    properties: Props = None,
) -> None:
    """Insert rows in batches into an existing table, optionally into named columns only
    (the table's other columns are left to their defaults)."""
    rows = df.select(*cols) if cols else df
    _writer(rows, url, table, "append", properties).option("batchsize", batch_size).save()

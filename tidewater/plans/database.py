"""Person jobs against a relational database reached by JDBC.

These jobs need a database URL (and driver) from the caller; they are not part of the
query registry, because running them needs a database server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.people import people, person_rows
from tidewater.sources.jdbc import (
    Props,
    jdbc_append,
    jdbc_create,
    jdbc_overwrite,
    jdbc_query,
    jdbc_read,
    jdbc_read_ranges,
    jdbc_subquery,
)


def jdbc_person_overwrite(
    spark: SparkSession, folder: str, url: str, properties: Props = None, table: str = "person", partitions: int = 4
) -> DataFrame:
    """Replace ``table`` with the typed people and read it back in parallel age ranges."""
    jdbc_overwrite(people(spark, folder), url, table, properties, "id VARCHAR(64), name VARCHAR(256), address VARCHAR(256)")
    return jdbc_read_ranges(spark, url, table, "age", partitions, properties).select("id", "name", "address", "age")


def jdbc_person_create_typed(
    spark: SparkSession, folder: str, url: str, properties: Props = None, table: str = "info"
) -> DataFrame:
    """Create ``table`` with ``id CHAR(20), name CHAR(30)`` from distinct person ids and names
    (headers dropped); fails when the table exists.  Returns the stored rows."""
    rows = person_rows(spark, folder).filter(~F.col("id").startswith("ID")).select("id", "name").distinct()
    jdbc_create(rows, url, table, "id CHAR(20), name CHAR(30)", properties)
    return jdbc_read(spark, url, table, properties)


def jdbc_person_append(
    spark: SparkSession, folder: str, url: str, properties: Props = None, table: str = "person_log"
) -> DataFrame:
    """Insert typed people in batches into the ``id`` and ``name`` columns of an existing
    ``table``; returns the table as read back."""
    jdbc_append(people(spark, folder), url, table, ["id", "name"], 1000, properties)
    return jdbc_read(spark, url, table, properties)


def jdbc_subquery_custom_schema(spark: SparkSession, url: str, properties: Props = None) -> DataFrame:
    """Adults of the ``person`` table, selected in the database, read as ``id string, age bigint``."""
    return jdbc_subquery(
        spark, url, "SELECT id, age FROM person WHERE age >= 18", "id STRING, age BIGINT", properties
    )


def jdbc_query_lowercase(spark: SparkSession, url: str, properties: Props = None) -> DataFrame:
    """``SELECT ID, NAME, AGE FROM person WHERE AGE IS NOT NULL`` with lower-cased labels."""
    return jdbc_query(spark, url, "SELECT ID, NAME, AGE FROM person WHERE AGE IS NOT NULL", properties)

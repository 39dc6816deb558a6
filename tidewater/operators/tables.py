"""Named relations and whole-table changes: SQL, views, keyed updates, deletes, catalog tables.

Files in a data lake are not updated in place, so updates and deletes here return a new
DataFrame; callers write it to a new location (never over the path being read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.key_filter import split_by_keys
from tidewater.session import checkpoint_root, made_here


def sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the registered relations, with named parameters."""
    return spark.sql(text, args) if args else spark.sql(text)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` for this session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df


def global_view(df: DataFrame, name: str, replace: bool = False) -> DataFrame:
    """Name ``df`` as ``global_temp.<name>`` for every session of the application.

    Fails when the name exists unless ``replace`` is set.
    """
    if replace:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createGlobalTempView(name)
    return df


def conflicting_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that appear in more than one distinct change row, with how many they have."""
    distinct_changes = changes.distinct()
    return (
        distinct_changes.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def unique_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct change rows whose key has exactly one distinct change."""
    distinct_changes = changes.distinct()
    singles = (
        distinct_changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions")).filter("_versions = 1")
    )
    return distinct_changes.join(singles.select(*keys), list(keys), "left_semi").select(*changes.columns)


def update_by_key(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    set_cols: Sequence[str],
    flag: str = "updated",
) -> DataFrame:
    """Set ``set_cols`` on base rows whose key matches a change; insert and remove nothing.

    ``changes`` must hold at most one row per key (see :func:`unique_changes`); a match
    marker, not ``coalesce``, decides the update, so a change can set a value to null.
    Null keys never match.  Adds the boolean ``flag`` column.  Only rows that may match are
    joined; ``base`` is read twice for that, so it should be a stored table.
    """
    checkpoint_root(base.sparkSession)  # fails fast without a shared checkpoint folder
    changes = changes.checkpoint()
    touched, others = split_by_keys(base, changes, keys)
    renamed = changes.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols], F.lit(True).alias("_hit")
    )
    joined = touched.join(renamed, list(keys), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = [
        F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
        for c in base.columns
    ]
    updated = joined.select(*out, hit.alias(flag))
    return updated if others is None else updated.unionByName(others.withColumn(flag, F.lit(False)))


def delete_matching(df: DataFrame, victims: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove every row whose ``cols`` equal a victim row; null values never match.

    Only rows that may match are joined; ``df`` is read twice for that, so it should be a stored table.
    """
    checkpoint_root(df.sparkSession)  # fails fast without a shared checkpoint folder
    victims = victims.select(*cols).distinct().checkpoint()
    touched, others = split_by_keys(df, victims, cols)
    kept = touched.join(victims, list(cols), "left_anti").select(*df.columns)
    return kept if others is None else kept.unionByName(others)


def warehouse_table(
    df: DataFrame, database: str, table: str, location: str | None = None, database_location: str | None = None
) -> DataFrame:
    """Publish ``df`` as the catalog table ``database.table`` and return it as read by SQL.

    Creates the database unless it exists and replaces an earlier table of that name.  The
    table's files live at ``location`` (an external table), which must be a work folder created
    by this process, so replacing never deletes files the process did not write.
    """
    spark = df.sparkSession
    if database_location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # Replacing deletes the table's files, so it is only done for files this process placed.
    if location is None or not made_here(location):
        raise ValueError("warehouse_table needs a location in a work folder created by this run")
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    writer.saveAsTable(f"`{database}`.`{table}`")
    cols = ", ".join(f"`{c}`" for c in df.columns)
    return spark.sql(f"SELECT {cols} FROM `{database}`.`{table}`")

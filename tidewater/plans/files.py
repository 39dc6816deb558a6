"""File jobs: listing a folder tree and copying a dataset between folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.sources.files import copy_dataset as copy_rows
from tidewater.sources.files import file_inventory as list_files


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty data file under ``folder``, at any depth: ``path, length``."""
    return list_files(spark, folder)


def copy_dataset(
    spark: SparkSession,
    folder: str,
    table: str = "rating_lines",
    target: str | None = None,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Copy the rows of ``<folder>/<table>.parquet`` to ``target`` and read them back.

    An existing target is left untouched unless ``overwrite`` is set.
    """
    target = target or new_work_dir(spark, "copy_dataset")
    copy_rows(spark, f"{folder.rstrip('/')}/{table}.parquet", target, fmt=fmt, overwrite=overwrite)
    return spark.read.format(fmt).load(target)


# Reference SQL (DuckDB).
COPY_DATASET_SQL = "SELECT line FROM rating_lines"

"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_work_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps neither repeat its work nor lose it with an executor."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

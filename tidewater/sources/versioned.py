"""Current-state tables kept as numbered Parquet snapshots: ``<path>/snapshot=<n>``.

A merge job reads the newest snapshot, merges a batch of changes and writes the result as
the next snapshot; nothing is overwritten in place, so a reader always sees a complete
snapshot and a failed merge leaves the previous one untouched.  A snapshot is complete once
it holds a list of the batch ids merged into it.  A batch on that list is not merged again;
any other is, whatever its id, so late batches count and retries do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import shuffle_partitions

# Rows that one task writes for one value of the column a table is stored by, about.
ROWS_PER_FILE = 1_000_000
_PREFIX = "snapshot="
_MERGED = "_merged_batches"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as file listings show it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def _snapshots(spark: SparkSession, path: str) -> tuple[list[int], list[int]]:
    """Numbers of all snapshots under ``path`` and of the complete ones, ascending."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return [], []
    every, complete = [], []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and status.isDirectory():
            every.append(int(name[len(_PREFIX):]))
            if fs.exists(status.getPath().suffix(f"/{_MERGED}")):
                complete.append(every[-1])
    return sorted(every), sorted(complete)


def merged_batches(spark: SparkSession, path: str) -> set[int]:
    """Ids of the batches that the newest complete snapshot holds."""
    complete = _snapshots(spark, path)[1]
    if not complete:
        return set()
    fs, p = _fs(spark, f"{path}/{_PREFIX}{complete[-1]}/{_MERGED}")
    stream = fs.open(p)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return set(map(int, text.split()))


def latest_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot, or None for a table with none yet.

    ``schema`` keeps the types of partition columns, which are guessed from their text otherwise.
    """
    complete = _snapshots(spark, path)[1]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{_PREFIX}{complete[-1]}") if complete else None


def replace_table(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Make the rows of ``df`` the current table at ``path``, stored by ``partition_by``, and return it.

    Earlier snapshots, also those of other runs, stay as they are; readers take the newest.
    """
    spark = df.sparkSession
    # Rows of one value lie together, but those of a frequent value are dealt to several tasks.
    files = F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files")
    frequent = df.groupBy(F.col(partition_by).alias("_value")).agg(files).filter("_files > 1")
    dealt = df.join(frequent, F.col(partition_by).eqNullSafe(F.col("_value")), "left")
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_files", F.lit(1)))
    together = dealt.repartition(shuffle_partitions(spark), partition_by, part).select(*df.columns)
    write_snapshot(together, path, max(merged_batches(spark, path), default=0) + 1, partition_by)
    return latest_snapshot(spark, path, df.schema)


def write_snapshot(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> bool:
    """Write ``df``, which has batch ``batch_id`` merged in, as the next snapshot; returns False
    (and writes nothing) when that batch was merged before."""
    spark = df.sparkSession
    merged = merged_batches(spark, path)
    if batch_id in merged:
        return False
    number = max(_snapshots(spark, path)[0], default=0) + 1
    df.write.mode("errorifexists").partitionBy(*[partition_by] if partition_by else []).parquet(f"{path}/{_PREFIX}{number}")
    fs, p = _fs(spark, f"{path}/{_PREFIX}{number}/{_MERGED}")
    out = fs.create(p, False)
    out.write(bytearray("\n".join(map(str, sorted(merged | {batch_id}))).encode()))
    out.close()
    return True

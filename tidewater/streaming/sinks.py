"""Stream sources and an idempotent per-batch output log for ``foreachBatch``.

A streaming query restarted from its checkpoint may run its last micro-batch again.  The
:class:`BatchLog` makes that harmless: each batch id is written once, into a fresh attempt
folder ``<path>/batch=<id>/<attempt>``, and a batch that already has a complete attempt is
skipped.  Nothing is ever deleted; readers take one complete attempt per batch.

With an update-mode aggregation each batch holds the full current value of every key it
changed, so the current table is the newest logged row per key (:func:`latest_rows`).
:meth:`BatchLog.compact` folds the batches into one snapshot so reads stay cheap as the
number of micro-batches grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import path_exists

_PREFIX = "batch="
_SNAPSHOTS = "compacted"


def read_stream_table(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` of ``folder``: one file, or a folder that gets part files.

    ``max_files`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern, unlike a plain path, may match a single file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_stream_folder(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def running_totals(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """The current groups of a stream's aggregation, read from its state store.

    For a stream with one aggregation whose results are kept as they are, such as counts, sums and extremes;
    a mean is kept as its parts.  ``schema`` names the grouping columns, then the results.  Before the first
    micro-batch there are no rows.
    """
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, f"{checkpoint}/state/0"):
        return empty
    stored = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    return stored.toDF(*empty.columns).select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


class BatchLog:
    """A folder of per-batch Parquet outputs written at most once per batch id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed_paths(self, spark: SparkSession) -> dict[int, str]:
        """Batch id to the folder of its first complete attempt."""
        fs, jvm = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for b in fs.listStatus(root):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith(_PREFIX)):
                continue
            attempts = sorted(
                a.getPath().toString()
                for a in fs.listStatus(b.getPath())
                if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if attempts:
                out[int(name[len(_PREFIX):])] = attempts[0]
        return out

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already complete."""
        spark = df.sparkSession
        if batch_id in self.committed_paths(spark):
            return False
        df.write.mode("errorifexists").parquet(f"{self.path}/{_PREFIX}{batch_id}/{uuid.uuid4().hex}")
        return True

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All complete batches, with the batch id in ``batch``.

        When the log has been compacted, the newest snapshot stands in for every batch up
        to its id (its rows carry that id) and only later batches are read besides it.
        """
        paths = self.committed_paths(spark)
        snapshot = self._newest_snapshot(spark)
        folders = []
        if snapshot is not None:
            upto, path = snapshot
            folders.append(path)
            paths = {b: p for b, p in paths.items() if b > upto}
        folders += [p for _, p in sorted(paths.items())]
        if not folders:
            if schema is None:
                raise ValueError(f"no complete batch under {self.path}")
            return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
        # One scan over every folder; the batch id is read from each file's path.
        batch = F.regexp_extract(F.col("_metadata.file_path"), _PREFIX + "([0-9]+)/", 1).cast("bigint")
        return spark.read.parquet(*folders).withColumn("batch", batch)

    def _newest_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        fs, jvm = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{_SNAPSHOTS}")
        if not fs.exists(root):
            return None
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append((int(name[len(_PREFIX):]), st.getPath().toString()))
        return max(done) if done else None

    def compact(self, spark: SparkSession, keys: Sequence[str]) -> int | None:
        """Fold every complete batch into one snapshot of the newest row per key (for logs of
        update-mode aggregates, whose rows are full current values).

        The snapshot is written as a new folder (nothing is deleted); later reads use it in
        place of the batches it covers.  Returns the newest batch id it covers.
        """
        paths = self.committed_paths(spark)
        if not paths:
            return None
        upto = max(paths)
        snapshot = self._newest_snapshot(spark)
        if snapshot is not None and snapshot[0] >= upto:
            return snapshot[0]
        current = latest_rows(self.read(spark), keys)
        current.write.mode("errorifexists").parquet(f"{self.path}/{_SNAPSHOTS}/{_PREFIX}{upto}")
        return upto


    def pending(self, spark: SparkSession) -> int:
        """Complete batches not yet folded into a snapshot."""
        snapshot = self._newest_snapshot(spark)
        upto = snapshot[0] if snapshot is not None else -1
        return sum(1 for b in self.committed_paths(spark) if b > upto)

    def compact_if_needed(self, spark: SparkSession, keys: Sequence[str], after: int) -> int | None:
        """Compact when more than ``after`` batches wait outside a snapshot."""
        return self.compact(spark, keys) if self.pending(spark) > after else None


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the newest batch for every key (the current value of an update log)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "batch")

"""Token counts kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of changes needs only its
own rows: an inserted document counts +1, a deleted one -1, and a revised one as its old version
deleted and its new one inserted.  Each batch is summed and written once under its id.  The id is
claimed by renaming a finished file to a name that must not exist yet, so of several attempts
exactly one counts, whichever executor or driver failed before.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import text_chunks
from tidewater.llm.word_tokens import share_file, word_encoder

GROUP = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, chars long"


def tokenizer_version(path: str) -> str:
    """A short name for the exact contents of a tokenizer file."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()[:16]


def counted(documents: DataFrame, tokenizer_path: str, sign: int = 1) -> DataFrame:
    """Signed counts of documents: ``doc_id, source, lang, tokenizer, sign, tokens, chars``.

    ``sign`` is 1 for documents that come in and -1 for those that go.  A null text has no tokens.
    """
    shared = share_file(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared)
        for batch in batches:
            counts = [np.diff(encoder.ids(data, offsets)[1]) for _, _, data, offsets in text_chunks(batch.column(0))]
            total = np.concatenate([np.zeros(0, np.int64), *counts])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(total)], [*batch.schema.names[1:], "tokens"])

    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")
    own = documents.select("text", "doc_id", "source", "lang", chars)
    rows = own.mapInArrow(run, T.StructType([*own.schema.fields[1:], T.StructField("tokens", T.LongType())]))
    return rows.select("doc_id", "source", "lang", F.lit(tokenizer_version(tokenizer_path)).alias("tokenizer"), F.lit(sign).alias("sign"), "tokens", "chars")


class TokenCounts:
    """Totals in a folder of shared storage: ``attempts/<name>`` holds sums, ``commits/<batch>`` names the attempt that counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _files(self, *parts: str):
        jvm = self.spark._jvm
        where = jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def committed(self, batch: str) -> bool:
        """Whether the batch counts already."""
        files, where = self._files("commits", batch)
        return files.exists(where)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; false, and nothing changes, if its id was committed before.

        Batches may come in any order.  ``batch`` may hold letters, digits, ``-`` and ``_``.
        """
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"not a batch id: {batch!r}")
        if self.committed(batch):
            return False
        signed = [F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("tokens", "chars")]
        sums = changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), *signed)
        attempt = uuid.uuid4().hex
        sums.write.parquet(f"{self.path}/attempts/{attempt}")
        files, claim = self._files("claims", attempt)
        out = files.create(claim, False)
        out.write(bytearray(f"{attempt}\n".encode()))
        out.close()
        files, where = self._files("commits", batch)
        files.mkdirs(where.getParent())
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(where.toUri(), self.spark._jsc.hadoopConfiguration())
        keep_target = self.spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(claim, where, keep_target)
        except Exception:
            if self.committed(batch):  # another attempt was faster
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Current totals: ``source, lang, tokenizer, documents, tokens, chars``; groups without documents are left out."""
        files, where = self._files("commits")
        names = [r[0] for r in self.spark.read.text(f"{self.path}/commits").collect()] if files.exists(where) else []
        paths = [f"{self.path}/attempts/{name}" for name in names]
        sums = self.spark.read.schema(TOTALS).parquet(*paths) if paths else self.spark.createDataFrame([], TOTALS)
        return sums.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("documents", "tokens", "chars")]).filter("documents <> 0 OR tokens <> 0")

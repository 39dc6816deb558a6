"""Token ids as Parquet files that can be read in part.

Documents lie in key order.  The ids are a list column with a dictionary, since a text uses few
of the vocabulary's ids; row groups and pages are kept small enough that the page indexes let a
reader fetch the ids of a few documents, or the metadata columns alone, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import list_array, text_chunks
from tidewater.llm.word_tokens import share_file, word_encoder
from tidewater.session import shuffle_partitions

WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Write ``<key>, shard, shard_start, n_tokens, ids`` to the new folder ``path``.

    A shard is one range of keys; ``shard_start`` counts the ids before a document in its shard.
    ``end_id`` closes every document; a null text reads as an empty one.
    """
    spark = documents.sparkSession
    shared = share_file(spark, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, total = word_encoder(shared), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                ids, begins = encoder.ids(data, offsets)
                ids = np.insert(ids, begins[1:], end_id).astype(np.int32)
                begins = begins + np.arange(len(begins))
                own = batch.column(1).slice(first, last - first)
                numbers = [np.full(last - first, shard, np.int32), total + begins[:-1], np.diff(begins)]
                total += len(ids)
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, numbers), list_array(ids, begins)], [key, "shard", "shard_start", "n_tokens", "ids"])

    ordered = documents.select(documents[text], documents[key]).repartitionByRange(shuffle_partitions(spark), key).sortWithinPartitions(key)
    numbers = [T.StructField("shard", T.IntegerType()), T.StructField("shard_start", T.LongType()), T.StructField("n_tokens", T.LongType())]
    ids = T.StructField("ids", T.ArrayType(T.IntegerType(), False))
    ordered.mapInArrow(run, T.StructType([ordered.schema[1], *numbers, ids])).write.options(**WRITER_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the ids of all documents before each.

    Columns that are not used afterwards are not read, the ids among them.
    """
    files = spark.read.parquet(path)
    # One row per shard, which is one per task that wrote: small enough to order in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    joined = files.join(F.broadcast(starts), "shard").withColumn("start", F.col("_before") + F.col("shard_start"))
    return joined.drop("_before", "shard_start", "shard")


def with_checksums(tokens: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace the list column ``ids`` by ``ids_crc32``, over its little-endian unsigned 32-bit ids."""
    rest = [c for c in tokens.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            sums = [zlib.crc32(values[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)] if len(ends) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sums, pa.int64())], [*rest, "ids_crc32"])

    own = tokens.select(tokens[ids], *[tokens[c] for c in rest])
    return own.mapInArrow(run, T.StructType([*own.schema.fields[1:], T.StructField("ids_crc32", T.LongType())]))

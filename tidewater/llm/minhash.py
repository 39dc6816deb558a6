"""MinHash fingerprints of documents, and near duplicates found by them.

A fingerprint keeps, for each of 128 hash functions, 16 bits of the smallest value over the
text's word shingles, so the share of equal places estimates the Jaccard similarity of two
texts.  For near duplicates the fingerprint is cut into bands; documents that agree in a band
become candidates, and whole shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import seeds, text_chunks, text_shingles
from tidewater.llm.shingle_sets import link_sets, set_digest, with_components
from tidewater.llm.tables import settled
from tidewater.operators.components import connected_components
from tidewater.session import shuffle_partitions

PLACES = 128
WIDTH = 5
# 25 bands of 5 places: at a similarity of 0.8 a pair agrees in one with a chance of 0.9999.
BAND = 5
# Stands for a null key where rows are ordered by key.
_NO_KEY = -(1 << 63)

_FACTORS, _SHIFTS = seeds(PLACES, salt=1) | np.uint64(1), seeds(PLACES, salt=2)


def signatures(column: pa.Array, width: int = WIDTH) -> np.ndarray:
    """A row of 128 16-bit numbers for each text; a text without words has the highest of all."""
    out = np.full((len(column), PLACES), 0xFFFF, ">u2")
    for first, _, data, offsets in text_chunks(column):
        hashes, at = text_shingles(data, offsets, width)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            for k in range(PLACES):
                least = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], at[full])
                out[first + full, k] = (least >> np.uint64(32)) & np.uint64(0xFFFF)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of each row of ``a`` to that of ``b``, from 0 to 1."""
    return (a == b).mean(1)


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


def fingerprints(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """``<key>, fingerprint`` for every row; equal texts have equal fingerprints, null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), _hex(signatures(batch.column(0), width))], [key, "fingerprint"])

    own = documents.select(documents[text], documents[key])
    return own.mapInArrow(run, T.StructType([own.schema[1], T.StructField("fingerprint", T.StringType())]))


def near_duplicates(documents: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Group near duplicates: ``<key>, n_shingles, component_id, n_links``.

    Documents whose fingerprints agree in a band are candidates; two link when their shingle sets
    truly share ``percent`` hundredths of their union.  Texts without words link with nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows = batch.column(0), signatures(batch.column(0), width)
            names, sizes = [], []
            for _, _, data, offsets in text_chunks(column):
                hashes, at = text_shingles(data, offsets, width)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:], strict=False)]
                names += [set_digest(s) for s in sets]
                sizes += [len(s) for s in sets]
            bands = [[bytes([i]) + r[i * BAND : (i + 1) * BAND].tobytes() for i in range(PLACES // BAND)] for r in rows]
            columns = [batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_shingles", "set_id", "bands"])

    own = documents.select(documents[text], documents[key])
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.BinaryType()), T.StructField("bands", T.ArrayType(T.BinaryType()))]
    sets = settled(own.mapInArrow(run, T.StructType([own.schema[1], *fields])), "bands")
    classes = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min(key).alias("head"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    banded = classes.select("head", F.explode("bands").alias("band"))
    # Every class is tied to the smallest of its band: as many rows as members, not pairs.
    ties = banded.join(banded.groupBy("band").agg(F.min("head").alias("least"), F.count("*").alias("n")).filter("n > 1"), "band")
    clusters = connected_components(ties.select("head", "least"), "head", "least").select(F.col("node").alias("head"), F.col("component").alias("cluster"))
    classes = settled(classes.drop("bands").join(clusters, "head").select("set_id", "head", "copies", "cluster").unionByName(classes.drop("bands").join(clusters, "head", "left_anti").withColumn("cluster", F.col("head")).select("set_id", "head", "copies", "cluster")), "classes")
    return with_components(sets, classes, link_sets(documents, classes, width, percent, text, key), key)


def beside_next(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Compare every text with an edited version of it and with the next document's.

    The next document has the next smaller integer key; after the smallest comes the largest.  In
    the edited version the last half of the characters (rounded down) is replaced by as many from
    the start of the next text, or all if it has fewer.  Returns ``<key>, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  Null keys are smaller than all
    others; rows that share a key follow each other in any order.

    Ranges of keys are processed side by side.  The first row of a range is also sent to the
    range above it, whose last row needs it, so each text is shuffled once.
    """
    key_type = documents.schema[key].dataType
    documents = documents.select(documents[text].alias("text"), F.coalesce(documents[key].cast("long"), F.lit(_NO_KEY)).alias("key"))
    blocks = shuffle_partitions(documents.sparkSession)
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    found = documents.agg(F.percentile_approx("key", shares, 10_000)).first()[0]
    if not found:  # no rows
        found = [0]
    bounds = np.unique(np.array(found, np.int64))
    block_of = F.pandas_udf(lambda keys: pd.Series(np.searchsorted(bounds, keys.to_numpy()).astype(np.int32)), "int")
    # One row per range: its largest key, which follows the last row of the next range with rows.
    tops = sorted((r[0], r[1]) for r in documents.groupBy(block_of("key").alias("block")).agg(F.max("key")).collect())
    guests = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def goes_to(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy())
        return pd.Series([[int(b), guests[k]] if k in guests else [int(b)] for k, b in zip(keys.tolist(), own, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.RecordBatch | None = None
        for whole in batches:
            for first, last, *_ in text_chunks(whole.column(0)):
                part = whole.slice(first, last - first)
                batch = part if before is None else pa.Table.from_batches([before, part]).combine_chunks().to_batches()[0]
                before = batch.slice(len(batch) - 1)
                guest, block = batch.column(3).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
                now = np.flatnonzero(~guest[:-1] & (block[:-1] == block[1:]))
                if not len(now):
                    continue
                texts = [t or "" for t in batch.column(0).to_pylist()]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in now]
                marks, changed = signatures(batch.column(0), width), signatures(pa.array(edited, pa.string()), width)
                columns = [
                    batch.column(1).take(pa.array(now)),
                    pa.array([len(texts[i]) for i in now], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    _hex(marks[now]),
                    _hex(changed),
                    pa.array(likeness(marks[now], changed)),
                    pa.array(likeness(marks[now], marks[now + 1])),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    sent = documents.select("text", "key", F.posexplode(goes_to("key")).alias("copy", "block"))
    dealt = sent.select("text", "key", "block", (F.col("copy") > 0).alias("guest")).repartition(blocks, "block")
    schema = T.StructType([T.StructField(key, T.LongType())])
    for name, kind in (("n_chars", "long"), *((c, "string") for c in ("edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", "double"), ("near_next", "double")):
        schema = schema.add(name, kind)
    compared = dealt.sortWithinPartitions("block", "guest", F.desc("key")).mapInArrow(run, schema)
    return compared.withColumn(key, F.nullif(F.col(key), F.lit(_NO_KEY)).cast(key_type))

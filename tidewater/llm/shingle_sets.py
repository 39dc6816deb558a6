"""Exact comparison of documents' shingle sets within clusters of candidates.

Operators that look for similar documents first bring possible partners into clusters, by
whatever filter they use, and then leave the proof to :func:`link_sets`.  A cluster is cut into
pages of bounded size, every two pages meet in one cell, and a cell intersects all its sets by a
matrix product.  A cell reports which sets hang together and how many links each has, never the
pairs, so a family of thousands of near copies yields thousands of rows and not millions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import text_chunks, text_shingles
from tidewater.llm.tables import settled
from tidewater.operators.components import connected_components

# Sets on one page of a cluster; a cell holds two pages.
PAGE_SETS = 800
# Columns of the 0/1 matrix that are multiplied at a time.
COLUMNS = 4096
# Classes of documents that may be broadcast to the scan of their texts (about 60 bytes each).
BROADCAST_CLASSES = 400_000


def set_digest(hashes: np.ndarray) -> bytes:
    """A 128-bit name of a sorted array of distinct hashes."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rechunk batches sorted by their first ``keys`` columns so that no key spans two chunks."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = pc.equal(batch.column(0), batch.column(0)[-1])
        for k in range(1, keys):
            last = pc.and_(last, pc.equal(batch.column(k), batch.column(k)[-1]))
        cut = pc.index(last, True).as_py()
        same = waiting and all(waiting[-1].column(k)[-1] == batch.column(k)[0] for k in range(keys))
        if cut or not same:
            if waiting and not same:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if cut:
                yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
                waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links ``a[i]``-``b[i]`` lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common, as a square matrix."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    kept = shared[element]
    row, column = row[kept], number[element[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        out += part @ part.T
    return out


def _cell(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one cell, for each the row of the smallest set it hangs together with, and its links."""
    names = table["set_id"].to_pylist()
    rows = np.array(sorted({name: i for i, name in reversed(list(enumerate(names)))}.values()))
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].take(rows).to_pylist()]
    sizes = np.array([len(s) for s in sets], np.float64)
    common = shared_counts(sets).astype(np.float64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    page = table["page"].to_numpy()[rows]
    if page.min() < page.max():  # links within a page are those of its own cell
        linked &= page[:, None] != page
    links = linked @ table["copies"].to_numpy()[rows].astype(np.float64)
    return rows, rows[smallest_linked(len(rows), *np.nonzero(linked))], links.astype(np.int64)


def link_sets(documents: DataFrame, classes: DataFrame, width: int, percent: int, text: str, key: str) -> DataFrame:
    """Find the true links within clusters of candidates.

    ``classes`` has a row for each different set: ``set_id``, ``head`` (a document that has it),
    ``copies`` (how many do) and ``cluster``.  Two sets link when their intersection is at least
    ``percent`` hundredths of their union.  Returns ``head, component, links`` for the sets that
    have links; ``component`` is the smallest head reachable, ``links`` the documents linked to.
    """
    sizes = classes.groupBy("cluster").agg(F.count("*").alias("sets")).filter("sets > 1")
    pages = F.ceil(F.col("sets") / PAGE_SETS).cast("int")
    wanted = classes.join(sizes, "cluster").withColumn("pages", pages).withColumn("page", F.pmod(F.xxhash64("set_id"), "pages").cast("int"))
    wanted = settled(wanted.drop("sets"), "candidates")
    if wanted.count() <= BROADCAST_CLASSES:
        wanted = F.broadcast(wanted)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                hashes, at = text_shingles(data, offsets, width)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:], strict=False)]
                own = batch.slice(first, last - first)
                true = pa.array([set_digest(s) == name for s, name in zip(sets, own.column(1).to_pylist(), strict=True)])
                columns = [*own.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*own.schema.names[1:], "shingles"]).filter(true)

    texts = documents.select(documents[text].alias("text"), documents[key].alias("head"))
    columns = ["set_id", "head", "copies", "cluster", "page", "pages"]
    own = texts.join(wanted, "head").select("text", *columns)
    built = own.mapInArrow(build, T.StructType([*own.schema.fields[1:], T.StructField("shingles", T.BinaryType())]))
    # A set goes to the cells of its page with every page, its own included.
    cells = F.transform(F.sequence(F.lit(0), F.col("pages") - 1), lambda p: F.struct(F.least(p, "page").alias("a"), F.greatest(p, "page").alias("b")))
    dealt = built.withColumn("cell", F.explode(cells)).select("cluster", F.col("cell.a").alias("cell_a"), F.col("cell.b").alias("cell_b"), "page", "set_id", "head", "copies", "shingles")
    by = ["cluster", "cell_a", "cell_b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            table = table.combine_chunks()
            keys = [table[c].to_numpy() if not pa.types.is_binary(table[c].type) else np.array(table[c].to_pylist(), object) for c in by]
            new = np.any([k[1:] != k[:-1] for k in keys], axis=0) if len(table) > 1 else np.zeros(0, bool)
            for first, last in zip([0, *(np.flatnonzero(new) + 1)], [*(np.flatnonzero(new) + 1), len(table)], strict=True):
                if last - first > 1:
                    rows, least, links = _cell(table.slice(first, last - first), percent)
                    kept = links > 0
                    heads = table["head"].slice(first, last - first)
                    found = [heads.take(pa.array(x[kept])).combine_chunks() for x in (rows, least)]
                    yield pa.RecordBatch.from_arrays([*found, pa.array(links[kept])], ["a", "b", "links"])

    head = classes.schema["head"].dataType
    schema = T.StructType([T.StructField("a", head), T.StructField("b", head), T.StructField("links", T.LongType())])
    found = settled(dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, schema), "links")
    totals = found.groupBy(F.col("a").alias("head")).agg(F.sum("links").alias("links"))
    parts = connected_components(found).withColumnRenamed("node", "head")
    return parts.join(totals, "head", "left").select("head", "component", F.coalesce("links", F.lit(0)).alias("links"))


def with_components(sets: DataFrame, classes: DataFrame, linked: DataFrame, key: str) -> DataFrame:
    """Carry the result for classes back to all documents: ``<key>, n_shingles, component_id, n_links``.

    ``sets`` has ``<key>, n_shingles, set_id`` per document.  Those without shingles link with nothing.
    """
    own = classes.select("set_id", "head", "copies").join(linked, "head", "left")
    joined = sets.join(own, "set_id", "left")
    return joined.select(
        key,
        "n_shingles",
        F.coalesce("component", "head", key).alias("component_id"),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
    )

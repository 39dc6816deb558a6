"""Join documents whose sets of word n-grams are similar: a grouped prefix join.

If two sets overlap by ``t`` parts of their union, then under any common order of all n-grams
the first ``n - ceil(t n) + 1`` of each, its prefix, have one in common.  The order used puts
rare n-grams first, so that passages which many documents share do not bring them together.

Documents with the same prefix, size and outline are collapsed into one group.  Groups that share
an n-gram of their prefixes are compared by size and by outline (a bitmap whose differences never
exceed those of the sets), and pairs that pass bring their groups into one cluster.  An n-gram under
which many groups meet is split into cells, so that many tasks share a large family.  Then the
members of each cluster are expanded and their whole sets compared.  No step drops a true link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import list_array, text_chunks, text_shingles
from tidewater.llm.shingle_sets import link_sets, set_digest, smallest_linked, whole_groups, with_components
from tidewater.llm.tables import settled
from tidewater.operators.components import connected_components

# N-grams in more documents than this come last in the order, the most frequent at the very end.
COMMON_ABOVE = 50
# How many such n-grams are sent to all tasks, the most frequent first (12 bytes each).  The rest
# count as rare: results stay the same, but documents that share one are compared.
COMMON_KEPT = 1_000_000
# Groups that meet under one n-gram in one task; more are split over several.
PAGE_GROUPS = 2000
# Cells in which prefix n-grams are counted first; only those in full cells are counted one by one.
COUNT_CELLS = 1 << 20


def _prefix(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    return n - -(-percent * n // 100) + 1


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for first, last, data, offsets in text_chunks(column):
        hashes, at = text_shingles(data, offsets, width)
        yield first, last, [np.unique(hashes[a:b]) for a, b in zip(at, at[1:], strict=False)]


def common_shingles(documents: DataFrame, width: int, percent: int, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The n-grams found in many documents, sorted by hash, and in how many.

    Every document counts, with the part of its set that can get into its prefix: the first
    n-grams by hash, twice as many as the prefix holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets in _sets(batch.column(0), width):
                leading = [s[: 2 * _prefix(len(s), percent)] for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leading).view(np.int64))], ["shingle"])

    counts = documents.select(text).mapInArrow(run, "shingle long").groupBy("shingle").count().filter(F.col("count") > COMMON_ABOVE)
    found = counts.orderBy(F.desc("count"), "shingle").limit(COMMON_KEPT).toPandas()
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy(np.int64)[order]


def outline(hashes: np.ndarray) -> bytes:
    """A bitmap with a bit or more for each hash; a bit tells whether an odd number of hashes fall on it.

    Two sets differ in at least as many elements as their bitmaps do in bits.  Halving a bitmap by
    XOR of its halves gives the one of half the size.
    """
    bits = 64 << max(0, (len(hashes) - 1).bit_length() - 6)
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def outlines(documents: DataFrame, width: int, percent: int, text: str, key: str) -> DataFrame:
    """Per document: ``<key>, n_shingles, set_id, group_key, prefix, outline``."""
    shared = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, width, percent, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequency = shared.value
        for batch in batches:
            for first, last, sets in _sets(batch.column(0), width):
                names, groups, maps, prefixes = [], [], [], []
                for s in sets:
                    counts = np.zeros(len(s), np.int64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, s), len(common) - 1)
                        counts = np.where(common[at] == s, frequency[at], 0)
                    order = np.lexsort([s, counts])[: _prefix(len(s), percent) if len(s) else 0]
                    maps.append(outline(s))
                    names.append(set_digest(s))
                    groups.append(set_digest(np.concatenate([[np.uint64(len(s))], s[order], np.frombuffer(maps[-1], np.uint64)])))
                    prefixes.append(s[order])
                lengths = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
                columns = [
                    batch.column(1).slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(groups, pa.binary()),
                    list_array(np.concatenate(prefixes).view(np.int64), lengths),
                    pa.array(maps, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_shingles", "set_id", "group_key", "prefix", "outline"])

    own = documents.select(documents[text], documents[key])
    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.BinaryType()),
        T.StructField("group_key", T.BinaryType()),
        T.StructField("prefix", T.ArrayType(T.LongType(), False)),
        T.StructField("outline", T.BinaryType()),
    ]
    return own.mapInArrow(run, T.StructType([own.schema[1], *fields]))


def crowded_shingles(drawn: DataFrame) -> DataFrame:
    """``shingle, pages`` for the n-grams that are in the prefixes of more than PAGE_GROUPS groups."""
    entries = drawn.select("group_key", F.explode("prefix").alias("shingle")).withColumn("cell", F.pmod("shingle", F.lit(COUNT_CELLS)).cast("int"))
    full = entries.groupBy("cell").count().filter(F.col("count") > PAGE_GROUPS).select("cell")
    met = entries.join(F.broadcast(full), "cell", "left_semi").select("shingle", "group_key").distinct()
    counts = met.groupBy("shingle").count().filter(F.col("count") > PAGE_GROUPS)
    return counts.select("shingle", F.ceil(F.col("count") / PAGE_GROUPS).cast("int").alias("pages"))


def meeting_places(groups: DataFrame, crowded: DataFrame) -> DataFrame:
    """``group, bucket``: where groups meet others, under each n-gram of their prefixes.

    The groups under a crowded n-gram are dealt to pages, and every two pages meet in a bucket.
    """
    entries = groups.select("group", F.explode("prefix").alias("shingle")).join(crowded, "shingle", "left")
    page = F.pmod(F.xxhash64("group"), F.col("pages")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("pages") - 1), lambda p: F.xxhash64("shingle", F.least(p, page), F.greatest(p, page)))
    return entries.select("group", F.explode(F.when(F.col("pages").isNull(), F.array("shingle")).otherwise(cells)).alias("bucket"))


def joined_rows(bucket: np.ndarray, sizes: np.ndarray, maps: list[bytes], percent: int) -> np.ndarray:
    """For each row the first one it hangs together with by pairs in one bucket that may link.

    Sizes and outlines tell which pairs may.  Rows are sorted by bucket.  Pairs that already hang
    together are not compared, and only those one step apart are held at a time.
    """
    words = np.array([len(m) // 8 for m in maps])
    at = np.cumsum(words) - words
    bits = np.frombuffer(b"".join(maps), np.uint64)
    label = np.arange(len(bucket))
    first = np.arange(len(bucket))
    step = 0
    while True:
        step += 1
        first = first[first + step < len(bucket)]
        first = first[bucket[first] == bucket[first + step]]
        if not len(first):
            return label
        small = first[label[first] != label[first + step]]
        large = small + step
        near = 100 * np.minimum(sizes[small], sizes[large]) >= percent * np.maximum(sizes[small], sizes[large])
        small, large = small[near], large[near]
        small, large = np.where(words[small] <= words[large], small, large), np.where(words[small] <= words[large], large, small)
        left, right = [np.arange(len(bucket))], [label]
        for n in np.unique(words[small]):
            own = words[small] == n
            a, b = small[own], large[own]
            place = np.arange(n)
            there = bits[at[b][:, None] + place]
            longer = words[b] > n
            there[longer] ^= bits[at[b[longer]][:, None] + place + n]
            differ = np.bitwise_count(bits[at[a][:, None] + place] ^ there).sum(1, dtype=np.int64)
            may = differ * (100 + percent) <= (100 - percent) * (sizes[a] + sizes[b])
            left.append(a[may])
            right.append(b[may])
        if sum(map(len, left)) > len(bucket):
            label = smallest_linked(len(bucket), np.concatenate(left), np.concatenate(right))


def similar_sets(documents: DataFrame, width: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word n-grams.

    Words are the runs between ASCII white space, with A-Z read as a-z.  A set holds the different
    runs of ``width`` words; fewer words count as one run.  Two documents link when the
    intersection of their sets is at least ``percent`` (50 or more) hundredths of the union.

    Returns ``<key>, n_shingles, component_id, n_links`` per row: the set's size, the smallest key
    reachable by links, and the number of documents linked to directly.  A null or blank text has
    an empty set, which links with nothing.  Keys should be unique; rows that repeat one are
    copies of each other.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be 50 to 100")
    drawn = settled(outlines(documents, width, percent, text, key), "outlines")
    full = drawn.filter("n_shingles > 0")
    groups = full.groupBy("group_key").agg(F.min(key).alias("group"), *[F.first(c).alias(c) for c in ("n_shingles", "outline", "prefix")])

    crowded = settled(crowded_shingles(full), "crowded")
    if crowded.count() <= COMMON_KEPT:
        crowded = F.broadcast(crowded)
    met = meeting_places(groups, crowded).withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).filter("n > 1")
    rows = met.select("bucket", "group").join(groups.select("group", "n_shingles", "outline"), "group").select("bucket", "group", "n_shingles", "outline")

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            least = joined_rows(table["bucket"].to_numpy(), table["n_shingles"].to_numpy(), table["outline"].to_pylist(), percent)
            own = np.flatnonzero(least != np.arange(len(least)))
            found = [table["group"].take(pa.array(x)).combine_chunks() for x in (own, least[own])]
            yield pa.RecordBatch.from_arrays(found, ["a", "b"])

    kind = drawn.schema[key].dataType
    pairs = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(filter_pairs, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    clusters = connected_components(pairs.distinct()).withColumnRenamed("node", "group").withColumnRenamed("component", "cluster")

    classes = full.groupBy("set_id").agg(F.min(key).alias("head"), F.count("*").alias("copies"), F.first("group_key").alias("group_key"))
    classes = classes.join(groups.select("group_key", "group"), "group_key").join(clusters, "group", "left")
    classes = settled(classes.select("set_id", "head", "copies", F.coalesce("cluster", "group").alias("cluster")), "classes")
    linked = link_sets(documents, classes, width, percent, text, key)
    return with_components(drawn.select(key, "n_shingles", "set_id"), classes, linked, key)

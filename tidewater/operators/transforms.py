"""Row-level and ordering operators: projections, filters, splits, indexes, pair joins.

Everything here is a DataFrame-to-DataFrame function built from native Spark operators.
The two operators that need care at scale are:

* :func:`with_row_index` - consecutive ids from 0 without a single-task global window.
  Rows are range-partitioned on the ordering key, the partitioned rows are checkpointed to
  the shared checkpoint folder so that counting and numbering see the same partitions,
  the per-partition counts (one row per partition) become offsets, and each partition is
  numbered by its own window.
* :func:`unordered_pairs` - an equi-join on the blocking key with ``a < b``.  The output is
  quadratic in the block size by definition; a hot block is cut into slices joined by
  separate tasks instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.values import seeded_md5_bucket
from tidewater.session import checkpoint_root

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_search(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a case-sensitive SQL LIKE ``pattern`` (whole value).

    ``%`` matches any run, ``_`` one character, backslash escapes.  Catalyst turns simple
    patterns such as ``%abc%`` into ``contains`` and pushes them to the Parquet scan.
    """
    return df.filter(F.col(col).like(pattern))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """View a table as a typed record, matching columns by name.

    Unlike ``DataFrame.to`` alone, a column named in ``schema`` but absent from ``df`` is
    an error rather than a silent column of nulls.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    return df.to(schema)


def encode_labels(df: DataFrame, col: str, classes: Sequence[str], out: str = "label") -> DataFrame:
    """Map a class name to its fixed position in ``classes``; an unknown name is an error."""
    expr = None
    for idx, name in enumerate(classes):
        cond = F.col(col) == F.lit(name)
        expr = F.when(cond, F.lit(float(idx))) if expr is None else expr.when(cond, F.lit(float(idx)))
    expr = expr.otherwise(F.raise_error(F.concat(F.lit("unknown class: "), F.coalesce(F.col(col), F.lit("null")))))
    return df.withColumn(out, expr.cast("double"))


def hash_buckets(df: DataFrame, key: str, seed: int, modulo: int = 100, out: str = "bucket") -> DataFrame:
    """Add ``md5("<seed>:<key>")`` bucket numbers; they never depend on partitioning."""
    return df.withColumn(out, seeded_md5_bucket(seed, F.col(key), modulo))


def hash_split(
    df: DataFrame, key: str, seed: int, weights: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """Label every row with a part by hash bucket of ``key``: e.g. 80/20 as train/test.

    Bucket = first 8 hex digits of ``md5("<seed>:<key>")`` modulo 100.  Part ``i`` takes the
    buckets from the cumulative weight before it up to its own cumulative weight.
    """
    names = list(names or ["train", "test"][: len(weights)])
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w
        bounds.append(round(100 * acc / total))
    out = hash_buckets(df, key, seed)
    part = None
    for name, bound in zip(names, bounds, strict=True):
        cond = F.col("bucket") < bound
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    return out.withColumn("part", part)


def train_test_split(
    df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None
) -> list[DataFrame]:
    """Disjoint random parts.  With ``key``, parts come from :func:`hash_split` and do not
    depend on partitioning; without it, ``randomSplit`` with a fixed seed is used."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"p{i}" for i in range(len(weights))]
    labelled = hash_split(df, key, seed, weights, names)
    return [labelled.filter(F.col("part") == n).drop("bucket", "part") for n in names]


# Rows numbered by one task of :func:`with_row_index` (it sorts its range partition).
ROWS_PER_INDEX_PARTITION = 1_000_000


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    index_col: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive ids from 0 in the order of ``order_by``, computed in parallel.

    The ordering must be unique (ties would make the numbering arbitrary).  No step puts
    all rows into one task: rows are range-partitioned, checkpointed, counted per partition
    and numbered per partition plus the partition's offset.
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # fails fast without a shared checkpoint folder
    # Counting, range sampling and dealing each read the rows, which may be costly to compute.
    df = df.checkpoint()
    n = partitions or max(1, -(-df.count() // ROWS_PER_INDEX_PARTITION))
    order = [_col(c) for c in order_by]
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").count()
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        index_col, (F.row_number().over(within) - 1 + F.col("_offset")).cast("bigint")
    )
    return numbered.drop("_part", "_offset")


def rank_rows(df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order, by many tasks (see :func:`with_row_index`)."""
    indexed = with_row_index(df, order_by, "_idx")
    return indexed.withColumn(rank_col, (F.col("_idx") + 1).cast("int")).drop("_idx")


def rank_small(df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... of a table already bounded in size (a top-k, a few groups).

    Uses one window over the whole table, which is only acceptable because the input is
    small by construction; use :func:`with_row_index` for unbounded inputs.
    """
    w = Window.orderBy(*[_col(c) for c in order_by])
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered from 1 in ``rank_col``."""
    order = [_col(c) for c in order_by]
    return rank_small(df.orderBy(*order).limit(k), order, rank_col)


def ranked_counts(df: DataFrame, col: str, count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """Value counts ranked by count descending, then value ascending, from 1."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    ranked = rank_rows(counts, [F.col(count_col).desc(), F.col(col).asc()], rank_col)
    return ranked.select(F.col(rank_col).cast("int"), col, count_col).orderBy(rank_col)


def cluster_sizes(assignments: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Cluster sizes ordered ascending (ties by cluster id), numbered from 1 in ``rank``."""
    sizes = assignments.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"))
    ranked = rank_rows(sizes, [F.col("size").asc(), F.col(cluster).asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), cluster, "size").orderBy("rank")


def expand_range(df: DataFrame, lo: ColumnOrName, hi: ColumnOrName, out: str = "value") -> DataFrame:
    """One row per integer in ``[lo, hi]`` for each input row; ``lo > hi`` gives no rows."""
    lo_c, hi_c = _col(lo), _col(hi)
    return df.filter(lo_c <= hi_c).withColumn(out, F.explode(F.sequence(lo_c, hi_c)))


def unordered_pairs(
    df: DataFrame,
    id_col: str,
    block: str,
    left: str = "id_a",
    right: str = "id_b",
    carry: Sequence[str] = (),
    slice_rows: int = 20000,
) -> DataFrame:
    """Every unordered pair of distinct ids sharing ``block``, once, with ``left < right``.

    ``carry`` columns are brought along from both sides with ``_a`` / ``_b`` suffixes.

    The pair count of a block is quadratic in its size, so a hot block must not be paired
    by one task.  Each block is cut into ``ceil(size / slice_rows)`` slices by a hash of the
    id on the left side, and its right-side rows are repeated once per slice; the join key
    is ``(block, slice)``.  Ordinary blocks have one slice and are not repeated.
    """
    a_cols = [F.col(id_col).alias(left)] + [F.col(c).alias(f"{c}_a") for c in carry]
    b_cols = [F.col(id_col).alias(right)] + [F.col(c).alias(f"{c}_b") for c in carry]
    # Only blocks of more than one slice are joined back: at most one row in slice_rows.
    size = F.count(F.lit(1))
    hot = df.groupBy(block).agg(F.ceil(size / F.lit(slice_rows)).cast("int").alias("_slices")).filter("_slices > 1")
    sliced = df.join(hot, block, "left").fillna(1, ["_slices"])
    a = sliced.select(
        F.col(block), *a_cols, F.pmod(F.xxhash64(F.col(id_col)), F.col("_slices")).cast("int").alias("_slice")
    )
    b = sliced.select(
        F.col(block), *b_cols, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice")
    )
    pairs = a.join(b, [block, "_slice"], "inner").filter(F.col(left) < F.col(right))
    return pairs.drop("_slice")

"""Aggregations: token counts, truncated means, value counts and missing-aware profiles.

All aggregates are built-in Spark aggregate functions, so each one runs as a partial
(map-side) aggregate before the shuffle and a final aggregate after it; a hot key only
sends one partial row per task across the network.  Profiles over several columns are
computed in one pass with one expression per column and statistic, then turned into one
row per column with ``inline`` instead of exploding the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens
from tidewater.functions.values import present


def tokens(df: DataFrame, col: str = "line", out: str = "word") -> DataFrame:
    """One row per single-space token of ``col`` (see :func:`space_tokens`)."""
    return df.select(F.explode(space_tokens(col)).alias(out))


def word_count(df: DataFrame, col: str = "line", out: str = "word") -> DataFrame:
    """Count of every single-space token, case, punctuation and Unicode form kept."""
    return tokens(df, col, out).groupBy(out).agg(F.count(F.lit(1)).alias("count"))


def group_avg_int(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per key: ``n`` non-null values and their truncated integer mean ``avg``.

    Groups with no value are left out.  The mean is ``sum div n`` (toward zero), with the
    sum taken as a 38-digit decimal so it cannot overflow.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.col(col)).alias("n"),
        F.sum(F.col(col).cast("decimal(38,0)")).alias("_sum"),
    )
    return agg.filter(F.col("n") > 0).select(
        *keys, "n", F.expr("_sum div n").cast("bigint").alias("avg")
    )


def global_avg_int(df: DataFrame, col: str) -> DataFrame:
    """One row: ``n`` values and their truncated integer mean ``avg`` (null when n is 0)."""
    agg = df.agg(
        F.count(F.col(col)).alias("n"),
        F.sum(F.col(col).cast("decimal(38,0)")).alias("_sum"),
    )
    return agg.select("n", F.when(F.col("n") > 0, F.expr("_sum div n")).cast("bigint").alias("avg"))


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows where ``predicate`` holds (``matching``) and all rows (``total``), one pass."""
    return df.agg(F.count_if(predicate).alias("matching"), F.count(F.lit(1)).alias("total"))


def count_by_value(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Frequency of each value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``n`` non-missing values, ``mean``, population ``stdev``, ``min``, ``max``.

    Null and NaN are missing.  Statistics are null when ``n`` is 0.  One scan computes all
    columns; the single result row is then turned into one row per column.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.when(present(c), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"stdev{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"stdev{i}").alias("stdev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def stats_with_missing(
    df: DataFrame,
    array_col: str,
    size: int,
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Profile every position of a numeric array column, optionally per group.

    For each group and position ``pos`` in ``0..size-1``: ``n`` non-missing values,
    ``missing`` (null, NaN or absent position), ``mean``, population ``stdev``, ``min`` and
    ``max`` of the non-missing values.  Statistics are null when ``n`` is 0.  When ``names``
    is given a ``field`` column names each position.
    """
    aggs = []
    for i in range(size):
        v = F.get(F.col(array_col), i)
        x = F.when(present(v), v.cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(x.isNull()).alias(f"missing{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"stdev{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = []
    for i in range(size):
        fields = [F.lit(i).alias("pos")]
        if names is not None:
            fields.append(F.lit(names[i]).alias("field"))
        fields += [
            F.col(f"n{i}").alias("n"),
            F.col(f"missing{i}").alias("missing"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"stdev{i}").alias("stdev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        ]
        rows.append(F.struct(*fields))
    return wide.select(*by, F.inline(F.array(*rows)))


def merge_stats(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine summaries of separate batches without rescanning the batches.

    Input rows carry ``n, missing, mean, stdev, min, max`` (population deviation).  Counts
    add up, the mean is weighted by ``n``, and the pooled population variance is
    ``sum(n * (stdev^2 + (mean - pooled_mean)^2)) / sum(n)``.  Both steps are grouped
    aggregates (the pooled mean is joined back), so no key's summaries meet in one window.
    """
    mean0 = F.coalesce(F.col("mean"), F.lit(0.0))
    pooled = summaries.groupBy(*keys).agg(
        F.when(F.sum("n") > 0, F.sum(F.col("n") * mean0) / F.sum("n")).alias("_pooled_mean")
    )
    spread = F.col("n") * (
        F.pow(F.coalesce(F.col("stdev"), F.lit(0.0)), 2) + F.pow(mean0 - F.col("_pooled_mean"), 2)
    )
    merged = summaries.join(pooled, list(keys)).groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("missing").alias("missing"),
        F.first("_pooled_mean", ignorenulls=True).alias("mean"),
        F.sum(F.when(F.col("n") > 0, spread)).alias("_ss"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    return merged.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") > 0, F.sqrt(F.greatest(F.col("_ss") / F.col("n"), F.lit(0.0)))).alias("stdev"),
        "min",
        "max",
    )


def cluster_members(assignments: DataFrame, id_col: str = "id", cluster: str = "cluster") -> DataFrame:
    """Per cluster: ``size`` and the member ids sorted ascending as ``members`` (an array).

    ``size`` is a plain count, so it never depends on the list; the list itself is built by a
    partial-then-final ``collect_list`` and is as long as the cluster.
    """
    return assignments.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("size"),
        F.array_sort(F.collect_list(F.col(id_col))).alias("members"),
    )

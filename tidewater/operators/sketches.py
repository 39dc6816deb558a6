"""Approximate per-key summaries with stated error, built on Spark's mergeable sketches.

* Distinct counts use HyperLogLog sketches that start as short lists and grow with the values
  seen, so a rare key costs a few bytes and a hot one a bounded sketch per task.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``; every returned
  value is an input value and its rank error is at most ``1 / accuracy``.
* Heavy hitters are exact counts after a partial (map-side) aggregation, cut to the top k by
  a per-partition top-k and merge; exact counts satisfy any one-sided error bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.transforms import top_k


def approx_distinct_per_key(
    df: DataFrame, key: str, value: str, log_size: int = 14, exact_below: int = 100, out: str = "approx_count"
) -> DataFrame:
    """Per ``key``, an estimate of the number of distinct non-null ``value``.

    Every key gets a sketch of at most ``2 ** log_size`` entries (14: a relative standard
    deviation below 1%).  Keys estimated below ``2 * exact_below`` are then recounted exactly,
    so every key with at most ``exact_below`` values is exact.
    """
    pairs = df.select(key, value).filter(F.col(value).isNotNull())
    sketch = pairs.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_size))).alias("_n"))
    small = sketch.filter(F.col("_n") < 2 * exact_below).select(key)
    exact = pairs.join(small, key, "left_semi").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_exact"))
    return sketch.join(exact, key, "left").select(key, F.coalesce("_exact", "_n").cast("bigint").alias(out))


def approx_quantiles_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10000,
    count_col: str = "n",
) -> DataFrame:
    """Per key: the exact count of non-null ``value`` and approximate quantiles.

    ``quantiles`` maps an output column to a probability.  The rank error of each value is
    at most ``1 / accuracy`` of the group size.
    """
    probs = list(quantiles.values())
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys, count_col, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def heavy_hitters(
    items: DataFrame, col: str, k: int, count_col: str = "approx_count"
) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts (ties by smaller value)."""
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return top_k(counts, k, [F.col(count_col).desc(), F.col(col).asc()]).drop("rank")

"""Sets that occur together, and the rules that follow from them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def association_rules(baskets: DataFrame, least: int, share: float) -> DataFrame:
    """Rules with one item as result, from all sets that at least ``least`` baskets, and ``share`` of them, hold.

    ``baskets`` has an array of distinct items in ``items``; empty ones count as baskets too.  Returns
    ``if_items, then_item, baskets, confidence, lift``: ``confidence`` is the share of the baskets with all
    ``if_items`` that also hold ``then_item``, and ``lift`` is that over the item's share of all baskets.
    """
    checkpoint_root(baskets.sparkSession)
    n = baskets.count()
    needed = max(least, -int(-n * share // 1), 1)
    # Half a basket less, so that rounding cannot raise the limit by one.
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = sets.filter(F.col("freq") >= needed).select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("then_item"))
    rules = rules.withColumn("if_items", F.array_remove("items", F.col("then_item")))
    # Every part of a frequent set is frequent itself.
    given = sets.select(F.col("items").alias("if_items"), F.col("freq").alias("_given"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("freq").alias("_alone"))
    confidence = F.col("freq") / F.col("_given")
    return rules.join(given, "if_items").join(alone, "then_item").select(
        "if_items", "then_item", F.col("freq").alias("baskets"), confidence.alias("confidence"), (confidence / (F.col("_alone") / n)).alias("lift")
    )

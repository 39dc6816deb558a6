"""Periods of validity from a log of versioned values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Writes of one key that a single task puts in order; a key with more is cut by version.
KEY_ROWS = 1_000_000


def value_periods(writes: DataFrame, keys: Sequence[str], value: str = "value", version: str = "version", key_rows: int = KEY_ROWS) -> DataFrame:
    """The longest runs of writes with one value, in order of version, for every key.

    Returns ``<keys>, <value>, from_version, to_version, writes``: the version of the run's first write, that
    of the key's next run (null for the last one), and the number of writes in it.  Keys, values and versions
    must not be null, and a key must not have two writes of one version.

    A key with more than ``key_rows`` writes is cut into parts by version, which are handled by different
    tasks.  Only the edges of such parts are then matched: at most a few rows for every ``key_rows`` writes,
    which is why they are broadcast.
    """
    keys = list(keys)
    busy = (
        writes.groupBy(*keys)
        .agg(F.count("*").alias("_total"), F.min(version).alias("_least"), F.max(version).alias("_most"))
        .filter(F.col("_total") > key_rows)
        .withColumn("_width", F.expr(f"greatest(1, (_most - _least) div ceil(_total / {key_rows}) + 1)"))
    )
    part = F.coalesce(F.expr(f"({version} - _least) div _width"), F.lit(0)).alias("_part")
    rows = writes.select(*keys, value, version).join(F.broadcast(busy), keys, "left").select(*keys, value, version, "_total", part)

    # Of every part of a busy key: the value before it, and the number of writes before it.
    parts = rows.filter("_total IS NOT NULL").groupBy(*keys, "_part").agg(F.max_by(value, version).alias("_last"), F.count("*").alias("_size"))
    in_order = Window.partitionBy(*keys).orderBy("_part")
    before = parts.select(*keys, "_part", F.lag("_last").over(in_order).alias("_before"), (F.sum("_size").over(in_order) - F.col("_size")).alias("_offset"))

    own = Window.partitionBy(*keys, "_part")
    ordered = own.orderBy(version)
    placed = rows.withColumns({
        "_previous": F.lag(value).over(ordered),
        "_place": F.row_number().over(ordered).cast("bigint"),
        "_total": F.coalesce("_total", F.count("*").over(own)),
    })
    placed = placed.join(F.broadcast(before), [*keys, "_part"], "left").withColumn("_place", F.col("_place") + F.coalesce("_offset", F.lit(0)))
    begins = placed.filter(~F.col(value).eqNullSafe(F.coalesce("_previous", "_before")))

    # The run after the last one of a part begins in a later part of the same key.
    firsts = begins.filter("_offset IS NOT NULL").groupBy(*keys, "_part").agg(F.min(F.struct(version, "_place")).alias("_first"))
    after = firsts.select(*keys, "_part", F.lead("_first").over(in_order).alias("_after"))
    following = F.lead(F.struct(version, "_place")).over(ordered)
    runs = begins.withColumn("_next", following).join(F.broadcast(after), [*keys, "_part"], "left").withColumn("_next", F.coalesce("_next", "_after"))
    ended = F.coalesce(F.col("_next._place"), F.col("_total") + 1)
    return runs.select(*keys, value, F.col(version).alias("from_version"), F.col("_next")[version].alias("to_version"), (ended - F.col("_place")).alias("writes"))

"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node's larger neighbours are linked to its
smallest one, then every node and its smaller neighbours are.  Each step is an aggregate with
partial sums and a join, so a node with very many links costs no task more than its share, and
the number of rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    """Link every node ``a`` and its neighbours ``b`` to the smallest of them all."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link; ``component`` is its smallest node.

    Links count in both directions; repeated links and links of a node to itself (which make it
    a component of its own) do no harm, and links with a null end are left out.
    """
    checkpoint_root(links.sparkSession)  # fails fast without a shared checkpoint folder
    a, b = F.col(left), F.col(right)
    nodes = links.select(a.alias("a"), b.alias("b")).dropna().distinct().checkpoint()
    edges, before = nodes.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _nearest(large)
        edges = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .filter("a != b")
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(stars, "node", "left_anti")
    return stars.unionByName(alone.select("node", F.col("node").alias("component")))

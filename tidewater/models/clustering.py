"""Clustering: k-means, Gaussian mixtures, nearest-centre assignment, power iteration.

Points are ``features array<double>`` rows.  Assignment to a few given centres is a pure Column
expression (no model, no Python): the nearest centre is the minimum of
``struct(distance2, index)`` over the centres, so ties go to the lower index.  Many centres are
searched in numpy, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import squared_distance
from tidewater.models.nearest import nearest_of_many
from tidewater.models.trees import VECTOR_COL, with_vector
from tidewater.session import checkpoint_root

# More centres than this are searched by matrix products; as an expression each, their code would be too long.
EXPRESSION_CENTRES = 50
# Points whose similarities to others are held at a time.
BLOCK_POINTS = 500
# Points of a group that one task compares with each other; larger groups are cut into slices.
GROUP_POINTS = 10_000


def size_partitions(df: DataFrame, rows: int, rows_per_partition: int) -> DataFrame:
    """About ``rows / rows_per_partition`` partitions: merged without a shuffle when there
    are more, spread round-robin when there are fewer (adaptive execution may have merged a
    small aggregate into one partition, which would make an iterative fit run serially)."""
    want = max(1, -(-rows // rows_per_partition))
    have = df.rdd.getNumPartitions()
    if want < have:
        return df.coalesce(want)
    if want > have:
        return df.repartition(want)
    return df


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """``struct(d, c)``: squared distance to, and index of, the nearest centre (ties: lower)."""
    if len(centres) > EXPRESSION_CENTRES:
        return nearest_of_many(features, centres)
    options = []
    for idx, centre in enumerate(centres):
        coords = [features[i] for i in range(len(centre))]
        d = squared_distance(coords, [F.lit(float(v)) for v in centre])
        options.append(F.struct(d.alias("d"), F.lit(idx).alias("c")))
    return F.array_min(F.array(*options))


def assign_nearest(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre index) and ``distance2`` (squared distance to it)."""
    best = nearest_centre(F.col(features), centres)
    return points.withColumn("_best", best).select(
        "*", F.col("_best.c").alias("cluster"), F.col("_best.d").alias("distance2")
    ).drop("_best")


def kmeans_cost(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row: number of points and the sum of squared distances to the nearest centre."""
    best = nearest_centre(F.col(features), centres)
    return points.agg(F.count(F.lit(1)).alias("points"), F.sum(best["d"]).alias("wssse"))


def fit_kmeans(points: DataFrame, k: int = 2, max_iter: int = 10, tol: float = 1e-4, seed: int = 42):
    """Euclidean k-means with parallel (k-means||) initialisation."""
    est = KMeans(
        featuresCol=VECTOR_COL, k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||",
        distanceMeasure="euclidean",
    )
    return est.fit(with_vector(points))


def centres_of(model) -> list[list[float]]:
    """Cluster centres of a fitted k-means model as plain lists (model-sized)."""
    return [[float(x) for x in c] for c in model.clusterCenters()]


def fit_gaussian_mixture(points: DataFrame, k: int = 2, max_iter: int = 100, tol: float = 0.01, seed: int = 42):
    """Gaussian mixture fitted by expectation maximisation."""
    est = GaussianMixture(featuresCol=VECTOR_COL, k=k, maxIter=max_iter, tol=tol, seed=seed)
    return est.fit(with_vector(points))


def mixture_components(model) -> DataFrame:
    """One row per component: ``component, weight, mean, covariance`` (row-major)."""
    spark = model.gaussiansDF.sparkSession
    rows = []
    for idx, (w, g) in enumerate(zip(model.weights, model.gaussians, strict=True)):
        cov = g.cov.toArray()
        rows.append((idx, float(w), [float(x) for x in g.mean], [float(x) for x in cov.reshape(-1)]))
    return spark.createDataFrame(
        rows, "component int, weight double, mean array<double>, covariance array<double>"
    )


def mixture_shares(model, features: Column) -> Column:
    """The share of each component in a point: its weight times its density, over the sum of both.

    Computed from logarithms, so that points far from every component get exact shares too.
    """
    logs = []
    for weight, normal in zip(model.weights, model.gaussians, strict=True):
        covariance = normal.cov.toArray()
        inverse = np.linalg.pinv(covariance)
        off = [features[i] - float(m) for i, m in enumerate(normal.mean)]
        distance = sum(off[i] * off[j] * float(inverse[i, j]) for i in range(len(off)) for j in range(len(off)))
        logs.append(F.lit(float(np.log(weight) - np.linalg.slogdet(covariance)[1] / 2)) - distance / 2)
    highest = F.greatest(*logs)
    parts = [F.exp(x - highest) for x in logs]
    return F.array(*[p / sum(parts[1:], parts[0]) for p in parts])


def neighbour_sums(points: np.ndarray, others: np.ndarray, values: np.ndarray, same: bool) -> np.ndarray:
    """For each point, the ``values`` of the others weighted by similarity, ``exp(-d ** 2 / 2)``.

    ``same`` tells that both are one list, in which no point is its own neighbour.  Only the
    similarities of BLOCK_POINTS points are held at a time.
    """
    out = np.zeros(len(points))
    squares = (others**2).sum(1)
    for first in range(0, len(points), BLOCK_POINTS):
        own = points[first : first + BLOCK_POINTS]
        apart = np.maximum(0, (own**2).sum(1)[:, None] + squares - 2 * own @ others.T)
        weights = np.exp(-apart / 2)
        if same:
            weights[np.arange(len(own)), first + np.arange(len(own))] = 0
        out[first : first + BLOCK_POINTS] = weights @ values
    return out


def _features(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _walk_together(groups: DataFrame, steps: int) -> DataFrame:
    """``id, value`` after all steps, for groups that one task can hold."""

    def walk(table: pa.Table) -> pa.Table:
        points = _features(table)
        degree = neighbour_sums(points, points, np.ones(len(points)), True)
        value = degree
        for _ in range(steps):
            value = np.divide(neighbour_sums(points, points, value, True), degree, out=np.zeros(len(points)), where=degree > 0)
        return pa.table({"id": table["id"], "value": value}).slice(0, len(table) if len(table) > 1 else 0)

    return groups.select("group", "id", "features").groupBy("group").applyInArrow(walk, "id long, value double")


def _walk_apart(groups: DataFrame, steps: int) -> DataFrame:
    """``id, value`` after all steps, for groups cut into ``slices``, every two of which meet in a task of their own."""
    own = groups.withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")).checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1).cast("array<int>"))
    asked = own.select("group", "own", "id", "features", every.alias("other"))
    by = ["group", "own", "other"]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"id": left["id"].slice(0, 0), "value": np.zeros(0)})
        same = left["own"][0] == left["other"][0]
        left, right = left.sort_by("id"), right.sort_by("id")
        return pa.table({"id": left["id"], "value": neighbour_sums(_features(left), _features(right), right["value"].to_numpy(), same)})

    def product(values: DataFrame) -> DataFrame:
        # New names for the columns of both sides, which share their source.
        known = own.withColumnRenamed("own", "met").join(values, "id").withColumn("own", every)
        known = known.select(*[F.col(a).alias(b) for a, b in (("group", "group"), ("own", "own"), ("met", "other"), ("id", "id"), ("features", "features"), ("value", "value"))])
        return asked.groupBy(*by).cogroup(known.groupBy(*by)).applyInArrow(meet, "id long, value double").groupBy("id").agg(F.sum("value").alias("value")).checkpoint()

    degree = product(own.select("id", F.lit(1.0).alias("value")))
    value = degree
    for _ in range(steps):
        after = product(value).join(degree.withColumnRenamed("value", "degree"), "id")
        value = after.select("id", F.coalesce(F.try_divide("value", "degree"), F.lit(0.0)).alias("value")).checkpoint()
    return value


def power_iteration(points: DataFrame, group: str, key: str, k: int = 10, max_iter: int = 20) -> DataFrame:
    """Cluster points by power iteration over their similarities within each group: ``<key>, cluster``.

    Points are ``<key>, <group>, features``, with distinct integer keys.  Two points of a group are
    linked with weight ``exp(-d ** 2 / 2)``.  A walk along the links starts from each point's sum of
    weights; after ``max_iter`` steps k-means puts the values into ``k`` clusters.  Links are computed
    anew at every step and never stored, so memory grows with the points and not with their pairs.
    Points without another in their group, or without a group, are left out.
    """
    checkpoint_root(points.sparkSession)  # fails fast without a shared checkpoint folder
    own = points.select(F.col(key).cast("long").alias("id"), F.col(group).alias("group"), "features").filter(F.col("group").isNotNull()).checkpoint()
    large = own.groupBy("group").agg(F.ceil(F.count("*") / GROUP_POINTS).cast("int").alias("slices")).filter("slices > 1").checkpoint()
    walked = _walk_together(own.join(large, "group", "left_anti"), max_iter)
    if not large.isEmpty():
        walked = walked.unionByName(_walk_apart(own.join(large, "group"), max_iter))
    walked = walked.checkpoint()
    # Each step would be divided by one number for all groups; doing so once at the end is the same.
    mean = walked.agg(F.avg("value")).first()[0]
    if mean is None:
        return walked.select(F.col("id").alias(key), F.lit(0).alias("cluster"))
    placed = walked.select("id", F.array(F.col("value") / (mean or 1.0)).alias("features"))
    centres = centres_of(fit_kmeans(placed, k=k, max_iter=30))
    return assign_nearest(placed, centres).select(F.col("id").alias(key), "cluster")

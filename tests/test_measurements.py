"""Measurement jobs: reference SQL for exact results, stated laws for fitted models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.models import clustering
from tidewater.models.clustering import assign_nearest, kmeans_cost
from tidewater.plans import measurements as m


@pytest.mark.parametrize(
    "job,sql",
    [
        (m.measurement_examples, m.MEASUREMENT_EXAMPLES_SQL),
        (m.measurement_column_stats, m.MEASUREMENT_COLUMN_STATS_SQL),
        (m.measurement_hash_split, m.MEASUREMENT_HASH_SPLIT_SQL),
        (m.kmeans_assign_given, m.KMEANS_ASSIGN_GIVEN_SQL),
        (m.kmeans_cost_given, m.KMEANS_COST_GIVEN_SQL),
        (m.plot_unordered_pairs, m.PLOT_UNORDERED_PAIRS_SQL),
        (m.plot_similarity_graph, m.PLOT_SIMILARITY_GRAPH_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_hash_split_does_not_depend_on_partitioning(spark, sf001):
    a = m.measurement_hash_split(spark, sf001)
    b = m.measurement_hash_split(spark, sf001).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_nearest_centre_and_ties(spark):
    centres = [[0.0, 0.0], [4.0, 0.0], [0.0, 4.0]]
    # On a centre, between two, between three, and beyond one.
    cases = [([4.0, 0.0], 1, 0.0), ([2.0, -1.0], 0, 5.0), ([3.0, 3.0], 1, 10.0), ([2.0, 2.0], 0, 8.0), ([-1.0, 6.0], 2, 5.0)]
    pts = spark.createDataFrame([(p,) for p, _, _ in cases], "features array<double>")
    got = {tuple(r.features): (r.cluster, r.distance2) for r in assign_nearest(pts, centres).collect()}
    assert got == {tuple(p): (c, d) for p, c, d in cases}
    assert math.isclose(kmeans_cost(pts, centres).first().wssse, 28.0)


def test_tree_classifier_quality(spark, sf001):
    got = m.species_tree_classifier(spark, sf001).collect()
    err = sum(not r.correct for r in got) / len(got)
    labels = [r.label for r in m.with_split(m.examples(spark, sf001)).filter("bucket < 80").collect()]
    majority = max(set(labels), key=labels.count)
    base = sum(r.label != majority for r in got) / len(got)
    assert err < 0.2 and err < base / 2


def test_forest_majority_vote(spark, sf001):
    got = m.species_forest_classifier(spark, sf001).collect()
    assert sum(not r.correct for r in got) / len(got) < 0.2
    assert all(r.prediction in (0, 1, 2) for r in got)


def test_regressors_beat_the_variance(spark, sf001):
    for job, bound in ((m.target_tree_regressor, 0.2), (m.target_forest_regressor, 0.4)):
        rows = job(spark, sf001).collect()
        y = np.array([r.label for r in rows])
        p = np.array([r.prediction for r in rows])
        assert ((y - p) ** 2).mean() < bound * y.var()


def test_saved_model_scores_like_the_original(spark, sf001):
    rows = m.model_save_and_score(spark, sf001).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_kmeans_laws(spark, sf001):
    rows = m.feature_kmeans(spark, sf001).collect()
    centres = {tuple(r.centre) for r in rows}
    assert len(centres) == 2
    for r in rows:
        assert r.cluster in (0, 1)
    sizes = m.kmeans_cluster_sizes(spark, sf001).collect()
    assert [r.rank for r in sizes] == [1, 2]
    assert sizes[0].size <= sizes[1].size and sum(r.size for r in sizes) == len(rows)


def test_gaussian_mixture_laws(spark, sf001):
    rows = m.feature_gaussian_mixture(spark, sf001).collect()
    assert math.isclose(sum(r.weight for r in rows), 1.0, abs_tol=1e-9)
    for r in rows:
        cov = np.array(r.covariance).reshape(4, 4)
        assert np.allclose(cov, cov.T) and (np.linalg.eigvalsh(cov) > 0).all()


def test_power_iteration_laws(spark, sf001):
    assigned = m.plot_power_iteration(spark, sf001)
    edges = m.plot_similarity_graph(spark, sf001)
    vertices = {r[0] for r in edges.select("src").union(edges.select("dst")).distinct().collect()}
    got = assigned.collect()
    assert len(got) == len(vertices) and {r.sample_id for r in got} == vertices
    assert all(0 <= r.cluster <= 9 for r in got)
    members = m.pic_cluster_members(spark, sf001).collect()
    assert sum(r.size for r in members) == len(got)
    listed = [int(x) for r in members for x in r.members.strip("[]").split(",")]
    assert sorted(listed) == sorted(vertices)


def test_libsvm_round_trip(spark, sf001):
    back = sorted((r.label, tuple(r.features)) for r in m.measurement_libsvm_export(spark, sf001).collect())
    want = sorted((r.label, tuple(r.features)) for r in m.examples(spark, sf001).collect())
    assert back == want


def test_examples_quarantine_unknown_species(spark):
    from tidewater.sources.records import measurement_examples

    rows = [(1, "p", 1.0, 2.0, 3.0, 4.0, "alba", 1.0), (2, "p", 1.0, 2.0, 3.0, 4.0, " Alba", 1.0), (3, "p", None, 2.0, 3.0, 4.0, "borea", 1.0), (4, "p", float("nan"), 2.0, 3.0, 4.0, "cintra", 1.0)]
    df = spark.createDataFrame(rows, "sample_id long, plot string, x1 double, x2 double, x3 double, x4 double, species string, target double")
    got = {r.sample_id: (r.label, r.reason) for r in measurement_examples(df).collect()}
    assert got == {1: (0.0, None), 2: (None, "species"), 3: (1.0, "features"), 4: (2.0, "features")}
    assert df.filter(F.col("species") == "alba").count() == 1


def test_sliced_pairs_equal_brute_force_with_a_hot_block(spark):
    from itertools import combinations

    from tidewater.operators.transforms import unordered_pairs

    rows = [(i, "hot") for i in range(40)] + [(100 + i, f"p{i % 3}") for i in range(9)] + [(500, "alone")]
    df = spark.createDataFrame(rows, "id long, plot string")
    got = sorted((r.plot, r.id_a, r.id_b) for r in unordered_pairs(df, "id", "plot", slice_rows=7).collect())
    by_plot: dict[str, list[int]] = {}
    for i, p in rows:
        by_plot.setdefault(p, []).append(i)
    want = sorted((p, a, b) for p, ids in by_plot.items() for a, b in combinations(sorted(ids), 2))
    assert got == want
    assert sum(1 for g in got if g[0] == "hot") == 40 * 39 // 2


def test_tree_rules_reproduce_the_model(spark, sf001):
    from tidewater.models import trees

    data = m.with_split(m.examples(spark, sf001))
    model = trees.fit_tree_classifier(data.filter(F.col("bucket") < 80), max_depth=5, max_bins=4)
    rules = trees.tree_rules(model, ["x1", "x2", "x3", "x4"])
    points = trees.predict(model, data).select(
        "sample_id", "prediction", *[F.col("features")[i].alias(f"x{i + 1}") for i in range(4)]
    )
    hits = F.array(*[F.when(F.expr(rule), F.lit(pred)) for _, _, rule, pred in rules])
    checked = points.select("prediction", F.filter(hits, lambda x: x.isNotNull()).alias("hit")).collect()
    assert all(len(r.hit) == 1 and r.hit[0] == r.prediction for r in checked)
    assert len(m.species_tree_rules(spark, sf001).collect()) == len(rules)


@pytest.mark.parametrize("most", [10_000, 15])
def test_power_iteration_follows_the_similarities_within_groups(spark, monkeypatch, most):
    monkeypatch.setattr(clustering, "GROUP_POINTS", most)
    monkeypatch.setattr(clustering, "BLOCK_POINTS", 7)
    rng = np.random.default_rng(9)
    groups = {"a": rng.normal(size=(40, 2)), "b": rng.normal(size=(12, 2)) * 0.1, "alone": rng.normal(size=(1, 2)), None: rng.normal(size=(3, 2))}
    rows, expected = [], {}
    for name, own in groups.items():
        ids = range(len(rows), len(rows) + len(own))
        rows += [(i, name, x.tolist()) for i, x in zip(ids, own, strict=True)]
        if name in ("a", "b"):
            weights = np.exp(-((own[:, None] - own) ** 2).sum(2) / 2) * (1 - np.eye(len(own)))
            value = degree = weights.sum(1)
            for _ in range(3):
                value = weights @ value / degree
            expected |= dict(zip(ids, value.tolist(), strict=True))
    table = spark.createDataFrame(rows, "sample long, plot string, features array<double>")
    got = {r["sample"]: r.cluster for r in clustering.power_iteration(table, "plot", "sample", k=2, max_iter=3).collect()}
    assert got.keys() == expected.keys()
    # One-dimensional clusters are two runs of the sorted values.
    ordered = [got[i] for i in sorted(expected, key=expected.get)]
    assert sum(a != b for a, b in zip(ordered, ordered[1:], strict=False)) == 1

"""Value histories, regression effects and association rules against plain computations."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.models.linear import linear_effects
from tidewater.models.rules import association_rules
from tidewater.operators.history import value_periods
from tidewater.plans import cells, measurements, ratings


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cell_history_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(cells.cell_value_history(spark, folder).collect(), duckdb_rows(folder, cells.CELL_VALUE_HISTORY_SQL))


@pytest.mark.parametrize("key_rows", [1, 3, 7])
def test_busy_keys_are_cut_without_a_trace(spark, key_rows):
    rng = np.random.RandomState(key_rows)
    rows = [(int(k), str(rng.randint(2)), int(v)) for k, size in ((0, 90), (1, 5), (2, 1)) for v in rng.choice(1000, size, False)]
    writes = spark.createDataFrame(rows, "k int, value string, version bigint")
    whole = value_periods(writes, ["k"]).collect()
    assert_same_rows(value_periods(writes, ["k"], key_rows=key_rows).collect(), whole)
    assert sum(r["writes"] for r in whole) == len(rows)
    assert [r["to_version"] for r in whole].count(None) == 3


def test_effects_match_least_squares(spark, sf001):
    found = measurements.target_feature_effects(spark, sf001).collect()
    rows = measurements.regression_examples(spark, sf001).collect()
    x = np.array([[1.0, *r["features"]] for r in rows])
    y = np.array([r["label"] for r in rows])
    b, squares, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * squares[0] / (len(y) - 5))
    assert [r["term"] for r in found] == ["intercept", "x1", "x2", "x3", "x4"]
    np.testing.assert_allclose([r["coefficient"] for r in found], b, rtol=1e-8)
    np.testing.assert_allclose([r["std_error"] for r in found], errors, rtol=1e-8)
    np.testing.assert_allclose([r["t_value"] for r in found], b / errors, rtol=1e-8)


def test_effects_of_dependent_features_or_few_rows_are_null(spark):
    rows = spark.range(20).select(F.array(F.col("id") * 1.0, F.col("id") * 2.0).alias("features"), F.rand(1).alias("label"))
    for examples in (rows, rows.limit(2), rows.limit(0)):
        effects, report = linear_effects(examples, ["a", "b"])
        assert [tuple(r) for r in effects.collect()] == [(t, None, None, None) for t in ("intercept", "a", "b")]
        assert report.first()["explained"] is None


def test_rules_match_counting_every_set(spark):
    rng = np.random.RandomState(3)
    baskets = [sorted(int(i) for i in np.flatnonzero(rng.rand(7) < (0.7 if u % 3 else 0.2))) for u in range(60)]
    baskets += [[]] * 5
    found = association_rules(spark.createDataFrame([(b,) for b in baskets], "items array<bigint>"), least=10, share=0.2)
    count = {s: sum(set(s) <= set(b) for b in baskets) for k in range(1, 8) for s in combinations(range(7), k)}
    expected = []
    for s, users in count.items():
        if len(s) > 1 and users >= 13:  # a fifth of 65
            for then in s:
                given = tuple(i for i in s if i != then)
                confidence = users / count[given]
                expected.append((list(given), then, users, confidence, confidence / (count[(then,)] / 65)))
    assert max(len(r[0]) for r in expected) > 1
    assert_same_rows(found.collect(), expected)


def test_item_rules_on_given_ratings(spark, sf0001):
    rules = ratings.item_association_rules(spark, sf0001)
    assert rules.columns == ["if_items", "then_item", "users", "confidence", "lift"]
    assert rules.filter("confidence > 1 OR users < 10").count() == 0

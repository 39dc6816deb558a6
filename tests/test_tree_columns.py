"""Trees as expressions predict what the fitted models predict."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import plan_text
from tidewater.models import trees


@pytest.fixture(scope="module")
def examples(spark):
    part = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(200)) / 100 - 1 for i in range(4)]
    rows = spark.range(3000).select("id", F.array(*part).alias("features"))
    label = F.when(F.expr("features[0] + features[1] > 0.3"), 2.0).when(F.expr("features[2] > features[3]"), 1.0).otherwise(0.0)
    return rows.withColumn("label", label).cache()


def fits(train):
    return {
        "class tree": trees.fit_tree_classifier(train, max_depth=5, max_bins=32),
        "value tree": trees.fit_tree_regressor(train),
        "value forest": trees.fit_forest_regressor(train),
        "root only": trees.fit_tree_classifier(train.filter("label = 1")),
    }


def test_predictions_equal_the_model_and_need_none(examples):
    odd = examples.withColumn("features", F.when(F.col("id") % 7 == 0, F.expr("transform(features, (x, i) -> if(i = id % 4, double('NaN'), x))")).otherwise(F.col("features")))
    for name, model in fits(examples).items():
        scored = trees.predict(model, odd, "p")
        both = trees.predict_by_model(model, scored, "q")
        assert both.filter("NOT p <=> q").count() == 0, name
        assert "UDF" not in plan_text(scored), name
        assert scored.columns == [*odd.columns, "p"]


def test_votes_do_not_depend_on_how_trees_are_scored(examples, monkeypatch):
    forest = trees.fit_forest_classifier(examples)
    short = trees.majority_vote(forest, examples).collect()
    monkeypatch.setattr(trees, "EXPRESSION_NODES", 0)
    assert short == trees.majority_vote(forest, examples).collect()
    assert len({r["prediction"] for r in short}) == 3

"""Search among thousands of centres agrees with measuring every distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.models import clustering
from tidewater.models.nearest import Centres
from tidewater.plans import measurements as m


def brute(points, centres):
    distance = np.zeros((len(points), len(centres)))
    for j in range(points.shape[1]):
        distance += (points[:, j, None] - centres[None, :, j]) ** 2
    return distance.min(1), distance.argmin(1)


def test_nearest_of_5000_centres_with_ties():
    rng = np.random.RandomState(1)
    centres = rng.randint(0, 40, (5000, 3)) / 4  # a coarse grid, so that many centres are equal or equally far
    points = np.concatenate([rng.randint(0, 80, (2000, 3)) / 8, rng.normal(5, 3, (2000, 3)), centres[:50] + 1e-9])
    distance, index = Centres(centres).nearest(points)
    expected = brute(points, centres)
    assert (distance == expected[0]).all()
    assert (index == expected[1]).all()


def test_far_groups_are_left_out():
    rng = np.random.RandomState(2)
    middles = rng.normal(0, 100, (70, 4))
    centres = np.repeat(middles, 70, 0) + rng.normal(0, 1, (4900, 4))
    points = middles[rng.randint(0, 70, 5000)] + rng.normal(0, 1, (5000, 4))
    search = Centres(centres)
    assert (search.nearest(points)[1] == brute(points, centres)[1]).all()
    assert search.compared < 0.3 * len(points) * len(centres)


def test_many_centres_give_what_few_do(spark, monkeypatch):
    centres = [[float(i % 7), float(i % 5)] for i in range(40)]
    rows = [(0, [1.0, 1.0]), (1, [2.5, 3.5]), (2, [float("nan"), 0.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 1.0])]
    points = spark.createDataFrame(rows, "id int, features array<double>")
    few = clustering.assign_nearest(points, centres).orderBy("id").collect()
    monkeypatch.setattr(clustering, "EXPRESSION_CENTRES", 0)
    many = clustering.assign_nearest(points, centres).orderBy("id").collect()
    assert str(few) == str(many)


def test_codes_are_bytes_with_small_errors(spark, sf001):
    coded = m.feature_codebook(spark, sf001)
    spread = m.points(spark, sf001).select(F.inline(F.transform("features", lambda x: F.struct(x.alias("x")))))
    row = coded.agg(F.min("code"), F.max("code"), F.countDistinct("code"), F.avg("distance2")).first()
    assert 0 <= row[0] and row[1] < 256 and row[2] > 100
    assert row[3] < 0.1 * spread.agg(F.var_pop("x")).first()[0]

"""Saved models, recommendations, and jobs that read text files, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.models.clustering import mixture_shares
from tidewater.models.recommend import fit_als, load_factorisation, predict_pairs, save_factorisation, top_unrated_items
from tidewater.plans import people, ratings, timed
from tidewater.session import new_work_dir
from tidewater.sources.files import read_ratings, write_csv, write_lines


@pytest.mark.parametrize("above", [0, 5_000_000_000])
def test_reloaded_factorisation_scores_alike_and_recommends_the_best(spark, monkeypatch, above):
    monkeypatch.setattr("tidewater.models.recommend.IDS_PER_BLOCK", 5)  # several blocks
    rows = [(above + u, above + i, float((u * i) % 5 + 1)) for u in range(12) for i in range(14) if (u + i) % 3]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    fact, path = fit_als(df, rank=3, max_iter=4), new_work_dir(spark, "test_factors")
    save_factorisation(fact, path)
    every = spark.createDataFrame([(above + u, above + i) for u in range(12) for i in range(14)], "user_id long, item_id long")
    before, after = ({(r.user_id, r.item_id): r.prediction for r in predict_pairs(f, every).collect()} for f in (fact, load_factorisation(spark, path)))
    assert before == after
    rated = {r[:2] for r in rows}
    got = {(r.user_id, r["rank"]): (r.item_id, r.score) for r in top_unrated_items(fact, df, 3).collect()}
    for u in range(above, above + 12):
        best = sorted((-s, i) for (v, i), s in before.items() if v == u and (v, i) not in rated)[:3]
        assert [got[u, k + 1] for k in range(3)] == [(i, pytest.approx(-s, abs=1e-5)) for s, i in best]


def test_three_field_ratings(spark):
    path = new_work_dir(spark, "test_ratings")
    write_lines(spark.createDataFrame([(x,) for x in ("1,2,4.5", " 1 , 3 , 5 ", "1,2,4.5,7", "1,2,9", "")], "line string"), path)
    got = {r.line: (r.ok, r.rating, r.reason) for r in read_ratings(spark, path, sep=",", timed=False).collect()}
    assert got["1,2,4.5"] == (True, 4.5, None) and got[" 1 , 3 , 5 "][0]
    assert [got[x][2] for x in ("1,2,4.5,7", "1,2,9", "")] == ["field_count", "rating_range", "empty"]


def test_typed_jobs_accept_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert ratings.rating_lines_typed(spark, str(tmp_path)).collect() == []


def test_csv_by_date_keeps_texts_and_replaces_the_table(spark):
    rows = [(" 2025-03-04 10:00", "a\"b,c", "1,5 ", None), ("2025/03/04 1", "d\\", "", "x"), (None, "e", "f", "g"), ("2025-03-05", "h", "i", "j")]
    df = spark.createDataFrame(rows, "time string, device string, metric string, reading string").repartition(2)
    path, table = new_work_dir(spark, "test_csv"), new_work_dir(spark, "test_by_date")
    write_csv(df, path, header=True)
    expected = sorted((*(v or None for v in r), r[0] and r[0][:10]) for r in rows if r[0]) + [(None, "e", "f", "g", None)]
    for _ in range(2):
        got = [tuple(r) for r in timed.load_csv_by_date(spark, path, table).collect()]
        assert sorted(got, key=lambda r: (r[0] is None, r)) == expected


def test_people_of_two_sources(spark):
    path = new_work_dir(spark, "test_people")
    write_lines(spark.createDataFrame([(x,) for x in (" Ann , 31", "Bo, ", "Name, AGE", "a, b, 3", "Cy,-4")], "line string"), path)
    json = spark.createDataFrame([('{"age": 5, "city": "X", "name": "Di"}',), ("{",)], "line string")
    got = {tuple(r) for r in people.people_combined(spark, path, json).collect()}
    assert got == {(" Ann ", 31, "text"), ("Bo", None, "text"), ("Cy", -4, "text"), ("Di", 5, "json")}


def test_mixture_shares_far_from_all_components(spark):
    class Normal:
        def __init__(self, mean, cov):
            self.mean, self.cov = mean, type("", (), {"toArray": lambda _: np.array(cov)})()

    class Model:
        weights = [0.25, 0.75]
        gaussians = [Normal([0.0, 0.0], [[1.0, 0.5], [0.5, 2.0]]), Normal([3.0, 1.0], [[1.0, 0.0], [0.0, 1.0]])]

    points = [[0.0, 0.0], [1.5, 0.7], [200.0, -300.0]]
    df = spark.createDataFrame([(p,) for p in points], "features array<double>")
    got = [r[0] for r in df.select(mixture_shares(Model, F.col("features"))).collect()]
    for p, shares in zip(points, got, strict=True):
        logs = []
        for w, g in zip(Model.weights, Model.gaussians, strict=True):
            off, cov = np.array(p) - g.mean, g.cov.toArray()
            logs.append(np.log(w) - np.log(np.linalg.det(cov)) / 2 - off @ np.linalg.inv(cov) @ off / 2)
        expected = np.exp(np.array(logs) - max(logs))
        assert np.allclose(shares, expected / expected.sum(), atol=1e-9)

"""Rating-line jobs: parser rules on hand-made lines, whole-table runs against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.plans import ratings
from tidewater.sources.records import parse_rating_lines


def test_parser_rules_on_odd_lines(spark):
    lines = [
        "1::2::4::1700000000",
        "1::2::4.0::1700000000\r",
        " 3 :: 4 :: 0.5 :: 0 ",
        "",
        "1::2::::5",
        "1::2::abc::5",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::5.5::1",
        "1::2::0::1",
        "x::2::3::1",
        "1::2::3::1.5",
        "99999999999::2::3::1",
        "1::2::3::1\r\r",
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.line: r for r in parse_rating_lines(df).collect()}
    assert got["1::2::4::1700000000"].reason is None
    assert got["1::2::4::1700000000"].rated_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got["1::2::4.0::1700000000\r"].rating == 4.0 and got["1::2::4.0::1700000000\r"].reason is None
    assert got[" 3 :: 4 :: 0.5 :: 0 "].reason is None
    assert got[""].reason == "empty"
    assert got["1::2::::5"].reason == "rating"
    assert got["1::2::abc::5"].reason == "rating"
    assert got["1::2::3"].reason == "field_count"
    assert got["1::2::3::4::5"].reason == "field_count"
    assert got["1::2::5.5::1"].reason == "rating_range"
    assert got["1::2::0::1"].reason == "rating_range"
    assert got["x::2::3::1"].reason == "user"
    assert got["1::2::3::1.5"].reason == "ts"
    assert got["99999999999::2::3::1"].user_id == 99999999999
    assert got["1::2::3::1\r\r"].reason == "ts"


@pytest.mark.parametrize(
    "job,sql",
    [
        (ratings.rating_value_counts, ratings.RATING_VALUE_COUNTS_SQL),
        (ratings.rating_ranked_counts, ratings.RATING_RANKED_COUNTS_SQL),
        (ratings.ratings_at_least_four, ratings.RATINGS_AT_LEAST_FOUR_SQL),
        (ratings.top_rated_items, ratings.TOP_RATED_ITEMS_SQL),
        (ratings.rating_hash_sample, ratings.RATING_HASH_SAMPLE_SQL),
        (ratings.rating_lines_typed, ratings.RATING_LINES_TYPED_SQL),
        (ratings.rating_latest_merge, ratings.RATING_LATEST_MERGE_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_quarantine_and_typed_cover_all_lines(spark, odd):
    from tidewater.session import new_work_dir

    out = new_work_dir(spark, "test_rating_split")
    typed = ratings.rating_lines_typed(spark, odd, out).count()
    bad = ratings.rating_quarantine(spark, out).count()
    assert typed + bad == ratings.rating_lines(spark, odd).count()


def test_distinct_users_within_bounds(spark, sf001):
    got = {r.item_id: r.approx_users for r in ratings.item_distinct_users_approx(spark, sf001).collect()}
    exact = dict(duckdb_rows(sf001, f"SELECT item_id, count(DISTINCT user_id) FROM ({ratings.VALID_RATINGS_SQL}) GROUP BY item_id"))
    assert got.keys() == exact.keys()
    errs = []
    for k, e in exact.items():
        if e <= 100:
            assert got[k] == e
        assert abs(got[k] - e) <= 0.06 * e
        errs.append(abs(got[k] - e) / e)
    assert sum(errs) / len(errs) <= 0.015


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.item_id: r for r in ratings.item_rating_quantiles_approx(spark, sf001).collect()}
    values = {}
    for item, rating in duckdb_rows(sf001, f"SELECT item_id, rating FROM ({ratings.VALID_RATINGS_SQL})"):
        values.setdefault(item, []).append(rating)
    assert got.keys() == values.keys()
    for item, vals in values.items():
        n = len(vals)
        assert got[item].n == n
        for q, v in ((0.5, got[item].p50), (0.9, got[item].p90)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_merge_is_order_independent_and_idempotent(spark):
    rows = [(1, 1, 3.0, 100), (1, 1, 4.0, 200), (1, 1, 2.0, 200), (2, 1, 5.0, 50)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").select(
        "user_id", "item_id", "rating", F.timestamp_seconds("ts").alias("rated_at")
    )
    a = ratings.latest_per_pair(df.limit(2))
    b = ratings.latest_per_pair(df.subtract(df.limit(2)))
    ab = ratings.merge_latest(a, b).select("user_id", "item_id", "rating", "rated_at").collect()
    ba = ratings.merge_latest(b, a).select("user_id", "item_id", "rating", "rated_at").collect()
    assert sorted(ab) == sorted(ba)
    got = {(r.user_id, r.item_id): r.rating for r in ab}
    assert got == {(1, 1): 4.0, (2, 1): 5.0}


def test_upsert_skips_reapplied_batches(spark):
    from tidewater.session import new_work_dir

    table = new_work_dir(spark, "test_upsert")

    def batch(rows):
        return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").select(
            "user_id", "item_id", "rating", F.timestamp_seconds("ts").alias("rated_at")
        )

    first = batch([(1, 1, 3.0, 100), (2, 2, 4.0, 100)])
    ratings.upsert_latest(spark, table, first, batch_id=1)
    again = ratings.upsert_latest(spark, table, first, batch_id=1)
    assert sorted((r.user_id, r.item_id, r.rating, r.lines) for r in again.collect()) == [(1, 1, 3.0, 1), (2, 2, 4.0, 1)]
    later = ratings.upsert_latest(spark, table, batch([(1, 1, 5.0, 200), (2, 2, 1.0, 50)]), batch_id=2)
    assert sorted((r.user_id, r.item_id, r.rating, r.lines) for r in later.collect()) == [(1, 1, 5.0, 2), (2, 2, 4.0, 2)]

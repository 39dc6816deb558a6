"""Late and repeated batches, tables stored as folders, and records that only look well formed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.operators.sketches import approx_distinct_per_key
from tidewater.plans import people, ratings
from tidewater.session import new_work_dir, read_table
from tidewater.sources.cells import cells_put, read_cells
from tidewater.sources.files import copy_dataset, file_inventory
from tidewater.sources.records import parse_person_json, parse_utc_time
from tidewater.streaming import jobs


def test_stream_reads_a_folder_of_part_files(spark, sf0001):
    folder = new_work_dir(spark, "test_parts")
    lines = read_table(spark, sf0001, "rating_lines")
    lines.repartition(4).write.parquet(f"{folder}/rating_lines.parquet")
    expected = sorted(map(tuple, jobs.rating_stream_item_counts(spark, sf0001).collect()))
    run = new_work_dir(spark, "test_parts_run")
    assert expected and sorted(map(tuple, jobs.rating_stream_item_counts(spark, folder, run=run).collect())) == expected
    lines.limit(50).write.mode("append").parquet(f"{folder}/rating_lines.parquet")
    more = jobs.rating_stream_item_counts(spark, folder, run=run)
    both = ratings.valid_rating_rows(spark, folder).count()
    assert more.agg(F.sum(more.columns[1])).first()[0] == both


def test_merge_counts_every_batch_once_in_any_order(spark):
    def batch(*rows):
        at = dt.datetime(2025, 5, 1)
        typed = [(u, i, r, at + dt.timedelta(hours=h)) for u, i, r, h in rows]
        return spark.createDataFrame(typed, "user_id long, item_id long, rating double, rated_at timestamp")

    batches = {1: batch((1, 1, 2.0, 5), (2, 1, 4.0, 1)), 2: batch((1, 1, 3.0, 2), (3, 3, 1.0, 1))}
    results = []
    for order in ((1, 2), (2, 1, 2, 1)):
        table = new_work_dir(spark, "test_merge")
        for number in order:
            merged = ratings.upsert_latest(spark, table, batches[number], batch_id=number)
        results.append(sorted(map(tuple, merged.collect())))
    assert results[0] == results[1] and len(results[0]) == 3


def test_retried_cells_are_stored_once(spark):
    store = new_work_dir(spark, "test_retry")
    rows = [("k1", "cf1", "c1", "a", 1), ("k1", "cf1", "c1", "b", 2), ("k2", "cf1", "c1", None, 3)]
    writes = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    for _ in range(2):
        cells_put(writes, store)
    assert read_cells(spark, store).count() == 2


def test_inventory_skips_underscore_names_at_any_depth(spark, tmp_path):
    root = tmp_path / "_root"
    for name in ("a.txt", "_x=1/f.txt", "_y=z.txt", "b/_c/d.txt", "b/e_f.txt"):
        os.makedirs((root / name).parent, exist_ok=True)
        (root / name).write_text("x")
    found = {r.path.split("/_root/")[1] for r in file_inventory(spark, str(root)).collect()}
    assert found == {"a.txt", "b/e_f.txt"}


def test_json_object_that_repeats_a_key_is_a_record(spark):
    lines = ['{"name":"a","age":1,"age":2}', '{"city":"x","city":"y","name":"b"}', '{"name":"a","name":"b"} trailing', '{"name":"a","name":"b"']
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.name, r.age, r.ok) for r in parse_person_json(table).collect()]
    assert got == [("a", 2, True), ("b", None, True), (None, None, False), (None, None, False)]


def test_json_line_holds_one_object_only(spark):
    lines = ['{"name":"a","age":1}', ' {"name":"b"} ', '{"name":"a"} trailing', '{"name":"a"} {"name":"b"}', '{"name":"a"},{"name":"b"}', "[1]", ""]
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.ok for r in parse_person_json(table).collect()] == [True, True, False, False, False, False, False]


def test_sixtieth_second_is_no_time(spark):
    table = spark.createDataFrame([("2025-03-04 23:59:60",), ("2025-03-04 23:59:59",)], "time string")
    assert [r[0] for r in table.select(parse_utc_time(F.col("time"))[1]).collect()] == [None, dt.date(2025, 3, 4)]


def test_age_report_names_missing_ages(spark, sf001):
    report = new_work_dir(spark, "test_report")
    people.address_average_age(spark, sf001, report=report)
    rows = read_table(spark, sf001, "person_rows")
    found = spark.read.parquet(report)
    assert found.filter("age_text IS NULL").count() == rows.filter("age IS NULL").count() > 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, None), (130, 129), (130, 129)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 131), 100), 200: 200}


def test_activity_deciles_equal_reference(spark, sf001):
    got = ratings.rating_user_activity_deciles(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, ratings.RATING_USER_ACTIVITY_DECILES_SQL))


def test_distinct_estimate_of_a_hot_key(spark):
    hot = spark.range(60_000).selectExpr("1L AS item", "id % 30000 AS user")
    rare = spark.range(500).selectExpr("2 + id % 5 AS item", "id AS user")
    got = dict(map(tuple, approx_distinct_per_key(hot.unionByName(rare), "item", "user").collect()))
    assert abs(got.pop(1) - 30_000) <= 0.06 * 30_000
    assert got == dict.fromkeys(range(2, 7), 100)


@pytest.mark.parametrize("line", ['{"name":"a"}],[1', '{"name":"a"}},{"x":1', '{"name":"a"},"b":1', '{"name":"a"} {"name":"b"}', '{"name":"a","name":"b"}],[1'])
def test_text_that_closes_the_record_around_it_is_malformed(spark, line):
    # Made-up lines, each a record followed by text that would fit a list or an object around it.
    assert parse_person_json(spark.createDataFrame([(line,)], "line string")).first().ok is False

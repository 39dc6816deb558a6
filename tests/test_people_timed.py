"""Person and timed-row jobs: typing rules on hand-made rows, whole tables against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.plans import people, timed
from tidewater.sources.records import parse_person_json, parse_timed_rows, type_person_rows


def test_person_typing_rules(spark):
    rows = [
        ("ID", "Name", "ADDRESS", "AGE"),
        ("0001", "a", "X", " 7"),
        ("0002", "b", None, None),
        ("0003", "c", "x", "n/a"),
        ("0004", "d", "X ", "-1"),
        ("0005", "e", "X", "12.5"),
        ("0006", "f", "X", "3e1"),
        ("0007", "g", "X", ""),
    ]
    df = spark.createDataFrame(rows, "id string, name string, address string, age string")
    got = {r.id: (r.age, r.reason) for r in type_person_rows(df).collect()}
    assert "ID" not in got
    assert got["0001"] == (7, None)
    assert got["0002"] == (None, None)
    assert got["0003"] == (None, "age")
    assert got["0004"] == (-1, None)
    assert got["0005"][1] == got["0006"][1] == got["0007"][1] == "age"


def test_json_records(spark):
    # Made-up records for the test.
    lines = ['{"name":"a","age":27}', '{"name": "b", "age": "27"}', '{"age":3,"name":"c\\u00e9","city":"Q"}', '{"name":"d","age":null}', '{"name":"e","ag', "", "[1]", '{"name":"f","age":2.5}']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.line: (r.name, r.age, r.reason) for r in parse_person_json(df).collect()}
    assert got[lines[0]] == ("a", 27, None)
    assert got[lines[1]] == ("b", None, None)
    assert got[lines[2]] == ("cé", 3, None)
    assert got[lines[3]] == ("d", None, None)
    assert got[lines[4]][2] == "malformed"
    assert got[""][2] == "empty"
    assert got["[1]"][2] == "not_object"
    assert got[lines[7]] == ("f", None, None)


def test_time_layouts_are_utc(spark):
    rows = [
        ("2025-03-04 10:11:12", "d", "temp", "1.5"),
        (" 2025-03-04T23:59:59.250Z", "d", "temp", "NaN"),
        ("2025/03/05 00:00:00", "d", "temp", " 2 "),
        ("2025-02-30 00:00:00", "d", "temp", "1,5"),
        (None, "d", "temp", "3"),
        ("2025-03-04", "d", "temp", "-4.25"),
    ]
    df = spark.createDataFrame(rows, "time string, device string, metric string, reading string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [(r.day, r.value, r.reason) for r in parse_timed_rows(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == (dt.date(2025, 3, 4), 1.5, None)
    assert got[1] == (dt.date(2025, 3, 4), None, None)
    assert got[2] == (dt.date(2025, 3, 5), 2.0, None)
    assert got[3][2] == got[4][2] == got[5][2] == "time"
    assert got[3][1] is None and got[5][1] == -4.25


@pytest.mark.parametrize(
    "job,sql",
    [
        (people.person_rows_typed, people.PERSON_ROWS_TYPED_SQL),
        (people.address_average_age, people.ADDRESS_AVERAGE_AGE_SQL),
        (people.overall_average_age, people.OVERALL_AVERAGE_AGE_SQL),
        (people.people_teen_query, people.PEOPLE_TEEN_QUERY_SQL),
        (people.people_global_view_query, people.PEOPLE_TEEN_QUERY_SQL),
        (people.people_json_load, people.PEOPLE_JSON_LOAD_SQL),
        (people.person_update_by_key, people.PERSON_UPDATE_BY_KEY_SQL),
        (people.person_delete_matching, people.PERSON_DELETE_MATCHING_SQL),
        (people.person_named_strings, people.PERSON_NAMED_STRINGS_SQL),
        (people.person_row_maps, people.PERSON_ROW_MAPS_SQL),
        (people.person_age_expand, people.PERSON_AGE_EXPAND_SQL),
        (people.warehouse_person_table, people.WAREHOUSE_PERSON_TABLE_SQL),
        (timed.device_daily_readings, timed.DEVICE_DAILY_READINGS_SQL),
        (timed.timed_csv_transfer, timed.TIMED_CSV_TRANSFER_SQL),
        (timed.timed_append_first_token, timed.TIMED_APPEND_FIRST_TOKEN_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_global_view_refuses_existing_name_unless_replacing(spark, sf0001):
    people.people_global_view_query(spark, sf0001, view="people_once", replace=True)
    with pytest.raises(Exception):
        people.people_global_view_query(spark, sf0001, view="people_once", replace=False)


def test_reading_quantiles_within_rank_error(spark, sf001):
    got = {(r.device, r.metric): r for r in timed.device_reading_quantiles_approx(spark, sf001).collect()}
    vals = {}
    for d, m, v in duckdb_rows(sf001, f"SELECT device, metric, value FROM ({timed.PARSED_TIMED_SQL}) WHERE value IS NOT NULL"):
        vals.setdefault((d, m), []).append(v)
    assert got.keys() == vals.keys()
    for k, xs in vals.items():
        n = len(xs)
        assert got[k].n == n
        for q, v in ((0.05, got[k].p05), (0.5, got[k].p50), (0.95, got[k].p95)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_daily_readings_report_counts_unparsed_rows(spark, odd):
    from tidewater.session import new_work_dir

    out = new_work_dir(spark, "test_daily")
    summary = timed.device_daily_readings(spark, odd, out)
    report = spark.read.parquet(f"{out}/report").first()
    total = spark.read.parquet(f"{odd}/timed_rows.parquet").count()
    assert report.rows == total
    assert report.rows - report.unparsed_rows == summary.agg(F.sum("rows")).first()[0]

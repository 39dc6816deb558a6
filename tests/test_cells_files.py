"""Cell store and file jobs: worked examples, whole tables against DuckDB, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows, plan_text
from tidewater.plans import cells, files
from tidewater.session import new_work_dir
from tidewater.sources.cells import cells_from_columns, cells_put, cells_range_scan, cells_scan, read_cells


def _put_rows(spark):
    rows = [
        ("rowkey 1", "cf1", "c2", "a", 1),
        ("rowkey 1", "cf1", "c2", "a", 1),
        ("rowkey 1", "cf1", "c2", None, 5),
        ("rowkey 2", "cf1", "c2", "old", 1),
        ("rowkey 2", "cf1", "c2", "new", 3),
        ("rowkey 20", "cf1", "c1", "x", 2),
        ("rowkey 3", "cf2", "c2", "y", 2),
        ("rowkey 4", "cf1", "c2", "z", 2),
        ("rowkey 5", "cf1", "c2", "w", 2),
    ]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")


def test_store_scans_follow_wide_column_rules(spark):
    store = new_work_dir(spark, "test_cells")
    cells_put(_put_rows(spark), store)
    stored = read_cells(spark, store)
    assert stored.count() == 7  # null write dropped, retried write stored once
    latest = {r.row_key: r.value for r in cells_scan(stored, "cf1", "c1").collect()}
    assert latest == {"rowkey 1": None, "rowkey 2": None, "rowkey 20": "x", "rowkey 3": None, "rowkey 4": None, "rowkey 5": None}
    in_range = {r.row_key: r.value for r in cells_range_scan(stored, "rowkey 2", "rowkey 4", "cf1", "c2").collect()}
    assert in_range == {"rowkey 2": "new", "rowkey 20": None}


def test_range_scan_reaches_the_parquet_scan(spark):
    store = new_work_dir(spark, "test_cells_pushdown")
    cells_put(_put_rows(spark), store)
    plan = plan_text(cells_range_scan(read_cells(spark, store), "rowkey 2", "rowkey 4", "cf1", "c2"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(row_key,rowkey 2)" in plan and "LessThan(row_key,rowkey 4)" in plan


def test_cells_from_columns(spark):
    df = spark.createDataFrame([(1, "a", None, 10)], "k int, c1 string, c2 string, v long")
    got = cells_from_columns(df, "k", "cf1", ["c1", "c2"], "v").collect()
    assert [(r.row_key, r.family, r.qualifier, r.value, r.version) for r in got] == [("1", "cf1", "c1", "a", 10)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (cells.cells_put, cells.CELLS_PUT_SQL),
        (cells.cells_latest_scan, cells.CELLS_LATEST_SCAN_SQL),
        (cells.cells_range_scan, cells.CELLS_RANGE_SCAN_SQL),
        (files.copy_dataset, files.COPY_DATASET_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_reference_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_file_inventory_lists_every_data_file(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b").mkdir()
    (tmp_path / "a" / "b" / "x.txt").write_text("hello")
    (tmp_path / "y.txt").write_text("12")
    (tmp_path / "empty.txt").write_text("")
    (tmp_path / "_skip.txt").write_text("no")
    (tmp_path / ".hidden").mkdir()
    (tmp_path / ".hidden" / "z.txt").write_text("no")
    (tmp_path / "emptydir").mkdir()
    got = {r.path: r.length for r in files.file_inventory(spark, str(tmp_path)).collect()}
    assert got == {f"file:{tmp_path}/a/b/x.txt": 5, f"file:{tmp_path}/y.txt": 2}


def test_file_inventory_of_table_folder(spark, sf001):
    got = {r.path: r.length for r in files.file_inventory(spark, sf001).collect()}
    want = {f"file:{sf001}/{n}": os.path.getsize(os.path.join(sf001, n)) for n in os.listdir(sf001)}
    assert got == {k: v for k, v in want.items() if v > 0}


def test_copy_skips_existing_target_unless_overwriting(spark, sf0001):
    target = new_work_dir(spark, "test_copy")
    first = files.copy_dataset(spark, sf0001, target=target).count()
    again = files.copy_dataset(spark, sf0001, table="cell_puts", target=target)
    assert again.columns == ["line"] and again.count() == first
    replaced = files.copy_dataset(spark, sf0001, table="cell_puts", target=target, overwrite=True)
    assert "row_key" in replaced.columns


def test_text_and_csv_round_trips(spark, sf0001):
    from tidewater.sources import files as io

    target = new_work_dir(spark, "test_lines")
    # A text file cannot hold a line ending inside a line, so such lines are left out.
    df = spark.read.parquet(f"{sf0001}/rating_lines.parquet").filter(~F.col("line").rlike("[\\r\\n]") & (F.col("line") != ""))
    io.write_lines(df, target)
    back = io.read_lines(spark, target)
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in df.collect())
    csv_target = new_work_dir(spark, "test_csv")
    people = spark.read.parquet(f"{sf0001}/person_rows.parquet").filter(F.col("age").isNotNull())
    io.write_csv(people, csv_target, header=True)
    assert io.read_csv(spark, csv_target).count() == people.count()


def test_replacing_is_refused_outside_this_runs_folders(spark, tmp_path):
    import pytest as _pytest

    from tidewater.sources import files as io

    df = spark.createDataFrame([("a",)], "line string")
    outside = str(tmp_path / "kept")
    io.write_lines(df, outside)
    with _pytest.raises(ValueError):
        io.write_lines(df, outside, replace=True)
    assert [r.line for r in io.read_lines(spark, outside).collect()] == ["a"]
    mine = new_work_dir(spark, "test_replace")
    io.write_lines(df, mine)
    io.write_lines(spark.createDataFrame([("b",)], "line string"), mine, replace=True)
    assert [r.line for r in io.read_lines(spark, mine).collect()] == ["b"]

"""Streaming jobs: final tables equal the batch results, across restarts and replays."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.plans import ratings, text, timed
from tidewater.session import new_work_dir
from tidewater.streaming import jobs
from tidewater.streaming.sinks import BatchLog


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.rating_stream_ingest, ratings.RATING_LINES_TYPED_SQL),
        (jobs.rating_stream_item_counts, jobs.RATING_STREAM_ITEM_COUNTS_SQL),
        (jobs.rating_stream_hourly_windows, jobs.RATING_STREAM_HOURLY_WINDOWS_SQL),
        (jobs.cell_stream_upsert, jobs.CELL_STREAM_UPSERT_SQL),
        (jobs.text_stream_word_count, text.WORD_COUNT_SQL),
        (jobs.timed_stream_device_daily, timed.DEVICE_DAILY_READINGS_SQL),
    ],
)
def test_stream_results_equal_batch_results(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).collect(), duckdb_rows(odd, sql))


def _landing(spark, src_folder: str, table: str, parts: int) -> tuple[str, list]:
    """Cut one table into ``parts`` contiguous pieces in file order (arrival order), returned
    as (landing folder, piece frames)."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{src_folder}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    cuts = df.approxQuantile("_pos", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    pieces = [
        df.filter((F.col("_pos") > lo) & (F.col("_pos") <= hi)).drop("_pos")
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    return new_work_dir(spark, "landing"), pieces


def _drop_file(df, landing: str, table: str, i: int) -> None:
    # Each arriving file is written whole into its own folder, then exposed under the
    # table's file name by the glob filter of the stream reader.
    tmp = f"{landing}/_staging_{i}"
    df.coalesce(1).write.parquet(tmp)
    import glob
    import os
    import shutil

    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.makedirs(f"{landing}/arrival_{i}", exist_ok=True)
    shutil.copy(part, f"{landing}/arrival_{i}/{table}.parquet")


@pytest.mark.parametrize(
    "job,table,sql",
    [
        (jobs.rating_stream_item_counts, "rating_lines", jobs.RATING_STREAM_ITEM_COUNTS_SQL),
        (jobs.rating_stream_ingest, "rating_lines", ratings.RATING_LINES_TYPED_SQL),
        (jobs.timed_stream_device_daily, "timed_rows", timed.DEVICE_DAILY_READINGS_SQL),
        (jobs.cell_stream_upsert, "cell_puts", jobs.CELL_STREAM_UPSERT_SQL),
    ],
)
def test_restart_neither_loses_nor_doubles(spark, sf001, job, table, sql):
    landing, pieces = _landing(spark, sf001, table, 4)
    run = new_work_dir(spark, "restart")
    source = f"{landing}/*"
    for i, piece in enumerate(pieces[:2]):
        _drop_file(piece, landing, table, i)
    job(spark, source, run=run, max_files=1)
    for i, piece in enumerate(pieces[2:], start=2):
        _drop_file(piece, landing, table, i)
    job(spark, source, run=run, max_files=1)
    final = job(spark, source, run=run, max_files=1)  # nothing new: a rerun changes nothing
    assert_same_rows(final.collect(), duckdb_rows(sf001, sql))


def test_batch_log_writes_each_batch_once(spark):
    log = BatchLog(new_work_dir(spark, "test_log"))
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert log.write(df, 0) is True
    assert log.write(df, 0) is False
    assert log.write(df, 1) is True
    assert log.read(spark).count() == 2


def test_compacted_log_reads_the_same_current_rows(spark):
    from tidewater.streaming.sinks import latest_rows

    log = BatchLog(new_work_dir(spark, "test_compact"))
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    log.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    before = sorted(tuple(r) for r in latest_rows(log.read(spark), ["k"]).collect())
    assert log.compact(spark, ["k"]) == 1
    assert log.compact(spark, ["k"]) == 1  # nothing new to fold
    log.write(spark.createDataFrame([("b", 3)], "k string, v long"), 2)
    after = sorted(tuple(r) for r in latest_rows(log.read(spark), ["k"]).collect())
    assert before == [("a", 2), ("b", 1)] and after == [("a", 2), ("b", 3)]
    assert log.read(spark).count() == 3  # the snapshot's two rows and batch 2
    assert log.pending(spark) == 1
    assert log.compact_if_needed(spark, ["k"], after=1) is None
    assert log.compact_if_needed(spark, ["k"], after=0) == 2 and log.pending(spark) == 0

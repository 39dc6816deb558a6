"""Structured Streaming jobs over the raw tables read as streams of arriving files.

Every job keeps a checkpoint and can be stopped and restarted from it:

* Ingest writes through Spark's file sink, whose commit log gives exactly-once output.
* Running totals are Spark stateful aggregations in update mode; the changed keys of each
  micro-batch go to a :class:`~tidewater.streaming.sinks.BatchLog`, and the current table is
  the newest logged row per key.  Time-windowed totals carry a watermark, so window state
  older than the lateness allowance is dropped from the state store.
* The linkage counts also need a quarantine, so each micro-batch writes its invalid lines
  and its partial counts to batch logs; totals are the sum of the logged partial counts.

Each job function runs its query with ``availableNow`` (all data present, then stop) and
returns the resulting table; ``run`` folders default to a fresh folder of this run.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens
from tidewater.operators.linkage import linkage_score, totals_to_rates
from tidewater.models.trees import fit_forest_classifier, majority_vote, save_model
from tidewater.plans.measurements import present_or_zero
from tidewater.plans.ratings import VALID_RATINGS_SQL
from tidewater.session import new_work_dir, path_exists
from tidewater.sources.files import read_class_examples
from tidewater.sources.records import SPECIES_INDEX, features_present, parse_pair_lines, parse_rating_lines, parse_timed_rows
from tidewater.streaming.sinks import BatchLog, latest_rows, read_stream_table, running_totals

RATING_SCHEMA = "line string"
PAIR_SCHEMA = "block string, line string"
TEXT_SCHEMA = "doc_name string, line_no int, line string"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
TIMED_SCHEMA = "time string, device string, metric string, reading string"

MEASUREMENT_SCHEMA = "sample_id bigint, plot string, x1 double, x2 double, x3 double, x4 double, species string, target double"

RATING_LATENESS = "7 days"
TIMED_LATENESS = "3 days"


def _run(writer, checkpoint: str, timeout: float | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


# Micro-batches an update log may hold outside a snapshot before a job compacts it.
COMPACT_AFTER_BATCHES = 100


def _update_to_log(agg: DataFrame, log: BatchLog, checkpoint: str, keys: list[str]) -> None:
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    _run(writer, checkpoint)
    log.compact_if_needed(agg.sparkSession, keys, COMPACT_AFTER_BATCHES)


# ------------------------------------------------------------------ ratings


def ingest_ratings(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Validate rating lines and append them to ``out``: typed rows under ``status=valid``,
    ``line`` and ``reason`` under ``status=quarantine``, exactly once."""
    parsed = parse_rating_lines(stream).withColumn(
        "status", F.when(F.col("ok"), F.lit("valid")).otherwise(F.lit("quarantine"))
    ).drop("ok")
    writer = parsed.writeStream.format("parquet").partitionBy("status").option("path", out).outputMode("append")
    _run(writer, checkpoint)


def rating_stream_ingest(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream rating lines into a typed table and a quarantine; returns the typed table."""
    run = run or new_work_dir(spark, "rating_stream_ingest")
    ingest_ratings(read_stream_table(spark, folder, "rating_lines", RATING_SCHEMA, max_files), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").filter(F.col("status") == "valid").select(
        "user_id", "item_id", "rating", "rated_at"
    )


def _valid_ratings(stream: DataFrame) -> DataFrame:
    return parse_rating_lines(stream).filter(F.col("ok"))


def rating_stream_item_counts(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count and mean rating per item over the rating stream."""
    run = run or new_work_dir(spark, "rating_stream_item_counts")
    log = BatchLog(f"{run}/log")
    stream = read_stream_table(spark, folder, "rating_lines", RATING_SCHEMA, max_files)
    agg = _valid_ratings(stream).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    _update_to_log(agg, log, f"{run}/checkpoint", ["item_id"])
    return latest_rows(log.read(spark, "item_id bigint, ratings bigint, mean_rating double"), ["item_id"])


def rating_stream_hourly_windows(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Valid ratings and their mean per item and hour of ``rated_at``, accepting lines up to
    seven days late; older window state is dropped by the watermark."""
    run = run or new_work_dir(spark, "rating_stream_hourly")
    log = BatchLog(f"{run}/log")
    stream = read_stream_table(spark, folder, "rating_lines", RATING_SCHEMA, max_files)
    agg = (
        _valid_ratings(stream)
        .withWatermark("rated_at", RATING_LATENESS)
        .groupBy("item_id", F.window("rated_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
        .select("item_id", F.col("window.start").alias("window_start"), "ratings", "mean_rating")
    )
    _update_to_log(agg, log, f"{run}/checkpoint", ["item_id", "window_start"])
    schema = "item_id bigint, window_start timestamp, ratings bigint, mean_rating double"
    return latest_rows(log.read(spark, schema), ["item_id", "window_start"])


# ------------------------------------------------------------------ cells


def cell_stream_upsert(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current value per cell from the stream of writes: the greatest-version non-null write.

    The state store holds one row per cell; a late write with a smaller version never
    replaces a stored one and a retried write changes nothing.
    """
    run = run or new_work_dir(spark, "cell_stream_upsert")
    log = BatchLog(f"{run}/log")
    stream = read_stream_table(spark, folder, "cell_puts", CELL_SCHEMA, max_files)
    agg = (
        stream.filter(F.col("value").isNotNull())
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
    )
    _update_to_log(agg, log, f"{run}/checkpoint", ["row_key", "family", "qualifier"])
    return latest_rows(log.read(spark, CELL_SCHEMA), ["row_key", "family", "qualifier"])


# ------------------------------------------------------------------ linkage


def pair_stream_threshold_counts(
    spark: SparkSession, folder: str, threshold: float = 3.0, run: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Linkage counts at ``threshold`` kept up to date over the stream of comparison lines.

    Each micro-batch logs its invalid lines (quarantine) and its partial counts; the
    result sums the logged partial counts and adds recall and specificity.
    """
    run = run or new_work_dir(spark, "pair_stream_threshold")
    quarantine, partials = BatchLog(f"{run}/quarantine"), BatchLog(f"{run}/partials")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = linkage_score(parse_pair_lines(batch)).persist()
        ok, m = F.col("ok"), F.col("matched")
        hit = F.col("score") >= F.lit(threshold)
        quarantine.write(parsed.filter(~ok).select("block", "line", "reason"), batch_id)
        partials.write(
            parsed.agg(
                F.count_if(ok & m).alias("matched"),
                F.count_if(ok & ~m).alias("unmatched"),
                F.count_if(ok & hit & m).alias("true_pos"),
                F.count_if(ok & hit & ~m).alias("false_pos"),
            ),
            batch_id,
        )
        parsed.unpersist()

    stream = read_stream_table(spark, folder, "pair_lines", PAIR_SCHEMA, max_files)
    _run(stream.writeStream.foreachBatch(per_batch), f"{run}/checkpoint")
    schema = "matched bigint, unmatched bigint, true_pos bigint, false_pos bigint"
    totals = partials.read(spark, schema).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("matched", "unmatched", "true_pos", "false_pos")]
    )
    return totals_to_rates(totals)


# ------------------------------------------------------------------ measurements


def species_stream_scores(
    spark: SparkSession, folder: str, examples: str, run: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Name the species of measurements that arrive as a stream: ``sample_id, species, predicted``.

    A forest is fitted once on text files of ``x1,x2,x3,x4,species`` lines and saved in ``run``; each
    start, the first included, loads it from there.  A row with a missing feature gets no name."""
    run = run or new_work_dir(spark, "species_stream_scores")
    names = list(SPECIES_INDEX)
    if not path_exists(spark, f"{run}/model/metadata/_SUCCESS"):
        save_model(fit_forest_classifier(read_class_examples(spark, examples, names)), f"{run}/model")
    model = RandomForestClassificationModel.load(f"{run}/model")
    stream = read_stream_table(spark, folder, "measurements", MEASUREMENT_SCHEMA, max_files)
    scored = majority_vote(model, stream.withColumn("features", present_or_zero()))
    name = F.when(features_present(), F.array(*map(F.lit, names))[F.col("prediction").cast("int")])
    named = scored.select("sample_id", "species", name.alias("predicted"))
    _run(named.writeStream.format("parquet").option("path", f"{run}/table").outputMode("append"), f"{run}/checkpoint")
    return spark.read.schema(named.schema).parquet(f"{run}/table")


# ------------------------------------------------------------------ text


def text_stream_word_count(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of every single-space token over the stream of text lines.

    The totals live in the stream's own state store and are read from there, so nothing else is
    written and a read costs the same however many micro-batches there were.
    """
    run = run or new_work_dir(spark, "text_stream_word_count")
    stream = read_stream_table(spark, folder, "text_lines", TEXT_SCHEMA, max_files)
    agg = stream.select(F.explode(space_tokens("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    _run(agg.writeStream.outputMode("update").format("noop"), f"{run}/checkpoint")
    return running_totals(spark, f"{run}/checkpoint", "word string, count bigint")


# ------------------------------------------------------------------ timed rows


def timed_stream_device_daily(spark: SparkSession, folder: str, run: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per device, metric and UTC day: rows and numeric reading summary over the stream,
    accepting rows up to three days late; older day state is dropped by the watermark."""
    run = run or new_work_dir(spark, "timed_stream_daily")
    log = BatchLog(f"{run}/log")
    stream = read_stream_table(spark, folder, "timed_rows", TIMED_SCHEMA, max_files)
    parsed = parse_timed_rows(stream).filter(F.col("ok"))
    day_start = F.col("day_window.start")
    agg = (
        parsed.withWatermark("event_time", TIMED_LATENESS)
        .groupBy("device", "metric", F.window("event_time", "1 day").alias("day_window"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("numeric"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select(
            "device",
            "metric",
            F.date_from_unix_date(F.floor(F.unix_seconds(day_start) / 86400).cast("int")).alias("day"),
            "rows",
            "numeric",
            "mean",
            "min",
            "max",
        )
    )
    _update_to_log(agg, log, f"{run}/checkpoint", ["device", "metric", "day"])
    schema = "device string, metric string, day date, rows bigint, numeric bigint, mean double, min double, max double"
    return latest_rows(log.read(spark, schema), ["device", "metric", "day"])


# Reference SQL (DuckDB) for the stream results that are not already stated by a batch job.
RATING_STREAM_ITEM_COUNTS_SQL = f"""
SELECT item_id, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating
FROM ({VALID_RATINGS_SQL}) GROUP BY item_id
"""

RATING_STREAM_HOURLY_WINDOWS_SQL = f"""
SELECT item_id, time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start, count(*)::BIGINT AS ratings,
       avg(rating) AS mean_rating
FROM ({VALID_RATINGS_SQL}) GROUP BY item_id, time_bucket(INTERVAL 1 HOUR, rated_at)
"""

CELL_STREAM_UPSERT_SQL = """
SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cell_puts WHERE value IS NOT NULL GROUP BY row_key, family, qualifier
"""

"""Jobs over ``timed_rows`` (device readings as strings: time, device, metric, reading).

Times come in three layouts and are read as UTC without depending on the session time
zone; readings are numeric only when they are plain decimals.  Per-device summaries are
partial aggregates, so the busiest device (several percent of all rows) sends one partial
row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import derive_date_text, first_token, join_fields
from tidewater.operators.sketches import approx_quantiles_per_key
from tidewater.session import new_work_dir, read_table
from tidewater.sources.files import read_csv, write_csv
from tidewater.sources.records import numeric_reading, parse_timed_rows
from tidewater.sources.versioned import replace_table

TIMED_COLUMNS = ("time", "device", "metric", "reading")


def timed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "timed_rows")


def daily_summary(parsed: DataFrame) -> DataFrame:
    """Per device, metric and UTC day: rows, numeric readings, and mean/min/max of them."""
    return parsed.groupBy("device", "metric", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("numeric"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def device_daily_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per device, metric and day: counts and numeric reading summary.

    Rows whose time is null or in no accepted layout are left out and counted in a side
    report.  One scan does both: the count is an observed metric of the summary's write
    (``<out>/summary``), and the one-row report (``<out>/report``: ``rows``,
    ``unparsed_rows``) is written from it.  Returns the summary as written.
    """
    out = out or new_work_dir(spark, "device_daily")
    parsed = parse_timed_rows(timed_rows(spark, folder))
    obs = Observation("unparsed_times")
    observed = parsed.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("ok")).alias("unparsed_rows")
    )
    daily_summary(observed.filter(F.col("ok"))).write.mode("errorifexists").parquet(f"{out}/summary")
    got = obs.get
    spark.createDataFrame([(got["rows"], got["unparsed_rows"])], "rows bigint, unparsed_rows bigint").write.mode(
        "errorifexists"
    ).parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/summary")


def device_reading_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and metric: exact count of numeric readings and approximate p05/p50/p95."""
    values = timed_rows(spark, folder).select("device", "metric", numeric_reading("reading").alias("value"))
    return approx_quantiles_per_key(
        values, ["device", "metric"], "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy=10000
    )


def with_text_date(rows: DataFrame) -> DataFrame:
    """Timed rows plus ``date``, the first ten characters of ``time`` (unparsed)."""
    return rows.select(*TIMED_COLUMNS, derive_date_text("time").alias("date"))


def timed_csv_transfer(spark: SparkSession, folder: str, target: str | None = None, replace: bool = True) -> DataFrame:
    """Add the text ``date`` and write the rows as headerless CSV to ``target``.

    With ``replace`` the target folder's earlier contents are replaced; that is only allowed
    for a folder that this process created, and by default ``target`` is a fresh one.
    Returns the rows written.
    """
    target = target or new_work_dir(spark, "timed_csv")
    out = with_text_date(timed_rows(spark, folder))
    write_csv(out, target, header=False, replace=replace)
    return out


def load_csv_by_date(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Load device readings from CSV files with headers into ``table``, stored by text ``date`` so
    that one day can be read alone.

    The rows replace the table's earlier ones, also those of an earlier run.  Every column is text,
    and empty text is null.  Returns the table as read back.
    """
    table = table or new_work_dir(spark, "timed_by_date")
    texts = read_csv(spark, path).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in TIMED_COLUMNS])
    return replace_table(with_text_date(texts), table, "date")


def timed_append_first_token(spark: SparkSession, folder: str) -> DataFrame:
    """Each row as a CSV ``line`` (nulls empty) followed by ``,`` and the first token of time."""
    rows = timed_rows(spark, folder)
    line = F.concat(join_fields(*TIMED_COLUMNS), F.lit(","), first_token("time"))
    return rows.select(line.alias("line"))


# Reference SQL (DuckDB).
PARSED_TIMED_SQL = """
SELECT device, metric, TRY_CAST(norm AS TIMESTAMP) AS ts, value FROM (
  SELECT device, metric,
    CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN tt || '.000'
         WHEN regexp_full_match(tt, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN replace(tt, '/', '-') || '.000'
         WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z') THEN replace(left(tt, 23), 'T', ' ')
    END AS norm,
    CASE WHEN regexp_full_match(rr, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(rr AS DOUBLE) END AS value
  FROM (SELECT device, metric, trim(time, ' ') AS tt, trim(reading, ' ') AS rr FROM timed_rows)
)
"""

DEVICE_DAILY_READINGS_SQL = f"""
SELECT device, metric, CAST(ts AS DATE) AS day, count(*)::BIGINT AS rows, count(value)::BIGINT AS numeric,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM ({PARSED_TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY device, metric, CAST(ts AS DATE)
"""

TIMED_CSV_TRANSFER_SQL = """
SELECT time, device, metric, reading, left(time, 10) AS date FROM timed_rows
"""

TIMED_APPEND_FIRST_TOKEN_SQL = """
SELECT concat_ws(',', coalesce(time, ''), coalesce(device, ''), coalesce(metric, ''), coalesce(reading, ''))
       || ',' || coalesce(regexp_extract(time, '[^ ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ']+'), '') AS line
FROM timed_rows
"""

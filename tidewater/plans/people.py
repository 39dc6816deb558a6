"""Jobs over ``person_rows`` (all-string CSV rows) and ``person_json`` (JSON lines).

Typing drops repeated header rows and reads ``age`` as a whole number; rows with an
unusable age go to a quarantine.  Keyed changes and deletes are joins against the JSON
records (deduplicated first), never row-by-row statements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import greeting
from tidewater.functions.values import row_to_map
from tidewater.operators.aggregates import global_avg_int, group_avg_int
from tidewater.operators.tables import (
    conflicting_keys,
    delete_matching,
    global_view,
    temp_view,
    unique_changes,
    update_by_key,
    warehouse_table,
)
from tidewater.operators.transforms import conform, expand_range
from tidewater.session import new_work_dir, read_table
from tidewater.sources.files import read_lines
from tidewater.sources.records import (
    parse_person_json,
    person_records,
    type_person_rows,
    typed_people,
    valid,
    whole_number_or_null,
    write_split,
)

PERSON_COLUMNS = ("id", "name", "address", "age")
PERSON_RECORD = StructType().add("name", "string").add("age", "long")
TEEN_QUERY = "SELECT name, age FROM {view} WHERE age BETWEEN 13 AND 19"


def person_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_rows")


def person_json(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_json")


def people(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``id, name, address, age`` rows (headers dropped, unusable ages left out)."""
    return typed_people(person_rows(spark, folder))


def person_rows_typed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed person rows; rows with an unusable age go to ``<out>/status=quarantine``."""
    out = out or new_work_dir(spark, "person_rows_typed")
    return write_split(type_person_rows(person_rows(spark, folder)), out).select(*PERSON_COLUMNS)


def _usable_ages(spark: SparkSession, folder: str, report: str | None) -> DataFrame:
    parsed = type_person_rows(person_rows(spark, folder))
    if report:
        parsed.filter(~F.col("ok") | F.col("age").isNull()).select(
            "id", "name", "address", "age_text", F.coalesce("reason", F.lit("missing")).alias("reason")
        ).write.mode("errorifexists").parquet(report)
    return valid(parsed).filter(F.col("age").isNotNull())


def address_average_age(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Per address as stored: ``n`` usable ages and their truncated mean ``avg_age``.

    Rows whose age is missing or not a whole number are written to ``report`` (a fresh folder by
    default) and skipped.
    """
    report = report or new_work_dir(spark, "unusable_ages")
    ages = _usable_ages(spark, folder, report)
    return group_avg_int(ages, ["address"], "age").withColumnRenamed("avg", "avg_age")


def overall_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``n`` usable ages and their truncated mean ``avg_age`` (null when none)."""
    return global_avg_int(_usable_ages(spark, folder, None), "age").withColumnRenamed("avg", "avg_age")


def loose_people(spark: SparkSession, folder: str) -> DataFrame:
    """``name, age`` with an unusable age read as null (headers dropped, no quarantine)."""
    rows = person_rows(spark, folder).filter(~F.col("id").startswith("ID"))
    return rows.select("name", whole_number_or_null("age").alias("age"))


def people_teen_query(spark: SparkSession, folder: str, view: str = "people") -> DataFrame:
    """Register typed people as session view ``view`` and select ages 13 to 19 by SQL."""
    temp_view(loose_people(spark, folder), view)
    result = spark.sql(TEEN_QUERY.format(view=view))
    return result.select("name", "age", greeting("name").alias("greeting"))


def people_global_view_query(spark: SparkSession, folder: str, view: str = "people", replace: bool = True) -> DataFrame:
    """Publish typed people as ``global_temp.<view>`` and run the teenager query from a
    second session of the same application."""
    global_view(loose_people(spark, folder), view, replace=replace)
    other = spark.newSession()
    result = other.sql(TEEN_QUERY.format(view=f"global_temp.{view}"))
    return result.select("name", "age", greeting("name").alias("greeting"))


def people_json_load(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Person JSON records as ``name, age``; empty and malformed lines go to ``quarantine``."""
    quarantine = quarantine or new_work_dir(spark, "person_json_quarantine")
    return write_split(parse_person_json(person_json(spark, folder)), quarantine).select("name", "age")


def parse_name_age(lines: DataFrame) -> DataFrame:
    """Parse ``name, age`` lines: two fields, the second empty or a whole number; else a reason."""
    fields = F.split("line", ",", -1)
    name, text = F.get(fields, 0), F.trim(F.get(fields, 1))
    age = whole_number_or_null(text)
    reason = F.when(F.size(fields) != 2, "field_count").when((text != "") & age.isNull(), "age")
    return lines.select("line", name.alias("name"), age.alias("age"), reason.alias("reason")).withColumn("ok", F.col("reason").isNull())


def people_combined(spark: SparkSession, text_path: str, json_lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """People from text files of ``name, age`` lines and from JSON records as one table of
    ``name, age, source``, matching columns by name.

    Invalid lines go to ``quarantine`` (a fresh folder by default) with their reason.
    """
    quarantine = quarantine or new_work_dir(spark, "people_combined")
    sources = {
        "text": write_split(parse_name_age(read_lines(spark, text_path)), f"{quarantine}/text"),
        "json": write_split(parse_person_json(json_lines), f"{quarantine}/json"),
    }
    text, json = (conform(df, PERSON_RECORD).withColumn("source", F.lit(name)) for name, df in sources.items())
    return text.unionByName(json)


def age_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(name, age)`` of JSON records with both values present."""
    recs = person_records(person_json(spark, folder))
    return recs.filter(F.col("name").isNotNull() & F.col("age").isNotNull()).select("name", "age").distinct()


def person_update_by_key(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Apply JSON ages to typed people with the same name; names with conflicting ages are
    written to ``report`` and never applied.  Adds ``updated``."""
    report = report or new_work_dir(spark, "conflicting_changes")
    changes = age_changes(spark, folder)
    conflicting_keys(changes, ["name"]).write.mode("errorifexists").parquet(report)
    applied = unique_changes(changes, ["name"])
    return update_by_key(people(spark, folder), applied, ["name"], ["age"], "updated")


def person_delete_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people whose name is not among the JSON records' names."""
    victims = person_records(person_json(spark, folder)).filter(F.col("name").isNotNull()).select("name")
    return delete_matching(people(spark, folder), victims, ["name"])


def person_named_strings(
    spark: SparkSession, folder: str, names: Sequence[str] = PERSON_COLUMNS
) -> DataFrame:
    """Person rows as nullable strings named at run time, every field trimmed of spaces."""
    rows = person_rows(spark, folder)
    if len(names) != len(rows.columns):
        raise ValueError(f"expected {len(rows.columns)} names, got {len(names)}")
    return rows.select(*[F.trim(F.col(c)).alias(n) for c, n in zip(rows.columns, names, strict=True)])


def person_row_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed person: ``id`` and a map of ``name`` and ``age`` written as text."""
    return people(spark, folder).select("id", row_to_map(name="name", age="age").alias("fields"))


def person_age_expand(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whole year from 0 to the age of each typed person: ``id, year``."""
    rows = people(spark, folder).filter(F.col("age") >= 0).select("id", "age")
    return expand_range(rows, F.lit(0).cast("bigint"), F.col("age"), "year").select(
        "id", F.col("year").cast("int")
    )


def warehouse_person_table(
    spark: SparkSession, folder: str, database: str = "people_db", table: str = "person", location: str | None = None
) -> DataFrame:
    """Save typed people as catalog table ``database.table`` and read it back by SQL."""
    location = location or new_work_dir(spark, "warehouse")
    return warehouse_table(
        people(spark, folder), database, table, location=f"{location}/{table}", database_location=f"{location}/db"
    )


# Reference SQL (DuckDB): typed person rows and JSON records.
TYPED_PEOPLE_SQL = """
SELECT id, name, address, age_num AS age FROM (
  SELECT id, name, address, age AS age_text,
    CASE WHEN regexp_full_match(trim(age, ' '), '-?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS BIGINT) END AS age_num
  FROM person_rows WHERE NOT starts_with(id, 'ID')
) WHERE age_text IS NULL OR age_num IS NOT NULL
"""

PERSON_RECORDS_SQL = """
SELECT CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.age') AS BIGINT) END AS age
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

PERSON_ROWS_TYPED_SQL = TYPED_PEOPLE_SQL

ADDRESS_AVERAGE_AGE_SQL = f"""
SELECT address, count(age)::BIGINT AS n, (sum(age) // count(age))::BIGINT AS avg_age
FROM ({TYPED_PEOPLE_SQL}) WHERE age IS NOT NULL GROUP BY address
"""

OVERALL_AVERAGE_AGE_SQL = f"""
SELECT count(age)::BIGINT AS n, (sum(age) // count(age))::BIGINT AS avg_age
FROM ({TYPED_PEOPLE_SQL}) WHERE age IS NOT NULL
"""

PEOPLE_TEEN_QUERY_SQL = """
SELECT name, age, 'Name: ' || name AS greeting FROM (
  SELECT name, CASE WHEN regexp_full_match(trim(age, ' '), '-?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS BIGINT) END AS age
  FROM person_rows WHERE NOT starts_with(id, 'ID')
) WHERE age BETWEEN 13 AND 19
"""

PEOPLE_JSON_LOAD_SQL = PERSON_RECORDS_SQL

PERSON_UPDATE_BY_KEY_SQL = f"""
WITH changes AS (SELECT DISTINCT name, age FROM ({PERSON_RECORDS_SQL}) WHERE name IS NOT NULL AND age IS NOT NULL),
single AS (SELECT name, any_value(age) AS new_age FROM changes GROUP BY name HAVING count(*) = 1)
SELECT p.id, p.name, p.address, CASE WHEN s.name IS NOT NULL THEN s.new_age ELSE p.age END AS age,
       s.name IS NOT NULL AS updated
FROM ({TYPED_PEOPLE_SQL}) p LEFT JOIN single s ON p.name = s.name
"""

PERSON_DELETE_MATCHING_SQL = f"""
SELECT * FROM ({TYPED_PEOPLE_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({PERSON_RECORDS_SQL}) r WHERE r.name = p.name)
"""

PERSON_NAMED_STRINGS_SQL = """
SELECT trim(id, ' ') AS id, trim(name, ' ') AS name, trim(address, ' ') AS address, trim(age, ' ') AS age
FROM person_rows
"""

PERSON_ROW_MAPS_SQL = f"""
SELECT id, MAP {{'name': name, 'age': age::VARCHAR}} AS fields FROM ({TYPED_PEOPLE_SQL})
"""

PERSON_AGE_EXPAND_SQL = f"""
SELECT id, unnest(range(0, age + 1))::INTEGER AS year FROM ({TYPED_PEOPLE_SQL}) WHERE age >= 0
"""

WAREHOUSE_PERSON_TABLE_SQL = TYPED_PEOPLE_SQL

"""Record parsers: raw lines and all-string rows to typed rows with a quarantine reason.

Every parser is a single projection over its input (no shuffle) and returns the typed
columns together with ``reason``: null for a usable row, otherwise a short code saying why
the row was set aside.  :func:`valid` and :func:`quarantined` split the two sides, so a job
that needs both writes them from one scan (see :func:`write_split`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    SIGNED_DIGITS_PATTERN,
    decimal_or_null,
    integer_or_null,
)

# Range of Unix seconds that maps to a valid timestamp (years 0001 to 9999).
MIN_UNIX_SECONDS = -62135596800
MAX_UNIX_SECONDS = 253402300799

# Linkage comparison fields, in file order after the two ids.
PAIR_SCORE_FIELDS = (
    "cmp_fname_c1",
    "cmp_fname_c2",
    "cmp_lname_c1",
    "cmp_lname_c2",
    "cmp_sex",
    "cmp_bd",
    "cmp_bm",
    "cmp_by",
    "cmp_plz",
)

# Fixed class index of the measured species; an unknown name never gets a new index.
SPECIES_INDEX = {"alba": 0, "borea": 1, "cintra": 2}

MEASUREMENT_FEATURES = ("x1", "x2", "x3", "x4")


def valid(parsed: DataFrame) -> DataFrame:
    """Rows a parser accepted, without the ``ok`` and ``reason`` columns.

    The filter uses ``ok``, a small predicate, never the diagnosis behind ``reason``: the
    optimizer pushes filters into the scan with their expressions inlined, and a large
    inlined expression makes the generated code too big for the JIT compiler.
    """
    return parsed.filter(F.col("ok")).drop("ok", "reason")


def quarantined(parsed: DataFrame, *cols: str) -> DataFrame:
    """Rows a parser set aside: the given source columns and the reason."""
    return parsed.filter(~F.col("ok")).select(*cols, "reason")


def write_split(parsed: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write parsed rows once, partitioned into ``status=valid`` and ``status=quarantine``.

    One scan and one write produce both the typed table and the quarantine; readers prune
    to the side they need through the partition column.  Returns the valid rows as read back,
    which also works when no row was written.
    """
    status = F.when(F.col("ok"), F.lit("valid")).otherwise(F.lit("quarantine"))
    out = parsed.withColumn("status", status).drop("ok")
    if partitions:
        out = out.repartition(partitions)
    out.write.mode("errorifexists").partitionBy("status").parquet(path)
    return parsed.sparkSession.read.schema(out.schema).parquet(path).filter(F.col("status") == "valid").drop("status", "reason")


# ---------------------------------------------------------------- rating lines


def _drop_one_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


# Field shapes of the whole-line patterns.
_INT = "[+-]?[0-9]+"
_DEC = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"


def rating_line_pattern(sep: str = "::", timed: bool = True) -> str:
    """The anchored pattern of a well-shaped line: space-padded fields separated by ``sep``
    (integer, integer, decimal and, when ``timed``, integer)."""
    q = " *\\Q" + sep + "\\E *"
    return f"^ *({_INT}){q}({_INT}){q}({_DEC})" + (f"{q}({_INT})" if timed else "") + " *\\z"


def rating_line_fast_pattern(sep: str = "::", timed: bool = True) -> str:
    """A stricter pattern that accepts only valid lines: ids of at most 18 digits (so they
    fit in 64 bits), a rating written within [0.5, 5] and Unix seconds inside the valid
    range.  Nearly every valid line matches it, so one match decides the common case."""
    q = " *\\Q" + sep + "\\E *"
    ident = "\\+?0*[0-9]{1,18}"
    rating = "\\+?0*(?:[1-4](?:\\.[0-9]*)?|5(?:\\.0*)?|\\.[5-9][0-9]*)"
    seconds = "(?:\\+?0*[0-9]{1,11}|-0*[0-9]{1,10})"
    return f"^ *{ident}{q}{ident}{q}{rating}" + (f"{q}{seconds}" if timed else "") + " *\\z"


def parse_rating_lines(lines: DataFrame, line: str = "line", sep: str = "::", timed: bool = True) -> DataFrame:
    """Parse ``user::item::rating::ts`` lines, or ``user::item::rating`` lines when not ``timed``.

    One trailing carriage return is dropped, the line is split on ``sep`` and every field is
    trimmed of spaces.  A line is valid with exactly four fields: integer user and item, a
    decimal rating in [0.5, 5] and integer Unix seconds (three without the last).  Returns ``line, user_id, item_id,
    rating, rated_at, reason``; ``rated_at`` is an absolute instant, independent of the
    session time zone, and null when not ``timed``.

    A valid line is recognised by one anchored pattern (a stricter pattern first, which
    decides almost every valid line alone) and its fields are then cut by a literal split;
    the field-by-field checks that name a reason run only for lines the patterns reject.
    ``ok`` is the small validity predicate filters should use: the optimizer pushes filters
    into the scan with their expressions inlined.
    """
    src = F.col(line)
    body = _drop_one_trailing_cr(src)
    shape = rating_line_pattern(sep, timed)
    width = 4 if timed else 3
    # Once the pattern has accepted the line, its fields are cut by a literal split.
    group = [F.trim(F.split_part(body, F.lit(sep), F.lit(i))) for i in range(1, width + 1)]
    user, item = group[0].try_cast("bigint"), group[1].try_cast("bigint")
    rating, ts = group[2].try_cast("double"), group[3].try_cast("bigint") if timed else F.lit(None).cast("bigint")
    in_range = ts.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS)
    usable = user.isNotNull() & item.isNotNull() & rating.between(0.5, 5.0)
    ok = body.rlike(rating_line_fast_pattern(sep, timed)) | (body.rlike(shape) & (usable & in_range if timed else usable))
    # Field-by-field diagnosis, evaluated only for rejected lines.
    fields = F.split(body, "\\Q" + sep + "\\E", -1)
    f = [F.trim(F.get(fields, i)) for i in range(3)]
    f_user = integer_or_null(f[0], INTEGER_PATTERN)
    f_item = integer_or_null(f[1], INTEGER_PATTERN)
    f_rating = decimal_or_null(f[2], DECIMAL_PATTERN)
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(body == "", F.lit("empty"))
        .when(F.size(fields) != width, F.lit("field_count"))
        .when(f_user.isNull(), F.lit("user"))
        .when(f_item.isNull(), F.lit("item"))
        .when(f_rating.isNull(), F.lit("rating"))
        .when(~f_rating.between(0.5, 5.0), F.lit("rating_range"))
        .otherwise(F.lit("ts"))
    )
    return lines.select(
        src.alias("line"),
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        F.when(in_range, F.timestamp_seconds(ts)).alias("rated_at"),
        ok.alias("ok"),
        reason.alias("reason"),
    )


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed ``user_id, item_id, rating, rated_at`` of the valid rating lines."""
    return valid(parse_rating_lines(lines)).drop("line")


# ---------------------------------------------------------------- linkage pairs


def pair_line_pattern() -> str:
    """The anchored pattern of a valid comparison line: two integer ids, nine scores (a
    field containing ``?`` or a decimal) and ``true``/``false`` in any case."""
    score = f"(?:[^,]*\\?[^,]*|{_DEC})"
    return f"^{_INT},{_INT}(?:,{score}){{9}},(?i:true|false)\\z"


def parse_pair_lines(
    lines: DataFrame, line: str = "line", block: str = "block", header_marker: str = "id_1"
) -> DataFrame:
    """Parse record-linkage CSV lines into comparison pairs.

    Lines containing ``header_marker`` anywhere are headers and dropped entirely.  A line
    is valid when it splits on ``,`` into 12 fields: integer ``id_1`` and ``id_2``, nine
    scores (missing when the field contains ``?``, else a decimal) and ``is_match`` equal
    to ``true`` or ``false`` in any case.  Returns ``block, line, id_1, id_2, scores,
    matched, reason``.  As for rating lines, one anchored pattern accepts valid lines and
    the reason of a rejected line is worked out only for rejected lines.
    """
    src = lines.filter(~F.col(line).contains(header_marker))
    text = F.col(line)
    fields = F.split(text, ",", -1)
    id_1, id_2 = F.get(fields, 0).try_cast("bigint"), F.get(fields, 1).try_cast("bigint")
    # Ids of at most 18 digits always fit in 64 bits, so such lines need no cast to decide.
    short_ids = pair_line_pattern().replace(_INT, "\\+?0*[0-9]{1,18}", 2)
    ok = text.rlike(short_ids) | (text.rlike(pair_line_pattern()) & id_1.isNotNull() & id_2.isNotNull())
    # Nine element expressions rather than a lambda over the array: higher-order functions
    # are interpreted, while these stay inside generated code.
    scores = F.array(
        *[F.when(~F.get(fields, i).contains("?"), F.get(fields, i).try_cast("double")) for i in range(2, 11)]
    )
    flag = F.lower(F.get(fields, 11))
    # Field-by-field diagnosis, evaluated only for rejected lines.
    raw_scores = [F.get(fields, i + 2) for i in range(9)]
    bad_score = F.lit(False)
    for raw in raw_scores:
        bad_score = bad_score | (~raw.contains("?") & decimal_or_null(raw).isNull())
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.size(fields) != 12, F.lit("field_count"))
        .when(
            integer_or_null(F.get(fields, 0)).isNull() | integer_or_null(F.get(fields, 1)).isNull(),
            F.lit("id"),
        )
        .when(bad_score, F.lit("score"))
        .otherwise(F.lit("is_match"))
    )
    return src.select(
        F.col(block).alias("block"),
        text.alias("line"),
        id_1.alias("id_1"),
        id_2.alias("id_2"),
        scores.alias("scores"),
        (flag == "true").alias("matched"),
        ok.alias("ok"),
        reason.alias("reason"),
    )


def valid_pairs(lines: DataFrame) -> DataFrame:
    """Typed ``block, id_1, id_2, scores, matched`` of the valid comparison lines."""
    return valid(parse_pair_lines(lines)).drop("line")


# ---------------------------------------------------------------- person rows


def whole_number_or_null(text: Column | str) -> Column:
    """A bigint when the text, trimmed of spaces, is an optional minus sign and digits."""
    c = F.col(text) if isinstance(text, str) else text
    return integer_or_null(F.trim(c), SIGNED_DIGITS_PATTERN)


def type_person_rows(rows: DataFrame, header_prefix: str = "ID") -> DataFrame:
    """Type person CSV rows: drop repeated headers, read ``age`` as a whole number.

    Rows whose id starts with ``header_prefix`` are headers and dropped.  A null age stays
    null; any other age that is not an optional minus sign and digits (after trimming
    spaces) gives reason ``age``.  Ids stay text, so leading zeros survive.
    """
    src = rows.filter(~F.col("id").startswith(header_prefix))
    age = whole_number_or_null("age")
    ok = F.col("age").isNull() | age.isNotNull()
    return src.select(
        "id",
        "name",
        "address",
        age.alias("age"),
        ok.alias("ok"),
        F.when(~ok, F.lit("age")).alias("reason"),
        F.col("age").alias("age_text"),
    )


def typed_people(rows: DataFrame) -> DataFrame:
    """``id, name, address, age`` of the person rows with a usable or null age."""
    return valid(type_person_rows(rows)).drop("age_text")


def parse_person_json(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse person JSON lines into ``name`` and ``age``.

    A line is a record when it holds one well-formed JSON object.  ``name`` is the JSON
    string value with escapes decoded; ``age`` is kept only when it is a JSON integer (a
    quoted number, a fraction or null gives null).  Other keys are ignored.  Empty and
    malformed lines get a reason instead.
    """
    listed = F.concat(F.lit("["), F.col(line), F.lit("]"))
    # try_parse_json rejects objects that repeat a key; from_json reads them, the last value counts.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    repeated = F.to_variant_object(F.from_json(listed, "array<struct<name variant, age variant>>", strict))
    staged = lines.select(F.col(line).alias("line"), F.coalesce(F.try_parse_json(listed), repeated).alias("_docs"))
    # Text after an object spoils the list around it, and a second object makes it longer.  Text that
    # closes the list itself spoils an object around the line.
    held = F.concat(F.lit('{"line":'), F.col("line"), F.lit("}"))
    repeats = F.from_json(held, "line struct<name variant, age variant>", strict)["line"]
    single = F.try_variant_get("_docs", "$[1]", "variant").isNull() & (F.try_parse_json(held).isNotNull() | repeats.isNotNull())
    doc_c = F.when(single, F.try_variant_get("_docs", "$[0]", "variant"))
    reason = (
        F.when(F.trim(F.col("line")) == "", F.lit("empty"))
        .when(doc_c.isNull(), F.lit("malformed"))
        .when(~F.schema_of_variant(doc_c).startswith("OBJECT"), F.lit("not_object"))
    )
    name = F.when(
        F.schema_of_variant(F.try_variant_get(doc_c, "$.name", "variant")) == "STRING",
        F.try_variant_get(doc_c, "$.name", "string"),
    )
    age = F.when(
        F.schema_of_variant(F.try_variant_get(doc_c, "$.age", "variant")) == "BIGINT",
        F.try_variant_get(doc_c, "$.age", "bigint"),
    )
    ok = doc_c.isNotNull() & F.schema_of_variant(doc_c).startswith("OBJECT")
    return staged.select("line", name.alias("name"), age.alias("age"), ok.alias("ok"), reason.alias("reason"))


def person_records(lines: DataFrame) -> DataFrame:
    """``name, age`` of every well-formed person JSON record."""
    return valid(parse_person_json(lines)).drop("line")


# ---------------------------------------------------------------- timed rows

# The accepted time layouts, matched on the trimmed text.
TIME_SPACE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
TIME_ISO_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z\\z"
TIME_SLASH_PATTERN = "^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def parse_utc_time(time: Column | str) -> tuple[Column, Column]:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss.SSSZ`` or ``yyyy/MM/dd HH:mm:ss``.

    The text is trimmed and read as UTC.  Returns ``(instant, day)``: a timestamp and the
    UTC calendar date, both null for a null, unknown or impossible time.  Building the
    instant from its fields with an explicit ``UTC`` zone keeps the result independent of
    the session time zone.
    """
    c = F.trim(F.col(time) if isinstance(time, str) else time)
    norm = (
        F.when(c.rlike(TIME_SPACE_PATTERN), F.concat(c, F.lit(".000")))
        .when(c.rlike(TIME_SLASH_PATTERN), F.concat(F.translate(c, "/", "-"), F.lit(".000")))
        .when(c.rlike(TIME_ISO_PATTERN), F.translate(F.substring(c, 1, 23), "T", " "))
    )

    def part(pos: int, length: int) -> Column:
        return F.substring(norm, pos, length).cast("int")

    seconds = F.substring(norm, 18, 6).cast("decimal(8,6)")
    instant = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC")
    )
    instant = F.when(seconds < 60, instant)  # a 60th second would be read as the next minute
    day = F.when(instant.isNotNull(), F.make_date(part(1, 4), part(6, 2), part(9, 2)))
    return instant, day


def numeric_reading(reading: Column | str) -> Column:
    """A double when the trimmed text is an optional sign, digits, optionally ``.`` digits."""
    c = F.trim(F.col(reading) if isinstance(reading, str) else reading)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def parse_timed_rows(rows: DataFrame) -> DataFrame:
    """Add ``event_time``, ``day`` and ``value`` (the numeric reading) to timed rows.

    ``reason`` is ``time`` when the time is null or in no accepted layout.
    """
    instant, day = parse_utc_time("time")
    return rows.select(
        "time",
        "device",
        "metric",
        "reading",
        instant.alias("event_time"),
        day.alias("day"),
        numeric_reading("reading").alias("value"),
    ).withColumn("ok", F.col("event_time").isNotNull()).withColumn(
        "reason", F.when(~F.col("ok"), F.lit("time"))
    )


# ---------------------------------------------------------------- measurements


def species_label(species: Column | str) -> Column:
    """The fixed class index of a species name matched exactly, else null."""
    c = F.col(species) if isinstance(species, str) else species
    expr = None
    for name, idx in SPECIES_INDEX.items():
        expr = (F.when(c == name, F.lit(idx)) if expr is None else expr.when(c == name, F.lit(idx)))
    return expr


def features_present(cols: tuple[str, ...] = MEASUREMENT_FEATURES) -> Column:
    """True when every feature column is neither null nor NaN."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def measurement_examples(rows: DataFrame) -> DataFrame:
    """Labelled examples: ``sample_id, label, features`` plus ``reason``.

    The label is the fixed species index as a double; ``features`` is ``[x1, x2, x3, x4]``.
    Reasons: ``species`` for an unknown or null class, ``features`` for a missing feature.
    """
    label = species_label("species")
    ok = label.isNotNull() & features_present()
    reason = F.when(label.isNull(), F.lit("species")).when(~features_present(), F.lit("features"))
    return rows.select(
        "sample_id",
        "plot",
        "species",
        label.cast("double").alias("label"),
        F.array(*[F.col(c) for c in MEASUREMENT_FEATURES]).alias("features"),
        ok.alias("ok"),
        reason.alias("reason"),
    )

"""File readers and writers: text lines, CSV, JSON, delimited records, vectors, LIBSVM.

Readers are Spark data sources plus one projection, so splitting, casting and filtering
happen in the scan's tasks.  Casts follow ANSI rules: a field that does not parse fails
the job, as a strict loader should; use the record parsers in
:mod:`tidewater.sources.records` where bad lines must be quarantined instead.

Writers never delete anything by default: replacing a target is opt-in and only allowed for
work folders this process created.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import split_fields, whitespace_tokens
from tidewater.session import path_exists, write_mode


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` per line of a file or of every file in a folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV files that each start with a header line; every column is a string.  A quote inside a
    quoted field is doubled."""
    return spark.read.option("header", header).option("inferSchema", False).option("escape", '"').csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; absent fields are null.  With ``schema`` no inference pass is made."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Split each line by position into the fields of ``schema`` and cast them.

    Fields are trimmed of spaces before casting; a missing field is null.
    """
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    cols = [
        F.trim(F.get(fields, i)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ]
    return spark.read.text(path).select(*cols)


def read_named(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split each line into nullable string columns named at run time, trimming every field."""
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    return spark.read.text(path).select(*[F.trim(F.get(fields, i)).alias(n) for i, n in enumerate(names)])


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated numbers per line as ``features array<double>``."""
    return read_lines(spark, path).filter(F.length("line") > 0).select(
        whitespace_tokens("line").cast("array<double>").alias("features")
    )


def read_class_examples(spark: SparkSession, path: str, classes: Sequence[str]) -> DataFrame:
    """Comma-separated features followed by a class name; the class maps to its fixed index.

    An unknown class name is an error.
    """
    from tidewater.operators.transforms import encode_labels

    lines = read_lines(spark, path).filter(F.length("line") > 0)
    fields = split_fields("line", ",")
    parts = lines.select(
        F.slice(fields, 1, F.size(fields) - 1).cast("array<double>").alias("features"),
        F.element_at(fields, -1).alias("_class"),
    )
    return encode_labels(parts, "_class", classes, "label").select("label", "features")


def read_regression_examples(spark: SparkSession, path: str) -> DataFrame:
    """White-space separated numbers; the last is the label, the others the features."""
    lines = read_lines(spark, path).filter(F.length("line") > 0)
    nums = whitespace_tokens("line").cast("array<double>")
    return lines.select(
        F.element_at(nums, -1).alias("label"), F.slice(nums, 1, F.size(nums) - 1).alias("features")
    )


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM ``label index:value ...`` rows (indices from 1) as ``label, features`` arrays."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path).select("label", vector_to_array("features").alias("features"))


def write_libsvm(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``label double, features array<double>`` rows as LIBSVM text."""
    out = df.select(F.col("label").cast("double"), array_to_vector("features").alias("features"))
    out.write.mode(write_mode(path, overwrite)).format("libsvm").save(path)


def read_ratings(spark: SparkSession, path: str, sep: str = "::", timed: bool = True) -> DataFrame:
    """Rating lines ``user<sep>item<sep>rating<sep>ts``, without ``ts`` when not ``timed``, as typed
    rows (see the parser)."""
    from tidewater.sources.records import parse_rating_lines

    return parse_rating_lines(read_lines(spark, path), sep=sep, timed=timed)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Record-linkage CSV files as typed comparison pairs (see the parser)."""
    from tidewater.sources.records import parse_pair_lines

    lines = spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("block"), F.col("value").alias("line")
    )
    return parse_pair_lines(lines)


def from_rows(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    """Distribute a small in-memory collection of records."""
    return spark.createDataFrame(list(rows), schema)


def write_csv(df: DataFrame, path: str, header: bool = False, replace: bool = False) -> None:
    """Write CSV (headerless by default).  With ``replace`` the target's earlier contents are
    replaced, which is only allowed for a folder that this process created."""
    # By default Spark trims fields as it writes them.
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode(write_mode(path, replace)).options(header=header, escape='"', **spaces).csv(path)


def write_lines(df: DataFrame, path: str, col: str = "line", replace: bool = False) -> None:
    """Write one text line per row from the string column ``col`` (replacing as in
    :func:`write_csv`)."""
    df.select(F.col(col)).write.mode(write_mode(path, replace)).text(path)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty data file under ``root`` at any depth: ``path`` (qualified) and ``length``.

    Names starting with ``_`` or ``.`` (files or folders) are skipped, as Spark's file
    listing does.  Only file metadata is read; the content column is never projected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    from tidewater.sources.versioned import qualified

    # Spark itself lists names such as ``_x=1``, which it takes for partitions.
    below = F.expr(f"substring(path, {len(qualified(spark, root)) + 1})")
    return files.filter((F.col("length") > 0) & ~below.contains("/_"))


def copy_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str = "parquet",
    overwrite: bool = False,
    options: Mapping[str, str] | None = None,
) -> bool:
    """Copy the rows of a dataset to ``target``; returns whether anything was written.

    With ``overwrite`` the target afterwards holds exactly the source rows (allowed only for a
    folder that this process created); otherwise an existing target is left untouched.
    Rows are preserved, not bytes or file names.
    """
    if path_exists(spark, target) and not overwrite:
        return False
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    rows = reader.load(source)
    writer = rows.write.format(fmt).mode(write_mode(target, overwrite))
    if options:
        writer = writer.options(**options)
    writer.save(target)
    return True

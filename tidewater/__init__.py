"""tidewater: batch and streaming data jobs written as Spark DataFrame plans.

The package is a library of plain functions, DataFrames in and DataFrames out:

* ``functions``  - Column expressions (tokenising, value parsing, hashing, distances).
* ``sources``    - readers and writers: text lines, CSV, JSON, LIBSVM, JDBC, a cell store,
                   plus the record parsers that turn raw lines into typed rows.
* ``operators``  - relational building blocks: filters, keyed updates, pair joins,
                   consecutive indexes, profiles, linkage scoring and sketches.
* ``models``     - ``pyspark.ml`` trainers and scorers with fixed, explicit parameters.
* ``plans``      - the named jobs over the raw tables, each a function of
                   ``(spark, folder)`` that returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest and running-total jobs.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]

"""Linear regression with standard errors, from sums that Spark aggregates in two passes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import left_sum


def linear_effects(examples: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Least squares of ``label`` on ``features``, without penalty or scaling.

    Returns the terms (``term, coefficient, std_error, t_value``; the intercept first) and a one-row report
    (``n, explained``, the share of variance explained).  Features are centred on their means before they
    are multiplied, so large offsets cost no precision.  With too few examples for a residual variance, or
    with features that depend on each other linearly, all numbers of the terms are null.
    """
    spark, k = examples.sparkSession, len(names)
    x = [F.col("features")[i] for i in range(k)] + [F.col("label")]
    pairs = [(i, j) for i in range(k + 1) for j in range(i + 1)]
    row = examples.agg(F.count("*").alias("n"), *[F.avg(c) for c in x], *[F.covar_pop(x[i], x[j]) for i, j in pairs]).first()
    n = row[0]
    terms, rows, explained = ["intercept", *names], None, None
    if n > k + 1:
        means, joint = np.array(row[1 : k + 2]), np.zeros((k + 1, k + 1))
        for (i, j), value in zip(pairs, row[k + 2 :], strict=True):
            joint[i, j] = joint[j, i] = value
        spread = np.sqrt(np.diag(joint)[:k])
        scaled = joint[:k, :k] / np.outer(spread, spread) if spread.all() else np.zeros((k, k))
        if np.linalg.matrix_rank(scaled, tol=1e-12, hermitian=True) == k:
            inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
            slopes = inverse @ joint[:k, k]
            # Residuals are summed row by row: as a difference of large sums they would lose their digits.
            fitted = left_sum([(x[i] - float(means[i])) * float(slopes[i]) for i in range(k)])
            squares = examples.agg(F.sum(F.pow(x[k] - float(means[k]) - fitted, F.lit(2.0)))).first()[0]
            explained = 1 - squares / (n * joint[k, k]) if joint[k, k] else None
            variance = squares / (n - k - 1)
            values = np.concatenate([[means[k] - slopes @ means[:k]], slopes])
            errors = np.sqrt(variance / n * np.concatenate([[1 + means[:k] @ inverse @ means[:k]], np.diag(inverse)]))
            rows = [(t, float(b), float(e), float(b / e) if e else None) for t, b, e in zip(terms, values, errors, strict=True)]
    effects = spark.createDataFrame(rows or [(t, None, None, None) for t in terms], "term string, coefficient double, std_error double, t_value double")
    return effects, spark.createDataFrame([(n, None if explained is None else float(explained))], "n bigint, explained double")

"""Linkage jobs: parser and scoring rules on hand-made lines, whole-table runs against DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tidewater.operators.aggregates import merge_stats, stats_with_missing


def test_merged_summaries_equal_whole_profile(spark):
    df = spark.createDataFrame(
        [("a", [1.0, 2.0, float("nan")]), ("a", [None, 6.0, None]), ("b", [4.0, 1.0, None])],
        "block string, scores array<double>",
    )
    whole = {r.pos: r for r in stats_with_missing(df, "scores", 3).collect()}
    merged = {r.pos: r for r in merge_stats(stats_with_missing(df, "scores", 3, by=["block"]), ["pos"]).collect()}
    for pos in range(3):
        a, b = whole[pos], merged[pos]
        assert (a.n, a.missing) == (b.n, b.missing)
        for f in ("mean", "stdev", "min", "max"):
            if a[f] is None:
                assert b[f] is None
            else:
                assert math.isclose(a[f], b[f], abs_tol=1e-12)


def test_stats_with_missing_worked_example(spark):
    df = spark.createDataFrame([([1.0, 2.0, float("nan")],), ([float("nan"), 6.0, float("nan")],)], "scores array<double>")
    got = {r.pos: (r.n, r.missing, r.mean, r.stdev) for r in stats_with_missing(df, "scores", 3).collect()}
    assert got == {0: (1, 1, 1.0, 0.0), 1: (2, 0, 4.0, 2.0), 2: (0, 2, None, None)}

"""Property tests: merges equal whole computations, pair counts, symmetry, partition independence."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.values import gaussian_similarity, squared_distance
from tidewater.operators.aggregates import merge_stats, stats_with_missing, word_count
from tidewater.operators.transforms import unordered_pairs

scores = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False)), min_size=3, max_size=3),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(scores)
def test_merged_block_summaries_equal_the_whole(spark, rows):
    df = spark.createDataFrame(rows, "block string, scores array<double>")
    whole = {r.pos: r for r in stats_with_missing(df, "scores", 3).collect()}
    merged = {r.pos: r for r in merge_stats(stats_with_missing(df, "scores", 3, by=["block"]), ["pos"]).collect()}
    for pos in range(3):
        a, b = whole[pos], merged[pos]
        assert (a.n, a.missing) == (b.n, b.missing)
        for f in ("mean", "stdev", "min", "max"):
            assert (a[f] is None and b[f] is None) or math.isclose(a[f], b[f], rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.sampled_from(["p", "q", "r", "s"]), min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_pairs_per_block_are_n_choose_two(spark, blocks, slice_rows):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "id long, plot string")
    got = {r.plot: r["count"] for r in unordered_pairs(df, "id", "plot", slice_rows=slice_rows).groupBy("plot").count().collect()}
    sizes = {b: blocks.count(b) for b in set(blocks)}
    assert got == {b: n * (n - 1) // 2 for b, n in sizes.items() if n > 1}


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.floats(min_value=-100, max_value=100), min_size=4, max_size=4),
    st.lists(st.floats(min_value=-100, max_value=100), min_size=4, max_size=4),
)
def test_gaussian_similarity_is_symmetric_and_bounded(spark, a, b):
    row = spark.range(1).select(
        gaussian_similarity(squared_distance([F.lit(x) for x in a], [F.lit(y) for y in b])).alias("ab"),
        gaussian_similarity(squared_distance([F.lit(y) for y in b], [F.lit(x) for x in a])).alias("ba"),
    ).first()
    assert row.ab == row.ba and 0 <= row.ab <= 1
    if a == b:
        assert row.ab == 1.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=30), st.integers(min_value=1, max_value=7))
def test_word_count_does_not_depend_on_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    a = sorted(tuple(r) for r in word_count(df).collect())
    b = sorted(tuple(r) for r in word_count(df.repartition(parts)).collect())
    assert a == b

"""Operators, column functions and file readers on small hand-made rows, odd cases included."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions.text import derive_date_text, first_token, format_id_list, split_fields
from tidewater.functions.values import gaussian_similarity, row_to_map, squared_distance
from tidewater.operators.aggregates import column_stats, count_where, global_avg_int, group_avg_int, word_count
from tidewater.operators.key_filter import split_by_keys
from tidewater.operators.tables import delete_matching, update_by_key
from tidewater.operators.transforms import (
    conform,
    encode_labels,
    expand_range,
    hash_split,
    ranked_counts,
    train_test_split,
    with_row_index,
)
from tidewater.session import new_work_dir
from tidewater.sources import files as io


def test_truncated_means(spark):
    rows = [("half", 1), ("half", 2), ("below zero", -1), ("below zero", -2), ("nearly", 0), ("nearly", 0), ("nearly", -2), ("whole", 5), ("some", 7), ("some", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, age long")
    got = {r.k: (r.n, r.avg) for r in group_avg_int(df, ["k"], "age").collect()}
    # Means of 1.5, -1.5 and -0.67 lose their fraction towards zero.
    assert got == {"half": (2, 1), "below zero": (2, -1), "nearly": (3, 0), "whole": (1, 5), "some": (1, 7)}
    assert global_avg_int(df.filter("k in ('half', 'whole')"), "age").first().avg == 2
    empty = global_avg_int(df.filter("false"), "age").first()
    assert (empty.n, empty.avg) == (0, None)


def test_truncated_mean_does_not_overflow(spark):
    big = 2**62
    df = spark.createDataFrame([("a", big), ("a", big), ("a", big)], "k string, age long")
    assert group_avg_int(df, ["k"], "age").first().avg == big


def test_split_fields_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("   ",), ("x::y::",)], "line string")
    got = [r[0] for r in df.select(split_fields("line", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x::y::"]]
    assert df.select(split_fields("line", "::")).collect()[4][0] == ["x", "y"]


def test_word_count_of_edge_lines(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("   ",)], "line string")
    got = {r.word: r["count"] for r in word_count(df).collect()}
    assert got == {"a": 2, "": 3, "b": 1}


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05", [3, 1, 2]), ("abc", []), (None, [10, 9])], "t string, ids array<long>")
    got = df.select(derive_date_text("t"), first_token("t"), format_id_list("ids")).collect()
    assert [tuple(r) for r in got] == [("2024-01-02", "2024-01-02", "[1,2,3]"), ("abc", "abc", "[]"), (None, "", "[9,10]")]
    sim = spark.range(1).select(gaussian_similarity(squared_distance([F.lit(0.0), F.lit(2.0)], [F.lit(0.0), F.lit(1.0)]))).first()[0]
    assert math.isclose(sim, math.exp(-0.5))
    m = spark.createDataFrame([("x", 7), ("y", None)], "name string, age long").select(row_to_map(name="name", age="age")).collect()
    assert m[0][0] == {"name": "x", "age": "7"} and m[1][0] == {"name": "y", "age": None}


def test_update_and_delete_by_key(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, name string")
    changes = spark.createDataFrame([(2, None), (9, "z")], "id long, name string")
    got = sorted(tuple(r) for r in update_by_key(base, changes, ["id"], ["name"]).collect())
    assert got == [(1, "a", False), (2, None, True), (3, None, False)]
    victims = spark.createDataFrame([("a",), (None,)], "name string")
    kept = sorted(r.id for r in delete_matching(base, victims, ["name"]).collect())
    assert kept == [2, 3]


def test_only_rows_that_may_match_are_joined(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.concat(F.lit("n"), F.col("id")).alias("name"), F.lit("text").alias("text"))
    rows.unionByName(spark.createDataFrame([(None, None, "odd")], "id long, name string, text string")).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    for keys in (["id"], ["id", "name"]):
        changes = stored.filter("id % 100 = 7").select("id", "name", F.lit("new").alias("text"))
        touched, others = split_by_keys(stored, changes, keys)
        assert 200 <= touched.count() < 800 and touched.count() + others.count() == 20_001
        got = update_by_key(stored, changes, keys, ["text"])
        assert got.filter("updated").count() == got.filter("text = 'new' AND id % 100 = 7").count() == 200
        assert got.count() == 20_001
        assert delete_matching(stored, changes, keys).count() == 19_801
    assert delete_matching(stored, stored.limit(0), ["id"]).count() == 20_001
    assert split_by_keys(stored, stored.select(F.col("id").cast("double")), ["id"])[1] is None


def test_encode_labels_rejects_unknown_class(spark):
    df = spark.createDataFrame([("alba",), ("borea",)], "species string")
    got = [r.label for r in encode_labels(df, "species", ["alba", "borea", "cintra"]).collect()]
    assert got == [0.0, 1.0]
    bad = spark.createDataFrame([("Alba",)], "species string")
    with pytest.raises(Exception):
        encode_labels(bad, "species", ["alba", "borea", "cintra"]).collect()


def test_expand_range_and_counts(spark):
    df = spark.createDataFrame([("a", 2), ("b", 0), ("c", -1)], "id string, age long")
    got = [(r.id, r.value) for r in expand_range(df, F.lit(0).cast("long"), F.col("age")).collect()]
    assert sorted(got) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    one = count_where(df, F.col("age") >= 1).first()
    assert (one.matching, one.total) == (1, 3)


def test_column_stats_ignore_missing(spark):
    df = spark.createDataFrame([(1.2,), (3.1,), (float("nan"),), (None,)], "x double")
    r = column_stats(df, ["x"]).first()
    assert r.n == 2 and math.isclose(r.mean, 2.15) and math.isclose(r.stdev, 0.95) and (r.min, r.max) == (1.2, 3.1)


def test_conform_checks_names(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    schema = StructType([StructField("name", StringType()), StructField("id", LongType())])
    assert conform(df, schema).columns == ["name", "id"]
    with pytest.raises(ValueError):
        conform(df, StructType([StructField("age", LongType())]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60, unique=True))
def test_row_index_is_consecutive_in_key_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [(r.k, r.row_index) for r in with_row_index(df, ["k"], partitions=3).collect()]
    assert sorted(got, key=lambda x: x[1]) == list(zip(sorted(keys), range(len(keys)), strict=True))


def test_ranked_counts_break_ties_by_value(spark):
    df = spark.createDataFrame([(x,) for x in [3, 1, 1, 2, 2, 5]], "v long")
    got = [(r["rank"], r.v, r["count"]) for r in ranked_counts(df, "v").collect()]
    assert got == [(1, 1, 2), (2, 2, 2), (3, 3, 1), (4, 5, 1)]


def test_hash_split_is_disjoint_and_complete(spark):
    df = spark.range(500).withColumnRenamed("id", "sample_id")
    labelled = hash_split(df, "sample_id", 42, [80, 20])
    assert labelled.filter(F.col("part").isNull()).count() == 0
    parts = train_test_split(df, [70, 30], 42, key="sample_id")
    a, b = ({r[0] for r in p.collect()} for p in parts)
    assert not (a & b) and len(a | b) == 500


def test_file_readers_round_trip(spark):
    base = new_work_dir(spark, "test_readers")
    spark.createDataFrame([("Mirela, 41",), ("Tobin, 33",), ("Asha, 17",)], "value string").coalesce(1).write.text(f"{base}/people")
    typed = io.read_typed(spark, f"{base}/people", StructType([StructField("name", StringType()), StructField("age", LongType())]))
    assert sorted(tuple(r) for r in typed.collect()) == [("Asha", 17), ("Mirela", 41), ("Tobin", 33)]
    named = io.read_named(spark, f"{base}/people", ["who", "years"])
    assert named.columns == ["who", "years"] and sorted(r.years for r in named.collect()) == ["17", "33", "41"]
    spark.createDataFrame([("1 2 3",), ("",), ("4\t5 6",)], "value string").coalesce(1).write.text(f"{base}/vectors")
    assert sorted(r.features for r in io.read_vectors(spark, f"{base}/vectors").collect()) == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]
    spark.createDataFrame([("5.1,3.5,alba",), ("",), ("6.0,2.2,borea",)], "value string").coalesce(1).write.text(f"{base}/classes")
    ex = io.read_class_examples(spark, f"{base}/classes", ["alba", "borea"]).collect()
    assert sorted((r.label, tuple(r.features)) for r in ex) == [(0.0, (5.1, 3.5)), (1.0, (6.0, 2.2))]
    spark.createDataFrame([(" 1 2  3 ",)], "value string").coalesce(1).write.text(f"{base}/regression")
    reg = io.read_regression_examples(spark, f"{base}/regression").first()
    assert (reg.label, reg.features) == (3.0, [1.0, 2.0])
    json_path = f"{base}/json"
    spark.createDataFrame([('{"name":"a"}',), ('{"name":"b","age":3}',)], "value string").coalesce(1).write.text(json_path)
    js = io.read_json(spark, json_path, "name string, age long").collect()
    assert sorted((r.name, r.age) for r in js) == [("a", None), ("b", 3)]
    rows = io.from_rows(spark, [(1, "x")], "id long, v string")
    assert rows.collect()[0].v == "x"


def test_text_and_array_helpers(spark):
    from tidewater.functions.text import format_text
    from tidewater.functions.values import array_but_last, array_last, array_part

    df = spark.createDataFrame([(7, [1.0, 2.0, 3.0]), (8, [])], "n long, xs array<double>")
    got = df.select(format_text("rowkey %d", "n"), array_part("xs", 1), array_part("xs", 0, 2), array_last("xs"), array_but_last("xs")).collect()
    assert tuple(got[0]) == ("rowkey 7", [2.0, 3.0], [1.0, 2.0], 3.0, [1.0, 2.0])
    assert tuple(got[1]) == ("rowkey 8", [], [], None, [])


def test_majority_vote_breaks_ties_to_the_lowest_label(spark):
    from tidewater.models.trees import majority

    rows = [(2.0, 2.0, 1.0, 1.0, 0.0), (0.0, 1.0, 2.0, 2.0, 1.0), (1.0, 1.0, 1.0, 0.0, 0.0), (2.0, 0.0, 1.0, 2.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = [r[0] for r in df.select(majority(["a", "b", "c", "d", "e"], 3)).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0]


def test_typed_reader_fails_fast_on_bad_numbers(spark):
    base = new_work_dir(spark, "test_fail_fast")
    spark.createDataFrame([("Michael, 29",), ("Andy, thirty",)], "value string").coalesce(1).write.text(base)
    schema = StructType([StructField("name", StringType()), StructField("age", LongType())])
    with pytest.raises(Exception):
        io.read_typed(spark, base, schema).collect()

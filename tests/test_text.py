"""Text jobs: tokenising rules on hand-made lines, and whole-table runs against DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duckdb_rows
from tidewater.functions.text import space_tokens, whitespace_tokens
from tidewater.plans import text


def test_space_tokens_follow_split_on_single_space(spark):
    lines = ["a  b  ", " a", "", "   ", "x\ty z", "café café"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z"], ["café", "café"]]


def test_whitespace_tokens_use_ascii_white_space_only(spark):
    lines = ["  a\tb\nc ", "", " \t ", "x y z\x0bw\x0cv\rq"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(whitespace_tokens("line")).collect()]
    assert got == [["a", "b", "c"], [], [], ["x y", "z", "w", "v", "q"]]


def test_word_count_matches_reference_sql(spark, sf001):
    got = text.word_count(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, text.WORD_COUNT_SQL))


def test_word_count_total_equals_token_total(spark, odd):
    counts = text.word_count(spark, odd)
    total = counts.agg(F.sum("count")).first()[0]
    tokens = text.text_lines(spark, odd).select(F.size(space_tokens("line")).alias("n")).agg(F.sum("n")).first()[0]
    assert total == tokens


def test_top_words_in_rank_order(spark, sf001):
    got = text.top_words(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert_same_rows(got, duckdb_rows(sf001, text.TOP_WORDS_SQL))


def test_text_search_matches_reference_sql(spark, sf001):
    got = text.text_search(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, text.TEXT_SEARCH_SQL))


def test_text_search_is_case_sensitive_and_whole_value(spark):
    df = spark.createDataFrame([("a", 1, "Lumen"), ("a", 2, "column"), ("a", 3, ""), ("a", 4, "lu_m")], "doc_name string, line_no int, line string")
    from tidewater.operators.transforms import text_search

    assert [r.line_no for r in text_search(df, "line", "%lum%").collect()] == [2]
    assert [r.line_no for r in text_search(df, "line", "").collect()] == [3]
    assert [r.line_no for r in text_search(df, "line", "lu\\_m").collect()] == [4]


def test_whitespace_tokens_match_reference_sql(spark, sf001):
    got = text.text_whitespace_tokens(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, text.TEXT_WHITESPACE_TOKENS_SQL))


def test_line_index_is_consecutive_and_ordered(spark, sf001):
    got = text.text_line_index(spark, sf001).collect()
    assert sorted(r.row_index for r in got) == list(range(len(got)))
    assert_same_rows(got, duckdb_rows(sf001, text.TEXT_LINE_INDEX_SQL))


def test_term_counts_match_reference_sql(spark, sf001):
    got = text.text_term_counts(spark, sf001).collect()
    assert_same_rows(got, duckdb_rows(sf001, text.TEXT_TERM_COUNTS_SQL))


def test_heavy_hitters_within_bounds(spark, sf001):
    got = {r.word: r.approx_count for r in text.word_heavy_hitters_approx(spark, sf001).collect()}
    exact = dict(duckdb_rows(sf001, f"SELECT word, count(*) FROM ({text.TEXT_TOKENS_SQL}) WHERE word <> '' GROUP BY word"))
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[99]
    assert len(got) == 100
    for w, c in got.items():
        assert exact[w] <= c <= exact[w] + 0.001 * n
    for w, c in exact.items():
        if c > kth + 0.002 * n:
            assert w in got

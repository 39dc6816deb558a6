"""Jobs over ``text_lines`` (``doc_name, line_no, line``): counting, search, tokens, index, corpus.

Tokens of the counting jobs are single-space tokens (see
:func:`tidewater.functions.text.space_tokens`): exact strings, with case, punctuation and
Unicode form kept.  Counting is a partial aggregate per task before the shuffle, so a
frequent word costs one row per task.  Top-k cuts use a per-partition top-k and a merge;
vocabularies are bounded by their ``k`` and broadcast on that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import space_tokens, whitespace_tokens
from tidewater.operators.aggregates import word_count as count_words
from tidewater.operators.sketches import heavy_hitters
from tidewater.operators.transforms import text_search as like_filter
from tidewater.operators.transforms import top_k, with_row_index
from tidewater.session import new_work_dir, read_table

DEFAULT_SEARCH_PATTERN = "%lum%"
VOCABULARY_SIZE = 1000
# Document-term entries per partition of the topic model's input graph.
DOC_TERMS_PER_PARTITION = 25_000


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every single-space token of every line, the empty token included."""
    return count_words(text_lines(spark, folder).select("line"), "line", "word")


def nonempty_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty single-space token (``word``), with ``keep`` columns."""
    return lines.select(*keep, F.explode(space_tokens("line")).alias("word")).filter(F.col("word") != "")


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens: ``rank, word, count`` (ties by smaller word)."""
    counts = nonempty_tokens(text_lines(spark, folder).select("line")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()]).select(
        F.col("rank").cast("int"), "word", "count"
    )


def word_heavy_hitters_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens with counts (``word, approx_count``).

    Counts are exact, which meets every bound of an approximate heavy-hitter report.
    """
    words = nonempty_tokens(text_lines(spark, folder).select("line"))
    return heavy_hitters(words, "word", k, "approx_count")


def text_search(spark: SparkSession, folder: str, pattern: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Lines matching a case-sensitive SQL LIKE pattern: ``doc_name, line_no, line``."""
    return like_filter(text_lines(spark, folder), "line", pattern).select("doc_name", "line_no", "line")


def text_whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, the runs of characters between ASCII white space: ``doc_name, line_no, tokens``."""
    return text_lines(spark, folder).select("doc_name", "line_no", whitespace_tokens("line").alias("tokens"))


def text_line_index(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ``row_index`` from 0 in ``(doc_name, line_no)`` order."""
    keyed = text_lines(spark, folder).select("doc_name", "line_no")
    return with_row_index(keyed, ["doc_name", "line_no"], "row_index").select(
        "row_index", "doc_name", "line_no"
    )


def vocabulary(lines: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent non-empty tokens: ``term, term_index, total`` (index from 0)."""
    counts = nonempty_tokens(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    top = top_k(counts, size, [F.col("total").desc(), F.col("word").asc()], "rank")
    return top.select(F.col("word").alias("term"), (F.col("rank") - 1).cast("int").alias("term_index"), "total")


def term_counts(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per document and vocabulary term occurring in it: ``doc_name, term, term_index, count``.

    Tokens are filtered against the vocabulary (at most ``VOCABULARY_SIZE`` rows, so it is
    broadcast) before the per-document aggregation, so only vocabulary tokens are shuffled.
    """
    toks = nonempty_tokens(lines.select("doc_name", "line"), ("doc_name",))
    v = F.broadcast(vocab.select(F.col("term").alias("word"), "term_index"))
    return (
        toks.join(v, "word")
        .groupBy("doc_name", "word", "term_index")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumnRenamed("word", "term")
    )


def text_term_counts(spark: SparkSession, folder: str, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Per-document counts of the ``size`` most frequent tokens: ``doc_name, term, count``."""
    lines = text_lines(spark, folder)
    return term_counts(lines, vocabulary(lines, size)).select("doc_name", "term", "count")


# Reference SQL (DuckDB) over the raw table, used by the tests as an independent oracle.
# Single-space tokens: trailing spaces never make tokens; a line of spaces has none.
TEXT_TOKENS_SQL = """
SELECT doc_name, line_no, tok AS word
FROM (
  SELECT doc_name, line_no,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
) t, unnest(t.toks) AS u(tok)
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({TEXT_TOKENS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM (SELECT word, count(*)::BIGINT AS count FROM ({TEXT_TOKENS_SQL}) WHERE word <> '' GROUP BY word)
) WHERE rank <= 20
"""

TEXT_SEARCH_SQL = """
SELECT doc_name, line_no, line FROM text_lines WHERE line LIKE '%lum%'
"""

TEXT_WHITESPACE_TOKENS_SQL = """
SELECT doc_name, line_no,
       regexp_extract_all(line, '[^ ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ']+') AS tokens
FROM text_lines
"""

TEXT_LINE_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY doc_name, line_no) - 1)::BIGINT AS row_index, doc_name, line_no
FROM text_lines
"""

TEXT_TERM_COUNTS_SQL = f"""
WITH toks AS (SELECT doc_name, word FROM ({TEXT_TOKENS_SQL}) WHERE word <> ''),
vocab AS (
  SELECT word FROM (SELECT word, count(*) AS c FROM toks GROUP BY word)
  ORDER BY c DESC, word LIMIT 1000
)
SELECT doc_name, word AS term, count(*)::BIGINT AS count
FROM toks JOIN vocab USING (word)
GROUP BY doc_name, word
"""


def fit_topics(spark: SparkSession, folder: str, out: str, k: int = 3, max_iter: int = 20, size: int = VOCABULARY_SIZE):
    """Fit a topic model by expectation maximisation over per-document vocabulary counts.

    Leaves ``vocabulary/``, the documents' count vectors (``documents/``), ``model/`` and a one-row
    ``report/`` with the vocabulary size in the new folder ``out``; returns the model.
    """
    from tidewater.models.clustering import size_partitions
    from tidewater.models.topics import fit_lda, read_count_vectors, write_count_vectors
    from tidewater.models.trees import save_model

    lines = text_lines(spark, folder)
    vocabulary(lines, size).write.parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    vocab_size = vocab.count()
    spark.createDataFrame([(vocab_size,)], "vocabulary_size bigint").write.parquet(f"{out}/report")
    write_count_vectors(term_counts(lines, vocab), vocab_size, f"{out}/documents")
    vectors = read_count_vectors(spark, f"{out}/documents")
    # One graph edge per document and term: size the partitions by that count.
    edges = vectors.agg(F.sum("terms")).first()[0] or 0
    vectors = size_partitions(vectors, edges, DOC_TERMS_PER_PARTITION).persist()  # read several times
    model = fit_lda(vectors, k=k, max_iter=max_iter)
    vectors.unpersist()
    save_model(model, f"{out}/model")
    return model


def text_lda_topics(
    spark: SparkSession, folder: str, k: int = 3, max_iter: int = 20, size: int = VOCABULARY_SIZE, out: str | None = None
) -> DataFrame:
    """``topic, term, weight, probability`` for every topic and vocabulary term of the model that
    :func:`fit_topics` leaves under ``out`` (a fresh folder by default)."""
    from tidewater.models.topics import topic_term_weights

    out = out or new_work_dir(spark, "text_lda")
    model = fit_topics(spark, folder, out, k, max_iter, size)
    return topic_term_weights(model, spark.read.parquet(f"{out}/vocabulary"))


def text_document_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The mix of topics in each document, by the topic model saved under ``out`` and loaded again:
    ``doc_name, tokens, mix, main_topic`` (ties to the lowest topic).

    ``tokens`` counts the document's vocabulary tokens; documents without any are left out.
    """
    from pyspark.ml.clustering import DistributedLDAModel

    from tidewater.models.topics import document_mix, read_count_vectors

    out = out or new_work_dir(spark, "text_document_topics")
    fit_topics(spark, folder, out)
    model = DistributedLDAModel.load(f"{out}/model").toLocal()
    mixed = document_mix(model, read_count_vectors(spark, f"{out}/documents"))
    main = F.array_position("mix", F.array_max("mix")) - 1
    return mixed.select("doc_name", "tokens", "mix", main.cast("int").alias("main_topic"))

"""Topic models over per-document term counts, fitted by expectation maximisation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.models.trees import VECTOR_COL


def write_count_vectors(term_counts: DataFrame, vocab_size: int, path: str, doc: str = "doc_name") -> None:
    """Write a sparse count vector per document to the new folder ``path``, from ``term_index, count`` rows.

    Documents with no vocabulary term have no row.  Parquet keeps a vector as the struct that is
    built here; :func:`read_count_vectors` reads it as a vector again.
    """
    entries = F.array_sort(F.collect_list(F.struct("term_index", F.col("count").cast("double").alias("n"))))
    docs = term_counts.groupBy(doc).agg(F.sum("count").alias("tokens"), entries.alias("_t"))
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(vocab_size).alias("size"),
        F.col("_t.term_index").alias("indices"),
        F.col("_t.n").alias("values"),
    )
    docs.select(F.col(doc).alias("doc_name"), "tokens", F.size("_t").alias("terms"), sparse.alias(VECTOR_COL)).write.parquet(path)


def read_count_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_name``, its vocabulary ``tokens``, its different ``terms`` and the vector."""
    schema = T.StructType().add("doc_name", "string").add("tokens", "long").add("terms", "integer").add(VECTOR_COL, VectorUDT())
    return spark.read.schema(schema).parquet(path)


def fit_lda(vectors: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 42):
    """LDA with the expectation-maximisation optimizer (a distributed model)."""
    return LDA(featuresCol=VECTOR_COL, k=k, maxIter=max_iter, optimizer="em", seed=seed).fit(vectors)


def topic_term_weights(model, vocab: DataFrame) -> DataFrame:
    """Per topic and term: ``weight`` (expected token count) and ``probability``.

    The topic matrix has vocabulary-size by k entries (model-sized), so it is read once on
    the driver and joined back to the vocabulary in Spark.
    """
    spark = vocab.sparkSession
    matrix = model.topicsMatrix().toArray()
    totals = matrix.sum(axis=0)
    rows = [
        (int(t), int(i), float(matrix[i, t]), float(matrix[i, t] / totals[t]) if totals[t] > 0 else None)
        for t in range(matrix.shape[1])
        for i in range(matrix.shape[0])
    ]
    weights = spark.createDataFrame(rows, "topic int, term_index int, weight double, probability double")
    return weights.join(F.broadcast(vocab.select("term", "term_index")), "term_index").select(
        "topic", "term", "weight", "probability"
    )


def document_mix(model, vectors: DataFrame, out: str = "mix") -> DataFrame:
    """Add the share of each topic in a document."""
    scored = model.setFeaturesCol(VECTOR_COL).transform(vectors)
    return scored.withColumn(out, vector_to_array(model.getTopicDistributionCol())).drop(model.getTopicDistributionCol())

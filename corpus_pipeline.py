"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``.  All stages but the last keep the columns of
``documents``; labels are read from ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packing, quality, secrets, set_join
from tidewater.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER
from tidewater.llm.tables import settled
from tidewater.llm.word_tokens import default_tokenizer
from tidewater.operators.tables import delete_matching
from tidewater.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; those without an id stay."""
    rejected = quality.judge(docs, read_table(spark, folder, "labels")).filter("NOT keep").select("doc_id")
    return delete_matching(docs, rejected, ["doc_id"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group with similar 5-word shingles.

    Rows that share an id count as one document and stay or go together; those without one stay.
    """
    groups = set_join.similar_sets(docs, width=5, percent=80)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return delete_matching(docs, others, ["doc_id"])


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences; ``ids`` holds little-endian 32-bit ids."""
    pieces = packing.token_pieces(docs, default_tokenizer(WORD_TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS)
    # The ids travel along, so fewer pieces are packed together than there could be.
    return packing.pack(pieces, SEQUENCE_TOKENS, group_pieces=8_000)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

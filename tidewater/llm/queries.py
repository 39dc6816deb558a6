"""The operators of this package applied to whole tables of a folder.

Each function takes a session and a folder of Parquet tables.  Those that tokenise also take the
folder of tokenizer files, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_bpe, collocations, licences, minhash, neighbours, packing, personal_data, quality, rollups, secrets, set_join, token_files
from tidewater.llm.tables import settled
from tidewater.llm.word_tokens import default_tokenizer
from tidewater.session import new_work_dir, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 4096


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder, name) if folder else default_tokenizer(name)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Current documents, tokens and characters by source, language and tokenizer version.

    All documents come in as one batch; those labelled toxic are then withdrawn as a second one.
    """
    documents, path = read_table(spark, folder, "documents"), _tokenizer(tokenizers, WORD_TOKENIZER)
    store = rollups.TokenCounts(spark, new_work_dir(spark, "token_counts"))
    counts = settled(rollups.counted(documents, path), "counted")
    store.commit("received", counts)
    toxic = read_table(spark, folder, "labels").filter("toxic = 1").select("doc_id")
    # The counts of a document are joined, not its text, which would have to be shuffled.
    store.commit("withdrawn", counts.join(toxic, "doc_id", "left_semi").withColumn("sign", -F.col("sign")))
    return store.totals()


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version's and the next document's."""
    return minhash.beside_next(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between sets of 4-word shingles that are at least 85 % alike."""
    return set_join.similar_sets(read_table(spark, folder, "documents"), width=4, percent=85)


def byte_token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests of ids and bytes."""
    ranks = _tokenizer(tokenizers, BYTE_RANKS)
    tokens = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode(digests, ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4,096 tokens."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, _tokenizer(tokenizers, WORD_TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read back each document's place and checksum."""
    path = new_work_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, _tokenizer(tokenizers, WORD_TOKENIZER), end_id=2)
    return token_files.with_checksums(token_files.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is worth keeping, with the evidence of its text and of its site."""
    return quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines whose whole text is a known licence or licence notice."""
    return licences.scan_licences(read_table(spark, folder, "documents"), licences.known_licences(spark))


def _listed(spans: Column, names: tuple[str, ...]) -> Column:
    kinds = F.array(*[F.lit(k) for k in names])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])))


def _with_digests(found: DataFrame, names: tuple[str, ...], rules: int) -> DataFrame:
    """How many spans each document has of the first ``rules`` kinds, their digest, and all spans listed."""
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(names[:rules])]
    base = F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < rules), names), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, _listed(F.col("spans"), names).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and the spans of all."""
    return _with_digests(secrets.find_secrets(read_table(spark, folder, "documents")), secrets.KINDS, 3)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each form with an exact rule, and the spans of all."""
    return _with_digests(personal_data.find_personal_data(read_table(spark, folder, "documents")), personal_data.KINDS, personal_data.RULES)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))

"""Tell documents worth keeping from junk and abuse, with the help of where they come from.

A linear classifier over the words, word beginnings and shape of a text is trained on labelled
documents.  Its evidence about one document is then combined with the record of its site: the
share of bad documents per host and, below it, per path.  Those shares are posterior means.  A
path with few documents is drawn towards its host, a host towards all documents, and how strongly
is itself estimated from how much hosts differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import hash_words, list_array, text_chunks, words
from tidewater.llm.tables import settled

# Labelled documents that the classifier is trained on, at most; chosen by a hash of their id.
TRAINING_ROWS = 8_000
FEATURE_BITS = 18
# Bytes of a word's beginning that count as a feature of their own.
STEM = 5
# Feature families besides words and stems: each is a share of the text in 16 steps.
_SHAPES = 6
_STEPS = 16
# A feature is used when so many training documents have it and its log-ratio is this far from 0.
LEAST_SEEN = 8
LEAST_RATIO = 1.5
# A document is rejected when it is bad with more than this probability.
REJECT_ABOVE = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of each text of a chunk, and where each text's begin."""
    letters, lengths, first_word = words(data, offsets)
    at = np.cumsum(lengths) - lengths
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    hashed = hash_words(letters, lengths, fold_case=True)
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    stems = hash_words(letters[place < STEM], np.minimum(lengths, STEM), fold_case=True) + np.uint64(1)
    pairs = [np.concatenate([x[first_word[i] : first_word[i + 1]] for x in (hashed, stems)]) & mask for i in range(len(offsets) - 1)]
    signs = np.concatenate([[0], np.cumsum(~(_LETTER | _DIGIT)[letters])])
    digits = np.concatenate([[0], np.cumsum(_DIGIT[letters])])
    bytes_at = np.append(at, len(letters))[first_word]
    out = []
    for i, own in enumerate(pairs):
        n = max(1, bytes_at[i + 1] - bytes_at[i])
        a, b = first_word[i], first_word[i + 1]
        count = max(1, b - a)
        again = float((hashed[a + 1 : b] == hashed[a : b - 1]).sum()) if b > a else 0.0
        shares = (
            (signs[bytes_at[i + 1]] - signs[bytes_at[i]]) / n,
            (digits[bytes_at[i + 1]] - digits[bytes_at[i]]) / n,
            again / count,
            len(np.unique(hashed[a:b])) / count,
            float((lengths[a:b] == 1).sum()) / count,
            min(1.0, np.log1p(b - a) / 12),
        )
        shape = [(1 << FEATURE_BITS) + k * _STEPS + min(_STEPS - 1, int(_STEPS * np.sqrt(s))) for k, s in enumerate(shares)]
        out.append(np.concatenate([np.unique(own).astype(np.int32), np.array(shape, np.int32)]))
    return np.concatenate(out), np.concatenate([[0], np.cumsum([len(x) for x in out])])


def fit(numbers: np.ndarray, begins: np.ndarray, bad: np.ndarray, rounds: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on feature presence; the last is the constant.

    Each feature counts by the log-ratio of its frequency among bad and among good documents.
    Those that are rare or tell little are left out, so that invented or accidental words do not
    take the place of telling ones.
    """
    size = (1 << FEATURE_BITS) + _SHAPES * _STEPS + 1
    row = np.repeat(np.arange(len(bad), dtype=np.int32), np.diff(begins))
    seen, seen_bad = np.bincount(numbers, minlength=size), np.bincount(numbers, bad[row], size)
    ratio = np.log((seen_bad + 1) / (bad.sum() + 2)) - np.log((seen - seen_bad + 1) / ((1 - bad).sum() + 2))
    ratio[(seen < LEAST_SEEN) | (np.abs(ratio) < LEAST_RATIO)] = 0
    telling = ratio[numbers] != 0
    numbers, row = numbers[telling], row[telling]
    value = ratio[numbers]
    weights, squares = np.zeros(size), np.full(size, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, weights[numbers] * value, len(bad)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad
        slope = np.bincount(numbers, error[row] * value, size) / len(bad) + penalty * weights
        slope[-1] = error.mean()
        squares += slope**2
        weights -= 0.2 * slope / np.sqrt(squares)
    ratio[-1] = 1
    return weights * ratio


def train(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on at most TRAINING_ROWS labelled documents; bad are those of quality 0 and the toxic ones.

    ``labels`` has ``doc_id, quality, toxic``.  Rows without any usable label are left out; without
    labelled documents of both kinds every weight is 0, and the evidence says nothing.
    """
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.filter("quality IS NOT NULL OR toxic IS NOT NULL").groupBy("doc_id").agg(F.max(bad.cast("int")).alias("bad"))
    chosen = settled(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "labels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), list_array(*features(data, offsets))], ["bad", "features"])

    # The labels chosen are at most TRAINING_ROWS pairs of numbers, so they may be broadcast.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "bad")
    table = rows.mapInArrow(run, "bad int, features array<int>").toArrow()
    size = (1 << FEATURE_BITS) + _SHAPES * _STEPS + 1
    target = table["bad"].to_numpy()
    if not len(table) or target.min() == target.max():
        return np.zeros(size)
    lists = table["features"].combine_chunks()
    return fit(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), target)


def _logit(p):
    return F.log(p / (1 - p))


def judge(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id, <host>, <path>, evidence, site_rate, bad, keep`` for every document.

    ``evidence`` is the classifier's log-odds that the document is bad, ``site_rate`` the share of
    bad documents expected at its path, ``bad`` the probability by both, and ``keep`` whether it
    stays.  A null host or path is a site of its own; a null or empty text is judged like any
    other, by its shape and its site.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for first, last, data, offsets in text_chunks(batch.column(0)):
                numbers, begins = features(data, offsets)
                sizes = np.diff(begins)
                total = np.bincount(np.repeat(np.arange(last - first), sizes), shared.value[numbers], last - first)
                scores.append(total + shared.value[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names[1:], "evidence"])

    own = documents.select("text", F.col("doc_id"), F.col(host).alias("host"), F.col(path).alias("path"))
    schema = own.drop("text").schema.add("evidence", "double")
    scored = settled(own.mapInArrow(run, schema), "evidence").withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))

    paths = settled(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("bad")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    rate = F.col("host_bad") / F.col("host_n")
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_bad").alias("bad")).first()
    mean = min(max((total["bad"] or 0.0) / max(1, total["n"] or 0), 1e-4), 1 - 1e-4)
    # Moments: what hosts differ by beyond chance is the prior's variance, which sets its weight.
    spread = hosts.agg(F.sum(F.col("host_n") * (rate - mean) ** 2), F.count("*")).first()
    beyond = max(1e-6, ((spread[0] or 0.0) - spread[1] * mean * (1 - mean)) / max(1, total["n"] or 0))
    weight = min(max(mean * (1 - mean) / beyond - 1, 10.0), 10_000.0)
    host_rate = (F.col("host_bad") + weight * mean) / (F.col("host_n") + weight)
    hosts = hosts.select(F.col("host").alias("own_host"), host_rate.alias("host_rate"))
    site_rate = (F.col("bad") + weight * F.col("host_rate")) / (F.col("n") + weight)
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("own_host")))
    sites = sites.select(F.col("host").alias("site_host"), F.col("path").alias("site_path"), site_rate.alias("site_rate"))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")), "left")
    odds = F.col("evidence") + _logit(F.col("site_rate")) - float(np.log(mean / (1 - mean)))
    bad = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", F.col("host").alias(host), F.col("path").alias(path), "evidence", "site_rate", bad.alias("bad"), (bad <= REJECT_ABOVE).alias("keep"))

"""Mine collocations: phrases whose words meet more often than their parts would suggest.

Phrases are counted width by width.  A phrase can only be frequent if the phrases inside it are, so
each width looks only at positions where those of the width before passed (a bitmap of fixed size
tells, and may let a few more through).  The busiest phrases are sent to all tasks as a double-array
trie, which is walked from all positions of a text at once; a task reports one sum for each.  What
is frequent but not in the trie is counted in the tasks and summed by a shuffle, so that every
phrase has its exact count at any size of the corpus.

Words are told apart by 64-bit hashes of language and word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import hash_words, mix, ranges, seeds, text_chunks, words
from tidewater.llm.tables import settled
from tidewater.llm.tries import Trie

NO_LANGUAGE = "und"
# Phrases in a trie, at most: those seen most often.  The rest are summed by a shuffle.
TRIE_PHRASES = 200_000
# A phrase is proposed for a trie by each piece of the corpus that holds it so many times.
SEEN_LEAST = 3
# Size of the bitmap of frequent phrases; a fuller one lets more positions through.
FILTER_BITS = 1 << 28
# Parts into which a language's phrases are ranked before they are ranked together.
RANK_PARTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x09, 0x20]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _columns(width: int) -> list[str]:
    return [f"w{i}" for i in range(1, width + 1)]


def _phrase_keys(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of each phrase of ``width`` words; of one word, its own."""
    if width == 1:
        return hashes[starts]
    return mix(sum(hashes[starts + j] * (factor | np.uint64(1)) for j, factor in enumerate(seeds(width, salt=11))))


class Words:
    """The words of a run of texts: a hash of language and word each, and how many follow in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        # A piece ends where its text does or at a break, so pieces are cut like texts of their own.
        cuts = np.union1d(offsets, np.flatnonzero(_BREAK[data]))
        self.letters, self.lengths, first = words(data, cuts, _GAP)
        text = np.searchsorted(offsets, cuts[:-1], "right") - 1
        self.text = np.repeat(text, np.diff(first))
        self.hashes = mix(hash_words(self.letters, self.lengths, fold_case=True) + languages[self.text])
        self.following = np.repeat(first[1:], np.diff(first)) - np.arange(len(self.hashes))

    def starts(self, width: int) -> np.ndarray:
        return np.flatnonzero(self.following >= width)

    def spelled(self, rows: np.ndarray) -> pa.Array:
        """The lower-case words of some positions."""
        at, sizes = (np.cumsum(self.lengths) - self.lengths)[rows], self.lengths[rows]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(_LOWER[self.letters[ranges(at, sizes)]]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of each run of texts, with the texts' languages; batches hold ``text, language``."""
    for batch in batches:
        named = batch.column(1).dictionary_encode()
        names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in named.dictionary.to_pylist()]
        codes = np.array(names, np.uint64)[named.indices.to_numpy()]
        for first, last, data, offsets in text_chunks(batch.column(0)):
            yield Words(data, offsets, codes[first:last]), batch.column(1).slice(first, last - first)


def _counted(hashes: np.ndarray, starts: np.ndarray, width: int, least: int = 1) -> list[pa.Array]:
    """The different phrases at some positions as columns of word hashes, and how often each occurs."""
    _, first, counts = np.unique(_phrase_keys(hashes, starts, width), return_index=True, return_counts=True)
    first, counts = starts[first[counts >= least]], counts[counts >= least]
    return [*[pa.array(hashes[first + j].view(np.int64)) for j in range(width)], pa.array(counts)]


def _first_look(texts: DataFrame, longest: int) -> DataFrame:
    """Counts from each piece of the corpus: all words, spelled, and phrases seen several times there."""
    names = ["lang", "word", *_columns(longest), "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, languages in _read(batches):
            _, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
            none = pa.nulls(len(first), pa.int64())
            own = [languages.take(pa.array(found.text[first])), found.spelled(first), pa.array(found.hashes[first].view(np.int64))]
            yield pa.RecordBatch.from_arrays([*own, *[none] * (longest - 1), pa.array(counts)], names)
            for width in range(2, longest + 1):
                *phrase, n = _counted(found.hashes, found.starts(width), width, SEEN_LEAST)
                none = [pa.nulls(len(n), pa.int64())] * (longest - width)
                yield pa.RecordBatch.from_arrays([*[pa.nulls(len(n), pa.string())] * 2, *phrase, *none, n], names)

    return texts.mapInArrow(run, ", ".join(["lang string", "word string", *[f"{c} long" for c in names[2:]]]))


def _bitmap(phrases: DataFrame, width: int) -> np.ndarray:
    """One bit in FILTER_BITS for each phrase; collected in blocks of 4 KB, 32 MB in all at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns], 1).ravel()
            keys = _phrase_keys(hashes, np.arange(0, len(hashes), width), width)
            yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(FILTER_BITS)).astype(np.int64) + 1)], ["bit"])

    bits = phrases.select(*_columns(width)).mapInArrow(run, "bit long")
    blocks = bits.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(max(1 << 12, FILTER_BITS // 8), np.uint8)
    for row in blocks.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        at = (row["block"] - 1) * len(own)
        out[at : at + len(own)] = own[: len(out) - at]
    return out


def _count_width(texts: DataFrame, width: int, inside: DataFrame, proposed: DataFrame) -> DataFrame:
    """How often each phrase of ``width`` words occurs, at least for all that can be frequent.

    ``inside`` holds the frequent phrases with a word less, ``proposed`` those for the trie.
    """
    busiest = proposed.orderBy(F.desc("n"), *_columns(width)).limit(TRIE_PHRASES).select(*_columns(width)).toArrow()
    phrases = np.stack([c.to_numpy().view(np.uint64) for c in busiest.columns], 1)
    shared = texts.sparkSession.sparkContext.broadcast((Trie(phrases), _bitmap(inside, width - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, bits = shared.value
        sums = np.zeros(len(trie.phrases), np.int64)
        for found, _ in _read(batches):
            hashes, starts = found.hashes, found.starts(width)
            keys = _phrase_keys(hashes, found.starts(width - 1), width - 1) % np.uint64(FILTER_BITS)
            passes = np.zeros(len(hashes) + 1, bool)
            passes[found.starts(width - 1)] = (bits[keys >> np.uint64(3)] >> (keys & np.uint64(7)).astype(np.uint8)) & 1
            starts = starts[passes[starts] & passes[starts + 1]]
            known, row = trie.match(hashes, starts)
            sums += np.bincount(row, minlength=len(sums))
            other = np.zeros(len(hashes), bool)
            other[starts] = True
            other[known] = False
            yield pa.RecordBatch.from_arrays(_counted(hashes, np.flatnonzero(other), width), [*_columns(width), "n"])
        seen = np.flatnonzero(sums)
        own = [pa.array(trie.phrases[seen, j].view(np.int64)) for j in range(width)]
        yield pa.RecordBatch.from_arrays([*own, pa.array(sums[seen])], [*_columns(width), "n"])

    counts = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*_columns(width), "n"]))
    return counts.groupBy(*_columns(width)).agg(F.sum("n").alias("n"))


def _with_parts(counts: dict[int, DataFrame], width: int) -> DataFrame:
    """The frequent phrases of a width with language, text and the count of every part that a cut makes."""
    out = counts[width]
    for i in range(1, width + 1):
        own = [F.col("w1").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}_{i}")]
        out = out.join(counts[1].select(*own, *(["lang"] if i == 1 else [])), f"w{i}")
    for size in range(2, width):
        for first in (1, width - size + 1):
            names = [f"w{i}" for i in range(first, first + size)]
            part = counts[size].select(*[F.col(a).alias(b) for a, b in zip(_columns(size), names, strict=True)], F.col("n").alias(f"n{first}_{first + size - 1}"))
            out = out.join(part, names)
    return out


def _weakest_cut(width: int) -> Column:
    """``score, k, l, r`` of the cut with the lowest score, the first of several."""
    big = "decimal(19,0)"
    cuts = []
    for k in range(1, width):
        left, right = F.col(f"n1_{k}"), F.col(f"n{k + 1}_{width}")
        score = F.expr(f"(CAST(1000000 AS {big}) * CAST(n AS {big}) * CAST(n AS {big})) DIV (CAST(n1_{k} AS {big}) * CAST(n{k + 1}_{width} AS {big}))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    documents: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly they hang together.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs;
    A-Z reads as a-z.  A phrase counts wherever its words follow each other in a piece, overlaps
    included, and is a candidate with ``least`` occurrences.  Cut after its first words, a phrase
    seen ``a`` times whose parts are seen ``l`` and ``r`` times scores ``1000000 a a / (l r)``, rounded
    down; its lowest-scoring cut counts.  Candidates are dropped that lie inside a longer one with
    ``inside_percent`` hundredths of their occurrences or more.

    Returns ``<language>, rank, phrase, a, l, r, n, score``; ``n`` counts all words of the language.
    Equal scores rank by ``a``, then by phrase.  A null text is empty, a null language is ``und``;
    repeated rows count each time.
    """
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(language), F.lit(NO_LANGUAGE)).alias("lang"))
    look = settled(_first_look(texts, longest), "first_look")
    vocabulary = look.filter("word IS NOT NULL").groupBy("w1").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))
    vocabulary = settled(vocabulary, "vocabulary")
    counts = {1: vocabulary.filter(F.col("n") >= least)}
    for width in range(2, longest + 1):
        own = look.filter(F.col("word").isNull() & F.col(f"w{width}").isNotNull())
        own = own.filter(F.col(f"w{width + 1}").isNull()) if width < longest else own
        # What its pieces report already makes such a phrase frequent, and so all phrases inside it.
        proposed = own.groupBy(*_columns(width)).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        counts[width] = settled(_count_width(texts, width, counts[width - 1], proposed).filter(F.col("n") >= least), f"phrases_{width}")

    found = None
    for width in range(2, longest + 1):
        names = _columns(width)
        whole = counts[width]
        covers = None
        for size in range(width + 1, longest + 1):
            for first in range(1, size - width + 2):
                part = counts[size].select(*[F.col(f"w{first + i}").alias(c) for i, c in enumerate(names)], F.col("n").alias("longer"))
                covers = part if covers is None else covers.unionByName(part)
        if covers is not None:
            most = covers.groupBy(*names).agg(F.max("longer").alias("longer"))
            whole = whole.join(most, names, "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n")))
        cut = _with_parts({**counts, width: whole.select(*names, "n")}, width).withColumn("cut", _weakest_cut(width))
        phrase = F.concat_ws(" ", *[f"word{i}" for i in range(1, width + 1)])
        rows = cut.select("lang", phrase.alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        found = rows if found is None else found.unionByName(rows)

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # First within parts of a language, so that no task ranks a whole one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    leading = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select(F.col("lang").alias(language), "rank", "phrase", "a", "l", "r", "n", "score")

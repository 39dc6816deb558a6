"""Find credentials in texts: known forms by pattern, others by how random they look.

All of it is column expressions.  Besides the patterns, long runs of letters, digits and a few
signs are candidates.  For each, the likely encoding (hexadecimal, base 36, base 64 or letters alone) gives an
alphabet, and three statistics measure how far the run is from uniform random symbols: a
chi-square of symbol counts, the number of runs above and below the alphabet's middle, and the
correlation of neighbouring symbols.  Their sum is small for random strings.

Candidates that pass get a p-value of their own: how likely an ordinary string (words, names, dates,
paths) is to look at least as random.  It is at most the chance of the string under a simple model of
ordinary strings over that under uniform random symbols, so it falls with every symbol of a key.
False discovery control over the p-values of all documents then keeps the share of false finds low;
a few keys among many ordinary strings are found, if they are long enough to tell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import settled

VALUE = "A-Za-z0-9+/_.=-"
# Kinds in the order in which spans that start together are listed; the last has no pattern.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{VALUE}]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"

FALSE_SHARE = 0.01
# Random strings stay below this sum of the three squared deviations with a chance of 0.999.
RANDOM_BELOW = 16.3
# More bits of evidence than this count as this many.
MOST_BITS = 200
HEX_DIGITS = "0123456789abcdef"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# How a random string may be encoded: the form it then has, whether it may be in either case, and its alphabet.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", True, HEX_DIGITS),
    ("^([a-z]+|[A-Z]+)$", True, BASE36[10:]),
    ("^([0-9a-z]+|[0-9A-Z]+)$", True, BASE36),
    ("^[A-Za-z]+$", False, BASE64[:52]),
    ("^", False, BASE64),
)
# Ordinary strings: how often a lower-case letter, capital, digit or sign is followed by each of them,
# and how often each letter occurs in a hundred; a fifth of the letters is taken as evenly spread.
FOLLOWS = ((0.80, 0.05, 0.03, 0.12), (0.45, 0.40, 0.05, 0.10), (0.06, 0.04, 0.70, 0.20), (0.60, 0.15, 0.20, 0.05))
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)

# Ordered as spans are listed.
_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern in turn: ``start, kind, end, value``, in code points, the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.transform(F.slice(between, 1, F.size(found)), F.length).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + pair["gap"]
        last = first + F.length(pair["value"])
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end"), pair["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _deviation(value: Column) -> Column:
    """The sum of the three squared deviations from uniform random symbols."""
    plain = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    alphabet = F.coalesce(*[F.when(plain.rlike(form), F.lit(own)) for form, _, own in ENCODINGS])
    symbols = F.when(F.length(alphabet) <= len(BASE36), F.lower(plain)).otherwise(plain)
    size, n = F.length(alphabet).cast("double"), F.length(symbols).cast("double")
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(symbols, c, F.lit(""))), F.lit(2.0))))
    uneven = F.greatest(F.lit(0.0), (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1)))
    # Places in the alphabet, centred on its middle.
    places = F.transform(F.filter(F.split(symbols, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double") - (size + 1) / 2)
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
    serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
    return uneven * uneven + runs * runs + serial * serial


def _evidence(value: Column) -> Column:
    """Whole bits by which uniform random symbols explain a string better than the model of ordinary ones."""
    plain = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    size = F.coalesce(*[F.when(plain.rlike(form), F.lit(float(len(own)))) for form, _, own in ENCODINGS])
    letters = [-math.log2(0.8 * x / sum(LETTERS) + 0.2 / 26) for x in LETTERS]
    symbols = F.array(*[F.lit(x) for x in [*letters, *letters, *[math.log2(10)] * 10, 1.0, 1.0]])
    follows = F.array(*[F.lit(-math.log2(x)) for row in FOLLOWS for x in row])
    places = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(BASE64), c))
    kinds = F.transform(places, lambda p: F.when(p > 62, 3).when(p > 52, 2).when(p > 26, 0).otherwise(1))
    moves = F.zip_with(F.slice(kinds, F.lit(1), F.size(kinds) - 1), F.slice(kinds, F.lit(2), F.size(kinds) - 1), lambda a, b: F.element_at(follows, 4 * a + b + 1))
    ordinary = F.aggregate(F.concat(moves, F.transform(places, lambda p: F.element_at(symbols, p))), F.lit(2.0), lambda s, x: s + x)
    bits = ordinary - F.length(plain) * F.log2(size) - math.log2(sum(1 + either for _, either, _ in ENCODINGS))
    return F.greatest(F.lit(0), F.least(F.lit(MOST_BITS), F.floor(bits).cast("int")))


def _with_spans(documents: DataFrame, text: str, carried: list[str]) -> DataFrame:
    """The ``carried`` columns and ``spans`` of every row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(whole, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    known = F.concat(assigned, matches(whole, ACCESS, 1), matches(whole, HEX, 2))
    own = F.struct(*[documents[c] for c in carried]).alias("own")
    rows = documents.select(own, known.alias("known"), matches(whole, CANDIDATE, 3).alias("candidates"))
    free = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    scored = F.transform(free, lambda c: F.struct(c.alias("span"), F.when(_deviation(c["value"]) <= RANDOM_BELOW, _evidence(c["value"])).otherwise(0).alias("bits")))
    rows = settled(rows.select("own", "known", scored.alias("candidates")), "secrets")

    # At most MOST_BITS + 1 numbers, from the candidates of all documents.
    counts = rows.select(F.explode("candidates.bits").alias("bits")).groupBy("bits").count().collect()
    least = least_bits({r["bits"]: r["count"] for r in counts})
    random = F.transform(F.filter("candidates", lambda c: c["bits"] >= least), lambda c: c["span"])
    return rows.select("own", F.array_sort(F.concat("known", random)).alias("spans"))


def find_secrets(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``<key>, spans`` per document; a span has ``start, kind`` (a place in KINDS), ``end`` and ``value``.

    Spans come by start, then kind.  An assignment counts when its value has 8 characters or more.
    Strings found by their randomness never overlap those found by pattern.  Null reads as empty.
    """
    return _with_spans(documents, text, [key]).select(F.col("own")[key].alias(key), "spans")


def least_bits(counts: dict[int, int]) -> int:
    """The fewest bits of evidence at which few finds are expected to be false (Benjamini and Hochberg).

    ``counts`` tells how many candidates have each number of bits; ``b`` bits are a p-value of ``2 ** -b``.
    """
    total, found, least = sum(counts.values()), 0, MOST_BITS + 1
    for bits in sorted(counts, reverse=True):
        found += counts[bits]
        if total * 2.0**-bits <= FALSE_SHARE * found:
            least = bits
    return least


def redact(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; other columns and rows stay as they are.

    Spans that overlap are replaced once.  Rows carry all their columns along, so none is joined back.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    found = _with_spans(documents, text, documents.columns)
    whole = F.col("own")[text]

    def cut(state: Column, span: Column) -> Column:
        before = F.concat(F.substr(whole, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"])), F.lit(mask))
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], before)).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    clean = F.aggregate("spans", start, cut, lambda s: F.concat(s["text"], F.substr(whole, s["at"] + 1, F.length(whole))))
    masked = F.when(F.size("spans") == 0, whole).otherwise(clean).alias(text)
    return found.select(*[masked if c == text else F.col("own")[c].alias(c) for c in documents.columns])

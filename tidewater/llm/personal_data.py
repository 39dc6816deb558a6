"""Find personal data in texts: known forms by rule, others by labelers that vote.

E-mail addresses, IP addresses, payment cards and international phone numbers have exact rules and
are always reported.  National phone numbers and people's names have none.  For those, three weak
labelers vote on every candidate span: one by its form, one by lists of known words, one by the words
around it.  Any may be wrong or silent.  Expectation maximisation over the votes of all candidates
estimates how reliable each labeler is, which gives every pattern of votes a probability.  A
classifier trained on those probabilities then decides on each span by its form and context, so
that it also judges spans on which the labelers are silent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.quality import FEATURE_BITS, fit
from tidewater.llm.tables import settled

# Kinds in the order in which spans that start together are listed; the first four have exact rules.
KINDS = ("email", "ip", "card", "phone", "number", "name")
NUMBER, NAME = 4, 5
RULES = 4

# Spans that the classifier is trained on, at most; chosen by a hash of the document and the place.
TRAINING_SPANS = 20_000
# Characters of context on either side of a span.
CONTEXT = 40
LABELERS = 3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its start: a match from further in would also match from there.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NATIONAL = re.compile(r"(?<![0-9A-Za-z+.,/-])\(?[0-9](?:[().\x20/-]{0,2}[0-9])+(?![0-9A-Za-z])")
FULL_NAME = re.compile(r"(?<![A-Za-z])[A-Z][a-z]++(?:\x20[A-Z][a-z]++)+")
WORD = re.compile(r"[^\W\d_]+")

GROUPED = re.compile(r"\(?[0-9]{3}\)?[\x20./-]{1,2}[0-9]{3}[\x20.-][0-9]{4}|0[0-9]{1,4}[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}")
DATED = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}.*|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}.*")
TITLE = re.compile(r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Herr|Frau|Monsieur|Madame|Señor|Señora)\.?\x20$")
# Given names that are common in several countries.
GIVEN = frozenset("""
anna anne antonio barbara carlos carmen catherine charles christian christine claire claudia daniel david
elena elizabeth emily emma eric francisco george hans helen henry isabel jack james jane jean jennifer
jessica john jose joseph juan julia karen karl klaus laura linda louis lucas lucia luis manuel marc maria
marie mark martin mary michael michel monika nicolas nicole olivia oscar patricia paul pedro peter philippe
pierre rachel richard robert rosa samuel sandra sarah sofia sophie stefan stephen susan sylvie thomas
ursula victor walter william wolfgang
""".split())
# Capitalised words that begin other things than people's names, and words after numbers that count something.
OTHER_NAMES = frozenset("""
monday tuesday wednesday thursday friday saturday sunday january february march april june july august
september october november december north south east west new united general public license university
institute street road avenue river lake mount saint
""".split())
UNITS = frozenset("percent euro euros dollars usd eur kg km cm mm mb gb bytes hours minutes seconds years pages items units".split())
NEAR_NUMBER = frozenset("phone telephone tel mobile cell call fax contact whatsapp telefon handy anruf téléphone appelez teléfono móvil llame".split())
NEAR_OTHER = frozenset("order invoice version isbn total price amount page section part serial item rechnung facture factura".split())
NEAR_NAME = frozenset("name names contact dear regards sincerely signed attn patient born author hello name's hallo bonjour hola nom nombre".split())


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain, first = DOMAIN.match(text, at + 1), at
        while domain and first > done and text[first - 1] in LOCAL:
            first -= 1
        if domain and first < at:
            yield first, domain.end()
            done = domain.end()
        at = text.find("@", at + 1)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all data with exact rules, in order, in code points with the end exclusive.

    Matches of one kind never overlap.  A match that fails its check is dropped, and the search goes on behind it.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _vote(yes: bool, no: bool) -> int:
    return int(yes) - int(no)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """``start, kind, end, votes, features`` of spans without an exact rule that overlap no known one.

    Votes are digits to base 3, one for each labeler: 0 against, 1 silent, 2 for.
    """
    found = [(m.start(), NUMBER, m.end()) for m in NATIONAL.finditer(text) if 7 <= len(_digits(m[0])) <= 12]
    found += [(m.start(), NAME, m.end()) for m in FULL_NAME.finditer(text)]
    out, i, reach = [], 0, 0
    for start, kind, end in sorted(found):
        while i < len(known) and known[i][0] < end:
            reach = max(reach, known[i][2])
            i += 1
        if reach > start:
            continue
        span, left, right = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        before = [w.lower() for w in WORD.findall(left)[-3:]]
        after = [w.lower() for w in WORD.findall(right)[:1]]
        around = set(before)
        if kind == NUMBER:
            form = _vote(bool(GROUPED.fullmatch(span)), bool(DATED.fullmatch(span)))
            listed = _vote(False, bool(UNITS.intersection(after)))
            context = _vote(bool(NEAR_NUMBER & around), bool(NEAR_OTHER & around))
        else:
            parts = span.lower().split(" ")
            form = _vote(bool(TITLE.search(left)), len(parts) > min(4, len(set(parts))))
            listed = _vote(parts[0] in GIVEN, bool(OTHER_NAMES.intersection(parts)))
            context = _vote(bool(NEAR_NAME & around), False)
        shape = re.sub("[0-9]", "9", span) if kind == NUMBER else str(span.count(" "))
        known_first = span.split(" ")[0] if kind == NAME else ""
        told = [f"kind {kind}", f"{kind} shape {shape}", f"{kind} first {known_first}", *[f"{kind} before {w}" for w in before], *[f"{kind} after {w}" for w in after]]
        features = sorted({zlib.crc32(t.encode()) % (1 << FEATURE_BITS) for t in told})
        out.append((start, kind, end, 9 * (form + 1) + 3 * (listed + 1) + context + 1, features))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the probability of each pattern of votes.

    ``votes`` has a row for each pattern, with -1 (against), 0 (silent) or 1 (for) by each labeler;
    ``counts`` tells how many spans have it.  Labelers count as right in eight of ten votes to begin
    with, with the weight of ten votes, and true spans as one in ten.
    """
    right, share = np.full(votes.shape[1], 0.8), 0.1
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(right / (1 - right))
        true = 1 / (1 + np.exp(-odds))
        agree = np.where(votes > 0, true[:, None], 1 - true[:, None]) * (votes != 0) * counts[:, None]
        cast = ((votes != 0) * counts[:, None]).sum(0)
        right = np.clip((agree.sum(0) + 8) / (cast + 10), 0.5, 0.99)
        share = float(np.clip(((true * counts).sum() + 1) / (counts.sum() + 10), 0.001, 0.5))
    return right, true


_SPAN = T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "kind", "end")])
_SPANS = T.ArrayType(_SPAN)
_CANDIDATES = T.ArrayType(T.StructType([*_SPAN, T.StructField("votes", T.IntegerType()), T.StructField("features", T.ArrayType(T.IntegerType()))]))


def _look(documents: DataFrame, text: str, key: str) -> DataFrame:
    """``<key>, known, found`` per document: spans with exact rules, and candidates with votes and features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_type = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end")]))
        found_type = pa.list_(pa.struct([*[(c, pa.int32()) for c in ("start", "kind", "end", "votes")], ("features", pa.list_(pa.int32()))]))
        for batch in batches:
            known, found = [], []
            for value in batch.column(1):
                whole = value.as_py() or ""
                own = known_spans(whole)
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
                found.append([{"start": a, "kind": k, "end": b, "votes": v, "features": f} for a, k, b, v, f in candidates(whole, own)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, known_type), pa.array(found, found_type)], [key, "known", "found"])

    own = documents.select(key, text)
    return own.mapInArrow(run, own.drop(text).schema.add("known", _SPANS).add("found", _CANDIDATES))


def _train(spans: DataFrame, key: str) -> np.ndarray:
    """Weights of the final classifier, from the votes on all candidates and a bounded sample of them."""
    patterns = spans.groupBy("kind", "votes").count().toPandas()
    true = {}
    for kind, own in patterns.groupby("kind"):
        votes = np.stack([own["votes"] // 9, own["votes"] // 3 % 3, own["votes"] % 3], 1) - 1
        _, chance = reliabilities(votes, own["count"].to_numpy(float))
        true |= {(int(kind), int(v)): float(p) for v, p in zip(own["votes"], chance, strict=True)}
    sample = spans.orderBy(F.xxhash64(key, "start"), key, "start").limit(TRAINING_SPANS).select("kind", "votes", "features").toPandas()
    target = np.array([true[k, v] for k, v in zip(sample["kind"], sample["votes"], strict=True)])
    begins = np.concatenate([[0], np.cumsum([len(f) for f in sample["features"]])]).astype(int)
    return fit(np.concatenate([np.zeros(0, np.int32), *sample["features"]]).astype(np.int32), begins, target)


def find_personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``<key>, spans`` per document; a span has ``start, kind`` (a place in KINDS) and ``end``.

    Spans come by start, then kind; places count code points, ends are exclusive.  Those without an
    exact rule never overlap the others.  A null text is empty; rows that repeat a key each count.
    """
    looked = settled(_look(documents, text, key), "personal_data")
    spans = looked.select(key, F.explode("found").alias("span")).select(key, "span.*")
    if spans.isEmpty():
        return looked.select(key, F.col("known").alias("spans"))
    shared = documents.sparkSession.sparkContext.broadcast(_train(spans, key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            kept = []
            for found in batch.column(2).to_pylist():
                kept.append([{c: s[c] for c in ("start", "kind", "end")} for s in found if weights[s["features"]].sum() + weights[-1] > 0])
            kept = pa.array(kept, pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end")])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), kept], [key, "known", "found"])

    judged = looked.mapInArrow(run, looked.select(key, "known").schema.add("found", _SPANS))
    return judged.select(key, F.array_sort(F.concat("known", "found")).alias("spans"))

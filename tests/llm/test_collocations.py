"""Collocations against a plain count, and the trie against a set of phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import collocations, tries

SCHEMA = "text string, lang string, n long, rank string"


def brute(rows: list[tuple], longest: int, least: int, inside: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for width in range(1, longest + 1):
                own.update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if n >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            longer = [n for q, n in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * n >= inside * a for n in longer):
                continue
            score, _, left, right = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with set phrases, odd separators, repeats, nulls and one very long text."""
    rng = random.Random(5)
    words = ["of", "The", "the", "été", "köln", "new", "york", "city", "a-b", "x y", "'s", *[f"w{i}" for i in range(40)]]
    out = [(None, "en", 1, "x"), ("", None, 2, "x"), (" \t.,;\n", "en", None, None), ("alone", "de", 0, "")]
    for i in range(60):
        text = ""
        for _ in range(rng.randint(0, 90)):
            text += rng.choice(["new york city", "New York", "of the", *words, *words[:6]]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?"])
        out += [(text, rng.choice(["en", "en", "fr", None, "und"]), i, "r")] * rng.choice([1, 1, 3])
    return [*out, ("new york city hall " * 3000, "en", 1, "x")]


@pytest.mark.parametrize(("longest", "least", "top", "trie"), [(3, 10, 2000, 200_000), (4, 5, 30, 4)])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, longest, least, top, trie):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie)
    monkeypatch.setattr(collocations, "FILTER_BITS", 1 << 15)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.collocations(table, longest=longest, least=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, longest, least, 50, top)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None, 1, "x")], SCHEMA)).collect() == []


@pytest.mark.parametrize("width", [1, 2, 3])
def test_trie_finds_every_phrase_and_no_other(width):
    rng = np.random.default_rng(width)
    words = rng.integers(1, 2**63, 900).astype(np.uint64)
    text = words[np.minimum(rng.pareto(0.8, 5000).astype(int), 899)]
    phrases = np.unique(words[np.minimum(rng.pareto(0.8, (3000, width)).astype(int), 899)], axis=0)
    phrases = phrases[rng.permutation(len(phrases))]
    starts, row = tries.Trie(phrases).match(text, np.arange(len(text) - width + 1))
    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    expected = [(i, known[tuple(text[i : i + width].tolist())]) for i in range(len(text) - width + 1) if tuple(text[i : i + width].tolist()) in known]
    assert list(zip(starts.tolist(), row.tolist(), strict=True)) == expected

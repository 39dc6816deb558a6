"""Personal data: exact rules against plain patterns, votes and the classifier on made-up documents.

All names, numbers and addresses here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tidewater.llm import personal_data, queries

PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, (name, pattern) in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
            passes = {
                "email": True,
                "ip": name == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[name]
            if passes:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_known_spans_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "B7", "@", "@", ".", ".", "-", "+", "+4", " ", "%", "(", ")", "1", "25", "255", "256", "007", "4111111111111111", "é", "x.de", "\n", "0000000000000000"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        assert personal_data.known_spans(text) == plain_spans(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "Aa " * 500_000, "+1(" * 500_000, "a@" * 500_000):
        known = personal_data.known_spans(text)
        assert len(personal_data.candidates(text, known)) <= 1


def documents(spark, n: int = 600):
    rng = random.Random(8)
    filler = "the report says that rivers rise when snow melts and towns prepare for it".split()
    rows = [(10**6, None, "x"), (10**6 + 1, "", "x"), (5, "mail me at some.one@example.org today", "x")]
    for i in range(n):
        words = [rng.choice(filler) for _ in range(12)]
        number = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        person = f"{rng.choice(['Anna', 'Peter', 'Maria', 'Zorbald'])} {rng.choice(['Quillmere', 'Trosk', 'Vandelby'])}"
        words.insert(6, (f"please call {number} soon", f"dear Mr. {person} and", f"order {rng.randint(10**7, 10**8 - 1)} total", "on 2024-05-17 pages", "North Lake Road was")[i % 5])
        rows.append((i * 10, " ".join(words), str(i % 5)))
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_votes_add_numbers_and_names_and_leave_other_text_alone(spark):
    table = documents(spark)
    rows = {r.doc_id: r for r in table.collect()}
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    assert found.keys() == rows.keys()
    assert [(s.start, s.kind, s.end) for s in found[5]] == [(11, 0, 31)]
    for i, row in rows.items():
        kinds = [personal_data.KINDS[s.kind] for s in found[i]]
        assert kinds == {"0": ["number"], "1": ["name"]}.get(row.spans, ["email"] if i == 5 else [])


def test_reliabilities_are_found_without_labels():
    rng = np.random.default_rng(3)
    true = rng.random(20_000) < 0.3
    votes = np.stack([np.where(rng.random(20_000) < p, 1, -1) * np.where(true, 1, -1) * (rng.random(20_000) < 0.7) for p in (0.95, 0.8, 0.65)], 1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    right, _ = personal_data.reliabilities(patterns, counts.astype(float), 300)
    assert np.abs(right - [0.95, 0.8, 0.65]).max() < 0.03


def test_query_lists_and_digests_every_document(spark, odd):
    table = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in queries.personal_data_spans(spark, odd).collect():
        spans = plain_spans(table[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(4))
        listed = [f"{PLAIN[k][0]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s.split(":")[0] not in ("number", "name", "")] == listed

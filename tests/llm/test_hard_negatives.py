"""Hard negatives against a plain search, and the tree's ranges against true distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import hard_negatives
from tidewater.llm.hyperplane_tree import HyperplaneTree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute(rows: list[tuple], anchors: list[tuple], k: int = 5) -> list[tuple]:
    ok = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c, *_ in rows if v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    asked = {a[0] for a in anchors}
    out = []
    for i, v, c in ok:
        if i in asked:
            scored = sorted((-int(v @ w), j, d) for j, w, d in ok if j != i)
            for p, j, _ in [s for s in scored if s[2] == c][:k]:
                near = [s for s in scored if s[2] != c and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors in clusters, with equal ones, unusable ones and some without a label."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((9, 6))
    out = [(i, (centres[i % 9] * 0.5 + 0.1 * rng.standard_normal(6)).round(2).tolist(), int(rng.integers(4)), "x") for i in range(900)]
    out += [(1000 + i, out[17][1], i % 3, "x") for i in range(60)]
    return [*out, (2000, None, 1, None), (2100, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (2200, [float("nan")] * 6, 1, "x"), (2300, [0.5] * 6, None, "x"), (2400, [0.0] * 6, 1, "x")]


@pytest.mark.parametrize("cell_rows", [20_000, 40])
def test_hard_negatives_equal_a_plain_search(spark, rows, monkeypatch, cell_rows):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 10 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, [r for r in rows if r[0] % 10 == 0])


def test_hard_negatives_of_nothing(spark, rows):
    table = spark.createDataFrame(rows[:20], SCHEMA)
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_hard_negatives_of_a_whole_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 100 = 0"))
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, [r for r in rows if r[0] % 100 == 0])


def test_ranges_rule_out_cells_but_never_one_that_counts():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * (np.repeat(rng.standard_normal((30, 5)), 60, 0) + 0.05 * rng.standard_normal((1800, 5))))
    tree = HyperplaneTree(vectors[::4], 20)
    tree.widen(vectors)
    scores, cells = vectors[:50] @ vectors.T, tree.place(vectors)
    high = np.sort(scores, 1)[:, -2]
    live = tree.live(vectors[:50], 0.95 * high, high)
    inside = (scores >= (0.95 * high)[:, None]) & (scores <= high[:, None])
    for query, row in zip(*np.nonzero(inside), strict=True):
        assert live[query, cells[row]]
    assert live.mean() < 0.5

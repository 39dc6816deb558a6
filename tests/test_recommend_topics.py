"""Matrix factorisation and topic jobs: stated laws, planted structure, id re-indexing."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import duckdb_rows
from tidewater.models import recommend
from tidewater.models.recommend import fit_als, predict_pairs, top_unrated_items
from tidewater.plans import ratings, text


def test_als_fit_scores_every_valid_line_better_than_item_means(spark, sf001):
    rows = ratings.ratings_als_fit(spark, sf001).collect()
    n_valid = duckdb_rows(sf001, f"SELECT count(*) FROM ({ratings.VALID_RATINGS_SQL})")[0][0]
    assert len(rows) == n_valid
    assert all(math.isfinite(r.prediction) for r in rows)
    y = np.array([r.rating for r in rows])
    p = np.array([r.prediction for r in rows])
    items = np.array([r.item_id for r in rows])
    means = {i: y[items == i].mean() for i in set(items.tolist())}
    base = np.array([means[i] for i in items])
    assert ((y - p) ** 2).mean() < ((y - base) ** 2).mean()


def test_als_holdout_counts(spark, sf001):
    r = ratings.ratings_als_holdout(spark, sf001).first()
    n_valid = duckdb_rows(sf001, f"SELECT count(*) FROM ({ratings.VALID_RATINGS_SQL})")[0][0]
    assert r.train_rows + r.test_rows == n_valid
    assert 0 <= r.dropped_rows <= r.test_rows
    assert r.mse is None or (math.isfinite(r.mse) and r.mse >= 0)


def test_top_items_laws(spark, sf001):
    got = ratings.als_top_items_per_user(spark, sf001).collect()
    rated = {(u, i) for u, i in duckdb_rows(sf001, f"SELECT DISTINCT user_id, item_id FROM ({ratings.VALID_RATINGS_SQL})")}
    items = {i for _, i in rated}
    users = {u for u, _ in rated}
    by_user: dict[int, list] = {}
    for r in got:
        assert (r.user_id, r.item_id) not in rated
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == users
    for u, recs in by_user.items():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert len(recs) == min(10, len(items) - sum(1 for (uu, _) in rated if uu == u))
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))


def test_planted_low_rank_is_recovered_with_large_ids(spark):
    rng = np.random.default_rng(0)
    users, items = rng.normal(size=(40, 2)), rng.normal(size=(30, 2))
    big = 5_000_000_000  # ids above 2^31 force re-indexing
    rows = [(big + u, big + i, float(users[u] @ items[i])) for u in range(40) for i in range(30) if rng.random() < 0.7]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    fact = fit_als(df, rank=2, max_iter=15, reg=0.01)
    scored = predict_pairs(fact, df).select(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    assert scored < 0.05
    top = top_unrated_items(fact, df, 3).collect()
    assert all(r.user_id >= big and r.item_id >= big for r in top)


def test_lda_topics_laws(spark, sf001):
    rows = text.text_lda_topics(spark, sf001).collect()
    vocab = {r.term for r in rows}
    assert len(rows) == 3 * len(vocab)
    assert all(r.weight >= 0 for r in rows)
    for t in range(3):
        assert math.isclose(sum(r.probability for r in rows if r.topic == t), 1.0, abs_tol=1e-9)


def test_unseen_and_out_of_range_ids_are_not_scored(spark):
    rows = [(u, i, float((u + i) % 5 + 1)) for u in range(1, 15) for i in range(1, 12)]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    fact = fit_als(train, rank=2, max_iter=3, reg=0.1)
    probe = spark.createDataFrame([(1, 1), (99, 1), (1, 99), (7_000_000_000, 1)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r.prediction for r in predict_pairs(fact, probe).collect()}
    assert math.isfinite(got[(1, 1)])
    assert all(math.isnan(got[k]) for k in [(99, 1), (1, 99), (7_000_000_000, 1)])
    big = train.select((F.col("user_id") + 5_000_000_000).alias("user_id"), "item_id", "rating")
    fact_big = fit_als(big, rank=2, max_iter=3, reg=0.1)
    probe_big = spark.createDataFrame([(5_000_000_001, 1), (42, 1)], "user_id long, item_id long")
    got_big = {r.user_id: r.prediction for r in predict_pairs(fact_big, probe_big).collect()}
    assert math.isfinite(got_big[5_000_000_001]) and math.isnan(got_big[42])


def test_a_frequent_item_is_fitted_by_many_tasks_as_well_as_by_one(spark, monkeypatch):
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(150, 2)), rng.normal(size=(25, 2))
    pairs = [(u, 0) for u in range(150)] * 6 + [(u, i) for u in range(150) for i in rng.choice(np.arange(1, 25), 12, replace=False).tolist()]
    rows = [(7_000_000_000 + u, i, float(users[u] @ items[i] + 0.1 * rng.normal())) for u, i in pairs]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double").repartition(4)

    def error(fact):
        return predict_pairs(fact, df).select(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]

    usual = error(recommend.fit_als(df, rank=2, max_iter=8, reg=0.05))
    monkeypatch.setattr(recommend, "RATINGS_PER_TASK", 800)
    monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 150)
    shared = error(recommend.fit_als(df, rank=2, max_iter=8, reg=0.05))
    assert shared < 1.2 * usual + 0.01
    dealt = recommend._spread(df, "item_id", "user_id")[0].filter("item_id = 0").groupBy("item_id_part").count().collect()
    assert len(dealt) == 6 and max(r["count"] for r in dealt) < 250


def test_blocks_without_better_items_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(recommend, "IDS_PER_BLOCK", 20)
    rng = np.random.default_rng(6)
    # Items of ever smaller factors: the last blocks hold nothing for anyone.
    items = (rng.normal(size=(200, 3)) * np.geomspace(5, 0.01, 200)[:, None]).astype(np.float32)
    users = rng.normal(size=(30, 3)).astype(np.float32)
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(t)], f"{c} long, features array<float>") for t, c in ((users, "user_id"), (items, "item_id"))]
    rated = {(u, i) for u in range(30) for i in range(0, 60, u + 1)}
    got = recommend.top_unrated_items(recommend.Factorisation(*tables, 3), spark.createDataFrame(sorted(rated), "user_id long, item_id long"), 4)
    scores = users.astype(float) @ items.T
    for u, own in enumerate(scores):
        best = sorted((-s, i) for i, s in enumerate(own) if (u, i) not in rated)[:4]
        assert [r.item_id for r in got.filter(f"user_id = {u}").orderBy("rank").collect()] == [i for _, i in best] if u < 6 else True
    assert got.count() == 120
    blocks = np.stack([items[i : i + 20] for i in range(0, 200, 20)]).astype(float)
    centres = blocks.mean(1)
    radii = np.linalg.norm(blocks - centres[:, None], axis=2).max(1)
    least = np.sort(scores[:, :60], axis=1)[:, -4]
    worth = recommend.blocks_worth_meeting(users.astype(float), least, centres, radii)
    assert worth.mean() < 0.5
    assert all(worth[u, b] for u in range(30) for b in range(10) if scores[u, 20 * b : 20 * b + 20].max() >= least[u])


def test_items_too_short_for_a_better_score_are_not_scored(monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS_AT_ONCE", 50)
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(2000, 4))
    items = (directions / np.linalg.norm(directions, axis=1)[:, None] * np.geomspace(5, 0.01, 2000)[:, None]).astype(np.float32)
    items[7] = items[3]  # the same scores: the smaller id comes first
    users, ids = rng.normal(size=(60, 4)).astype(np.float32), rng.permutation(2000)
    rated = np.array([(u, i) for i in range(200) for u in range(0, 60, i % 5 + 1)]).T
    scored = []

    class Recorded(np.ndarray):
        def __getitem__(self, key):
            scored.extend([key.start] if isinstance(key, slice) else [])
            return super().__getitem__(key)

    user, item, score = recommend._search(users, items.view(Recorded), ids, rated, np.full(60, -np.inf), 5)
    assert 200 <= max(scored) < 1500
    exact = np.zeros((60, 2000), np.float32)
    for a, b in zip(users.T, items.T, strict=True):
        exact += a[:, None] * b
    exact[rated[0], rated[1]] = -np.inf
    for u in range(60):
        best = np.lexsort([ids, -exact[u]])[:5]
        assert item[user == u].tolist() == ids[best].tolist() and score[user == u].tolist() == exact[u, best].tolist()


def test_pairs_move_twice_for_two_models(spark):
    def model(k):
        users, items = ([(i, [k + i, 1.0]) for i in range(n)] for n in (4, 3))
        return recommend.Factorisation(*(spark.createDataFrame(t, f"{c} long, features array<float>") for t, c in ((users, "user_id"), (items, "item_id"))), 2)

    pairs = spark.createDataFrame([(1, 2), (1, 2), (3, 0), (9, 1)], "user_id long, item_id long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = recommend.predict_by_models({"a": model(0.0), "b": model(2.0)}, pairs)
        moved = got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        rows = sorted((r.user_id, r.item_id, str(r.a), str(r.b)) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert moved == 6  # four tables of factors, and the pairs by user and by item
    assert rows == [(1, 2, "3.0", "13.0"), (1, 2, "3.0", "13.0"), (3, 0, "1.0", "11.0"), (9, 1, "nan", "nan")]


def test_blocks_grow_instead_of_their_number():
    assert [recommend.als_blocks(n) for n in (0, 1, 250_000, 1_200_000)] == [1, 1, 3, 12]
    # Each further block would be sent the factors of nearly every user again.
    assert recommend.als_blocks(25_000_000) == 12
    assert recommend.als_blocks(150_000_000) == 12
    assert recommend.als_blocks(370_000_000) == 19

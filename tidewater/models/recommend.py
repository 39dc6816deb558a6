"""Explicit-feedback matrix factorisation (ALS) over ``user_id, item_id, rating`` rows.

A model is two tables of factors, of users and of items, under the ids of the ratings.  Spark's ALS
fits them as long as one task can hold the ratings of any one item or user; beyond that they are fitted
from sums that many tasks share (:func:`fit_from_sums`).  Recommendations meet users with blocks of
items, and leave out the blocks that cannot hold a better item than those already found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.transforms import with_row_index
from tidewater.session import checkpoint_root

INT_MAX = 2**31 - 1
# Users, and items, of one block when they are scored against each other.
IDS_PER_BLOCK = 16_384
# Users and items of such blocks whose scores are held at once.
USERS_AT_ONCE = 2048
ITEMS_AT_ONCE = 512
# Ratings per block of Spark's ALS, up to so many blocks; from there on the blocks grow, up to a largest size.
# In every iteration an id's factors are sent to each block that rates it, so more blocks mean more to shuffle.
RATINGS_PER_BLOCK = 100_000
USUAL_BLOCKS = 12
MOST_PER_BLOCK = 20_000_000
# Iterations of Spark's ALS after which the shuffled factors of earlier ones are deleted.
ITERATIONS_KEPT = 3
# Ratings of one item or user that one task may hold.
RATINGS_PER_TASK = 20_000_000


@dataclass
class Factorisation:
    """Factors of users (``user_id, features``) and items (``item_id, features``), ``rank`` numbers each."""

    users: DataFrame
    items: DataFrame
    rank: int


def _profile(ratings: DataFrame) -> tuple[bool, int]:
    """One pass: whether every id fits a 32-bit model id, and the number of ratings."""
    r = ratings.agg(
        F.min("user_id").alias("a"),
        F.max("user_id").alias("b"),
        F.min("item_id").alias("c"),
        F.max("item_id").alias("d"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    ids = [v for v in (r["a"], r["b"], r["c"], r["d"]) if v is not None]
    return all(0 <= v <= INT_MAX for v in ids), int(r["n"])


def _model_ids(ratings: DataFrame, col: str, fits: bool) -> DataFrame:
    """``<col>, model_id``: the ids themselves where they fit, else consecutive numbers."""
    ids = ratings.select(col).distinct()
    if fits:
        return ids.withColumn("model_id", F.col(col).cast("int"))
    return with_row_index(ids, [col], "model_id").select(col, F.col("model_id").cast("int"))


def als_blocks(n: int) -> int:
    """The number of blocks in which Spark's ALS holds ``n`` ratings."""
    return max(1, min(-(-n // RATINGS_PER_BLOCK), max(USUAL_BLOCKS, -(-n // MOST_PER_BLOCK))))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 42) -> Factorisation:
    """Fit explicit ALS on ``user_id, item_id, rating`` (every row is one observation)."""
    fits, n = _profile(ratings)
    if n > RATINGS_PER_TASK:
        most = max(ratings.groupBy(c).count().agg(F.max("count")).first()[0] for c in ("user_id", "item_id"))
        if most > RATINGS_PER_TASK:
            return fit_from_sums(ratings, rank, max_iter, reg)
    blocks = als_blocks(n)
    train = ratings.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))
    ids = {} if fits else {c: _model_ids(ratings, c, fits) for c in ("user_id", "item_id")}
    for col, own in ids.items():
        train = train.join(own, col).drop(col).withColumnRenamed("model_id", col)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=False, userCol="user_id", itemCol="item_id", ratingCol="rating",
        numUserBlocks=blocks, numItemBlocks=blocks, seed=seed, checkpointInterval=ITERATIONS_KEPT,
    )
    model = als.fit(train)

    def factors(table: DataFrame, col: str) -> DataFrame:
        table = table.withColumnRenamed("id", "model_id")
        own = table.join(ids[col], "model_id") if ids else table.withColumn(col, F.col("model_id").cast("bigint"))
        return own.select(col, "features")

    return Factorisation(factors(model.userFactors, "user_id"), factors(model.itemFactors, "item_id"), rank)


def _spread(ratings: DataFrame, by: str, other: str) -> tuple[DataFrame, DataFrame]:
    """Deal the ratings of a frequent ``by`` to parts, so that no task joins them all.

    Returns the ratings with their ``<by>_part``, and how many parts each frequent id has.
    """
    parts = F.ceil(F.count("*") / RATINGS_PER_BLOCK).cast("int").alias(f"{by}_parts")
    frequent = ratings.groupBy(by).agg(parts).filter(F.col(f"{by}_parts") > 1).checkpoint()
    dealt = ratings.join(frequent, by, "left")
    part = F.pmod(F.xxhash64(other, "rating"), F.coalesce(f"{by}_parts", F.lit(1))).cast("int")
    return dealt.withColumn(f"{by}_part", part).drop(f"{by}_parts"), frequent


def _solved(ratings: DataFrame, known: DataFrame, frequent: DataFrame, by: str, wanted: str, rank: int, reg: float) -> DataFrame:
    """The factors of all ``wanted`` ids that fit their ratings best, given the factors of the ``by`` ids.

    An id's solution needs only sums over its ratings: of products of factors, and of factors weighted
    by ratings.  Every task adds up its own part, so one id with very many ratings is no task's burden.
    """
    last = F.coalesce(f"{by}_parts", F.lit(1)) - 1
    copies = known.join(frequent, by, "left").withColumn(f"{by}_part", F.explode(F.sequence(F.lit(0), last))).drop(f"{by}_parts")
    f = [F.col("features")[i].cast("double") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i + 1)]
    products = [F.sum(f[i] * f[j]).alias(f"p{i}_{j}") for i, j in pairs]
    weighted = [F.sum(f[i] * F.col("rating")).alias(f"w{i}") for i in range(rank)]
    sums = ratings.join(copies, [by, f"{by}_part"]).groupBy(wanted).agg(F.count("*").alias("n"), *products, *weighted)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, cols = np.array(pairs).T
        for batch in batches:
            values = np.stack([c.to_numpy().astype(float) for c in batch.columns[1:]], 1)
            matrix = np.zeros((len(values), rank, rank))
            matrix[:, rows, cols] = matrix[:, cols, rows] = values[:, 1 : 1 + len(pairs)]
            matrix += (reg * values[:, 0])[:, None, None] * np.eye(rank)
            found = np.linalg.solve(matrix, values[:, 1 + len(pairs) :, None])[:, :, 0].astype(np.float32)
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * rank)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [wanted, "features"])

    return sums.mapInArrow(solve, f"{wanted} long, features array<float>").checkpoint()


def fit_from_sums(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01) -> Factorisation:
    """Fit explicit ALS with the ratings of a frequent item or user shared among tasks.

    The penalty grows with an id's number of ratings, as in Spark's ALS.
    """
    checkpoint_root(ratings.sparkSession)  # fails fast without a shared checkpoint folder
    ratings = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    ratings, busy_users = _spread(ratings, "user_id", "item_id")
    ratings, busy_items = _spread(ratings, "item_id", "user_id")
    ratings = ratings.checkpoint()
    start = [((F.pmod(F.xxhash64("user_id", F.lit(i)), F.lit(1 << 20)) / (1 << 19) - 1) / rank**0.5).cast("float") for i in range(rank)]
    users = ratings.select("user_id").distinct().withColumn("features", F.array(*start))
    for _ in range(max_iter):
        items = _solved(ratings, users, busy_users, "user_id", "item_id", rank, reg)
        users = _solved(ratings, items, busy_items, "item_id", "user_id", rank, reg)
    return Factorisation(users, items, rank)


def predict_pairs(fact: Factorisation, pairs: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the predicted rating of each ``(user_id, item_id)``; NaN for an unseen user or item."""
    return predict_by_models({out: fact}, pairs)


def predict_by_models(models: dict[str, Factorisation], pairs: DataFrame) -> DataFrame:
    """Add one column of predicted ratings per model, under its name; NaN for an unseen user or item.

    The pairs meet all factors of users first and then those of items, so they move twice for any number of models.
    """
    both, scores = pairs, []
    for side in ("user", "item"):
        for k, fact in enumerate(models.values()):
            factors = fact.users if side == "user" else fact.items
            both = both.join(factors.withColumnRenamed("features", f"_of_{side}_{k}"), f"{side}_id", "left")
    for k, (out, fact) in enumerate(models.items()):
        user, item = F.col(f"_of_user_{k}"), F.col(f"_of_item_{k}")
        score = sum((user[i] * item[i] for i in range(1, fact.rank)), user[0] * item[0])
        scores.append(F.coalesce(score.cast("double"), F.lit(float("nan"))).alias(out))
    return both.select(*pairs.columns, *scores)


def save_factorisation(fact: Factorisation, path: str) -> None:
    """Write the factors to the new folder ``path``."""
    fact.users.write.parquet(f"{path}/users")
    fact.items.write.parquet(f"{path}/items")


def load_factorisation(spark: SparkSession, path: str) -> Factorisation:
    """Read back what :func:`save_factorisation` wrote."""
    users, items = spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
    first = users.first()
    return Factorisation(users, items, len(first["features"]) if first else 1)


def _best_per_user(user: np.ndarray, item: np.ndarray, score: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each user, best first (ties: smaller item)."""
    order = np.lexsort([item, -score, user])
    user = user[order]
    keep = np.arange(len(user)) - np.searchsorted(user, user) < n
    return user[keep], item[order][keep], score[order][keep]


def _search(of_users: np.ndarray, of_items: np.ndarray, item_ids: np.ndarray, rated: np.ndarray, least: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best unrated items of each user that score ``least`` or more: user's row, item id, score.

    Items come longest first, and ``rated`` holds rows of users and of items, ordered by item.  No score
    exceeds the product of both lengths, so a user is done when that falls below the ``n``-th best found.
    """
    rank = of_users.shape[1]
    margin = rank * 2.0**-22  # the matrix product rounds otherwise than the sum in order that gives the score
    lengths = np.linalg.norm(of_items.astype(float), axis=1)
    reach, least = np.linalg.norm(of_users.astype(float), axis=1), least.copy()
    best, open_rows, waiting = (np.zeros(0, int), item_ids[:0], np.zeros(0, np.float32)), np.arange(len(of_users)), []
    for start in range(0, len(of_items), ITEMS_AT_ONCE):
        open_rows = open_rows[reach[open_rows] * lengths[start] * (1 + margin) >= least[open_rows]]
        if not len(open_rows):
            break
        scores = of_users[open_rows] @ of_items[start : start + ITEMS_AT_ONCE].T
        width = scores.shape[1]
        user, item = rated[:, slice(*np.searchsorted(rated[1], [start, start + width]))]
        row = np.minimum(np.searchsorted(open_rows, user), len(open_rows) - 1)
        known = open_rows[row] == user
        scores[row[known], item[known] - start] = -np.inf
        unsure = margin * reach[open_rows] * lengths[start]
        fresh = np.isneginf(least[open_rows])
        if width > n and fresh.any():
            least[open_rows[fresh]] = np.partition(scores[fresh], width - n, axis=1)[:, width - n] - unsure[fresh]
        row, col = np.nonzero(scores >= np.maximum(least[open_rows] - unsure, np.finfo(np.float32).min).astype(np.float32)[:, None])
        row, col, exact = open_rows[row], col + start, np.zeros(len(row), np.float32)
        for i in range(rank):
            exact += of_users[row, i] * of_items[col, i]
        waiting.append((row, item_ids[col], exact))
        if sum(len(w[0]) for w in waiting) > 8 * n * len(of_users) or start + width == len(of_items):
            best, waiting = _best_per_user(*(np.concatenate(x) for x in zip(best, *waiting, strict=True)), n), []
            last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == n - 1)
            least[best[0][last]] = np.maximum(least[best[0][last]], best[2][last])
    return _best_per_user(*(np.concatenate(x) for x in zip(best, *waiting, strict=True)), n)


def _best_unrated(asked: pa.Table, offered: pa.Table, n: int) -> pa.Table:
    """The ``n`` best items of one block for each user of another, without those they rated.

    Rows of ``asked`` with factors are users, those without are the pairs that were rated.  Items that
    score less than a user's ``least`` may be left out.
    """
    is_user = pc.is_valid(asked["features"])
    users, rated = asked.filter(is_user).sort_by("user_id"), asked.filter(pc.invert(is_user))
    rated = rated.filter(pc.is_in(rated["user_id"], value_set=users["user_id"]))
    offered = offered.sort_by("item_id")
    user_ids, item_ids = users["user_id"].to_numpy(), offered["item_id"].to_numpy()
    found = [(user_ids[:0], item_ids[:0], np.zeros(0))]
    if len(user_ids) and len(item_ids):
        of_users, of_items = (pc.list_flatten(t["features"]).to_numpy().reshape(len(t), -1) for t in (users, offered))
        longest_first = np.argsort(-np.linalg.norm(of_items.astype(float), axis=1), kind="stable")
        place = np.argsort(longest_first)
        pairs = np.stack([np.searchsorted(user_ids, rated["user_id"].to_numpy()), place[np.searchsorted(item_ids, rated["item_id"].to_numpy())]])
        pairs = pairs[:, np.argsort(pairs[1], kind="stable")]
        of_items, item_ids, least = of_items[longest_first], item_ids[longest_first], users["least"].to_numpy()
        for start in range(0, len(user_ids), USERS_AT_ONCE):
            some = slice(start, start + USERS_AT_ONCE)
            own = pairs[:, (pairs[0] >= start) & (pairs[0] < start + USERS_AT_ONCE)] - [[start], [0]]
            row, item, score = _search(of_users[some], of_items, item_ids, own, least[some], n)
            found.append((user_ids[some][row], item, score.astype(float)))
    return pa.table(dict(zip(("user_id", "item_id", "score"), (np.concatenate(x) for x in zip(*found, strict=True)), strict=True)))


def blocks_worth_meeting(users: np.ndarray, least: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each user and block of items, whether the block may hold a score of at least ``least``.

    All items of a block lie within its radius of its centre, so no score in it exceeds that of the
    centre by more than the radius times the length of the user's factors.
    """
    highest = users @ centres.T + np.linalg.norm(users, axis=1)[:, None] * radii
    return highest * (1 + 1e-6 * np.sign(highest)) + 1e-6 >= least[:, None]


def top_unrated_items(fact: Factorisation, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Per user: the ``n`` highest-scored items the user never rated (ties: smaller item).

    ``user_id, rank, item_id, score``.  Candidates are the items the model knows; ``ratings`` are
    those it was fitted on.  Items are cut into blocks by the length of their factors.  Every user meets
    the longest first; what is found there rules out blocks whose highest possible score is lower.
    """
    spark = ratings.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    placed = with_row_index(fact.items.withColumn("length", length), [F.desc("length"), "item_id"], "place")
    items = placed.select("item_id", "features", "length", F.floor(F.col("place") / IDS_PER_BLOCK).cast("int").alias("item_block")).checkpoint()
    user_block = F.pmod(F.xxhash64("user_id"), F.lit(max(1, -(-fact.users.count() // IDS_PER_BLOCK)))).cast("int").alias("user_block")
    rated = ratings.select("user_id", "item_id")

    def met(asked: DataFrame, rated: DataFrame) -> DataFrame:
        by = ["user_block", "item_block"]
        asked = asked.select("user_id", F.lit(None).cast("bigint").alias("item_id"), "features", "least", *by)
        rated = rated.select("user_id", "item_id", *by).distinct()
        rated = rated.select("user_id", "item_id", F.lit(None).cast("array<float>").alias("features"), F.lit(None).cast("double").alias("least"), *by)
        # New names for the columns of both sides, which share their source.
        meetings = asked.select(*[F.col(c).alias(c) for c in by]).distinct()
        offered = items.join(meetings, "item_block").select(*[F.col(c).alias(c) for c in ("item_id", "features", *by)])
        both = asked.unionByName(rated).groupBy(*by).cogroup(offered.groupBy(*by))
        return both.applyInArrow(lambda left, right: _best_unrated(left, right, n), "user_id long, item_id long, score double")

    everyone = fact.users.select("user_id", "features", F.lit(float("-inf")).alias("least"), user_block, F.lit(0).alias("item_block"))
    longest = F.broadcast(items.filter("item_block = 0").select("item_id", "item_block"))  # one block's ids
    first = met(everyone, rated.join(longest, "item_id").select("*", user_block)).checkpoint()
    best = first
    # One row for each block of items: its centre, the distance of the item farthest from it, and the greatest length.
    numbers = [F.col("features")[i].cast("double") for i in range(fact.rank)]
    centres = items.filter("item_block > 0").groupBy("item_block").agg(F.array(*[F.avg(x) for x in numbers]).alias("centre"))
    apart = F.sqrt(sum(((x - F.col("centre")[i]) ** 2 for i, x in enumerate(numbers)), F.lit(0.0)))
    of_block = [F.first("centre").alias("centre"), F.max(apart).alias("radius"), F.max("length").alias("length")]
    blocks = items.join(centres, "item_block").groupBy("item_block").agg(*of_block).toArrow()
    if len(blocks):
        shared = spark.sparkContext.broadcast((np.stack(blocks["centre"].to_numpy()), *(blocks[c].to_numpy() for c in ("item_block", "radius", "length"))))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres, numbers, radii, lengths = shared.value
            for batch in batches:
                if len(batch):
                    own, least = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(float), batch.column(2).to_numpy()
                    # A block also lies within its greatest length of the origin.
                    worth = blocks_worth_meeting(own, least, centres, radii) & blocks_worth_meeting(own, least, 0 * centres, lengths)
                    row, block = np.nonzero(worth)
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(numbers[block])], [*batch.schema.names, "item_block"])

        last = first.groupBy("user_id").agg(F.min("score").alias("least"), F.count("*").alias("found")).filter(F.col("found") == n)
        asked = fact.users.join(last, "user_id", "left").select("user_id", "features", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        asked = asked.mapInArrow(choose, "user_id long, features array<float>, least double, item_block int").checkpoint()
        # Few users need the blocks of short items: those who do share a group, so that few copies of the items are sent.
        groups = asked.groupBy("item_block").agg(F.ceil(F.count("*") / IDS_PER_BLOCK).alias("groups"))
        asked = asked.join(F.broadcast(groups), "item_block").withColumn("user_block", F.pmod(F.xxhash64("user_id"), "groups").cast("int"))
        shorter = rated.join(items.filter("item_block > 0").select("item_id", "item_block"), "item_id")
        best = first.unionByName(met(asked, shorter.join(asked.select("user_id", "item_block", "user_block"), ["user_id", "item_block"])))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")

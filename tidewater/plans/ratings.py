"""Jobs over ``rating_lines`` (``user::item::rating::ts`` text): typing, counts, sketches, merges.

Every job starts from :func:`tidewater.sources.records.parse_rating_lines`, a narrow
projection, so the raw lines are read once per job and only the needed columns move.
Grouping by item is skewed (one item holds about a tenth of the lines); the partial
aggregates of ``count``, ``avg``, HyperLogLog++ and the quantile summary absorb that before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.values import seeded_md5_bucket
from tidewater.models.rules import association_rules
from tidewater.operators.aggregates import count_by_value, count_where
from tidewater.operators.sketches import approx_distinct_per_key, approx_quantiles_per_key
from tidewater.operators.transforms import ranked_counts, top_k
from tidewater.session import new_work_dir, read_table
from tidewater.sources.files import read_ratings
from tidewater.sources.records import parse_rating_lines, valid, write_split
from tidewater.sources.versioned import latest_snapshot, write_snapshot

TYPED_COLUMNS = ("user_id", "item_id", "rating", "rated_at")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def valid_rating_rows(spark: SparkSession, folder: str, keep_line: bool = False) -> DataFrame:
    """Typed valid rating lines; with ``keep_line`` the raw ``line`` is kept as well."""
    rows = valid(parse_rating_lines(rating_lines(spark, folder)))
    return rows if keep_line else rows.drop("line")


def rating_lines_typed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse rating lines into ``user_id, item_id, rating, rated_at``; quarantine the rest.

    One scan writes ``<out>/status=valid`` (the typed table) and ``<out>/status=quarantine``
    (``line`` and ``reason``); the typed table is returned as read back.
    """
    out = out or new_work_dir(spark, "rating_lines_typed")
    return write_split(parse_rating_lines(rating_lines(spark, folder)), out).select(*TYPED_COLUMNS)


def rating_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined ``line, reason`` rows written by :func:`rating_lines_typed`."""
    return spark.read.parquet(out).filter(F.col("status") == "quarantine").select("line", "reason")


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each rating value (``4`` and ``4.0`` are one value)."""
    return count_by_value(valid_rating_rows(spark, folder).select("rating"), "rating")


def rating_ranked_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating values ranked by frequency (ties by smaller rating): ``rank, rating, count``."""
    return ranked_counts(valid_rating_rows(spark, folder).select("rating"), "rating")


def ratings_at_least_four(spark: SparkSession, folder: str) -> DataFrame:
    """One row: valid ratings of at least 4 (``matching``) and all valid ratings (``total``)."""
    return count_where(valid_rating_rows(spark, folder).select("rating"), F.col("rating") >= 4.0)


def item_stats(ratings: DataFrame) -> DataFrame:
    """Per item: number of ratings and their mean."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )


def top_rated_items(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` items with most valid ratings (ties by smaller id) and their mean rating."""
    stats = item_stats(valid_rating_rows(spark, folder).select("item_id", "rating"))
    return top_k(stats, k, [F.col("ratings").desc(), F.col("item_id").asc()]).select(
        F.col("rank").cast("int"), "item_id", "ratings", "mean_rating"
    )


def item_distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, the approximate number of distinct raters (1% relative standard deviation;
    items with at most 100 raters are counted exactly)."""
    ratings = valid_rating_rows(spark, folder).select("item_id", "user_id")
    return approx_distinct_per_key(ratings, "item_id", "user_id", exact_below=100, out="approx_users")


def item_rating_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: exact count ``n`` and approximate median and 90th percentile of ratings."""
    ratings = valid_rating_rows(spark, folder).select("item_id", "rating")
    return approx_quantiles_per_key(ratings, ["item_id"], "rating", {"p50": 0.5, "p90": 0.9}, accuracy=10000)


def rating_hash_sample(spark: SparkSession, folder: str, seed: int = 7, per_10000: int = 100) -> DataFrame:
    """A repeatable sample of valid lines: ``md5("<seed>:<line>")`` bucket below ``per_10000``.

    The choice depends on the line text only, so repeats are sampled together and the
    sample never depends on partitioning.  The bucket is a pushed-down narrow filter.
    """
    rows = valid_rating_rows(spark, folder, keep_line=True)
    return rows.filter(seeded_md5_bucket(seed, F.col("line"), 10000) < per_10000).select(*TYPED_COLUMNS)


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Per (user, item): rating and time of the newest line (ties: larger rating), and ``lines``."""
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(
            F.max(F.struct("rated_at", "rating")).alias("_w"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select("user_id", "item_id", "_w.rating", "_w.rated_at", "lines")
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge per-pair updates into a current-state table of the same columns.

    A stored row is replaced only by a newer ``rated_at`` (or an equal one with a larger
    rating), so the kept rating does not depend on merge order.  ``lines`` adds up.
    """
    cols = ["user_id", "item_id", "rating", "rated_at", "lines"]
    both = current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_pair_from_states(both)


def latest_per_pair_from_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("user_id", "item_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_w"), F.sum("lines").alias("lines"))
        .select("user_id", "item_id", "_w.rating", "_w.rated_at", F.col("lines").cast("bigint"))
    )


def upsert_latest(spark: SparkSession, table: str, ratings: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch of typed ratings into the current-state table at ``table``.

    Writes the next snapshot and returns the table as stored.  A batch counts once under its
    id, whichever batches came before or after.
    """
    updates = latest_per_pair(ratings)
    current = latest_snapshot(spark, table)
    merged = updates if current is None else merge_latest(current, updates)
    write_snapshot(merged.repartition("user_id", "item_id"), table, batch_id)
    return latest_snapshot(spark, table)


def rating_latest_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current rating per (user, item) from an empty table: ``rating, rated_at, lines``."""
    table = table or new_work_dir(spark, "rating_latest")
    ratings = valid_rating_rows(spark, folder).select(*TYPED_COLUMNS)
    return upsert_latest(spark, table, ratings, batch_id=1)


def rating_user_activity_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per user by tenths of the users, the least active first:
    ``decile, users, min_ratings, max_ratings, ratings``.

    Users are counted per activity first.  N ratings allow at most about sqrt(2 N) different
    counts, so the running total over them is small; each count is then shared out to the
    deciles that its users' positions fall in.
    """
    active = valid_rating_rows(spark, folder).groupBy("user_id").count().groupBy("count").agg(F.count("*").alias("same"))
    by_count = Window.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    placed = active.select("count", "same", F.sum("same").over(by_count).alias("last"), F.sum("same").over(Window.partitionBy()).alias("n"))
    shared = placed.withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(10)))).withColumn(
        "own",
        F.least("last", F.expr("decile * n div 10")) - F.greatest(F.col("last") - F.col("same"), F.expr("(decile - 1) * n div 10")),
    )
    return shared.filter("own > 0").groupBy("decile").agg(
        F.sum("own").alias("users"),
        F.min("count").alias("min_ratings"),
        F.max("count").alias("max_ratings"),
        F.sum(F.col("own") * F.col("count")).alias("ratings"),
    )


def item_association_rules(spark: SparkSession, folder: str, least_users: int = 10, least_share: float = 0.01) -> DataFrame:
    """Which items users like who like certain others: ``if_items, then_item, users, confidence, lift``.

    A user likes an item whose current rating is 4 or more.  Sets of items of any size count when at least
    ``least_users`` users, and ``least_share`` of all users, like every item in them.
    """
    liked = F.collect_set(F.when(F.col("rating") >= 4, F.col("item_id"))).alias("items")
    users = rating_latest_merge(spark, folder).groupBy("user_id").agg(liked)
    return association_rules(users, least_users, least_share).withColumnRenamed("baskets", "users")


# Reference SQL (DuckDB).  Valid rating lines typed as the parser types them.
VALID_RATINGS_SQL = """
SELECT line, user_id, item_id, rating, make_timestamp(ts * 1000000) AS rated_at
FROM (
  SELECT line, body, len(p) AS n,
    CASE WHEN regexp_full_match(trim(p[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1], ' ') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2], ' ') AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(trim(p[3], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(p[3], ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(p[4], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4], ' ') AS BIGINT) END AS ts
  FROM (
    SELECT line, body, string_split(body, '::') AS p
    FROM (SELECT line, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body FROM rating_lines)
  )
)
WHERE body <> '' AND n = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND rating BETWEEN 0.5 AND 5.0 AND ts BETWEEN -62135596800 AND 253402300799
"""

RATING_LINES_TYPED_SQL = f"SELECT user_id, item_id, rating, rated_at FROM ({VALID_RATINGS_SQL})"

RATING_VALUE_COUNTS_SQL = f"SELECT rating, count(*)::BIGINT AS count FROM ({VALID_RATINGS_SQL}) GROUP BY rating"

RATING_RANKED_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, rating))::INTEGER AS rank, rating, count
FROM ({RATING_VALUE_COUNTS_SQL})
"""

RATINGS_AT_LEAST_FOUR_SQL = f"""
SELECT count(*) FILTER (WHERE rating >= 4.0)::BIGINT AS matching, count(*)::BIGINT AS total
FROM ({VALID_RATINGS_SQL})
"""

TOP_RATED_ITEMS_SQL = f"""
SELECT rank::INTEGER AS rank, item_id, ratings, mean_rating FROM (
  SELECT item_id, ratings, mean_rating, row_number() OVER (ORDER BY ratings DESC, item_id) AS rank
  FROM (SELECT item_id, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating FROM ({VALID_RATINGS_SQL}) GROUP BY item_id)
) WHERE rank <= 20
"""

RATING_HASH_SAMPLE_SQL = f"""
SELECT user_id, item_id, rating, rated_at FROM ({VALID_RATINGS_SQL})
WHERE ('0x' || left(md5('7:' || line), 8))::UBIGINT % 10000 < 100
"""

RATING_LATEST_MERGE_SQL = f"""
SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*)::BIGINT AS lines
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, item_id
"""


# ------------------------------------------------------------------ matrix factorisation


def ratings_als_fit(
    spark: SparkSession, folder: str, out: str | None = None, rank: int = 10, max_iter: int = 10, reg: float = 0.01
) -> DataFrame:
    """Fit ALS (rank 10, 10 iterations, regularisation 0.01) on every valid line and score
    every line: ``user_id, item_id, rating, prediction``.

    Under ``out`` (a fresh folder by default) the job leaves the typed lines and the
    quarantine (``lines/``), the model (``model/``), the scored lines (``scored/``) and a
    one-row report with the training mean squared error (``report/``).
    """
    from tidewater.models.recommend import fit_als, predict_pairs, save_factorisation
    from tidewater.models.trees import mean_squared_error

    out = out or new_work_dir(spark, "ratings_als_fit")
    typed = write_split(parse_rating_lines(rating_lines(spark, folder)), f"{out}/lines").select(*TYPED_COLUMNS)
    fact = fit_als(typed, rank=rank, max_iter=max_iter, reg=reg)
    save_factorisation(fact, f"{out}/model")
    scored = predict_pairs(fact, typed.select("user_id", "item_id", "rating"))
    scored.write.mode("errorifexists").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    mean_squared_error(result, "rating", "prediction").write.mode("errorifexists").parquet(f"{out}/report")
    return result.select("user_id", "item_id", "rating", "prediction")


def split_ratings(spark: SparkSession, folder: str, path: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test ratings: lines whose ``md5("<seed>:<line>")`` bucket is below 80, and the rest.

    The lines are parsed once into the new folder ``path``, since fitting reads them many times.
    """
    part = F.when(seeded_md5_bucket(seed, F.col("line"), 100) < 80, "train").otherwise("test")
    rows = valid_rating_rows(spark, folder, keep_line=True).select("user_id", "item_id", "rating", part.alias("part"))
    rows.write.partitionBy("part").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    train, test = (stored.filter(F.col("part") == name).drop("part") for name in ("train", "test"))
    return train, test


def als_parameter_search(
    spark: SparkSession, folder: str, ranks: tuple[int, ...] = (10, 15), regs: tuple[float, ...] = (0.01, 0.1), out: str | None = None
) -> DataFrame:
    """Held-out error of ALS for each rank and regularisation: ``rank, regularisation, scored, mse, chosen``.

    The combination with the smallest error (ties: smaller rank, then larger regularisation) is
    fitted again on all ratings and saved in ``<out>/model``.
    """
    from tidewater.models.recommend import fit_als, predict_pairs, save_factorisation
    from tidewater.models.trees import mean_squared_error

    out = out or new_work_dir(spark, "als_parameter_search")
    train, test = split_ratings(spark, folder, f"{out}/ratings")
    tried = []
    for rank in ranks:
        for reg in regs:
            scored = predict_pairs(fit_als(train, rank=rank, reg=reg), test).filter(~F.isnan("prediction"))
            error = mean_squared_error(scored, "rating", "prediction").first()
            tried.append((rank, reg, error["n"], error["mse"]))
    best = min(tried, key=lambda t: (t[3] is None, t[3] or 0.0, t[0], -t[1]))
    save_factorisation(fit_als(train.unionByName(test), rank=best[0], reg=best[1]), f"{out}/model")
    rows = [(*t, t == best) for t in tried]
    return spark.createDataFrame(rows, "rank int, regularisation double, scored bigint, mse double, chosen boolean")


def rating_file_predictions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Fit ALS on text files of ``user,item,rating`` lines, save and load it, and set each rating beside
    its predictions: ``user_id, item_id, rating, prediction_before, prediction_after``.

    Under ``out`` (a fresh folder by default) the job leaves the typed lines and the quarantine
    (``lines/``), the model, the scored lines and a one-row report of the mean squared error.
    """
    from tidewater.models.recommend import fit_als, load_factorisation, predict_by_models, save_factorisation
    from tidewater.models.trees import mean_squared_error

    out = out or new_work_dir(spark, "rating_file_predictions")
    typed = write_split(read_ratings(spark, path, sep=",", timed=False), f"{out}/lines").select("user_id", "item_id", "rating")
    fact = fit_als(typed)
    save_factorisation(fact, f"{out}/model")
    models = {"prediction_before": fact, "prediction_after": load_factorisation(spark, f"{out}/model")}
    both = predict_by_models(models, typed)
    both.select("user_id", "item_id", "rating", "prediction_before", "prediction_after").write.parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    mean_squared_error(result, "rating", "prediction_after").write.parquet(f"{out}/report")
    return result


def ratings_als_holdout(
    spark: SparkSession, folder: str, rank: int = 15, max_iter: int = 10, reg: float = 0.01, seed: int = 42
) -> DataFrame:
    """Train ALS on lines whose ``md5("42:<line>")`` bucket is below 80 and report the error
    on the rest: ``train_rows, test_rows, dropped_rows, mse``.

    A test line whose user or item has no training line cannot be scored and is counted in
    ``dropped_rows``; the error is over the scored test lines.
    """
    from tidewater.models.recommend import fit_als, predict_pairs

    train, test = split_ratings(spark, folder, new_work_dir(spark, "ratings_als_holdout"), seed)
    fact = fit_als(train, rank=rank, max_iter=max_iter, reg=reg)
    scored = predict_pairs(fact, test).select(F.lit(False).alias("_train"), "rating", "prediction")
    marked = train.select(F.lit(True).alias("_train"), "rating", F.lit(None).cast("double").alias("prediction"))
    both = marked.unionByName(scored)
    is_test = ~F.col("_train")
    unscored = is_test & (F.isnan("prediction") | F.col("prediction").isNull())
    resid2 = F.pow(F.col("rating") - F.col("prediction"), 2)
    return both.agg(
        F.count_if(F.col("_train")).cast("bigint").alias("train_rows"),
        F.count_if(is_test).cast("bigint").alias("test_rows"),
        F.count_if(unscored).cast("bigint").alias("dropped_rows"),
        F.avg(F.when(is_test & ~unscored, resid2)).alias("mse"),
    )


def als_top_items_per_user(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per rating user, the ``n`` unrated items with the highest predicted rating from ALS
    fitted as in :func:`ratings_als_fit`: ``user_id, rank, item_id, score``.

    The lines are parsed once into a fresh folder, since fitting reads them many times.
    """
    from tidewater.models.recommend import fit_als, top_unrated_items

    path = new_work_dir(spark, "als_top_items_per_user")
    rows = valid_rating_rows(spark, folder).select("user_id", "item_id", "rating")
    rows.write.parquet(path)
    typed = spark.read.schema(rows.schema).parquet(path)
    fact = fit_als(typed, rank=10, max_iter=10, reg=0.01)
    return top_unrated_items(fact, typed, n)

RATING_USER_ACTIVITY_DECILES_SQL = f"""
SELECT CAST(ceil(10 * i / n) AS INTEGER) AS decile, count(*) AS users, min(c) AS min_ratings,
       max(c) AS max_ratings, CAST(sum(c) AS BIGINT) AS ratings
FROM (
  SELECT c, row_number() OVER (ORDER BY c) AS i, count(*) OVER () AS n
  FROM (SELECT user_id, count(*) AS c FROM ({VALID_RATINGS_SQL}) GROUP BY user_id)
) GROUP BY 1
"""

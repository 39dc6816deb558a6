"""Jobs over ``measurements`` (labelled field samples): profiling, splits, models, graphs.

Examples are distinct samples (repeated rows of a sample are copies) with four complete,
non-NaN features; class labels come from a fixed species index and are never invented.
Train/test parts come from an md5 bucket of the sample id, so they never depend on
partitioning.  Similarity edges are only built inside a plot (the blocking key), never
across the whole table.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixtureModel, KMeansModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import format_id_list
from tidewater.functions.values import gaussian_similarity, seeded_md5_bucket, squared_distance
from tidewater.models import clustering, trees
from tidewater.models.linear import linear_effects
from tidewater.operators.aggregates import cluster_members, column_stats
from tidewater.operators.transforms import cluster_sizes, hash_split, train_test_split, unordered_pairs
from tidewater.session import new_work_dir, read_table
from tidewater.sources.files import read_libsvm, read_regression_examples, read_vectors, write_libsvm
from tidewater.sources.records import MEASUREMENT_FEATURES, features_present, valid
from tidewater.sources.records import measurement_examples as label_rows

SPLIT_SEED = 42
NUMERIC_COLUMNS = ("x1", "x2", "x3", "x4", "target")
# The three given centres used by the nearest-centre assignment and cost jobs.
GIVEN_CENTRES = ((5.0, 3.4, 1.5, 0.3), (5.9, 2.8, 4.3, 1.3), (6.6, 3.0, 5.6, 2.0))


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``sample_id`` (repeated rows of a sample are identical copies)."""
    return measurements(spark, folder).dropDuplicates(["sample_id"])


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples with complete features: ``sample_id, plot, features``."""
    rows = samples(spark, folder).filter(features_present())
    return rows.select("sample_id", "plot", F.array(*[F.col(c) for c in MEASUREMENT_FEATURES]).alias("features"))


def examples(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Labelled examples ``sample_id, label, features`` (distinct samples by default)."""
    rows = samples(spark, folder) if distinct else measurements(spark, folder)
    return valid(label_rows(rows)).select("sample_id", "label", "features")


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add the md5 ``bucket`` (0-99) of ``"<seed>:<sample_id>"``."""
    return df.withColumn("bucket", seeded_md5_bucket(seed, F.col("sample_id"), 100))


def regression_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples with complete features and target: ``sample_id, label, features``."""
    rows = samples(spark, folder).filter(features_present(MEASUREMENT_FEATURES + ("target",)))
    return rows.select(
        "sample_id",
        F.col("target").alias("label"),
        F.array(*[F.col(c) for c in MEASUREMENT_FEATURES]).alias("features"),
    )


# ------------------------------------------------------------------ profiling and splits


def measurement_examples(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every row that is an example (repeats included): ``sample_id, label, features``.

    Rows with an unknown species or a missing feature are written with their reason to
    ``quarantine`` (a fresh folder by default).
    """
    quarantine = quarantine or new_work_dir(spark, "measurement_quarantine")
    parsed = label_rows(measurements(spark, folder))
    parsed.filter(~F.col("ok")).drop("features", "ok").write.mode("errorifexists").parquet(quarantine)
    return valid(parsed).select("sample_id", "label", "features")


def measurement_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column of distinct samples: n, mean, population stdev, min, max."""
    return column_stats(samples(spark, folder), NUMERIC_COLUMNS)


def measurement_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sample's md5 ``bucket`` and ``part`` (train below 80, else test)."""
    rows = samples(spark, folder).select("sample_id")
    return hash_split(rows, "sample_id", SPLIT_SEED, [80, 20], ["train", "test"]).select(
        "sample_id", "bucket", "part"
    )


# ------------------------------------------------------------------ supervised models


def _classified(prediction: DataFrame) -> DataFrame:
    return prediction.select(
        "sample_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        (F.col("label") == F.col("prediction")).alias("correct"),
    )


def _materialise(predictions: DataFrame, out: str, report) -> DataFrame:
    """Write predictions once under ``out/predictions``, write the one-row ``report`` computed
    from them under ``out/report``, and return the predictions as read back."""
    spark = predictions.sparkSession
    predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    report(stored).write.mode("errorifexists").parquet(f"{out}/report")
    return stored


def _error_report(predictions: DataFrame) -> DataFrame:
    return trees.classification_error(predictions, "label", "prediction").withColumnRenamed("n", "test_rows")


def _mse_report(predictions: DataFrame) -> DataFrame:
    return trees.mean_squared_error(predictions, "label", "prediction").withColumnRenamed("n", "test_rows")


def _wssse_report(assigned: DataFrame) -> DataFrame:
    return assigned.agg(F.count(F.lit(1)).alias("points"), F.sum("distance2").alias("wssse"))


def species_tree_classifier(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Gini tree (depth 5, 4 bins) trained on buckets below 80; test predictions and
    correctness.  Under ``out`` (a fresh folder by default) the job leaves the model
    (``model/``), the predictions and a one-row test-error report (``report/``)."""
    out = out or new_work_dir(spark, "species_tree")
    data = with_split(examples(spark, folder))
    model = trees.fit_tree_classifier(data.filter(F.col("bucket") < 80), max_depth=5, max_bins=4)
    trees.save_model(model, f"{out}/model")
    test = data.filter(F.col("bucket") >= 80)
    return _materialise(_classified(trees.predict(model, test)), out, _error_report)


def species_forest_classifier(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Five Gini trees (depth 5, 32 bins) trained on buckets below 70; majority-vote test
    predictions (ties to the lowest label) and a one-row test-error report under ``out``."""
    out = out or new_work_dir(spark, "species_forest")
    data = with_split(examples(spark, folder))
    model = trees.fit_forest_classifier(data.filter(F.col("bucket") < 70), num_trees=5, max_depth=5, max_bins=32)
    test = data.filter(F.col("bucket") >= 70)
    return _materialise(_classified(trees.majority_vote(model, test)), out, _error_report)


def target_tree_regressor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Variance tree (depth 6, 32 bins) trained on buckets below 90; test predictions.
    Under ``out`` the job leaves the model and a one-row test mean-squared-error report."""
    out = out or new_work_dir(spark, "target_tree")
    data = with_split(regression_examples(spark, folder))
    model = trees.fit_tree_regressor(data.filter(F.col("bucket") < 90), max_depth=6, max_bins=32)
    trees.save_model(model, f"{out}/model")
    test = data.filter(F.col("bucket") >= 90)
    predictions = trees.predict(model, test).select("sample_id", "label", "prediction")
    return _materialise(predictions, out, _mse_report)


def target_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Three variance trees (depth 4, 32 bins) trained on buckets below 70; the test
    prediction is the mean of the trees."""
    data = with_split(regression_examples(spark, folder))
    model = trees.fit_forest_regressor(data.filter(F.col("bucket") < 70), num_trees=3, max_depth=4, max_bins=32)
    test = data.filter(F.col("bucket") >= 70)
    return trees.predict(model, test).select("sample_id", "label", "prediction")


def species_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The species tree (as in :func:`species_tree_classifier`) as one row per leaf:
    ``leaf, depth, rule, prediction``, where ``rule`` is a SQL condition over x1..x4 that
    holds exactly for the samples the tree sends to that leaf."""
    data = with_split(examples(spark, folder))
    model = trees.fit_tree_classifier(data.filter(F.col("bucket") < 80), max_depth=5, max_bins=4)
    rules = trees.tree_rules(model, list(MEASUREMENT_FEATURES))
    return spark.createDataFrame(rules, "leaf int, depth int, rule string, prediction double").select(
        "leaf", "depth", "rule", F.col("prediction").cast("int")
    )


def model_save_and_score(
    spark: SparkSession, folder: str, model_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train the species tree, save it, load it back and score every example with both."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    model_dir = model_dir or new_work_dir(spark, "species_tree_reload")
    data = with_split(examples(spark, folder))
    model = trees.fit_tree_classifier(data.filter(F.col("bucket") < 80), max_depth=5, max_bins=4)
    trees.save_model(model, model_dir, overwrite=overwrite)
    loaded = DecisionTreeClassificationModel.load(model_dir)
    before = trees.predict(model, data, "prediction_before")
    both = trees.predict(loaded, before, "prediction_after")
    return both.select(
        "sample_id",
        F.col("prediction_before").cast("int"),
        F.col("prediction_after").cast("int"),
    )


# ------------------------------------------------------------------ clustering


def kmeans_assign_given(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the three given centres for every complete sample: ``cluster, distance2``."""
    return clustering.assign_nearest(points(spark, folder), GIVEN_CENTRES).select(
        "sample_id", F.col("cluster").cast("int"), "distance2"
    )


def kmeans_cost_given(spark: SparkSession, folder: str) -> DataFrame:
    """One row: number of complete samples and their squared distance to the nearest given centre."""
    return clustering.kmeans_cost(points(spark, folder), GIVEN_CENTRES)


def kmeans_assignment(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Fit k = 2 k-means (10 iterations, tolerance 1e-4) and assign every point to its
    nearer centre (ties to the lower cluster): ``sample_id, cluster, centre, distance2``."""
    pts = points(spark, folder)
    model = clustering.fit_kmeans(pts, k=2, max_iter=10, tol=1e-4)
    if model_dir:
        trees.save_model(model, model_dir)
    centres = clustering.centres_of(model)
    centre_arr = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    assigned = clustering.assign_nearest(pts, centres)
    return assigned.select(
        "sample_id", F.col("cluster").cast("int"), centre_arr[F.col("cluster")].alias("centre"), "distance2"
    )


def feature_kmeans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """k-means clusters of the complete samples.  Under ``out`` (a fresh folder by default)
    the job leaves the model (``model/``), the assignment and a one-row report with the
    within-cluster sum of squared errors (``report/``), the sum of ``distance2``."""
    out = out or new_work_dir(spark, "feature_kmeans")
    assigned = kmeans_assignment(spark, folder, f"{out}/model")
    return _materialise(assigned, out, _wssse_report)


def kmeans_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the k-means clusters, smallest first: ``rank, cluster, size``."""
    return cluster_sizes(kmeans_assignment(spark, folder)).select(
        F.col("rank").cast("int"), F.col("cluster").cast("int"), "size"
    )


def feature_codebook(spark: SparkSession, folder: str, codes: int = 256, out: str | None = None) -> DataFrame:
    """Compress every complete sample to the number of its nearest typical sample: ``sample_id, code,
    distance2``.

    The typical samples are the centres of a k-means fit with up to ``codes`` clusters, so a code fits one
    byte and ``distance2`` is the squared error of reading it back.  Under ``out`` (a fresh folder by default)
    the job leaves the model, the codes and a one-row report with the sum of the errors.
    """
    out = out or new_work_dir(spark, "feature_codebook")
    pts = points(spark, folder)
    model = clustering.fit_kmeans(pts, k=codes)
    trees.save_model(model, f"{out}/model")
    coded = clustering.assign_nearest(pts, clustering.centres_of(model))
    return _materialise(coded.select("sample_id", F.col("cluster").alias("code"), "distance2"), out, _wssse_report)


def target_feature_effects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How much each feature moves the target, by least squares: ``term, coefficient, std_error, t_value``.

    Under ``out`` (a fresh folder by default) the job leaves a one-row report with the number of examples
    and the share of variance explained.
    """
    out = out or new_work_dir(spark, "target_feature_effects")
    effects, report = linear_effects(regression_examples(spark, folder), MEASUREMENT_FEATURES)
    report.write.parquet(f"{out}/report")
    return effects


def feature_gaussian_mixture(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Two-component Gaussian mixture of the complete samples: weight, mean, covariance."""
    model_dir = model_dir or new_work_dir(spark, "feature_gmm")
    model = clustering.fit_gaussian_mixture(points(spark, folder), k=2, max_iter=100, tol=0.01)
    trees.save_model(model, model_dir)
    return clustering.mixture_components(model)


def sample_mixture_membership(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How strongly each complete sample belongs to each component of the Gaussian mixture, which is
    saved and loaded first: ``sample_id, component, probabilities`` (ties to component 0).

    Under ``out`` the job leaves the model and the loaded model's components (``report/``)."""
    out = out or new_work_dir(spark, "mixture_membership")
    pts = points(spark, folder)
    trees.save_model(clustering.fit_gaussian_mixture(pts, k=2, max_iter=100, tol=0.01), f"{out}/model")
    model = GaussianMixtureModel.load(f"{out}/model")
    clustering.mixture_components(model).write.parquet(f"{out}/report")
    shares = pts.select("sample_id", clustering.mixture_shares(model, F.col("features")).alias("probabilities"))
    component = F.array_position("probabilities", F.array_max("probabilities")) - 1
    return shares.select("sample_id", component.cast("int").alias("component"), "probabilities")


def vector_file_clusters(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Cluster vectors read from text files by k-means and assign each with the fitted and the
    reloaded model: ``features, cluster_before, cluster_after, centre, distance2``.

    Under ``out`` the job leaves the model, the assignment and a report as in :func:`feature_kmeans`."""
    out = out or new_work_dir(spark, "vector_file_clusters")
    vectors = read_vectors(spark, path)
    model = clustering.fit_kmeans(vectors, k=2, max_iter=20, tol=0.01)
    trees.save_model(model, f"{out}/model")
    before, after = clustering.centres_of(model), clustering.centres_of(KMeansModel.load(f"{out}/model"))
    centres = F.array(*[F.array(*map(F.lit, c)) for c in after])
    assigned = clustering.assign_nearest(vectors, after).select(
        "features",
        clustering.nearest_centre(F.col("features"), before)["c"].alias("cluster_before"),
        F.col("cluster").alias("cluster_after"),
        centres[F.col("cluster")].alias("centre"),
        "distance2",
    )
    return _materialise(assigned, out, _wssse_report)


def fill_targets(spark: SparkSession, folder: str, path: str, out: str | None = None) -> DataFrame:
    """Fill in missing targets of the samples by a tree fitted on text files of examples, saved and
    loaded: ``sample_id, target, prediction, filled``.

    A line holds the features and the target.  One line in ten is held out for the one-row report of
    the mean squared error under ``out``.  A sample with a missing feature gets no prediction."""
    out = out or new_work_dir(spark, "fill_targets")
    train, test = train_test_split(read_regression_examples(spark, path), [0.9, 0.1], SPLIT_SEED)
    trees.save_model(trees.fit_tree_regressor(train, max_depth=6, max_bins=32), f"{out}/model")
    model = DecisionTreeRegressionModel.load(f"{out}/model")
    trees.mean_squared_error(trees.predict(model, test)).write.parquet(f"{out}/report")
    scored = trees.predict(model, samples(spark, folder).withColumn("features", present_or_zero()))
    prediction = F.when(features_present(), F.col("prediction"))
    known = F.when(~F.isnan("target"), F.col("target"))
    return scored.select("sample_id", "target", prediction.alias("prediction"), F.coalesce(known, prediction).alias("filled"))


def present_or_zero() -> Column:
    """The four features as an array with 0 for missing ones, as models take no nulls."""
    return F.array(*[F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)) for c in map(F.col, MEASUREMENT_FEATURES)])


# ------------------------------------------------------------------ pairs and graphs


def plot_unordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of distinct samples sharing a plot: ``plot, id_a, id_b``."""
    rows = samples(spark, folder).select("sample_id", "plot")
    return unordered_pairs(rows, "sample_id", block="plot", left="id_a", right="id_b").select("plot", "id_a", "id_b")


def similarity_graph(pts: DataFrame) -> DataFrame:
    """Gaussian-kernel edges (sigma 1) between complete samples of the same plot."""
    pairs = unordered_pairs(pts, "sample_id", block="plot", left="src", right="dst", carry=("features",))
    a, b = F.col("features_a"), F.col("features_b")
    d2 = squared_distance([a[i] for i in range(4)], [b[i] for i in range(4)])
    return pairs.select("src", "dst", gaussian_similarity(d2).alias("weight"))


def plot_similarity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted edges ``src, dst, weight`` inside each plot, ``weight = exp(-d^2 / 2)``."""
    return similarity_graph(points(spark, folder))


def plot_power_iteration(spark: SparkSession, folder: str) -> DataFrame:
    """Ten power-iteration clusters of the within-plot similarity graph: ``sample_id, cluster``."""
    return clustering.power_iteration(points(spark, folder), group="plot", key="sample_id", k=10, max_iter=20)


def pic_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per power-iteration cluster: size and sorted member ids as ``[a,b,c]`` text."""
    members = cluster_members(plot_power_iteration(spark, folder), "sample_id", "cluster")
    return members.select(F.col("cluster").cast("int"), "size", format_id_list("members").alias("members"))


# ------------------------------------------------------------------ export


def measurement_libsvm_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write labelled examples as LIBSVM text and read them back: ``label, features``."""
    target = target or new_work_dir(spark, "measurement_libsvm")
    write_libsvm(examples(spark, folder).select("label", "features"), target)
    return read_libsvm(spark, target, num_features=len(MEASUREMENT_FEATURES))


# Reference SQL (DuckDB).
SAMPLES_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id) AS _k FROM measurements) WHERE _k = 1"

POINTS_SQL = f"""
SELECT sample_id, plot, [x1, x2, x3, x4] AS features FROM ({SAMPLES_SQL})
WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
  AND NOT isnan(x1) AND NOT isnan(x2) AND NOT isnan(x3) AND NOT isnan(x4)
"""

MEASUREMENT_EXAMPLES_SQL = """
SELECT sample_id,
  CASE species WHEN 'alba' THEN 0.0 WHEN 'borea' THEN 1.0 WHEN 'cintra' THEN 2.0 END AS label,
  [x1, x2, x3, x4] AS features
FROM measurements
WHERE species IN ('alba', 'borea', 'cintra')
  AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
  AND NOT isnan(x1) AND NOT isnan(x2) AND NOT isnan(x3) AND NOT isnan(x4)
"""

_STAT_ROWS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS stdev, min(v) AS min, max(v) AS max
    FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM ({SAMPLES_SQL}))"""
    for c in NUMERIC_COLUMNS
)
MEASUREMENT_COLUMN_STATS_SQL = _STAT_ROWS

MEASUREMENT_HASH_SPLIT_SQL = f"""
SELECT sample_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS part FROM (
  SELECT sample_id, (('0x' || left(md5('42:' || sample_id::VARCHAR), 8))::UBIGINT % 100)::INTEGER AS bucket
  FROM ({SAMPLES_SQL})
)
"""

_GIVEN_DISTANCES = ", ".join(
    f"(features[1] - {c[0]}) * (features[1] - {c[0]}) + (features[2] - {c[1]}) * (features[2] - {c[1]})"
    f" + (features[3] - {c[2]}) * (features[3] - {c[2]}) + (features[4] - {c[3]}) * (features[4] - {c[3]}) AS d{i}"
    for i, c in enumerate(GIVEN_CENTRES)
)

KMEANS_ASSIGN_GIVEN_SQL = f"""
SELECT sample_id,
  (CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END)::INTEGER AS cluster,
  least(d0, d1, d2) AS distance2
FROM (SELECT sample_id, {_GIVEN_DISTANCES} FROM ({POINTS_SQL}))
"""

KMEANS_COST_GIVEN_SQL = f"""
SELECT count(*)::BIGINT AS points, sum(distance2) AS wssse FROM ({KMEANS_ASSIGN_GIVEN_SQL})
"""

PLOT_UNORDERED_PAIRS_SQL = f"""
SELECT a.plot, a.sample_id AS id_a, b.sample_id AS id_b
FROM ({SAMPLES_SQL}) a JOIN ({SAMPLES_SQL}) b ON a.plot = b.plot AND a.sample_id < b.sample_id
"""

PLOT_SIMILARITY_GRAPH_SQL = f"""
SELECT a.sample_id AS src, b.sample_id AS dst,
  exp(-((a.features[1] - b.features[1]) * (a.features[1] - b.features[1])
      + (a.features[2] - b.features[2]) * (a.features[2] - b.features[2])
      + (a.features[3] - b.features[3]) * (a.features[3] - b.features[3])
      + (a.features[4] - b.features[4]) * (a.features[4] - b.features[4])) / 2.0) AS weight
FROM ({POINTS_SQL}) a JOIN ({POINTS_SQL}) b ON a.plot = b.plot AND a.sample_id < b.sample_id
"""

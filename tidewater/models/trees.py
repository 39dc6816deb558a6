"""Decision trees and random forests with explicit parameters, plus scoring helpers.

Examples are ``label double, features array<double>``; the vector column the estimators
need is made on the fly with ``array_to_vector`` and dropped from results.  Forest
classification is decided by a majority vote of the trees (ties to the lowest label),
computed per row from the trees' own predictions in one pass.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import left_sum
from tidewater.models.tree_columns import tree_sql, trees_of
from tidewater.session import write_mode

VECTOR_COL = "_fv"
# Models with more nodes are scored by Spark's own transformer: as expressions, their code would be too long to compile well.
EXPRESSION_NODES = 500


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the ``VectorUDT`` form of an array feature column."""
    return df.withColumn(VECTOR_COL, array_to_vector(F.col(features)))


def fit_tree_classifier(train: DataFrame, max_depth: int = 5, max_bins: int = 4, seed: int = 42):
    """Gini classification tree on continuous features."""
    est = DecisionTreeClassifier(
        featuresCol=VECTOR_COL, labelCol="label", impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return est.fit(with_vector(train))


def fit_tree_regressor(train: DataFrame, max_depth: int = 6, max_bins: int = 32, seed: int = 42):
    """Variance regression tree."""
    est = DecisionTreeRegressor(
        featuresCol=VECTOR_COL, labelCol="label", impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return est.fit(with_vector(train))


def fit_forest_classifier(
    train: DataFrame, num_trees: int = 5, max_depth: int = 5, max_bins: int = 32, seed: int = 42
):
    """Gini random forest; each split draws from an automatic feature subset."""
    est = RandomForestClassifier(
        featuresCol=VECTOR_COL,
        labelCol="label",
        impurity="gini",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return est.fit(with_vector(train))


def fit_forest_regressor(
    train: DataFrame, num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = 42
):
    """Variance random forest; the prediction is the mean of the trees."""
    est = RandomForestRegressor(
        featuresCol=VECTOR_COL,
        labelCol="label",
        impurity="variance",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return est.fit(with_vector(train))


def _nodes(model) -> int:
    return model.totalNumNodes if hasattr(model, "totalNumNodes") else model.numNodes


def predict(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add ``out``, the model's prediction for ``features``; other columns are kept.

    Trees, and forests for regression, are scored as SQL expressions, so tasks need no model.
    """
    if not isinstance(model, RandomForestClassificationModel) and _nodes(model) <= EXPRESSION_NODES:
        trees = [F.expr(tree_sql(t)) for t in trees_of(model)]
        return df.withColumn(out, left_sum(trees) / F.lit(float(len(trees))))
    return predict_by_model(model, df, out)


def predict_by_model(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """As :func:`predict`, by Spark's own transformer, whatever the size of the model."""
    model = model.copy()
    model.setFeaturesCol(VECTOR_COL).setPredictionCol(out)
    extra = []
    for param in ("rawPredictionCol", "probabilityCol", "varianceCol"):
        if model.hasParam(param):
            name = f"_{param}"
            model.set(model.getParam(param), name)
            extra.append(name)
    scored = model.transform(with_vector(df))
    return scored.drop(VECTOR_COL, *extra)


def majority_vote(model: RandomForestClassificationModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Predict by the majority of the forest's trees; a tie goes to the lowest label."""
    cols = [f"_vote{i}" for i in range(len(model.trees))]
    if _nodes(model) <= EXPRESSION_NODES:
        scored = df.withColumns({c: F.expr(tree_sql(t)) for c, t in zip(cols, model.trees, strict=True)})
    else:
        scored = df
        for c, tree in zip(cols, model.trees, strict=True):
            scored = predict_by_model(tree, scored, c)
    return scored.withColumn(out, majority(cols, model.numClasses)).drop(*cols)


def class_probability(model, df: DataFrame, label: int, out: str) -> DataFrame:
    """Add ``out``, the share that the model gives to class ``label``."""
    # A copy leaves out the training summary, which holds the session and cannot be sent to tasks.
    scored = model.copy().transform(with_vector(df))
    share = vector_to_array(model.getProbabilityCol())[label]
    return scored.select(*df.columns, share.alias(out))


def majority(vote_cols: list[str], num_classes: int) -> Column:
    """The label chosen by most of ``vote_cols`` (labels ``0..num_classes-1`` as doubles);
    a tie goes to the lowest label."""
    votes = F.array(*[F.col(c) for c in vote_cols])

    def is_class(label: int):
        return lambda v: v == F.lit(float(label))

    tallies = [
        F.struct(F.size(F.filter(votes, is_class(c))).alias("n"), F.lit(-c).alias("neg"))
        for c in range(num_classes)
    ]
    return (-F.array_max(F.array(*tallies))["neg"]).cast("double")


def classification_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows predicted wrongly (``error``) and the row count (``n``)."""
    wrong = (F.col(label) != F.col(prediction)).cast("int")
    return df.agg(F.avg(wrong).alias("error"), F.count(F.lit(1)).alias("n"))


def mean_squared_error(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mean of squared residuals (``mse``) and the row count (``n``)."""
    resid = F.col(label) - F.col(prediction)
    return df.agg(F.avg(resid * resid).alias("mse"), F.count(F.lit(1)).alias("n"))


def tree_rules(model, feature_names: list[str]) -> list[tuple[int, int, str, float]]:
    """The leaves of a fitted decision tree as ``(leaf, depth, rule, prediction)``.

    ``rule`` is the conjunction of the split conditions on the path to the leaf, written as a
    SQL condition over ``feature_names`` (for example ``x3 <= 2.45 AND x4 > 1.75``), so every
    row satisfies exactly one rule.  Read from the model's own description, which has one
    line per node indented by its depth; the result is model-sized.
    """
    lines = model.toDebugString.splitlines()[1:]
    path: list[str] = []
    leaves = []
    for text in lines:
        body = text.strip()
        if not body:
            continue
        depth = len(text) - len(text.lstrip(" ")) - 2
        if body.startswith(("If (", "Else (")):
            inside = body[body.index("(") + 1 : body.rindex(")")]
            _, index, op, threshold = inside.split(" ", 3)
            path = path[:depth] + [f"{feature_names[int(index)]} {op} {threshold}"]
        elif body.startswith("Predict: "):
            rule = " AND ".join(path[:depth]) or "true"
            leaves.append((len(leaves), depth, rule, float(body.split(": ", 1)[1])))
    return leaves


def save_model(model, path: str, overwrite: bool = False) -> str:
    """Write a model to ``path``; fails when it exists unless ``overwrite`` is set (allowed
    only for a folder that this process created)."""
    writer = model.write()
    if write_mode(path, overwrite) == "overwrite":
        writer = writer.overwrite()
    writer.save(path)
    return path

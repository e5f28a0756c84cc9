"""Registered models as a table, and scoring by joining rows with it.

``model_registry`` holds one row per stored model version (a manifest row may
be repeated) and ``model_params`` the scaler state and linear classifier of each
run as (run_id, param, class_label, feature, value). Both become one row per
run, which carries a whole model in nested columns. A job joins its rows with
this table and scores them with one expression of fixed size, however many
models there are and however wide they are; no model reaches the driver.

Scoring rule: ``z = (x - mean) / scale`` per feature, ``score_c = intercept_c
+ sum_j weight_cj * z_j``. The top score wins and ties go to the smaller label.
With one stored vector its class wins if its score is above zero, otherwise the
other class.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, column_name, finite
from ..session import saved

#: Features and stored vectors up to which models are scored by expressions that Spark compiles.
#: Larger models are scored by lambdas, which it interprets and which take many times as long.
MOST_TERMS, MOST_VECTORS = 8, 4


def distinct_runs(registry: DataFrame) -> DataFrame:
    """One manifest row per run_id (repeated rows are copies)."""
    return registry.dropDuplicates(["run_id"])


def latest_versions(registry: DataFrame) -> DataFrame:
    """Per model_name (exact), the row with the latest created_at (ties: larger run_id)
    and the number of distinct run_ids under that name."""
    runs = distinct_runs(registry)
    best = F.max(F.struct("created_at", "run_id", "version", "model_uri"))
    return runs.groupBy("model_name").agg(best.alias("b"), F.count(F.lit(1)).cast("bigint").alias("n_versions")).select(
        "model_name",
        F.col("b.run_id").alias("run_id"),
        F.col("b.version").alias("version"),
        F.col("b.model_uri").alias("model_uri"),
        F.col("b.created_at").alias("created_at"),
        "n_versions",
    )


def _distinct_params(params: DataFrame) -> DataFrame:
    return params.dropDuplicates(["run_id", "param", "class_label", "feature"])


def model_coefficients(registry: DataFrame, params: DataFrame) -> DataFrame:
    """Stored weights per (run_id, class_label, feature) with the model's name and version."""
    runs = distinct_runs(registry).select("run_id", "model_name", "version")
    weights = _distinct_params(params.where(F.col("param").isin("coef", "intercept")))
    return weights.join(runs, "run_id").select(
        "run_id", "class_label", "feature", "model_name", "version", F.col("value").alias("weight")
    )


def _values(param: str) -> Column:
    """Map from feature to the values of one parameter, over the rows of a group."""
    entry = F.when((F.col("param") == param) & F.col("feature").isNotNull(), F.struct("feature", "value"))
    return F.map_from_entries(F.collect_list(entry))


def model_table(registry: DataFrame, params: DataFrame) -> DataFrame:
    """One row per registered run, with the columns of its manifest row and ``vectors``.

    ``vectors`` has, by class label, each stored weight vector: ``class_label,
    intercept, terms``, where the terms hold mean, scale and weight in the order
    of ``feature_names``. It is NULL when a parameter is missing.
    """
    rows = _distinct_params(params)
    scalers = rows.groupBy("run_id").agg(_values("mean").alias("mean"), _values("scale").alias("scale"))
    classes = rows.groupBy("run_id", "class_label").agg(
        F.max(F.when(F.col("param") == "intercept", F.col("value"))).alias("intercept"), _values("coef").alias("coef")
    ).where(F.col("intercept").isNotNull())
    vectors = classes.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("class_label", "intercept", F.map_entries("coef").alias("coef")))).alias("stored"))

    def terms(vector: Column) -> Column:
        coef = F.map_from_entries(vector["coef"])
        term = lambda f: F.struct(F.col("mean")[f].alias("mean"), F.col("scale")[f].alias("scale"), coef[f].alias("weight"))
        return F.struct(vector["class_label"].alias("class_label"), vector["intercept"].alias("intercept"), F.transform("feature_names", term).alias("terms"))

    incomplete = F.exists("vectors", lambda v: F.exists(v["terms"], lambda t: t["mean"].isNull() | t["scale"].isNull() | t["weight"].isNull()))
    joined = distinct_runs(registry).join(scalers, "run_id", "left").join(vectors, "run_id", "left")
    return joined.withColumn("vectors", F.transform("stored", terms)).withColumn(
        "vectors", F.when(~incomplete, F.col("vectors"))
    ).drop("mean", "scale", "stored")


def saved_models(registry: DataFrame, params: DataFrame, path: str) -> DataFrame:
    """:func:`model_table` written to ``path``, so that joins with it are planned by its real size."""
    return saved(model_table(registry, params), path)


def latest_only(models: DataFrame) -> DataFrame:
    """The rows of a model table that are the latest version of their name."""
    return models.join(latest_versions(models).select("run_id"), "run_id", "left_semi")


def place_features(models: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``positions``: where each model finds its features among ``columns`` (-1 if nowhere)."""
    names = F.array(*[F.lit(c) for c in columns])
    return models.withColumn("positions", F.transform("feature_names", lambda f: F.array_position(names, column_name(f)).cast("int") - 1))


def feature_values(columns: Sequence[str]) -> Column:
    """The values of ``columns`` in the feature order of the row's model; NULL for features not among them."""
    values = F.array(*[col(c).cast("double") for c in columns])
    placed = F.array(*[F.get(values, F.get("positions", F.lit(i))) for i in range(MOST_TERMS)])
    return F.when(F.size("positions") <= MOST_TERMS, F.slice(placed, F.lit(1), F.size("positions"))).otherwise(
        F.transform("positions", lambda p: F.get(values, p))
    )


def usable(values: Column) -> Column:
    """Whether all feature values are present and finite and the row has a model with parameters."""
    known = lambda x: F.coalesce(finite(x), F.lit(False))
    each = [(F.size(values) <= i) | known(F.get(values, F.lit(i))) for i in range(MOST_TERMS)]
    return F.col("vectors").isNotNull() & F.when(F.size(values) <= MOST_TERMS, reduce(and_, each)).otherwise(F.forall(values, known))


def class_scores(values: Column) -> Column:
    """``score, minus_label`` of each stored vector in the row's ``vectors``, for raw feature values."""

    def score(vector: Column) -> Column:
        parts = F.zip_with(vector["terms"], values, lambda t, x: t["weight"] * ((x - t["mean"]) / t["scale"]))
        return F.aggregate(parts, vector["intercept"], lambda total, part: total + part)

    return F.transform("vectors", lambda v: F.struct(score(v).alias("score"), (-v["class_label"]).alias("minus_label")))


def other_class() -> Column:
    """For a model of two classes, the one without a stored vector."""
    only = F.get("vectors", F.lit(0))["class_label"]
    return F.coalesce(F.get(F.filter("classes", lambda c: c != only), F.lit(0)), only)


def _small_model_label(values: Column) -> Column:
    """:func:`predicted` for models within :data:`MOST_TERMS` and :data:`MOST_VECTORS`, without lambdas."""

    def score(vector: Column) -> Column:
        total = vector["intercept"]
        for i in range(MOST_TERMS):
            t = F.get(vector["terms"], F.lit(i))
            part = t["weight"] * ((F.get(values, F.lit(i)) - t["mean"]) / t["scale"])
            total = total + F.when(F.size(vector["terms"]) > i, part).otherwise(F.lit(0.0))
        return total

    def candidate(score: Column, first: int, label: Column) -> Column:
        return F.struct(score.alias("score"), F.lit(first).alias("first"), (-label).alias("minus_label"))

    vectors = [F.get("vectors", F.lit(k)) for k in range(MOST_VECTORS)]
    scored = [F.when(F.size("vectors") > k, candidate(score(v), 0, v["class_label"])) for k, v in enumerate(vectors)]
    # Without a vector of its own, the other of two classes wins unless the score is above zero.
    other = F.when(F.size("vectors") == 1, candidate(F.lit(0.0), 1, other_class()))
    return -F.greatest(*scored, other)["minus_label"]


def predicted_in_lambda(values: Column) -> Column:
    """:func:`predicted` for use inside a lambda, where Spark interprets everything and short expressions are faster."""
    best = F.array_max(class_scores(values))
    top = F.when((F.size("vectors") == 1) & (best["score"] <= 0), other_class()).otherwise(-best["minus_label"])
    return top.cast("int")


def predicted(values: Column) -> Column:
    """Label that the model in the row's ``vectors`` and ``classes`` gives to raw feature values."""
    width = F.size(F.get("vectors", F.lit(0))["terms"])
    small = (F.size("vectors") <= MOST_VECTORS) & (width <= MOST_TERMS) & (width == F.size(values))
    return F.when(small, _small_model_label(values)).otherwise(predicted_in_lambda(values)).cast("int")

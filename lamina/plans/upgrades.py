"""Jobs that judge served models by what clients get: probabilities, and answers after an upgrade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry
from ..operators.ranking import roc_auc
from ..session import run_folder, saved
from ..sources import requests as req
from ..sources.tables import MEASUREMENT_FEATURES as FEATURES, MEASUREMENT_LABEL as LABEL, measurements_labelled, read_table
from .evaluation import MAIN_MODEL, registered_models
from .serving import serving_models


def class_margins(values: Column) -> Column:
    """``class_label, margin`` of each class, where the margin is the logarithm of p / (1 - p).

    Unlike p itself it keeps its order where p is so close to 1 that it would be rounded.
    """

    def margin(scores: Column, of: Column) -> Column:
        others = F.transform(F.filter(scores, lambda s: s["minus_label"] != of["minus_label"]), lambda s: s["score"])
        top = F.array_max(others)
        return of["score"] - top - F.log(F.aggregate(others, F.lit(0.0), lambda total, s: total + F.exp(s - top)))

    scores = registry.class_scores(values)
    several = F.transform(scores, lambda s: F.struct((-s["minus_label"]).alias("class_label"), margin(scores, s).alias("margin")))
    only = F.get(scores, F.lit(0))
    two = F.array(
        F.struct((-only["minus_label"]).alias("class_label"), only["score"].alias("margin")),
        F.struct(registry.other_class().alias("class_label"), (-only["score"]).alias("margin")),
    )
    return F.when(F.size("vectors") == 1, two).otherwise(several)


def judge_probabilities(rows: DataFrame, model: DataFrame, out: str) -> DataFrame:
    """The result of :func:`probability_report` for labelled ``rows`` and a one-row model table."""
    # One row: the model.
    inputs = rows.where(F.col(LABEL).isNotNull()).crossJoin(registry.place_features(model, FEATURES)).withColumn("inputs", registry.feature_values(FEATURES))
    margins = inputs.where(registry.usable(F.col("inputs"))).select(LABEL, F.explode(class_margins(F.col("inputs"))).alias("of"))
    hit = F.col(LABEL) == F.col("of.class_label")
    # Rows with equal values fall together here, before anything is sorted.
    counts = saved(
        margins.groupBy(F.col("of.class_label").alias("class_label"), F.col("of.margin").alias("score")).agg(
            F.count_if(hit).alias("positive"), F.count_if(~hit).alias("negative")
        ), f"{out}/margins",
    )
    n, p = F.col("positive") + F.col("negative"), 1 / (1 + F.exp(-F.col("score")))
    share = lambda total: F.sum(total) / F.sum(n)
    tenth = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    counts.groupBy("class_label", tenth.alias("tenth")).agg(
        F.sum(n).alias("n"), share(n * p).alias("mean_p"), share(F.col("positive")).alias("positive_share")
    ).write.parquet(f"{out}/calibration")
    totals = counts.groupBy("class_label").agg(
        F.sum("positive").alias("n_positive"), F.sum("negative").alias("n_negative"), share(n * p).alias("mean_p"),
        share(F.col("positive") * (1 - p) * (1 - p) + F.col("negative") * p * p).alias("brier"),
    )
    none = F.lit(0).cast("bigint")
    return model.select(F.explode("classes").alias("class_label")).join(totals, "class_label", "left").join(
        roc_auc(counts, "class_label", f"{out}/ranked"), "class_label", "left"
    ).select(
        "class_label", F.coalesce("n_positive", none).alias("n_positive"), F.coalesce("n_negative", none).alias("n_negative"), "roc_auc", "mean_p", "brier"
    )


def probability_report(spark: SparkSession, base_dir: str, model_name: str = MAIN_MODEL) -> DataFrame:
    """Per class of the served model: how its probabilities rank the specimens, and how far they can be taken at face value.

    The run folder gets ``calibration``: per class and tenth of p, the rows, their mean p
    and the share of positives.
    """
    model = serving_models(spark, base_dir).where((F.col("model_name") == model_name) & F.col("vectors").isNotNull())
    if model.isEmpty():
        raise LookupError(f"no scorable version of {model_name!r}")
    return judge_probabilities(measurements_labelled(spark, base_dir), model, run_folder(spark, "probability_report"))


def _with_answers(requests: DataFrame, models: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_predicted``: the labels that version ``<name>_run_id`` gives to all instances, NULL if one does not fit it."""
    fits = F.forall("instances", lambda v: F.size(v) == F.size("feature_names"))
    versions = models.select(F.col("run_id").alias(f"{name}_run_id"), "feature_names", "classes", "vectors")
    return requests.join(versions, f"{name}_run_id", "left").withColumn(
        f"{name}_predicted", F.when(fits, F.transform("instances", registry.predicted_in_lambda))
    ).drop("feature_names", "classes", "vectors")


def replay(requests: DataFrame, models: DataFrame) -> DataFrame:
    """One row per instance of each sound request: the answer of the version live on arrival and of the newest one.

    ``requests`` are de-duplicated; ``models`` is a model table of the versions that have parameters.
    """
    version = F.struct("created_at", "run_id")
    history = models.groupBy("model_name").agg(F.collect_list(version).alias("versions"))
    live = F.array_max(F.filter("versions", lambda v: v["created_at"] <= F.col("received_at")))
    sound = req.with_parsed_body(requests).where("numbers_ok").join(history, "model_name").select(
        "request_id", "model_name", "instances", live["run_id"].alias("live_run_id"), F.array_max("versions")["run_id"].alias("newest_run_id")
    )
    answered = _with_answers(_with_answers(sound, models, "live"), models, "newest")
    each = F.transform("instances", lambda _, i: F.struct(
        i.alias("pos"), F.get("live_predicted", i).alias("live_predicted"), F.get("newest_predicted", i).alias("newest_predicted")
    ))
    return answered.select("request_id", "model_name", "live_run_id", "newest_run_id", F.explode(each).alias("of")).select(
        "request_id", "of.pos", "live_run_id", "of.live_predicted", "newest_run_id", "of.newest_predicted", "model_name"
    )


def replay_served_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each past predict request was answered, and what the newest version of its model would answer.

    The run folder gets ``changes``: per model name and live version, the answers and how many would change.
    """
    out = run_folder(spark, "replay_served_versions")
    stored = read_table(spark, base_dir, "model_params").select("run_id").distinct()
    models = registered_models(spark, base_dir).join(stored, "run_id", "left_semi")
    answers = saved(replay(req.one_per_request(read_table(spark, base_dir, "predict_requests")), models), f"{out}/answers")
    changed = F.count_if(~F.col("live_predicted").eqNullSafe(F.col("newest_predicted")))
    answers.where("live_run_id IS NOT NULL").groupBy("model_name", "live_run_id").agg(
        F.count(F.lit(1)).alias("n_answers"), changed.alias("n_changed")
    ).write.parquet(f"{out}/changes")
    return answers.drop("model_name")

"""Jobs that judge models before they are trusted: cross-validation, and promotion of a retrained model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import metrics, quality, registry, split
from ..operators.cross_validation import fit_folds, judged
from ..operators.logreg import NEWTON, fit
from ..session import run_folder, saved
from ..sources import csv_uploads
from ..sources.tables import (
    MEASUREMENT_FEATURES as FEATURES,
    MEASUREMENT_KEY as KEY,
    MEASUREMENT_LABEL as LABEL,
    measurements_labelled,
)
from . import workflow
from .serving import serving_models
from .store import publish, utc_now, write_model
from .training import MODEL_NAME, models_folder
from .uploads import ROW_COLUMNS, parsed_uploads


def accuracy_and_f1(pairs: DataFrame, truth: str, predicted: str, group: str) -> DataFrame:
    """``group, n, accuracy, macro_f1`` of rows with true and predicted labels."""
    counts = metrics.pair_counts(pairs, truth, predicted, [group])
    macro = metrics.report_averages(metrics.class_report(counts, [group]), [group]).where(F.col("average") == "macro avg")
    return metrics.accuracy(counts, [group]).join(macro.select(group, F.col("f1").alias("macro_f1")), group).select(
        group, F.col("n_pairs").alias("n"), "accuracy", "macro_f1"
    )


def cross_validate(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Each labelled specimen with its fold, and the label and probability from a model that never saw it.

    Fold 0 is the test side of the usual split. Accuracy and macro F1 of every fold,
    and of all specimens together, are written as ``metrics`` in the run folder.
    """
    out = run_folder(spark, "cross_validate")
    kept, _ = quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)
    kept = saved(kept, f"{out}/kept")
    rows = split.with_folds(kept, KEY, folds).persist()
    try:
        models = fit_folds(rows, FEATURES, LABEL)
        result = saved(judged(rows, models, KEY, FEATURES, LABEL), f"{out}/predictions")
    finally:
        rows.unpersist()
    scopes = result.withColumn("scope", F.explode(F.array(F.concat(F.lit("fold "), "fold"), F.lit("all"))))
    accuracy_and_f1(scopes, LABEL, "predicted", "scope").coalesce(1).write.parquet(f"{out}/metrics")
    return result


def promote_if_better(
    spark: SparkSession,
    rows: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    current: DataFrame,
    base_uri: str,
    model_name: str,
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Train on ``rows`` and compare with the served model, a one-row model table, on the same test rows.

    The candidate is always stored under ``base_uri``, but listed in the manifest there
    only if it predicts more test rows rightly. Returns ``model, run_id, n_test,
    accuracy, macro_f1, served`` for 'candidate' and 'current'.
    """
    prepared = workflow.prepare(rows, id_col, features, label)
    try:
        train = prepared.scaled.where(F.col("split") == "train")
        clf, solver_model = fit(train, features, label, prepared.info.n_train, prepared.state, NEWTON)
        stored = write_model(spark, clf, solver_model, base_uri, model_name, clock)
        # One row: the model that is served now.
        test = prepared.kept.where(split.is_test(prepared.info, id_col)).crossJoin(F.broadcast(registry.place_features(current, features)))
        both = F.array(
            F.struct(F.lit("candidate").alias("model"), F.lit(None).cast("bigint").alias("run_id"), clf.predict_columns(features).alias("predicted")),
            F.struct(F.lit("current").alias("model"), F.col("run_id"), registry.predicted(registry.feature_values(features)).alias("predicted")),
        )
        scored = test.select(col(label).alias("truth"), F.explode(both).alias("by")).select("truth", "by.*")
        found = accuracy_and_f1(scored, "truth", "predicted", "model").collect()
        run_id = current.first()["run_id"]
    finally:
        prepared.release()
    by = {r["model"]: r for r in found}
    better = by["candidate"]["accuracy"] > by["current"]["accuracy"]
    if better:
        publish(spark, stored, base_uri)
    return spark.createDataFrame(
        [
            (name, known, r["n"], r["accuracy"], r["macro_f1"], better == (name == "candidate"))
            for name, known in (("candidate", None), ("current", run_id)) for r in [by[name]]
        ],
        "model string, run_id bigint, n_test bigint, accuracy double, macro_f1 double, served boolean",
    )


def retrain_and_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain on all measurements and CSV uploads, and publish the model only if it beats the served one.

    Rejected files and rows with an infinite feature go to a quarantine in the run folder.
    """
    out = run_folder(spark, "retrain_and_promote")
    current = serving_models(spark, base_dir).where((F.col("model_name") == MODEL_NAME) & F.col("vectors").isNotNull())
    if current.isEmpty():
        raise LookupError(f"no scorable version of {MODEL_NAME!r}")
    parsed = saved(parsed_uploads(spark, base_dir), f"{out}/parsed")
    csv_uploads.rejected_files(parsed).write.parquet(f"{out}/quarantine/files")
    columns = ["row_id", *FEATURES, LABEL]
    measured = measurements_labelled(spark, base_dir).withColumn("row_id", F.col(KEY).cast("string")).select(columns)
    uploaded = csv_uploads.accepted_rows(parsed, names=ROW_COLUMNS).select(columns)
    rows = saved(measured.unionByName(uploaded), f"{out}/rows")
    quality.split_clean(rows, FEATURES, LABEL)[1].write.parquet(f"{out}/quarantine/rows")
    return promote_if_better(spark, rows, "row_id", FEATURES, LABEL, current, models_folder(spark), MODEL_NAME)

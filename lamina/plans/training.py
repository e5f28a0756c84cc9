"""Training jobs: fit, store, reload and evaluate classifiers.

The measurements jobs train on the cleaned, split and scaled specimens of
:mod:`lamina.plans.preprocess`; the embeddings job shows the same workflow on
a wide array-valued table.
"""

from __future__ import annotations

import sys

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import split
from ..operators.features import name_columns
from ..operators.linear import LinearClassifier
from ..operators.logreg import NEWTON, NEWTON_CG, fit, score_with_pipeline
from ..sources.requests import one_per_request
from ..sources.tables import (
    MEASUREMENT_FEATURES as FEATURES,
    MEASUREMENT_KEY as KEY,
    MEASUREMENT_LABEL as LABEL,
    measurements_labelled,
    read_table,
)
from ..session import run_folder, saved, workspace
from . import workflow
from .preprocess import prepared_measurements
from .serving import score_request_table
from .store import StoredModel, load_pipeline, served_model, store_model

#: Served name of models trained on the measurements table.
MODEL_NAME = "flora-clf"


def _fit_measurements(spark: SparkSession, base_dir: str, fit_on: str = "all"):
    prepared = prepared_measurements(spark, base_dir, fit_on)
    train = prepared.scaled.where(F.col("split") == "train")
    clf, solver_model = fit(train, FEATURES, LABEL, prepared.info.n_train, prepared.state, NEWTON)
    return prepared, clf, solver_model


def logreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of the classifier fitted on the scaled training split (z-score units)."""
    prepared, clf, _ = _fit_measurements(spark, base_dir)
    prepared.release()
    return clf.weights_frame(spark)


def models_folder(spark: SparkSession) -> str:
    """Folder of the workspace that holds all models trained here, with their manifest."""
    return f"{workspace(spark)}/models"


def register_trained_model(spark: SparkSession, base_dir: str) -> tuple[LinearClassifier, StoredModel]:
    """Fit on measurements, store the model in the workspace and append its manifest row.

    Rows with an infinite feature go to a quarantine in the run folder.
    """
    prepared, clf, solver_model = _fit_measurements(spark, base_dir)
    prepared.quarantined.write.parquet(f"{run_folder(spark, 'register_trained_model')}/quarantine")
    prepared.release()
    return clf, store_model(spark, clf, solver_model, models_folder(spark), MODEL_NAME)


def train_register_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, store and register a model; returns the stored weights. The model path is in the manifest."""
    clf, stored = register_trained_model(spark, base_dir)
    print("stored model:", stored.uri, file=sys.stderr)
    return clf.weights_frame(spark)


def serve_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and register a model, then answer the requests sent to its name with the version in the manifest."""
    register_trained_model(spark, base_dir)
    model = served_model(spark, models_folder(spark), MODEL_NAME)
    requests = one_per_request(read_table(spark, base_dir, "predict_requests")).where(F.col("model_name") == MODEL_NAME)
    return saved(score_request_table(requests, model), run_folder(spark, "serve_trained_model"))


def _train_evaluate(spark: SparkSession, base_dir: str, job: str, fit_on: str) -> DataFrame:
    out = run_folder(spark, job)
    workflow.run(spark, measurements_labelled(spark, base_dir), KEY, FEATURES, LABEL, out, MODEL_NAME, fit_on=fit_on, settings=NEWTON)
    return spark.read.parquet(f"{out}/metrics")


def train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole workflow on measurements: hold-out metrics per label, averages and accuracy."""
    return _train_evaluate(spark, base_dir, "train_evaluate", "all")


def train_evaluate_fit_on_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole workflow with the scaler fitted on training rows only (no test leakage)."""
    return _train_evaluate(spark, base_dir, "train_evaluate_fit_on_train", "train")


def store_and_reload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the same model reloaded from its path."""
    out = run_folder(spark, "store_and_reload_model")
    prepared, clf, solver_model = _fit_measurements(spark, base_dir)
    try:
        prepared.quarantined.write.parquet(f"{out}/quarantine")
        stored = store_model(spark, clf, solver_model, f"{out}/models", MODEL_NAME)
        test_raw = prepared.kept.where(split.is_test(prepared.info, KEY)).select(KEY, *FEATURES)
        before = test_raw.withColumn("predicted_before", clf.predict_columns(FEATURES))
        after = score_with_pipeline(load_pipeline(stored.uri), before).withColumnRenamed("predicted", "predicted_after")
        after.select(KEY, "predicted_before", "predicted_after", F.lit(stored.uri).alias("model_uri")).write.parquet(
            f"{out}/predictions"
        )
    finally:
        prepared.release()
    return spark.read.parquet(f"{out}/predictions")


def labeled_table(
    df: DataFrame,
    id_col: str,
    array_col: str,
    label_col: str,
    width: int | None = None,
    prefix: str = "f",
) -> DataFrame:
    """A labelled table from a feature array: row_id, f0..f{width-1} as doubles (NULL if absent), target.

    ``width`` defaults to the longest array (one small aggregate).
    """
    if width is None:
        width = df.agg(F.max(F.size(col(array_col)))).collect()[0][0] or 0
    names = [f"{prefix}{i}" for i in range(width)]
    rows = df.select(col(id_col).alias("row_id"), col(label_col).cast("int").alias("target"), col(array_col).alias("values"))
    return name_columns(rows, "values", names, keep=["row_id", "target"]).select("row_id", *names, "target")


def embeddings_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table as a wide labelled table."""
    emb = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    return labeled_table(emb, "vec_id", "embedding", "label")


def embeddings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table as a wide labelled table: row_id, f0..f63, target."""
    return embeddings_labelled(spark, base_dir)


def train_evaluate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole workflow on the embeddings table; returns the hold-out confusion matrix."""
    df = embeddings_labelled(spark, base_dir)
    features: Sequence[str] = [c for c in df.columns if c not in ("row_id", "target")]
    out = run_folder(spark, "train_evaluate_embeddings")
    workflow.run(spark, df, "row_id", features, "target", out, "embeddings-clf", settings=NEWTON_CG)
    return spark.read.parquet(f"{out}/confusion")


# Reference SQL (DuckDB dialect; lists are 1-based there).

#: The embeddings table with one DOUBLE column per embedding element.
WIDE_EMBEDDINGS_SQL = (
    "SELECT vec_id AS row_id, "
    + ", ".join(f"CAST(embedding[{i + 1}] AS DOUBLE) AS f{i}" for i in range(64))
    + ", CAST(label AS INTEGER) AS target FROM embeddings"
)

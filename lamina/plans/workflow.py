"""The train-and-evaluate workflow over any labelled table.

    labelled rows -> profile -> drop incomplete rows (quarantine infinite ones)
      -> label check -> exact seeded split -> population scaler -> written splits
      -> logistic regression -> stored model + manifest -> reload by path
      -> score test rows -> pair counts -> confusion matrix and metrics

One Spark application replaces the four separate steps of a task graph. The
cleaned rows are persisted for the split histogram and the scaler statistics;
the split datasets are written once (partitioned by split) and read back, which
cuts the lineage before the iterative fit, so a lost executor re-reads files
instead of replaying the cleaning. Only fixed-size state reaches the driver:
counts, one histogram of at most 65,536 buckets, the scaler statistics, the
class set and the model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import metrics, quality, scaler, split
from ..operators.linear import LinearClassifier
from ..operators.logreg import FitSettings, fit, score_with_pipeline
from .store import StoredModel, load_pipeline, store_model, utc_now


@dataclass
class Prepared:
    """Cleaned, split and scaled rows with the fitted state."""

    kept: DataFrame
    quarantined: DataFrame
    info: split.SplitInfo
    state: scaler.ScalerState
    scaled: DataFrame

    def release(self) -> None:
        self.kept.unpersist()


@dataclass
class WorkflowResult:
    prepared: Prepared
    classifier: LinearClassifier
    stored: StoredModel | None
    pair_counts: DataFrame
    out_dir: str


def prepare(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    seed: int = 42,
    test_size: float = 0.2,
    fit_on: str = "all",
) -> Prepared:
    """Clean, split and scale ``df``.

    ``fit_on='all'`` fits the scaler on every kept row (test rows included, as
    the classic preprocessing step does); ``fit_on='train'`` uses training rows only.
    """
    kept, quarantined = quality.split_clean(df, features, label)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    info = split.find_cutoff(kept, id_col, seed, test_size)
    if fit_on == "train":
        state = scaler.fit_scaler(kept.where(~split.is_test(info, id_col, seed)), features)
    elif fit_on == "all":
        state = scaler.fit_scaler(kept, features)
    else:
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    scaled = split.label_split(scaler.transform(kept, state), info, id_col, seed)
    return Prepared(kept=kept, quarantined=quarantined, info=info, state=state, scaled=scaled)


def write_splits(prepared: Prepared, id_col: str, features: Sequence[str], label: str, path: str) -> DataFrame:
    """Write the scaled rows partitioned by split and read them back.

    The four split datasets (train/test x features/labels) are
    projections of this one table; each keeps the row id.
    """
    cols = [col(id_col), *[col(f) for f in features], col(label), F.col("split")]
    prepared.scaled.select(*cols).write.mode("errorifexists").partitionBy("split").parquet(path)
    return prepared.scaled.sparkSession.read.parquet(path)


def split_datasets(splits: DataFrame, id_col: str, features: Sequence[str], label: str) -> dict[str, DataFrame]:
    """train/test x features/labels views of the written split table (partition-pruned)."""
    out = {}
    for side in ("train", "test"):
        rows = splits.where(F.col("split") == side)
        out[f"{side}_features"] = rows.select(col(id_col), *[col(f) for f in features])
        out[f"{side}_labels"] = rows.select(col(id_col), col(label))
    return out


def run(
    spark: SparkSession,
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    label: str,
    out_dir: str,
    model_name: str = "model",
    clock: Callable[[], datetime] = utc_now,
    seed: int = 42,
    test_size: float = 0.2,
    fit_on: str = "all",
    settings: FitSettings = FitSettings(),
    store: bool = True,
) -> WorkflowResult:
    """Run the whole workflow and write its outputs under ``out_dir``.

    Outputs: ``profile`` (missing counts before and after cleaning),
    ``quarantine`` (rows with an infinite feature), ``splits`` (scaled rows by
    split), ``models/model_<version>`` and ``models/manifest``,
    ``metrics`` and ``confusion``.
    """
    # The input (often a de-duplicated table) is read by the profile and by the
    # preparation; persisting it once avoids computing it twice.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    quality.input_profile(df, features, label).write.parquet(f"{out_dir}/profile")
    # The profile counts labels still missing after cleaning; the job fails if any are.
    after = spark.read.parquet(f"{out_dir}/profile").where(F.col("column") == label).collect()
    if after and after[0]["missing_after"]:
        raise quality.MissingLabelError(f"label check 'cleaned' failed: {after[0]['missing_after']} missing labels")
    prepared = prepare(df, id_col, features, label, seed, test_size, fit_on)
    try:
        prepared.quarantined.write.parquet(f"{out_dir}/quarantine")
        splits = write_splits(prepared, id_col, features, label, f"{out_dir}/splits")
        train = splits.where(F.col("split") == "train")
        clf, solver_model = fit(train, features, label, prepared.info.n_train, prepared.state, settings)
        test_raw = prepared.kept.where(split.is_test(prepared.info, id_col, seed))
        stored = None
        if store:
            stored = store_model(spark, clf, solver_model, f"{out_dir}/models", model_name, clock)
            scored = score_with_pipeline(load_pipeline(stored.uri), test_raw.select(col(id_col), *[col(f) for f in features], col(label)))
        else:
            scored = test_raw.select(col(id_col), col(label), clf.predict_columns(features).alias("predicted"))
        counts = metrics.pair_counts(scored, label, "predicted")
        counts.write.parquet(f"{out_dir}/pair_counts")
        counts = spark.read.parquet(f"{out_dir}/pair_counts")
        metrics.metrics_table(counts).write.parquet(f"{out_dir}/metrics")
        metrics.confusion_matrix(counts).write.parquet(f"{out_dir}/confusion")
    finally:
        prepared.release()
        df.unpersist()
    return WorkflowResult(prepared=prepared, classifier=clf, stored=stored, pair_counts=counts, out_dir=out_dir)

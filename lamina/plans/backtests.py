"""Jobs that ask which model to train: with which penalty, how often, and for whom."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import quality, registry, scaler, split
from ..operators.cross_validation import fit_penalties, mean_log_loss
from ..operators.logreg import NEWTON, FitSettings, TrainingError, class_labels, fit
from ..operators.newton import added_up, with_ones
from ..operators.part_models import PartModel, columns_of, fit_each_group, fit_overlapping, part_moments
from ..session import run_folder, saved
from ..sources.tables import (
    MEASUREMENT_FEATURES as FEATURES,
    MEASUREMENT_KEY as KEY,
    MEASUREMENT_LABEL as LABEL,
    measurements_labelled,
    read_table,
)
from .store import store_model
from .training import MODEL_NAME

#: Values of C to choose from; a smaller one is a stronger penalty.
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
#: A stronger penalty is preferred while its log loss is at most this many times the lowest.
CLOSE_TO_BEST = 1.001


def _fit_on(train: DataFrame, n_train: int, settings: FitSettings):
    """A classifier whose scaler, too, knows only the training rows."""
    state = scaler.fit_scaler(train, FEATURES)
    return fit(scaler.transform(train, state), FEATURES, LABEL, n_train, state, settings)


def tune_penalty(spark: SparkSession, base_dir: str, penalties: Sequence[float] = PENALTIES, folds: int = 5) -> DataFrame:
    """``c, log_loss, chosen, test_accuracy``: the penalty chosen by cross-validation of the training rows.

    The model with the chosen penalty is fitted on all training rows, tested on the
    test rows and stored with its manifest row under the run folder. A class that is
    missing from the rows of any fit is an error.
    """
    out = run_folder(spark, "tune_penalty")
    kept = saved(quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)[0], f"{out}/kept")
    classes = class_labels(kept, LABEL)
    info = split.find_cutoff(kept, KEY)
    train = split.with_folds(kept.where(~split.is_test(info, KEY)), KEY, folds).persist()
    try:
        models = fit_penalties(train, FEATURES, LABEL, sorted(penalties))
        if any(m.classes != classes for of in models.values() for m in of):
            raise TrainingError("a class is missing from the training rows of a fold")
        losses = mean_log_loss(train, models, FEATURES, LABEL)
        best = min(c for c, loss in losses.items() if loss <= CLOSE_TO_BEST * min(losses.values()))
        clf, solver_model = _fit_on(train, info.n_train, FitSettings(C=best, solver="newton"))
    finally:
        train.unpersist()
    right = kept.where(split.is_test(info, KEY)).where(clf.predict_columns(FEATURES) == col(LABEL)).count()
    store_model(spark, clf, solver_model, f"{out}/models", MODEL_NAME)
    rows = [(c, loss, c == best, right / info.n_test if c == best else None) for c, loss in losses.items()]
    return spark.createDataFrame(rows, "c double, log_loss double, chosen boolean, test_accuracy double")


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """``month, n_train, n_test, fresh_accuracy, first_accuracy``: whether retraining every month pays.

    The specimens that arrived in a month are predicted by a model of all earlier
    months, and by the model of the first month. All models are fitted side by side.
    """
    arrived = read_table(spark, base_dir, "measurements").groupBy(KEY).agg(
        F.min("ingested_at").alias("arrived"), *[F.first(c).alias(c) for c in (*FEATURES, LABEL)]
    )
    kept, _ = quality.split_clean(arrived, FEATURES, LABEL)
    number = (12 * F.year("arrived") + F.month("arrived") - 1).cast("int")
    rows = saved(kept.select(*FEATURES, LABEL, number.alias("month")), f"{run_folder(spark, 'monthly_backtest')}/kept")
    return backtest(rows, FEATURES, LABEL, "month")


def backtest(rows: DataFrame, features: Sequence[str], label: str, month: str) -> DataFrame:
    """The result of :func:`monthly_backtest` for stored rows whose ``month`` counts months since the year 0."""
    moments = part_moments(rows, features, label, month)
    months = sorted(moments["part"].unique().tolist())
    fresh = fit_overlapping(
        rows, [PartModel(m, months[:k], moments, features) for k, m in enumerate(months) if k], moments, features, label, month
    )
    sent = [m.without_steps() for m in fresh]

    def right(pdf):
        x, labels, parts = with_ones(pdf, features), pdf[label].to_numpy(), pdf[month].to_numpy()
        hits = np.zeros((len(sent), 2))
        for k, model in enumerate(sent):
            here = parts == model.name
            hits[k] = [(by.predict(x[here]) == labels[here]).sum() for by in (model, sent[0])]
        return hits.ravel()

    hits = added_up(columns_of(rows, features, label, month), right, 2 * len(sent)).reshape(-1, 2) if sent else []
    tested = moments.groupby("part")["n"].sum()
    found = [
        (date(m.name // 12, m.name % 12 + 1, 1), m.n, int(tested[m.name]), float(new / tested[m.name]), float(old / tested[m.name]))
        for m, (new, old) in zip(fresh, hits, strict=True)
    ]
    return rows.sparkSession.createDataFrame(found, "month date, n_train bigint, n_test bigint, fresh_accuracy double, first_accuracy double")


def site_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """``site, n_train, n_test, site_accuracy, common_accuracy``: which sites need a model of their own.

    Every site's model is stored with its scaler and label codes in the table ``models``
    of the run folder. A site that cannot be trained has no model and no accuracy of its own.
    """
    out = run_folder(spark, "site_models")
    measured = read_table(spark, base_dir, "measurements").select(KEY, "site_code", *FEATURES, LABEL).dropDuplicates([KEY])
    kept, _ = quality.split_clean(measured, FEATURES, LABEL)
    # Blank codes become NULL, so the empty text is free to stand for it as a key.
    site = F.coalesce(quality.site_key(F.col("site_code")), F.lit(""))
    rows = saved(kept.select(KEY, site.alias("site"), *FEATURES, LABEL), f"{out}/kept")
    return compare_site_models(rows, f"{out}/models")


def compare_site_models(rows: DataFrame, path: str, task_rows: int = 200_000) -> DataFrame:
    """The result of :func:`site_models` for stored complete rows; the sites' models are written to ``path``."""
    info = split.find_cutoff(rows, KEY)
    test = split.is_test(info, KEY)
    train = rows.where(~test)
    states = saved(fit_each_group(train, "site", FEATURES, LABEL, task_rows), path).withColumnRenamed("site", "run_id")
    known = states.groupBy("run_id").agg(F.sort_array(F.collect_list(F.when(F.col("param") == "class", F.col("class_label")))).alias("classes"))
    models = registry.model_table(known.withColumn("feature_names", F.array(*[F.lit(f) for f in FEATURES])), states)
    models = saved(registry.place_features(models, FEATURES), f"{path}_by_site")
    common, _ = _fit_on(train, info.n_train, NEWTON)
    judged = rows.withColumn("test", test).join(models.withColumnRenamed("run_id", "site"), "site", "left")
    right = lambda predicted: F.count_if(F.col("test") & (predicted == F.col(LABEL)))
    counts = judged.groupBy("site").agg(
        F.count_if(~F.col("test")).alias("n_train"), F.count_if("test").alias("n_test"), F.max(F.col("vectors").isNotNull()).alias("trained"),
        right(registry.predicted(registry.feature_values(FEATURES))).alias("own"), right(common.predict_columns(FEATURES)).alias("common"),
    )
    tested = F.col("n_test") > 0
    return counts.select(
        F.when(F.col("site") != "", F.col("site")).alias("site"), "n_train", "n_test",
        F.when(tested & F.col("trained"), F.col("own") / F.col("n_test")).alias("site_accuracy"),
        F.when(tested, F.col("common") / F.col("n_test")).alias("common_accuracy"),
    )

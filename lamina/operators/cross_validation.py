"""Cross-validation: each row is judged by a model that never saw it.

The models of all folds are fitted side by side (:mod:`lamina.operators.part_models`),
so five folds cost about as many passes over the rows as one fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ..functions.columns import col
from .newton import added_up, with_ones
from .part_models import PartModel, columns_of, fit_overlapping, part_moments


def fit_folds(rows: DataFrame, features: Sequence[str], label: str, fold: str = "fold", C: float = 1.0) -> list[PartModel]:
    """One model per fold, trained on all other folds. ``rows`` should be persisted or stored."""
    return fit_penalties(rows, features, label, [C], fold)[C]


def fit_penalties(rows: DataFrame, features: Sequence[str], label: str, penalties: Sequence[float], fold: str = "fold") -> dict[float, list[PartModel]]:
    """For each value of C, one model per fold, trained on all other folds; all are fitted in the same passes."""
    moments = part_moments(rows, features, label, fold)
    folds = sorted(moments["part"].unique().tolist())
    models = {c: [PartModel(k, [other for other in folds if other != k], moments, features, c) for k in folds] for c in penalties}
    fit_overlapping(rows, [m for of in models.values() for m in of], moments, features, label, fold)
    return models


def mean_log_loss(rows: DataFrame, models: dict[float, list[PartModel]], features: Sequence[str], label: str, fold: str = "fold") -> dict[float, float]:
    """For each value of C, the mean log loss of all rows under the models that left out their fold."""
    sent = [[m.without_steps() for m in of] for of in models.values()]

    def sums_of(pdf):
        x, labels, folds = with_ones(pdf, features), pdf[label].to_numpy(), pdf[fold].to_numpy()
        losses = [-sum(m.log_probabilities(x[folds == m.name], labels[folds == m.name]).sum() for m in of) for of in sent]
        return np.array([len(pdf), *losses])

    n, *losses = added_up(columns_of(rows, features, label, fold), sums_of, 1 + len(sent))
    return {c: float(loss / n) for c, loss in zip(models, losses, strict=True)}


def judged(rows: DataFrame, models: Sequence[PartModel], id_col: str, features: Sequence[str], label: str, fold: str = "fold") -> DataFrame:
    """``id, fold, label, predicted, p_<label>`` of every row, from the model that left out its fold."""
    sent = {m.name: m.without_steps() for m in models}

    def run(batches):
        for pdf in batches:
            x, labels, folds = with_ones(pdf, features), pdf[label].to_numpy(), pdf[fold].to_numpy()
            predicted, share = np.zeros(len(pdf), np.int64), np.zeros(len(pdf))
            for k in np.unique(folds):
                here, model = folds == k, sent[int(k)]
                predicted[here], share[here] = model.predict(x[here]), np.exp(model.log_probabilities(x[here], labels[here]))
            yield pdf[[id_col, fold, label]].assign(predicted=predicted, share=share)

    kinds = dict(rows.dtypes)
    chosen = rows.select(col(id_col), *[col(f) for f in features], col(label), col(fold))
    out = chosen.mapInPandas(run, f"`{id_col}` {kinds[id_col]}, `{fold}` int, `{label}` int, predicted int, share double")
    return out.withColumnRenamed("share", f"p_{label}")

"""Logistic regressions on parts of one table, fitted side by side.

Rows carry the number of their part: a fold, a month, a site. Each model names the
parts that it is trained on and has its own scaler, label codes and Newton
iterations. One pass over the rows adds up the gradients and Hessians of all models,
so many of them cost about as many passes as one.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col
from .logreg import TrainingError
from .newton import NotConverged, added_up, as_sums, class_probabilities, newton_steps, row_sums, size_of_sums, with_ones
from .scaler import effective_scale

STATE_SCHEMA = "param string, class_label int, feature string, value double"


class PartModel:
    """Scaler, label codes and weights of a model that is trained on some parts of the rows."""

    def __init__(self, name: object, parts: Collection[int], moments: pd.DataFrame, features: Sequence[str], C: float = 1.0):
        """``moments`` as from :func:`part_moments`; those of other parts are ignored."""
        moments = moments[moments["part"].isin(parts)]
        self.name, self.parts, self.classes = name, np.array(sorted(parts)), sorted(moments["label"].unique().tolist())
        if len(self.classes) < 2:
            raise TrainingError(f"the training rows of model {name} hold {len(self.classes)} class(es); at least two are needed")
        n = moments["n"].to_numpy(float)[:, None]
        means, variances = (moments[[f"{kind}{k}" for k in range(len(features))]].to_numpy(float) for kind in ("mean", "var"))
        self.n, self.mean = int(n.sum()), (n * means).sum(axis=0) / n.sum()
        spread = (n * (variances + (means - self.mean) ** 2)).sum(axis=0) / n.sum()
        self.scale = np.array([effective_scale(float(s), float(m)) for s, m in zip(np.sqrt(spread), self.mean, strict=True)])
        self.C = C
        self.steps = newton_steps(len(self.classes), len(features), C)
        self.w, self.done = next(self.steps), False

    def start_from(self, other: "PartModel") -> None:
        """Begin with the weights of a fitted model of the same classes, put in terms of this model's scaler."""
        coef = other.w[:, :-1] / other.scale
        intercept = other.w[:, -1] + coef @ (self.mean - other.mean)
        start = np.hstack([coef * self.scale, intercept[:, None]])
        self.steps = newton_steps(len(self.classes), len(self.mean), self.C, start=start)
        self.w = next(self.steps)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x[:, :-1] - self.mean) / self.scale, x[:, -1:]])

    def sums(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return row_sums(self.inputs(x), np.searchsorted(self.classes, labels), self.w)

    def advance(self, values: np.ndarray) -> None:
        try:
            self.w = self.steps.send(as_sums(values, self.w))
        except StopIteration as ended:
            coef, intercept = ended.value
            self.w, self.done = np.hstack([coef, intercept[:, None]]), True

    def without_steps(self) -> "PartModel":
        """A copy that can be sent to tasks."""
        copy = object.__new__(PartModel)
        copy.__dict__ = {k: v for k, v in self.__dict__.items() if k != "steps"}
        return copy

    def _scores(self, x: np.ndarray) -> np.ndarray:
        scores = self.inputs(x) @ self.w.T
        return np.hstack([np.zeros_like(scores), scores]) if len(self.classes) == 2 else scores

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.asarray(self.classes)[self._scores(x).argmax(axis=1)]

    def log_probabilities(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Logarithm of the probability that each row's label gets; minus infinity for labels the model does not know."""
        scores = self._scores(x)
        code = np.minimum(np.searchsorted(self.classes, labels), len(self.classes) - 1)
        found = scores[np.arange(len(code)), code] - class_probabilities(scores)[1]
        return np.where(np.asarray(self.classes)[code] == labels, found, -np.inf)

    def state_rows(self, features: Sequence[str]) -> list[tuple[str, int | None, str | None, float]]:
        """The model as rows of ``STATE_SCHEMA``: scaler, weights, and a 'class' row with the code of each label."""
        rows = [("class", int(c), None, float(k)) for k, c in enumerate(self.classes)]
        rows += [("mean", None, f, float(v)) for f, v in zip(features, self.mean, strict=True)]
        rows += [("scale", None, f, float(v)) for f, v in zip(features, self.scale, strict=True)]
        for c, weights in zip(self.classes[-len(self.w):], self.w, strict=True):
            rows += [("coef", int(c), f, float(v)) for f, v in zip(features, weights[:-1], strict=True)]
            rows.append(("intercept", int(c), None, float(weights[-1])))
        return rows


def part_moments(rows: DataFrame, features: Sequence[str], label: str, part: str) -> pd.DataFrame:
    """``part, label, n`` with the mean and population variance of each feature: a row per part and label."""
    return rows.groupBy(col(part).alias("part"), col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(col(f)).alias(f"mean{k}") for k, f in enumerate(features)], *[F.var_pop(col(f)).alias(f"var{k}") for k, f in enumerate(features)],
    ).toPandas()


def columns_of(rows: DataFrame, features: Sequence[str], label: str, part: str) -> DataFrame:
    return rows.select(*[col(f) for f in features], col(label), col(part))


def fit_side_by_side(
    rows: DataFrame, models: Sequence[PartModel], features: Sequence[str], label: str, part: str, skip_failed: bool = False
) -> list[PartModel]:
    """Train all ``models``. ``rows`` should be persisted or stored.

    With ``skip_failed``, a model that does not converge is left out instead of ending the job.
    """
    failed = set()
    while active := [m for m in models if not m.done and id(m) not in failed]:
        ends = np.cumsum([0, *[size_of_sums(m.w) for m in active]])
        sent = [m.without_steps() for m in active]

        def sums_of(pdf: pd.DataFrame) -> np.ndarray:
            x, labels, parts = with_ones(pdf, features), pdf[label].to_numpy(), pdf[part].to_numpy()
            of = [np.isin(parts, m.parts) for m in sent]
            return np.concatenate([m.sums(x[here], labels[here]) for m, here in zip(sent, of, strict=True)])

        values = added_up(columns_of(rows, features, label, part), sums_of, int(ends[-1]))
        for model, start, end in zip(active, ends[:-1], ends[1:], strict=True):
            try:
                model.advance(values[start:end])
            except (NotConverged, np.linalg.LinAlgError):
                if not skip_failed:
                    raise
                failed.add(id(model))
    return [m for m in models if m.done]


def fit_overlapping(rows: DataFrame, models: Sequence[PartModel], moments: pd.DataFrame, features: Sequence[str], label: str, part: str) -> list[PartModel]:
    """Train ``models`` that share most of their rows, as :func:`fit_side_by_side` does.

    One model of all their rows is fitted first. The others start from its weights, so
    they need one or two passes instead of about ten, and end at the same optimum.
    """
    if len(models) > 1:
        common = PartModel("common", sorted({p for m in models for p in m.parts.tolist()}), moments, features)
        for fitted in fit_side_by_side(rows, [common], features, label, part, skip_failed=True):
            for model in models:
                if model.classes == fitted.classes:
                    model.start_from(fitted)
    return fit_side_by_side(rows, models, features, label, part)


def fit_here(pdf: pd.DataFrame, features: Sequence[str], label: str) -> PartModel | None:
    """One model of rows that fit into a task; None if they cannot train one."""
    x, labels = with_ones(pdf, features), pdf[label].to_numpy()
    moments = pd.DataFrame([
        {"part": 0, "label": c, "n": int(here.sum())}
        | {f"mean{k}": x[here, k].mean() for k in range(len(features))} | {f"var{k}": x[here, k].var() for k in range(len(features))}
        for c in np.unique(labels) for here in [labels == c]
    ])
    try:
        model = PartModel("of these rows", [0], moments, features)
        while not model.done:
            model.advance(model.sums(x, labels))
    except (TrainingError, NotConverged, np.linalg.LinAlgError):
        return None
    return model


def fit_each_group(rows: DataFrame, group: str, features: Sequence[str], label: str, task_rows: int = 200_000, at_once: int = 100) -> DataFrame:
    """``group`` and ``STATE_SCHEMA``: a model for every value of ``group`` whose rows can train one.

    A group of up to ``task_rows`` rows is fitted within one task. Larger ones stay
    spread over all tasks and are fitted side by side, ``at_once`` of them in a pass.
    ``group`` is a string without nulls; ``rows`` should be stored.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(group).count()
    large = sorted(r[group] for r in sizes.where(F.col("count") > task_rows).select(group).toLocalIterator())
    numbers = spark.createDataFrame(list(zip(large, range(len(large)), strict=True)), f"`{group}` string, part int")
    chosen = rows.select(col(group), *[col(f) for f in features], col(label))

    def fit_group(key, pdf):
        model = fit_here(pdf, features, label)
        found = model.state_rows(features) if model else []
        return pd.DataFrame([(key[0], *row) for row in found], columns=[group, "param", "class_label", "feature", "value"]).astype({"class_label": "Int32"})

    schema = f"`{group}` string, {STATE_SCHEMA}"
    states = chosen.join(numbers, group, "left_anti").groupBy(group).applyInPandas(fit_group, schema)
    for start in range(0, len(large), at_once):
        some = chosen.join(numbers.where(F.col("part").between(start, start + at_once - 1)), group).persist()
        try:
            moments = part_moments(some, features, label, "part")
            models = fit_side_by_side(some, list(_trainable(range(start, min(start + at_once, len(large))), moments, features)), features, label, "part", True)
        finally:
            some.unpersist()
        states = states.unionByName(spark.createDataFrame([(large[m.name], *row) for m in models for row in m.state_rows(features)], schema))
    return states


def _trainable(parts: range, moments: pd.DataFrame, features: Sequence[str]) -> Iterator[PartModel]:
    for part in parts:
        if moments.loc[moments["part"] == part, "label"].nunique() > 1:
            yield PartModel(part, [part], moments, features)

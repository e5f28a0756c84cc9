"""L2-regularised logistic regression with MLlib, and the stored scoring pipeline.

Objective (per class set, softmax for three or more classes, one logit for
two): ``C * sum(log loss) + ||W||^2 / 2`` with unpenalised intercepts. MLlib
minimises ``mean(log loss) + regParam * ||W||^2 / 2``, so
``regParam = 1 / (C * n_train)``; its internal standardisation is switched
off because the inputs are already z-scores. The tolerance is tight so that
the fit lands on the optimum rather than near it.

MLlib numbers classes 0..max(label), so labels such as {0, 2, 10} are first
encoded densely in ascending numeric order and decoded after predicting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from . import newton
from .features import assemble_features
from .linear import LinearClassifier
from .scaler import ScalerState

_Z = "__z"
_VEC = "__features"
_IDX = "__label_index"
_PRED = "__prediction"


class TrainingError(ValueError):
    """The training rows cannot produce a classifier."""


@dataclass(frozen=True)
class FitSettings:
    C: float = 1.0
    tol: float = 1e-10
    max_iter: int = 500
    aggregation_depth: int = 2
    solver: str = "lbfgs"
    newton_tol: float = 1e-10


#: For models of few parameters: about a dozen passes over the data instead of a hundred.
NEWTON = FitSettings(solver="newton")
#: For wide models: some tens of passes, none of which adds up a whole Hessian.
NEWTON_CG = FitSettings(solver="newton_cg")


def class_labels(df: DataFrame, label: str) -> list[int]:
    """Sorted distinct labels of ``df``: part of the model, like its weights."""
    return sorted(int(r["l"]) for r in df.select(col(label).alias("l")).distinct().collect() if r["l"] is not None)


def class_index(label_col, classes: Sequence[int]):
    """0-based dense index of a label among ``classes`` (NULL if absent)."""
    pos = F.array_position(F.array(*[F.lit(int(c)) for c in classes]), label_col.cast("int"))
    return F.when(pos > 0, pos - 1).cast("int")


def fit(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    n_train: int,
    scaler: ScalerState,
    settings: FitSettings = FitSettings(),
) -> tuple[LinearClassifier, object]:
    """Fit on z-scored ``features`` of ``train``; returns the classifier and the fitted solver model.

    ``settings.solver`` is 'lbfgs' (MLlib), 'newton' (one distributed sum per step, for
    models of few parameters) or 'newton_cg' (for wide models).
    """
    classes = class_labels(train, label)
    if len(classes) < 2:
        raise TrainingError(f"training rows hold {len(classes)} class(es); at least two are needed")
    if n_train <= 0:
        raise TrainingError("no training rows")
    # Positional names keep the solvers away from dots and spaces in feature names.
    inputs = [f"{_Z}{k}" for k in range(len(features))]
    prepared = train.select(
        *[col(f).alias(z) for f, z in zip(features, inputs)],
        class_index(col(label), classes).cast("double").alias(_IDX),
    )
    solver = settings.solver
    if solver not in ("lbfgs", "newton", "newton_cg"):
        raise ValueError(f"unknown solver {solver!r}")
    model = None
    if solver != "lbfgs":
        solve = newton.fit_newton if solver == "newton" else newton.fit_newton_cg
        w, b, *passes = solve(prepared, inputs, _IDX, len(classes), settings.C, settings.newton_tol)
        coef = tuple(tuple(float(v) for v in row) for row in w)
        intercept = tuple(float(v) for v in b)
        iterations = passes[0] if passes else None
    else:
        assembled = assemble_features(prepared, inputs, _IDX, output=_VEC)
        lr = LogisticRegression(
            featuresCol=_VEC,
            labelCol=_IDX,
            predictionCol=_PRED,
            rawPredictionCol="__raw",
            probabilityCol="__probability",
            regParam=1.0 / (settings.C * n_train),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=settings.tol,
            maxIter=settings.max_iter,
            family="auto",
            aggregationDepth=settings.aggregation_depth,
        )
        model = lr.fit(assembled)
        iterations = model.summary.totalIterations if model.hasSummary else None
        if len(classes) == 2:
            coef = (tuple(float(w) for w in model.coefficients.toArray()),)
            intercept = (float(model.intercept),)
        else:
            coef = tuple(tuple(float(w) for w in row) for row in model.coefficientMatrix.toArray())
            intercept = tuple(float(b) for b in model.interceptVector.toArray())
    vector_classes = (classes[1],) if len(classes) == 2 else tuple(classes)
    clf = LinearClassifier(
        features=tuple(features),
        means=tuple(scaler.mean(f) for f in features),
        scales=tuple(scaler.scale(f) for f in features),
        classes=tuple(classes),
        vector_classes=vector_classes,
        coef=coef,
        intercept=intercept,
        meta={"solver": solver, "iterations": iterations},
    )
    return clf, model


def scoring_pipeline(clf: LinearClassifier, solver_model=None, output: str = "predicted") -> PipelineModel:
    """A self-contained PipelineModel: one SQL stage that scales raw features,
    computes the class scores and decodes the label.

    The fitted numbers are exact double literals, so the stored model needs no
    custom persistence and scores raw inputs exactly as the in-memory
    classifier does, whichever solver fitted it.
    """
    return PipelineModel(stages=[SQLTransformer(statement=clf.to_sql(output))])


def score_with_pipeline(model: PipelineModel, df: DataFrame, output: str = "predicted") -> DataFrame:
    """Apply a stored scoring pipeline and keep only the input columns plus the prediction."""
    keep = [col(c) for c in df.columns]
    return model.transform(df).select(*keep, col(output))


def weights_table(spark: SparkSession, clf: LinearClassifier) -> DataFrame:
    return clf.weights_frame(spark)

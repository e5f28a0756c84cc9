"""Population z-score scaler.

``z = (x - mean) / scale``, where ``scale`` is the population standard
deviation (divide by n), or 1 when it is zero or negligible next to the mean.
This is not MLlib's ``StandardScaler``, which divides by the sample standard
deviation.

Fitting is one global aggregate (partial on every partition, one small merge),
so the only thing that reaches the driver is two numbers per feature. The
fitted state is kept as a small table and applied as literal arithmetic, which
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col

#: A standard deviation below this share of |mean| counts as zero.
RELATIVE_ZERO = 1e-12


class ScalerError(ValueError):
    """Scaling statistics are missing or not finite."""


@dataclass(frozen=True)
class ScalerState:
    """Fitted mean and scale per feature, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n: int

    def mean(self, feature: str) -> float:
        return self.means[self.features.index(feature)]

    def scale(self, feature: str) -> float:
        return self.scales[self.features.index(feature)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, m, s, self.n) for f, m, s in zip(self.features, self.means, self.scales)]
        return spark.createDataFrame(rows, "feature string, mean double, scale double, n bigint")


def effective_scale(std: float, mean: float) -> float:
    if std == 0.0 or std < RELATIVE_ZERO * abs(mean):
        return 1.0
    return std


def fit_scaler(df: DataFrame, features: Sequence[str]) -> ScalerState:
    """Mean and population standard deviation of each feature over all rows of ``df``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs.append(F.avg(col(f)).alias(f"m{i}"))
        aggs.append(F.stddev_pop(col(f)).alias(f"s{i}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["n"])
    if n == 0:
        raise ScalerError("cannot fit a scaler on zero rows")
    means, scales = [], []
    for i, f in enumerate(features):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None or s is None or not math.isfinite(m) or not math.isfinite(s):
            raise ScalerError(f"feature {f!r} has a non-finite statistic (mean={m}, std={s})")
        means.append(float(m))
        scales.append(effective_scale(float(s), float(m)))
    return ScalerState(tuple(features), tuple(means), tuple(scales), n)


def scaled(state: ScalerState, feature: str, value=None) -> F.Column:
    """z-score of ``value`` (default: the feature's own column) under ``state``."""
    c = col(feature) if value is None else value
    return (c - F.lit(state.mean(feature))) / F.lit(state.scale(feature))


def transform(df: DataFrame, state: ScalerState) -> DataFrame:
    """Replace each fitted feature column by its z-score, keeping all other columns."""
    out = []
    for name in df.columns:
        if name in state.features:
            out.append(scaled(state, name).alias(name))
        else:
            out.append(col(name))
    return df.select(*out)

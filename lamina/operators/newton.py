"""Newton's method for L2-regularised logistic regression, one aggregate per step.

For a model with few parameters (classes x (features + 1); the Hessian has the
square of their number), each Newton step needs only the gradient and Hessian of ``C * sum(log loss) + ||W||^2 / 2``,
which are sums over rows: each partition adds up its rows with NumPy and
Spark reduces the partial sums by entry. The driver solves the small linear
system.
Newton converges quadratically, so the data is read about ten times instead
of the hundred passes L-BFGS needs to reach the same tolerance; on a large
cluster each pass is the expensive part.

Softmax is parameterised with all K classes. The penalty makes the weights
unique; the intercepts are unpenalised and only defined up to a common shift,
so the step is a least-squares solution and the intercepts are centred, as
MLlib centres them. Two classes use one logit.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Share of the gradient that a step of a wide model may leave unsolved.
STEP_TOLERANCE = 1e-3


class NotConverged(RuntimeError):
    """The iterations ended before the tolerance was reached."""


class Sums(NamedTuple):
    """Summed log loss at some weights, with its gradient and Hessian."""

    loss: float
    grad: np.ndarray
    hess: np.ndarray


def class_probabilities(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax of each row, and the logarithm of the sum it divides by."""
    top = scores.max(axis=1, keepdims=True)
    e = np.exp(scores - top)
    total = e.sum(axis=1, keepdims=True)
    return e / total, np.log(total[:, 0]) + top[:, 0]


def residuals(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss of some rows, their class probabilities, and these less the true classes.

    ``x`` ends with a column of ones; ``y`` holds class indexes. One row of weights
    stands for two classes.
    """
    s = x @ w.T
    if len(w) == 1:
        p = 0.5 * (1.0 + np.tanh(0.5 * s))
        return float(np.sum(np.logaddexp(0.0, s[:, 0]) - y * s[:, 0])), p, p - y[:, None]
    p, log_total = class_probabilities(s)
    r = p.copy()
    r[np.arange(len(y)), y] -= 1.0
    return float(np.sum(log_total - s[np.arange(len(y)), y])), p, r


def row_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss, gradient and Hessian of some rows, one after another."""
    k_vec, d1 = w.shape
    loss, p, r = residuals(x, y, w)
    hess = np.zeros((k_vec * d1, k_vec * d1))
    for a in range(k_vec):
        for b in range(a, k_vec):
            weight = p[:, a] * ((1.0 if a == b else 0.0) - p[:, b])
            block = (x * weight[:, None]).T @ x
            hess[a * d1:(a + 1) * d1, b * d1:(b + 1) * d1] = block
            hess[b * d1:(b + 1) * d1, a * d1:(a + 1) * d1] = block.T
    return np.concatenate([[loss], (r.T @ x).ravel(), hess.ravel()])


def with_ones(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return np.hstack([pdf[list(features)].to_numpy(dtype=float), np.ones((len(pdf), 1))])


def added_up(df: DataFrame, sums_of: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The vectors that ``sums_of`` gives for the batches of ``df``, added up.

    Partitions add up their own rows first and Spark the results by entry, so the
    driver receives one number per entry however many partitions there are.
    """

    def run(batches):
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += sums_of(pdf)
        yield pd.DataFrame({"i": np.arange(size, dtype=np.int32), "v": total})

    values = np.zeros(size)
    for r in df.mapInPandas(run, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
        values[r["i"]] = r["v"]
    return values


def size_of_sums(w: np.ndarray) -> int:
    return 1 + w.size + w.size ** 2


def as_sums(values: np.ndarray, w: np.ndarray) -> Sums:
    return Sums(float(values[0]), values[1:1 + w.size], values[1 + w.size:].reshape(w.size, w.size))


def fit_newton(
    df: DataFrame,
    features: Sequence[str],
    label_index: str,
    n_classes: int,
    C: float = 1.0,
    tol: float = 1e-10,
    max_iter: int = 50,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``C * sum(log loss) + ||W||^2 / 2``; returns (coef, intercept).

    ``df`` holds the feature columns and a 0-based class index column. With two
    classes a single weight vector (for class index 1) is returned.
    """
    steps = newton_steps(n_classes, len(features), C, tol, max_iter)
    df = df.select(*[F.col(f) for f in features], F.col(label_index)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = next(steps)
        while True:
            sums = added_up(df, lambda pdf, w=w: row_sums(with_ones(pdf, features), pdf[label_index].to_numpy(int), w), size_of_sums(w))
            w = steps.send(as_sums(sums, w))
    except StopIteration as done:
        return done.value
    finally:
        df.unpersist()


def newton_steps(
    n_classes: int, n_features: int, C: float = 1.0, tol: float = 1e-10, max_iter: int = 50, start: np.ndarray | None = None
) -> Generator[np.ndarray, Sums, tuple[np.ndarray, np.ndarray]]:
    """Damped Newton iterations: yields weights, is sent their :class:`Sums`, and returns (coef, intercept).

    Every weight matrix costs one pass over the data. Several models can share a
    pass by running their iterations side by side. Weights near the optimum as ``start``
    save passes; the result is the same.
    """
    k_vec, d1 = 1 if n_classes == 2 else n_classes, n_features + 1
    w = np.zeros((k_vec, d1)) if start is None else start
    penal = np.tile(np.r_[np.ones(d1 - 1), 0.0], k_vec)

    def objective(loss: float, wv: np.ndarray) -> float:
        return C * loss + 0.5 * float(np.sum((wv.ravel() * penal) ** 2))

    loss, grad, hess = yield w
    current = objective(loss, w)
    for _ in range(max_iter):
        g = C * grad + w.ravel() * penal
        h = C * hess + np.diag(penal)
        step = np.linalg.lstsq(h, g, rcond=None)[0].reshape(k_vec, d1)
        if 0.5 * float(g @ step.ravel()) <= tol * 1e-3 * max(1.0, abs(current)):
            # The Newton decrement is negligible: the last step needs no further pass.
            w = w - step
            break
        t = 1.0
        while True:
            trial = w - t * step
            t_loss, t_grad, t_hess = yield trial
            value = objective(t_loss, trial)
            if value <= current + 1e-12 * max(1.0, abs(current)):
                break
            if t < 1e-8:
                raise NotConverged("no step along the Newton direction lowers the loss")
            t *= 0.5
        w, grad, hess = trial, t_grad, t_hess
        change = float(np.max(np.abs(t * step)))
        improvement = current - value
        current = value
        if change < tol or improvement <= tol * max(1.0, abs(current)) * 1e-3:
            break
    else:
        raise NotConverged(f"no optimum after {max_iter} Newton steps")
    if k_vec > 1:
        w[:, -1] -= w[:, -1].mean()
    return w[:, :-1].copy(), w[:, -1].copy()


class Curvature:
    """Solves for the Newton step of a wide model without its Hessian.

    The Hessian is close to the product of two small matrices: how the class
    probabilities vary together, and the products of all features. Its inverse guides
    conjugate gradients, which then need only a few products of the true Hessian with
    a vector, each one pass over the data.
    """

    def __init__(self, gram: np.ndarray, classes: np.ndarray, penal: np.ndarray, C: float):
        values, self.turn = np.linalg.eigh(classes)
        ridge = 1e-9 * C * np.trace(gram) / len(gram) * np.eye(len(gram))
        self.inverses = [np.linalg.inv(C * max(v, 0.0) * gram + np.diag(penal) + ridge) for v in values]

    def guess(self, g: np.ndarray) -> np.ndarray:
        turned = self.turn.T @ g
        return self.turn @ np.stack([inverse @ row for inverse, row in zip(self.inverses, turned, strict=True)])

    def solve(self, g: np.ndarray, times_hessian: Callable[[np.ndarray], np.ndarray], most: int = 50) -> np.ndarray:
        """``v`` with Hessian times v about equal to ``g``, by conjugate gradients."""
        step, left = np.zeros_like(g), g.copy()
        z = self.guess(left)
        along, size = z, float(np.sum(left * z))
        enough = size * STEP_TOLERANCE ** 2
        for _ in range(most):
            if size <= enough:
                break
            product = times_hessian(along)
            length = size / float(np.sum(along * product))
            step, left = step + length * along, left - length * product
            z = self.guess(left)
            size, before = float(np.sum(left * z)), size
            along = z + size / before * along
        return step


def fit_newton_cg(
    df: DataFrame, features: Sequence[str], label_index: str, n_classes: int, C: float = 1.0, tol: float = 1e-10, max_iter: int = 50
) -> tuple[np.ndarray, np.ndarray, int]:
    """Like :func:`fit_newton`, for models with many parameters; also returns the passes over the data.

    No pass sends more than one number per parameter, or per pair of features in the
    first one, to the driver.
    """
    k_vec, d1 = 1 if n_classes == 2 else n_classes, len(features) + 1
    penal = np.r_[np.ones(d1 - 1), 0.0]
    passes = 0
    df = df.select(*[F.col(f) for f in features], F.col(label_index)).persist(StorageLevel.MEMORY_AND_DISK)

    def total(of: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
        nonlocal passes
        passes += 1
        return added_up(df, lambda pdf: of(with_ones(pdf, features), pdf[label_index].to_numpy(int)), size)

    def state(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Objective and gradient at ``w``, and how the class probabilities vary together."""

        def sums(x, y):
            loss, p, r = residuals(x, y, w)
            return np.concatenate([[loss, len(x)], (r.T @ x).ravel(), (np.diag(p.sum(axis=0)) - p.T @ p).ravel()])

        values = total(sums, 2 + w.size + k_vec * k_vec)
        grad = C * values[2:2 + w.size].reshape(w.shape) + w * penal
        return C * values[0] + 0.5 * float(np.sum(w * w * penal)), grad, values[2 + w.size:].reshape(k_vec, k_vec) / max(values[1], 1.0)

    def times_hessian(w: np.ndarray, v: np.ndarray) -> np.ndarray:
        def sums(x, y):
            _, p, _ = residuals(x, y, w)
            pv = p * (x @ v.T)
            return ((pv - p * pv.sum(axis=1, keepdims=True)).T @ x).ravel()

        return C * total(sums, w.size).reshape(w.shape) + v * penal

    try:
        gram = total(lambda x, y: (x.T @ x).ravel(), d1 * d1).reshape(d1, d1)
        w = np.zeros((k_vec, d1))
        current, grad, classes = state(w)
        for _ in range(max_iter):
            step = Curvature(gram, classes, penal, C).solve(grad, lambda v, w=w: times_hessian(w, v))
            if 0.5 * float(np.sum(grad * step)) <= tol * 1e-3 * max(1.0, abs(current)):
                w = w - step
                break
            t = 1.0
            while (found := state(w - t * step))[0] > current + 1e-12 * max(1.0, abs(current)):
                if t < 1e-8:
                    raise NotConverged("no step along the Newton direction lowers the loss")
                t *= 0.5
            w = w - t * step
            current, grad, classes = found
        else:
            raise NotConverged(f"no optimum after {max_iter} Newton steps")
    finally:
        df.unpersist()
    if k_vec > 1:
        w[:, -1] -= w[:, -1].mean()
    return w[:, :-1].copy(), w[:, -1].copy(), passes

"""Training jobs on whole tables against an independent fit in NumPy."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lamina.operators import scaler
from lamina.operators.logreg import NEWTON, NEWTON_CG, fit
from lamina.operators.registry import model_table
from lamina.plans import model_choice, training, uploads
from lamina.session import WORKSPACE_CONF
from lamina.sources.tables import MEASUREMENT_FEATURES as FEATURES


def solve(x, y, c=1.0):
    """Weights and classes at the optimum of C * sum(log loss) + ||W||^2 / 2, by plain Newton steps."""
    classes = sorted(set(y.tolist()))
    xa, k = np.hstack([x, np.ones((len(x), 1))]), len(classes)
    onehot = (y[:, None] == np.array(classes)).astype(float)
    if k == 2:
        onehot = onehot[:, 1:]
    w, penal = np.zeros((onehot.shape[1], xa.shape[1])), np.r_[np.ones(x.shape[1]), 0.0]

    def loss(w):
        s = xa @ w.T if k > 2 else np.hstack([np.zeros((len(xa), 1)), xa @ w.T])
        true = s[np.arange(len(y)), np.searchsorted(classes, y)]
        return c * (np.logaddexp.reduce(s, axis=1) - true).sum() + (w * w * penal).sum() / 2

    for _ in range(60):
        s = xa @ w.T
        p = 1 / (1 + np.exp(-s)) if k == 2 else np.exp(s - np.logaddexp.reduce(s, axis=1)[:, None])
        spread = np.einsum("ia,ab->iab", p, np.eye(p.shape[1])) - np.einsum("ia,ib->iab", p, p)
        h = c * np.einsum("iab,ij,ik->ajbk", spread, xa, xa, optimize=True).reshape(w.size, w.size) + np.diag(np.tile(penal, len(w)))
        step = np.linalg.lstsq(h, (c * (p - onehot).T @ xa + w * penal).ravel(), rcond=None)[0].reshape(w.shape)
        while loss(w - step) > loss(w) + 1e-9 and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
    if k > 2:
        w[:, -1] -= w[:, -1].mean()
    return w, classes


def scores(w, x):
    s = np.hstack([x, np.ones((len(x), 1))]) @ w.T
    return np.hstack([np.zeros_like(s), s]) if len(w) == 1 else s


def by_hash(ids):
    return sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"42:{ids[i]}".encode()).hexdigest(), ids[i]))


def cleaned(rows, key, features, label):
    """Distinct complete rows in split order: ids, features, labels and the size of the test side."""
    rows = {r[key]: r for r in rows}.values()
    kept = [r for r in rows if r[label] is not None and all(r[f] is not None and math.isfinite(r[f]) for f in features)]
    order = by_hash([r[key] for r in kept])
    kept = [kept[i] for i in order]
    return [r[key] for r in kept], np.array([[r[f] for f in features] for r in kept], float), np.array([r[label] for r in kept]), math.ceil(0.2 * len(kept))


def scaled(x, over):
    sd = over.std(axis=0)
    return (x - over.mean(axis=0)) / np.where(sd == 0, 1, sd)


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def measured(spark, source):
    return cleaned(spark.read.parquet(f"{source}/measurements.parquet").collect(), "sample_id", FEATURES, "target")


@pytest.fixture()
def own_workspace(spark, scratch):
    spark.conf.set(WORKSPACE_CONF, scratch)
    yield scratch
    spark.conf.unset(WORKSPACE_CONF)


def as_rows(w, classes, features):
    names = classes if len(w) == len(classes) else classes[1:]
    return {(c, f): v for c, row in zip(names, w) for f, v in zip([*features, None], row)}


def close(frame, expected):
    got = {(r["class_label"], r["feature"]): r["weight"] for r in frame.collect()}
    assert got.keys() == expected.keys() and max(abs(got[k] - expected[k]) for k in got) < 1e-5


def confusion(truth, predicted):
    return Counter(zip(truth.tolist(), predicted.tolist(), strict=True))


@pytest.mark.parametrize("job,fit_on", [(training.train_evaluate, "all"), (training.train_evaluate_fit_on_train, "train")])
def test_hold_out_metrics(spark, source, measured, job, fit_on):
    _, x, y, n_test = measured
    z = scaled(x, x if fit_on == "all" else x[n_test:])
    w, classes = solve(z[n_test:], y[n_test:])
    pairs = confusion(y[:n_test], np.array(classes)[scores(w, z[:n_test]).argmax(axis=1)])
    rows = {r["label"]: r for r in job(spark, source).collect()}
    assert rows["accuracy"]["f1"] == pytest.approx(sum(n for (t, p), n in pairs.items() if t == p) / n_test)
    for c in classes:
        support, predicted = (sum(n for pair, n in pairs.items() if pair[k] == c) for k in (0, 1))
        assert rows[str(c)]["support"] == support
        assert rows[str(c)]["f1"] == pytest.approx(2 * pairs[c, c] / (support + predicted))


def test_reloaded_model_predicts_the_same(spark, source, measured):
    ids, x, y, n_test = measured
    z = scaled(x, x)
    w, classes = solve(z[n_test:], y[n_test:])
    expected = dict(zip(ids[:n_test], np.array(classes)[scores(w, z[:n_test]).argmax(axis=1)].tolist()))
    rows = training.store_and_reload_model(spark, source).collect()
    assert {r["sample_id"]: r["predicted_before"] for r in rows} == expected == {r["sample_id"]: r["predicted_after"] for r in rows}


def test_cross_validation(spark, source, measured):
    ids, x, y, n_test = measured
    n = len(ids)
    rows = {r["sample_id"]: r for r in model_choice.cross_validate(spark, source).collect()}
    assert len(rows) == n
    fold = np.array([5 * r // n for r in range(n)])
    assert (np.flatnonzero(fold == 0) == np.arange(n_test)).all()
    for k in range(5):
        test = fold == k
        w, classes = solve(scaled(x, x[~test])[~test], y[~test])
        s = scores(w, scaled(x, x[~test])[test])
        p = np.exp(s - s.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        for i, best, share in zip(np.flatnonzero(test), s.argmax(axis=1), p[np.arange(len(s)), [classes.index(t) for t in y[test]]]):
            r = rows[ids[i]]
            assert (r["fold"], r["target"], r["predicted"]) == (k, y[i], classes[best]) and abs(r["p_target"] - share) < 1e-6


def test_labels_missing_from_training_have_no_probability(spark):
    rows = [(i, float(i % 7), i % 2) for i in range(60)] + [(99, 1.0, 5)]
    df = spark.createDataFrame(rows, "id long, a double, t int").withColumn("fold", F.when(F.col("id") == 99, 0).otherwise(F.col("id") % 3).cast("int"))
    models = model_choice.fit_folds(df, ["a"], "t")
    assert [m.classes for m in models] == [[0, 1], [0, 1, 5], [0, 1, 5]]
    assert model_choice.judged(df, models, "id", ["a"], "t").where("id = 99").first()["p_t"] == 0


def served(spark, sign):
    """A served model made up for the test: class 1 where ``sign * a`` is positive."""
    registry = spark.createDataFrame([(7, "m", ["a"], [0, 1])], "run_id bigint, model_name string, feature_names array<string>, classes array<int>")
    params = [(7, "mean", None, "a", 0.0), (7, "scale", None, "a", 1.0), (7, "coef", 1, "a", sign), (7, "intercept", 1, None, 0.0)]
    return model_table(registry, spark.createDataFrame(params, "run_id bigint, param string, class_label int, feature string, value double"))


def test_retraining_on_measurements_and_uploads(spark, source, own_workspace):
    columns = ["row_id", *FEATURES, "target"]
    measured = spark.read.parquet(f"{source}/measurements.parquet").withColumn("row_id", F.col("sample_id").cast("string")).select(columns)
    rows = measured.collect() + uploads.upload_rows(spark, source).select(columns).collect()
    _, x, y, n_test = cleaned(rows, "row_id", FEATURES, "target")
    z = scaled(x, x)
    w, classes = solve(z[n_test:], y[n_test:])
    right = (np.array(classes)[scores(w, z[:n_test]).argmax(axis=1)] == y[:n_test]).mean()
    by = {r["model"]: r for r in model_choice.retrain_and_promote(spark, source).collect()}
    assert by["candidate"]["n_test"] == by["current"]["n_test"] == n_test
    assert by["candidate"]["accuracy"] == pytest.approx(right)
    assert by["candidate"]["served"] == (right > by["current"]["accuracy"]) != by["current"]["served"]


def test_csv_workflow(spark, source):
    rows = uploads.upload_rows(spark, source).collect()
    _, x, y, n_test = cleaned(rows, "row_id", FEATURES, "target")
    z = scaled(x, x)
    w, classes = solve(z[n_test:], y[n_test:])
    expected = confusion(y[:n_test], np.array(classes)[scores(w, z[:n_test]).argmax(axis=1)])
    found = {(r["true_label"], r["predicted_label"]): r["n"] for r in uploads.train_evaluate_csv(spark, source).collect()}
    assert {k: n for k, n in found.items() if n} == dict(expected)


@pytest.mark.parametrize("n_classes", [2, 6])
def test_wide_models_need_few_passes(spark, n_classes):
    rng = np.random.default_rng(n_classes)
    names = [f"f{k}" for k in range(30)]
    x = rng.normal(size=(400, 30))
    y = np.where(rng.random(400) < 0.3, (x[:, 0] > 0).astype(int), rng.integers(0, n_classes, 400))
    df = spark.createDataFrame([(*map(float, row), int(t)) for row, t in zip(x, y)], ", ".join(f"{f} double" for f in names) + ", t int").persist()
    state = scaler.fit_scaler(df, names)
    wide, _ = fit(df, names, "t", 400, state, NEWTON_CG)
    plain, _ = fit(df, names, "t", 400, state, NEWTON)
    assert np.abs(np.array(wide.coef) - np.array(plain.coef)).max() < 1e-6
    assert np.abs(np.array(wide.intercept) - np.array(plain.intercept)).max() < 1e-6
    assert wide.meta["iterations"] < 60


def test_embeddings_workflow(spark, source):
    rows = spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    order = by_hash([r["vec_id"] for r in rows])
    x, y = np.array([rows[i]["embedding"] for i in order], float), np.array([rows[i]["label"] for i in order])
    n_test = math.ceil(0.2 * len(rows))
    z = scaled(x, x)
    w, classes = solve(z[n_test:], y[n_test:])
    expected = confusion(y[:n_test], np.array(classes)[scores(w, z[:n_test]).argmax(axis=1)])
    found = {(r["true_label"], r["predicted_label"]): r["n"] for r in training.train_evaluate_embeddings(spark, source).collect()}
    assert {k: n for k, n in found.items() if n} == dict(expected)

"""Unit tests of the operators on small tables built in the test, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lamina.operators import metrics, quality, scaler, split
from lamina.operators.logreg import NEWTON, FitSettings, TrainingError, fit


def test_population_scaler_first_value(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "x double")
    state = scaler.fit_scaler(df, ["x"])
    assert state.mean("x") == pytest.approx(2.5)
    assert state.scale("x") == pytest.approx(1.118034, abs=1e-6)
    z = sorted(r.x for r in scaler.transform(df, state).collect())
    assert z[0] == pytest.approx(-1.341641, abs=1e-6)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    state = scaler.fit_scaler(df, ["x"])
    assert state.scale("x") == 1.0
    assert {r.x for r in scaler.transform(df, state).collect()} == {0.0}


def test_scaler_rejects_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    with pytest.raises(scaler.ScalerError):
        scaler.fit_scaler(df, ["x"])


def test_missing_means_null_or_nan_and_infinity_stays(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    assert quality.null_counts(df).collect()[0].n_missing == 2
    assert quality.drop_nulls(df, ["x"]).count() == 2


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1.0, None, 0), (2.0, 3.0, 1)], "`a.b` double, `sepal length (cm)` double, target int")
    counts = {r.column: r.n_missing for r in quality.null_counts(df).collect()}
    assert counts == {"a.b": 0, "sepal length (cm)": 1, "target": 0}
    assert quality.drop_nulls(df, ["a.b", "sepal length (cm)", "target"]).count() == 1
    state = scaler.fit_scaler(df, ["a.b"])
    assert state.scale("a.b") == pytest.approx(0.5)


@pytest.mark.parametrize("n,expected", [(150, 30), (151, 31), (100, 20)])
def test_split_is_exact_and_partition_independent(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    labelled, info = split.exact_split(df, "row_id")
    assert info.n_test == expected
    test_a = {r.row_id for r in labelled.where("split = 'test'").collect()}
    assert len(test_a) == expected
    shuffled = df.repartition(7)
    labelled_b, _ = split.exact_split(shuffled, "row_id")
    test_b = {r.row_id for r in labelled_b.where("split = 'test'").collect()}
    assert test_a == test_b
    hashes = sorted((r.h, r.row_id) for r in df.select(split.split_hash("row_id").alias("h"), "row_id").collect())
    assert test_a == {rid for _, rid in hashes[:expected]}


def test_split_needs_two_rows(spark):
    with pytest.raises(split.SplitError):
        split.exact_split(spark.range(1).withColumnRenamed("id", "row_id"), "row_id")


def _newton_softmax(x, y, classes, c=1.0, iters=60):
    """Independent solver: Newton's method on C*sum(log loss) + ||W||^2/2 (intercepts free)."""
    n, d = x.shape
    k = len(classes)
    xa = np.hstack([x, np.ones((n, 1))])
    onehot = np.zeros((n, k))
    for i, label in enumerate(y):
        onehot[i, classes.index(label)] = 1.0
    w = np.zeros((k, d + 1))
    penal = np.ones(d + 1)
    penal[-1] = 0.0
    for _ in range(iters):
        s = xa @ w.T
        s -= s.max(axis=1, keepdims=True)
        p = np.exp(s)
        p /= p.sum(axis=1, keepdims=True)
        grad = (c * (p - onehot).T @ xa + w * penal).ravel()
        h = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                wgt = p[:, a] * ((a == b) - p[:, b])
                block = c * (xa * wgt[:, None]).T @ xa
                if a == b:
                    block += np.diag(penal)
                h[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = block
        step = np.linalg.lstsq(h, grad, rcond=None)[0]
        w -= step.reshape(k, d + 1)
    w[:, -1] -= w[:, -1].mean()
    return w


def test_logistic_regression_matches_newton_solution(spark):
    rng = np.random.default_rng(7)
    n = 240
    y = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 2)) + np.stack([y * 0.8, -y * 0.5], axis=1)
    rows = [(float(a), float(b), int(t)) for (a, b), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, target int")
    state = scaler.fit_scaler(df, ["a", "b"])
    clf, _ = fit(df, ["a", "b"], "target", n, state)
    w = _newton_softmax(x, list(y), [0, 1, 2])
    got = np.array([list(c) + [b] for c, b in zip(clf.coef, clf.intercept)])
    assert np.max(np.abs(got - w)) < 1e-5


def test_sparse_labels_are_encoded_and_decoded(spark):
    rows = [(float(i % 3) + 0.1 * (i % 5), [0, 2, 10][i % 3]) for i in range(60)]
    df = spark.createDataFrame(rows, "x double, target int")
    state = scaler.fit_scaler(df, ["x"])
    clf, _ = fit(df, ["x"], "target", 60, state)
    assert clf.classes == (0, 2, 10)
    preds = {r.p for r in df.select(clf.predict_columns(["x"]).alias("p")).collect()}
    assert preds <= {0, 2, 10}


def test_two_classes_use_one_vector_and_one_class_fails(spark):
    rows = [(float(i), i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, target int")
    state = scaler.fit_scaler(df, ["x"])
    clf, _ = fit(df, ["x"], "target", 20, state)
    assert clf.vector_classes == (1,) and clf.classes == (0, 1)
    with pytest.raises(TrainingError):
        fit(df.where("target = 0"), ["x"], "target", 10, state)


def test_worked_metrics_example(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1)], "t int, p int")
    counts = metrics.pair_counts(pairs, "t", "p")
    report = {r.label: r for r in metrics.class_report(counts).collect()}
    assert report[0].precision == pytest.approx(1.0) and report[0].recall == pytest.approx(2 / 3)
    assert report[1].f1 == pytest.approx(0.4)
    assert report[2].precision == 0.0 and report[3].support == 0
    avgs = {r.average: r for r in metrics.report_averages(metrics.class_report(counts)).collect()}
    assert avgs["macro avg"].precision == pytest.approx(0.333333, abs=1e-6)
    assert avgs["macro avg"].recall == pytest.approx(0.291667, abs=1e-6)
    assert avgs["weighted avg"].f1 == pytest.approx(0.533333, abs=1e-6)
    assert avgs["weighted avg"].recall == pytest.approx(0.5)
    acc = metrics.accuracy(counts).collect()[0]
    assert acc.accuracy == pytest.approx(0.5)
    cells = metrics.confusion_matrix(counts).collect()
    assert len(cells) == 16 and sum(r.n for r in cells) == 6


def test_confusion_grid_rows(spark):
    pairs = spark.createDataFrame([(1, "a", 0, 0), (1, "b", 0, 2), (1, "c", 2, 2)], "run_id int, s string, t int, p int")
    grid = {r.true_label: r for r in metrics.confusion_grid(metrics.pair_counts(pairs, "t", "p", ["run_id"]), ["run_id"]).collect()}
    assert grid[0].labels == [0, 2] and grid[0].counts == [1, 1] and grid[2].counts == [0, 1]


def test_label_check_raises(spark):
    df = spark.createDataFrame([(1,), (None,)], "target int")
    with pytest.raises(quality.MissingLabelError, match="cleaned"):
        quality.assert_no_missing_label(df, "target", "cleaned")
    quality.assert_no_missing_label(quality.drop_nulls(df, ["target"]), "target", "cleaned")
    assert math.isclose(df.where(F.col("target").isNull()).count(), 1)


def test_newton_solver_reaches_the_same_optimum(spark):
    rng = np.random.default_rng(3)
    n = 200
    y = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 2)) + np.stack([y * 0.9, -y * 0.4], axis=1)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, target int")
    state = scaler.fit_scaler(df, ["a", "b"])
    lbfgs, _ = fit(df, ["a", "b"], "target", n, state, FitSettings(solver="lbfgs"))
    newton, _ = fit(df, ["a", "b"], "target", n, state, NEWTON)
    assert np.max(np.abs(np.array(lbfgs.coef) - np.array(newton.coef))) < 1e-5
    assert np.max(np.abs(np.array(lbfgs.intercept) - np.array(newton.intercept))) < 1e-5


def test_split_rejects_null_ids(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "row_id long")
    with pytest.raises(split.SplitError, match="NULL"):
        split.exact_split(df, "row_id")


def test_counting_pairs_computes_each_prediction_once(spark):
    pairs = spark.range(10).select((F.col("id") % 2).alias("t"), F.when(F.col("id") > 1, F.sqrt("id")).alias("p"))
    counts = metrics.pair_counts(pairs, "t", "p")
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("SQRT(") == 1
    assert {tuple(r) for r in counts.select("t", "p", "n").collect()} == {(0, 1, 1), (1, 1, 1), (0, 2, 3), (1, 2, 2), (1, 3, 1)}


def test_confusion_matrix_of_many_classes(spark):
    pairs = spark.range(1000).select(F.col("id").cast("int").alias("t"), ((F.col("id") + 1) % 1000).cast("int").alias("p"))
    cells = metrics.confusion_matrix(metrics.pair_counts(pairs, "t", "p"))
    assert cells.agg(F.count("n"), F.sum("n"), F.max("n")).first()[:] == (1_000_000, 1000, 1)


def test_scale_of_a_feature_in_small_units(spark):
    state = scaler.fit_scaler(spark.createDataFrame([(1e-7,), (3e-7,)], "x double"), ["x"])
    assert state.means == pytest.approx((2e-7,)) and state.scales == pytest.approx((1e-7,))

"""Jobs that choose, compare and replay models, against plain Python and an independent fit in NumPy."""

import json
import math
import os
from collections import defaultdict
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lamina.operators.medians import exact_medians
from lamina.operators.ranking import roc_auc
from lamina.operators.part_models import PartModel
from lamina.plans import backtests, repair, upgrades
from lamina.session import WORKSPACE_CONF
from lamina.sources.tables import MEASUREMENT_FEATURES as FEATURES
from sql_compare import compare
from test_training import cleaned, scaled, scores, solve


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def measurements(spark, source):
    return spark.read.parquet(f"{source}/measurements.parquet").collect()


@pytest.fixture()
def own_workspace(spark, scratch):
    spark.conf.set(WORKSPACE_CONF, scratch)
    yield scratch
    spark.conf.unset(WORKSPACE_CONF)


def output(folder, job, name):
    (run,) = os.listdir(f"{folder}/{job}")
    return f"{folder}/{job}/{run}/{name}"


def predictions(x, y, new):
    """Labels that a model of ``x`` and ``y`` gives to new rows."""
    w, classes = solve(scaled(x, x), y)
    return np.array(classes)[scores(w, scaled(new, x)).argmax(axis=1)]


def test_months(spark, source, measurements):
    ids, x, y, _ = cleaned(measurements, "sample_id", FEATURES, "target")
    arrived = {r["sample_id"]: r["ingested_at"].date().replace(day=1) for r in measurements}
    month = np.array([arrived[i] for i in ids])
    months = sorted(set(month.tolist()))
    rows = backtests.monthly_backtest(spark, source).orderBy("month").collect()
    assert [r["month"] for r in rows] == months[1:] and rows[0]["fresh_accuracy"] == rows[0]["first_accuracy"]
    first = month == months[0]
    for r in rows:
        before, here = month < r["month"], month == r["month"]
        assert (r["n_train"], r["n_test"]) == (before.sum(), here.sum())
        assert r["fresh_accuracy"] == pytest.approx((predictions(x[before], y[before], x[here]) == y[here]).mean())
        assert r["first_accuracy"] == pytest.approx((predictions(x[first], y[first], x[here]) == y[here]).mean())


@pytest.mark.parametrize("task_rows", [200_000, 20])
def test_sites(spark, measurements, scratch, task_rows):
    """With 20 rows to a task, about half of the specimens belong to sites that are fitted side by side."""
    ids, x, y, n_test = cleaned(measurements, "sample_id", FEATURES, "target")
    code = {r["sample_id"]: (r["site_code"] or "").strip().upper() for r in measurements}
    site, test = np.array([code[i] for i in ids]), np.arange(len(ids)) < n_test
    common = predictions(x[~test], y[~test], x)
    kept = [(int(i), str(s), *map(float, row), int(t)) for i, s, row, t in zip(ids, site, x, y)]
    stored = spark.createDataFrame(kept, f"sample_id long, site string, {', '.join(f'{f} double' for f in FEATURES)}, target int").persist()
    rows = {r["site"]: r for r in backtests.compare_site_models(stored, f"{scratch}/models", task_rows).collect()}
    assert rows.keys() == {s or None for s in site}
    for s in set(site):
        train, here = (site == s) & ~test, (site == s) & test
        r = rows[s or None]
        assert (r["n_train"], r["n_test"]) == (train.sum(), here.sum())
        assert r["common_accuracy"] == (pytest.approx((common[here] == y[here]).mean()) if here.any() else None)
        own = here.any() and len(set(y[train])) > 1
        assert r["site_accuracy"] == (pytest.approx((predictions(x[train], y[train], x[here]) == y[here]).mean()) if own else None)


def test_site_model_job(spark, data_root, own_workspace):
    rows = backtests.site_models(spark, os.path.join(data_root, "odd")).collect()
    assert len({r["site"] for r in rows}) == len(rows) and all(r["n_train"] + r["n_test"] > 0 for r in rows)
    stored = spark.read.parquet(output(own_workspace, "site_models", "models"))
    assert {r["param"] for r in stored.select("param").distinct().collect()} == {"class", "mean", "scale", "coef", "intercept"}


def test_medians(spark):
    rng = np.random.default_rng(3)
    groups = {"skewed": np.exp(rng.normal(0, 5, 1001)), "even": rng.random(500), "close": 1 + rng.random(300) * 1e-12, "one": np.array([2.5]), "ties": np.repeat([1.0, 7.0], 50)}
    values = spark.createDataFrame([(k, float(v)) for k, of in groups.items() for v in of], "key string, value double")
    assert exact_medians(values) == {k: median(of.tolist()) for k, of in groups.items()}
    assert exact_medians(values.limit(0)) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_specimens(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert not compare(repair.repair_measurements(spark, base), base, repair.REPAIRED_SPECIMENS_SQL)


def area(positive, negative):
    above = (np.asarray(positive)[:, None] > negative) + (np.asarray(positive)[:, None] == negative) / 2
    return above.mean() if above.size else None


def test_area_over_many_slices(spark, scratch):
    rng = np.random.default_rng(5)
    rows = [(k, float(rng.integers(0, 40)), bool(rng.random() < 0.4)) for k in (1, 2) for _ in range(400)] + [(3, 1.0, True)]
    df = spark.createDataFrame(rows, "g int, score double, hit boolean")
    counts = df.groupBy("g", "score").agg(F.count_if("hit").alias("positive"), F.count_if(~F.col("hit")).alias("negative"))
    found = {r["g"]: r["roc_auc"] for r in roc_auc(counts, "g", f"{scratch}/ranked").collect()}
    sides = {g: [np.array([s for k, s, h in rows if k == g and h == hit]) for hit in (True, False)] for g in (1, 2)}
    assert found == {1: pytest.approx(area(*sides[1])), 2: pytest.approx(area(*sides[2])), 3: None}


def stored_models(spark, base):
    """Registry rows by run, with their parameters by name."""
    runs = {r["run_id"]: r for r in spark.read.parquet(f"{base}/model_registry.parquet").collect()}
    params = defaultdict(dict)
    for r in spark.read.parquet(f"{base}/model_params.parquet").collect():
        params[r["run_id"]][r["param"], r["class_label"], r["feature"]] = r["value"]
    return runs, params


def class_scores(run, params, x):
    """Stored labels and their scores for raw rows, added up feature by feature."""
    labels = sorted(c for p, c, _ in params if p == "intercept")
    columns = []
    for c in labels:
        s = np.full(len(x), params["intercept", c, None])
        for k, f in enumerate(run["feature_names"]):
            s = s + params["coef", c, f] * ((x[:, k] - params["mean", None, f]) / params["scale", None, f])
        columns.append(s)
    return labels, np.stack(columns, axis=1)


def test_probabilities(spark, source, measurements, own_workspace):
    runs, params = stored_models(spark, source)
    run = max((r for r in runs.values() if r["model_name"] == "flora-clf"), key=lambda r: (r["created_at"], r["run_id"]))
    names = [f.replace(" (cm)", "_cm").replace(" ", "_") for f in run["feature_names"]]
    _, x, y, _ = cleaned(measurements, "sample_id", names, "target")
    labels, s = class_scores(run, params[run["run_id"]], x)
    rows = {r["class_label"]: r for r in upgrades.probability_report(spark, source).collect()}
    assert sorted(rows) == labels == run["classes"]
    for k, c in enumerate(labels):
        margin = s[:, k] - np.logaddexp.reduce(np.delete(s, k, axis=1), axis=1)
        p, hit, r = 1 / (1 + np.exp(-margin)), y == c, rows[c]
        assert (r["n_positive"], r["n_negative"]) == (hit.sum(), (~hit).sum())
        assert (r["roc_auc"], r["mean_p"], r["brier"]) == pytest.approx((area(margin[hit], margin[~hit]), p.mean(), ((p - hit) ** 2).mean()), abs=1e-9)
    table = spark.read.parquet(output(own_workspace, "probability_report", "calibration")).groupBy("class_label").agg(F.sum("n").alias("n")).collect()
    assert {r["n"] for r in table} == {len(y)}


def sound_instances(body):
    try:
        found = json.loads(body)["instances"] if body else None
    except (ValueError, KeyError, TypeError, IndexError):
        return None
    number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
    return found if isinstance(found, list) and all(isinstance(v, list) and all(map(number, v)) for v in found) else None


def answer(run, params, instances):
    if any(len(v) != len(run["feature_names"]) for v in instances):
        return [None] * len(instances)
    labels, s = class_scores(run, params, np.array(instances, float))
    if len(labels) > 1:
        return [labels[k] for k in s.argmax(axis=1)]
    other = [c for c in run["classes"] if c != labels[0]][0]
    return [labels[0] if v > 0 else other for v in s[:, 0]]


def test_replayed_requests(spark, source, own_workspace):
    runs, params = stored_models(spark, source)
    requests = {}
    for r in spark.read.parquet(f"{source}/predict_requests.parquet").collect():
        if r["request_id"] not in requests or r["received_at"] < requests[r["request_id"]]["received_at"]:
            requests[r["request_id"]] = r
    expected = {}
    for r in requests.values():
        versions = sorted((v["created_at"], k) for k, v in runs.items() if v["model_name"] == r["model_name"] and k in params)
        instances = sound_instances(r["body"])
        if not versions or not instances:
            continue
        live, newest = [k for at, k in versions if at <= r["received_at"]][-1:], versions[-1][1]
        old = answer(runs[live[0]], params[live[0]], instances) if live else [None] * len(instances)
        for pos, pair in enumerate(zip(old, answer(runs[newest], params[newest], instances))):
            expected[r["request_id"], pos] = (live[0] if live else None, pair[0], newest, pair[1])
    rows = upgrades.replay_served_versions(spark, source).collect()
    assert len(rows) == len(expected)
    assert {(r["request_id"], r["pos"]): (r["live_run_id"], r["live_predicted"], r["newest_run_id"], r["newest_predicted"]) for r in rows} == expected
    changes = spark.read.parquet(output(own_workspace, "replay_served_versions", "changes")).agg(F.sum("n_changed")).first()[0]
    assert changes == sum(old != new for run, old, _, new in expected.values() if run)


@pytest.mark.parametrize("n_classes", [2, 3])
def test_a_shared_start_saves_passes_and_keeps_the_optimum(n_classes):
    rng = np.random.default_rng(n_classes)
    labels, parts = rng.integers(0, n_classes, 6000), rng.integers(0, 5, 6000)
    x = np.hstack([rng.normal(50, 3, (6000, 2)) + 8 * labels[:, None], np.ones((6000, 1))])
    groups = [(p, c, x[(parts == p) & (labels == c)]) for p in range(5) for c in range(n_classes)]
    moments = pd.DataFrame([
        {"part": p, "label": c, "n": len(g)} | {f"mean{k}": g[:, k].mean() for k in range(2)} | {f"var{k}": g[:, k].var() for k in range(2)}
        for p, c, g in groups
    ])

    def passes(model):
        here, n = np.isin(parts, model.parts), 0
        while not model.done:
            model.advance(model.sums(x[here], labels[here]))
            n += 1
        return n

    common, alone, helped = (PartModel(k, of, moments, ["a", "b"]) for k, of in enumerate([range(5), range(1, 5), range(1, 5)]))
    passes(common)
    helped.start_from(common)
    assert passes(helped) <= passes(alone) - 3
    assert np.allclose(helped.w, alone.w, atol=1e-7)

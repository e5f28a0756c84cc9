"""Evaluation jobs: hold-out pairs, classification metrics, re-scoring stored models.

Hold-out labels and predictions are stored apart; a pair is a (run_id,
sample_id) present in both, repeated rows counting once. De-duplicating each
side on the join key hash-partitions it by that key, so the join that follows
needs no further shuffle. Metrics come from one pair count per run
(:mod:`lamina.operators.metrics`), so a run holding most of the rows adds no
skew: each partition ships at most K^2 counts per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import metrics, quality, registry, split
from ..sources.tables import (
    MEASUREMENT_FEATURES as FEATURES,
    MEASUREMENT_KEY as KEY,
    MEASUREMENT_LABEL as LABEL,
    measurements_labelled,
    read_table,
)
from ..session import run_folder, saved

KEYS = ["run_id", "sample_id"]
#: Model scored by default: the main served model name.
MAIN_MODEL = "flora-clf"


def holdout_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, base_dir, "holdout_labels").select(*KEYS, "target").dropDuplicates(KEYS)
    preds = read_table(spark, base_dir, "holdout_predictions").select(*KEYS, "predicted").dropDuplicates(KEYS)
    return labels, preds


def holdout_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run_id, sample_id, target, predicted) for keys in both tables; target may be NULL."""
    labels, preds = holdout_sides(spark, base_dir)
    return labels.join(preds, KEYS, "inner").select(*KEYS, "target", "predicted")


def matched_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key of the two tables, with ``issue`` if it cannot be used for metrics, else NULL."""
    labels, preds = holdout_sides(spark, base_dir)
    both = labels.withColumn("labelled", F.lit(True)).join(preds.withColumn("scored", F.lit(True)), KEYS, "full_outer")
    issue = (
        F.when(F.col("scored").isNull(), "only_in_labels")
        .when(F.col("labelled").isNull(), "only_in_predictions")
        .when(F.col("target").isNull(), "null_target")
    )
    return both.select(*KEYS, issue.alias("issue"), "target", "predicted")


def alignment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out keys that metrics leave out, each with its reason."""
    return matched_holdout(spark, base_dir).where("issue IS NOT NULL")


def align_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired hold-out labels and predictions; the unmatched keys are written beside them."""
    out = run_folder(spark, "align_rows")
    matched = saved(matched_holdout(spark, base_dir), f"{out}/matched")
    matched.where("issue IS NOT NULL").write.parquet(f"{out}/issues")
    return matched.where("issue IS NULL OR issue = 'null_target'").drop("issue")


def holdout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run_id, t, p, n) over pairs with a known target."""
    return metrics.pair_counts(holdout_pairs(spark, base_dir), "target", "predicted", ["run_id"])


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(holdout_counts(spark, base_dir), ["run_id"])


def confusion_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_grid(holdout_counts(spark, base_dir), ["run_id"])


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.accuracy(holdout_counts(spark, base_dir), ["run_id"])


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.class_report(holdout_counts(spark, base_dir), ["run_id"])


def report_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    report = metrics.class_report(holdout_counts(spark, base_dir), ["run_id"])
    return metrics.report_averages(report, ["run_id"])


def metrics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report per run, written as a table with the confusion counts beside it."""
    out = run_folder(spark, "metrics_table")
    counts = holdout_counts(spark, base_dir)
    counts = saved(counts, f"{out}/pair_counts")
    metrics.confusion_matrix(counts, ["run_id"]).write.parquet(f"{out}/confusion")
    return saved(metrics.metrics_table(counts, ["run_id"]), f"{out}/metrics")


def registered_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered run with its stored model, as a table (:mod:`lamina.operators.registry`)."""
    return registry.saved_models(
        read_table(spark, base_dir, "model_registry"), read_table(spark, base_dir, "model_params"), run_folder(spark, "models")
    )


def holdout_rescore_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-score each run's hold-out specimens with the run's stored parameters."""
    _, preds = holdout_sides(spark, base_dir)
    specimens = read_table(spark, base_dir, "measurements").select(KEY, *FEATURES).dropDuplicates([KEY])
    models = registry.place_features(registered_models(spark, base_dir), FEATURES).select("run_id", "positions", "classes", "vectors")
    joined = preds.join(specimens, "sample_id", "left").join(models, "run_id", "left").withColumn("inputs", registry.feature_values(FEATURES))
    rescored = F.when(registry.usable(F.col("inputs")), registry.predicted(F.col("inputs")))
    return joined.select("run_id", "predicted", rescored.alias("rescored")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count("rescored").alias("n_rescored"),
        F.count_if(F.col("rescored") == F.col("predicted")).alias("n_agree"),
    ).withColumn("agreement", F.when(F.col("n_rescored") > 0, F.col("n_agree") / F.col("n_rescored")))


def _test_split(spark: SparkSession, base_dir: str, folder: str) -> tuple[DataFrame, split.SplitInfo]:
    """Kept measurements in the test split (features finite, label present) and the split's sizes."""
    kept, _ = quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)
    kept = saved(kept, folder)
    info = split.find_cutoff(kept, KEY)
    return kept.where(split.is_test(info, KEY)), info


def _chosen_model(models: DataFrame, model_uri: str | None) -> DataFrame:
    """The row of ``models`` stored at ``model_uri``; by default the latest version of the main model."""
    if model_uri is None:
        return registry.latest_only(models).where(F.col("model_name") == MAIN_MODEL)
    return models.where(F.col("model_uri") == model_uri)


def evaluate_stored_model(spark: SparkSession, base_dir: str, model_uri: str | None = None) -> DataFrame:
    """Score the measurements test split with a registered model and report metrics.

    Writes the metrics and confusion counts under the run folder.
    """
    model = _chosen_model(registered_models(spark, base_dir), model_uri).where("vectors IS NOT NULL")
    if model.isEmpty():
        raise LookupError(f"no stored parameters for {model_uri or MAIN_MODEL!r}")
    out = run_folder(spark, "evaluate_stored_model")
    test, _ = _test_split(spark, base_dir, f"{out}/specimens")
    pairs = test.crossJoin(registry.place_features(model, FEATURES)).withColumn("inputs", registry.feature_values(FEATURES))
    scored = pairs.select(col(LABEL), F.when(registry.usable(F.col("inputs")), registry.predicted(F.col("inputs"))).alias("predicted"))
    counts = saved(metrics.pair_counts(scored, LABEL, "predicted"), f"{out}/pair_counts")
    metrics.confusion_matrix(counts).write.parquet(f"{out}/confusion")
    return saved(metrics.metrics_table(counts), f"{out}/metrics")


def evaluate_all_registered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and macro F1 of every registered run on the measurements test split.

    Truth is mapped into each model's label codes: classes[target] for three
    classes, classes[min(target, 1)] for two. Runs without parameters have no scores.
    """
    out = run_folder(spark, "evaluate_all_registered")
    models = registered_models(spark, base_dir)
    test, info = _test_split(spark, base_dir, f"{out}/specimens")
    # Every test row is wanted for every run, so this join has no key.
    pairs = test.crossJoin(registry.place_features(models, FEATURES)).withColumn("inputs", registry.feature_values(FEATURES))
    code = F.when(F.size("classes") == 2, F.least(col(LABEL), F.lit(1))).otherwise(col(LABEL))
    label = F.when(registry.usable(F.col("inputs")), registry.predicted(F.col("inputs")))
    scored = pairs.select("run_id", F.get("classes", code).alias("t"), label.alias("p"))
    # The pair counts (runs x K^2 rows) are written once; every metric reads them.
    counts = saved(metrics.pair_counts(scored, "t", "p", ["run_id"]), f"{out}/pair_counts")
    macro = metrics.class_report(counts, ["run_id"]).groupBy("run_id").agg(F.avg("f1").alias("macro_f1"))
    scores = metrics.accuracy(counts, ["run_id"]).join(macro, "run_id")
    return models.join(scores, "run_id", "left").select(
        "run_id", "model_name", "version", F.lit(info.n_test).cast("bigint").alias("n_test"), "accuracy", "macro_f1"
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names.

#: Hold-out pairs with a known target, and the per-run label sets and counts.
HOLDOUT_PAIRS_SQL = """
labels AS (
    SELECT DISTINCT ON (run_id, sample_id) run_id, sample_id, target FROM holdout_labels
),
preds AS (
    SELECT DISTINCT ON (run_id, sample_id) run_id, sample_id, predicted FROM holdout_predictions
),
pairs AS (
    SELECT l.run_id, l.sample_id, l.target, p.predicted FROM labels l JOIN preds p USING (run_id, sample_id)
),
known AS (SELECT * FROM pairs WHERE target IS NOT NULL),
labelset AS (
    SELECT DISTINCT run_id, target AS label FROM known
    UNION SELECT DISTINCT run_id, predicted AS label FROM known
),
counts AS (SELECT run_id, target AS t, predicted AS p, count(*) AS n FROM known GROUP BY ALL),
confusion AS (
    SELECT a.run_id, a.label AS t, b.label AS p, coalesce(k.n, 0) AS n
    FROM labelset a JOIN labelset b USING (run_id) LEFT JOIN counts k ON k.run_id = a.run_id AND k.t = a.label AND k.p = b.label
),
report AS (
    SELECT l.run_id, l.label,
           coalesce((SELECT sum(n) FROM counts c WHERE c.run_id = l.run_id AND c.t = l.label), 0) AS support,
           coalesce((SELECT sum(n) FROM counts c WHERE c.run_id = l.run_id AND c.p = l.label), 0) AS predicted,
           coalesce((SELECT sum(n) FROM counts c WHERE c.run_id = l.run_id AND c.t = l.label AND c.p = l.label), 0) AS tp
    FROM labelset l
),
metrics AS (
    SELECT run_id, label,
           CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0.0 END AS recall,
           CASE WHEN predicted + support > 0 THEN 2.0 * tp / (predicted + support) ELSE 0.0 END AS f1,
           support, predicted, tp
    FROM report
),
averages AS (
    SELECT run_id, 'macro avg' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
           sum(support) AS support
    FROM metrics GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)
    FROM metrics GROUP BY run_id
),
accuracy AS (
    SELECT run_id, count(*) AS n_pairs, count(*) FILTER (WHERE target = predicted) AS n_correct,
           count(*) FILTER (WHERE target = predicted)::DOUBLE / count(*) AS accuracy
    FROM known GROUP BY run_id
)"""

#: Paired hold-out rows (target may be NULL).
ALIGNED_PAIRS_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, sample_id, target, predicted FROM pairs
"""

#: Hold-out keys that cannot be used for metrics.
ALIGNMENT_ISSUES_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, sample_id, CASE WHEN p.run_id IS NULL THEN 'only_in_labels' WHEN l.run_id IS NULL THEN 'only_in_predictions'
       ELSE 'null_target' END AS issue, l.target, p.predicted
FROM labels l FULL JOIN preds p USING (run_id, sample_id)
WHERE p.run_id IS NULL OR l.run_id IS NULL OR l.target IS NULL
"""

#: Dense confusion counts per run.
RUN_CONFUSION_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, CAST(t AS INTEGER) AS true_label, CAST(p AS INTEGER) AS predicted_label, CAST(n AS BIGINT) AS n
FROM confusion
"""

#: Wide confusion matrix rows per run.
RUN_CONFUSION_GRID_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, CAST(t AS INTEGER) AS true_label,
       CAST(list(p ORDER BY p) AS INTEGER[]) AS labels,
       CAST(list(n ORDER BY p) AS BIGINT[]) AS counts
FROM confusion GROUP BY run_id, t
"""

#: Share of pairs predicted correctly per run.
RUN_ACCURACY_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, CAST(n_pairs AS BIGINT) AS n_pairs, CAST(n_correct AS BIGINT) AS n_correct,
       accuracy AS accuracy
FROM accuracy
"""

#: Precision, recall, F1 and support per label of each run.
RUN_CLASS_REPORT_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, CAST(label AS INTEGER) AS label, precision AS precision,
       recall AS recall, f1 AS f1, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(tp AS BIGINT) AS tp
FROM metrics
"""

#: Macro and support-weighted averages per run.
RUN_AVERAGES_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, average, precision AS precision, recall AS recall,
       f1 AS f1, CAST(support AS BIGINT) AS support
FROM averages
"""

#: The full report per run: labels as text, averages and accuracy.
RUN_METRICS_TABLE_SQL = f"""
WITH {HOLDOUT_PAIRS_SQL}
SELECT run_id, CAST(label AS VARCHAR) AS label, precision AS precision,
       recall AS recall, f1 AS f1, CAST(support AS BIGINT) AS support
FROM metrics
UNION ALL
SELECT run_id, average, precision, recall, f1, CAST(support AS BIGINT)
FROM averages
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, accuracy, CAST(n_pairs AS BIGINT)
FROM accuracy
"""


def stored_model_scores_sql(targets: str) -> str:
    """CTEs scoring (run_id, sample_id) rows of a ``targets`` CTE with stored parameters.

    Defines ``predictions(run_id, sample_id, predicted)`` for the targets whose
    run has parameters and whose named features are all present and finite.
    """
    cases = " ".join(f"WHEN '{f}' THEN m.{f}" for f in FEATURES)
    return f"""
runs AS (SELECT DISTINCT ON (run_id) run_id, model_name, version, created_at, feature_names, classes FROM model_registry),
params AS (SELECT DISTINCT run_id, param, class_label, feature, value FROM model_params),
specimens AS (SELECT DISTINCT ON (sample_id) sample_id, {", ".join(FEATURES)} FROM measurements),
{targets},
run_features AS (SELECT run_id, unnest(feature_names) AS feature FROM runs),
feature_values AS (
    SELECT t.run_id, t.sample_id, f.feature,
           CASE rtrim(regexp_replace(lower(f.feature), '[^a-z0-9]+', '_', 'g'), '_') {cases} END AS x
    FROM (SELECT DISTINCT run_id, sample_id FROM targets) t
    JOIN run_features f USING (run_id) JOIN specimens m USING (sample_id)
),
complete AS (
    SELECT run_id, sample_id FROM feature_values GROUP BY run_id, sample_id
    HAVING bool_and(x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))
),
z AS (
    SELECT v.run_id, v.sample_id, v.feature, (v.x - mu.value) / sc.value AS z
    FROM feature_values v JOIN complete USING (run_id, sample_id)
    JOIN params mu ON mu.run_id = v.run_id AND mu.param = 'mean' AND mu.feature = v.feature
    JOIN params sc ON sc.run_id = v.run_id AND sc.param = 'scale' AND sc.feature = v.feature
),
class_scores AS (
    SELECT z.run_id, z.sample_id, w.class_label, sum(w.value * z.z) + any_value(b.value) AS score
    FROM z JOIN params w ON w.run_id = z.run_id AND w.param = 'coef' AND w.feature = z.feature
    JOIN params b ON b.run_id = z.run_id AND b.param = 'intercept' AND b.class_label = w.class_label
    GROUP BY z.run_id, z.sample_id, w.class_label
),
vectors AS (SELECT run_id, count(*) AS k FROM params WHERE param = 'intercept' GROUP BY run_id),
predictions AS (
    SELECT s.run_id, s.sample_id,
           CAST(CASE WHEN v.k = 1 AND s.score <= 0 THEN list_filter(r.classes, lambda c: c <> s.class_label)[1]
                     ELSE s.class_label END AS INTEGER) AS predicted
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, sample_id ORDER BY score DESC, class_label) AS rk
          FROM class_scores) s
    JOIN vectors v USING (run_id) JOIN runs r USING (run_id)
    WHERE s.rk = 1
)"""


_PRESENT = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}) AND NOT isinf({f})" for f in FEATURES)

#: Kept measurements in the test split (as in preprocessing).
TEST_SPECIMENS_SQL = f"""
test_rows AS (
    SELECT sample_id, target FROM (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS rn,
               count(*) OVER () AS n_kept
        FROM (SELECT DISTINCT ON (sample_id) * FROM measurements)
        WHERE {_PRESENT} AND target IS NOT NULL
    ) WHERE rn <= CAST(ceil(0.2 * n_kept) AS BIGINT)
)"""

#: Agreement of re-scored hold-out specimens with the recorded predictions, per run.
RESCORE_AGREEMENT_SQL = f"""
WITH preds AS (
    SELECT DISTINCT ON (run_id, sample_id) run_id, sample_id, predicted FROM holdout_predictions
),
{stored_model_scores_sql("targets AS (SELECT run_id, sample_id FROM preds WHERE run_id IN (SELECT run_id FROM params))")}
SELECT p.run_id, CAST(count(*) AS BIGINT) AS n_predictions, CAST(count(s.predicted) AS BIGINT) AS n_rescored,
       CAST(count(*) FILTER (WHERE s.predicted = p.predicted) AS BIGINT) AS n_agree,
       CASE WHEN count(s.predicted) > 0
                  THEN count(*) FILTER (WHERE s.predicted = p.predicted)::DOUBLE / count(s.predicted) END
           AS agreement
FROM preds p LEFT JOIN predictions s USING (run_id, sample_id)
GROUP BY p.run_id
"""

#: Test-split metrics of the latest stored version of the main served model.
STORED_MODEL_METRICS_SQL = f"""
WITH {TEST_SPECIMENS_SQL},
chosen AS (
    SELECT run_id FROM (SELECT DISTINCT ON (run_id) * FROM model_registry) WHERE model_name = '{MAIN_MODEL}'
    ORDER BY created_at DESC, run_id DESC LIMIT 1
),
{stored_model_scores_sql("targets AS (SELECT c.run_id, t.sample_id FROM chosen c, test_rows t)")},
known AS (
    SELECT 0 AS run_id, t.target, p.predicted FROM test_rows t JOIN predictions p USING (sample_id)
),
labelset AS (SELECT DISTINCT target AS label FROM known UNION SELECT DISTINCT predicted FROM known),
report AS (
    SELECT l.label,
           (SELECT count(*) FROM known k WHERE k.target = l.label) AS support,
           (SELECT count(*) FROM known k WHERE k.predicted = l.label) AS predicted,
           (SELECT count(*) FROM known k WHERE k.target = l.label AND k.predicted = l.label) AS tp
    FROM labelset l
),
metrics AS (
    SELECT label,
           CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS precision,
           CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0.0 END AS recall,
           CASE WHEN predicted + support > 0 THEN 2.0 * tp / (predicted + support) ELSE 0.0 END AS f1, support
    FROM report
)
SELECT CAST(label AS VARCHAR) AS label, precision AS precision, recall AS recall,
       f1 AS f1, CAST(support AS BIGINT) AS support FROM metrics
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1),
       CAST(sum(support) AS BIGINT) FROM metrics
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       CAST(sum(support) AS BIGINT) FROM metrics
UNION ALL
SELECT 'accuracy', NULL, NULL, count(*) FILTER (WHERE target = predicted)::DOUBLE / count(*),
       CAST(count(*) AS BIGINT) FROM known
"""

#: Accuracy and macro F1 of every registered run on the measurements test split.
ALL_RUNS_EVALUATION_SQL = f"""
WITH {TEST_SPECIMENS_SQL},
{stored_model_scores_sql("targets AS (SELECT r.run_id, t.sample_id FROM (SELECT DISTINCT run_id FROM model_registry) r, test_rows t)")},
truth AS (
    SELECT p.run_id, p.sample_id,
           CASE WHEN len(r.classes) = 2 THEN r.classes[least(t.target, 1) + 1] ELSE r.classes[t.target + 1] END AS t,
           p.predicted AS p
    FROM predictions p JOIN test_rows t USING (sample_id) JOIN runs r USING (run_id)
),
labelset AS (SELECT DISTINCT run_id, t AS label FROM truth UNION SELECT DISTINCT run_id, p FROM truth),
per_label AS (
    SELECT l.run_id, l.label,
           (SELECT count(*) FROM truth k WHERE k.run_id = l.run_id AND k.t = l.label) AS support,
           (SELECT count(*) FROM truth k WHERE k.run_id = l.run_id AND k.p = l.label) AS predicted,
           (SELECT count(*) FROM truth k WHERE k.run_id = l.run_id AND k.t = l.label AND k.p = l.label) AS tp
    FROM labelset l
),
scores AS (
    SELECT run_id, avg(CASE WHEN predicted + support > 0 THEN 2.0 * tp / (predicted + support) ELSE 0.0 END) AS macro_f1
    FROM per_label GROUP BY run_id
),
acc AS (SELECT run_id, count(*) FILTER (WHERE t = p)::DOUBLE / count(*) AS accuracy FROM truth GROUP BY run_id)
SELECT r.run_id, r.model_name, r.version, CAST((SELECT count(*) FROM test_rows) AS BIGINT) AS n_test,
       a.accuracy AS accuracy, s.macro_f1 AS macro_f1
FROM runs r LEFT JOIN acc a USING (run_id) LEFT JOIN scores s USING (run_id)
"""

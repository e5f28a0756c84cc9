"""Classification metrics from one pair count.

All metrics derive from ``groupBy(group, truth, prediction).count()``: the
scored rows are scanned once and the shuffle carries at most one row per
(group, truth, prediction) from each partition. Everything after that works on
a table of size groups x K^2, where K is the number of labels.

Definitions: a group's labels are the sorted union of its true and predicted
labels; ``precision = tp / predicted``, ``recall = tp / support``,
``f1 = 2 tp / (predicted + support)``, and 0/0 is 0. The macro average is the
plain mean over the labels (zero-support labels included); the weighted
average weights by support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col

_G = "__group"


def _groups(group: Sequence[str]) -> list[str]:
    return list(group) if group else [_G]


def _with_group(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df if group else df.withColumn(_G, F.lit(0))


def _drop_group(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df if group else df.drop(_G)


def pair_counts(pairs: DataFrame, truth: str, pred: str, group: Sequence[str] = ()) -> DataFrame:
    """(group..., t, p, n): rows per truth and prediction; rows with a NULL truth or prediction are left out."""
    df = _with_group(pairs, group)
    g = _groups(group)
    # Pairs are left out after counting: a filter before it would compute each prediction a second time.
    return (
        df.groupBy(*[col(c) for c in g], col(truth).cast("int").alias("t"), col(pred).cast("int").alias("p"))
        .agg(F.count_if(col(truth).isNotNull() & col(pred).isNotNull()).cast("bigint").alias("n"))
        .where("n > 0")
    )


def confusion_matrix(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., true_label, predicted_label, n) for every pair of a group's labels, zeros included."""
    g = _groups(group)
    labels = counts.select(*g, F.explode(F.array("t", "p")).alias("label")).distinct()
    cells = labels.withColumnRenamed("label", "t").join(labels.withColumnRenamed("label", "p"), g)
    out = cells.join(counts, [*g, "t", "p"], "left").select(
        *g,
        F.col("t").alias("true_label"),
        F.col("p").alias("predicted_label"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
    )
    return _drop_group(out, group)


def confusion_grid(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., true_label, labels, counts): one matrix row per true label; counts[i] is predicted labels[i]."""
    cells = F.array_sort(F.collect_list(F.struct("predicted_label", "n")))
    return confusion_matrix(counts, group).groupBy(*group, "true_label").agg(cells.alias("cells")).select(
        *group, "true_label", F.col("cells.predicted_label").alias("labels"), F.col("cells.n").alias("counts")
    )


def _ratio(a, b):
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def class_report(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., label, precision, recall, f1, support, predicted, tp) per label of each group."""
    g = _groups(group)
    sides = counts.select(
        *g,
        F.explode(
            F.array(
                F.struct(F.col("t").alias("label"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                         F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(F.lit(0).cast("bigint")).alias("tp")),
                F.struct(F.col("p").alias("label"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("s"),
    )
    per = sides.groupBy(*g, F.col("s.label").alias("label")).agg(
        F.sum("s.support").cast("bigint").alias("support"),
        F.sum("s.predicted").cast("bigint").alias("predicted"),
        F.sum("s.tp").cast("bigint").alias("tp"),
    )
    out = per.select(
        *g,
        F.col("label").cast("int").alias("label"),
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("predicted") + F.col("support")).alias("f1"),
        "support",
        "predicted",
        "tp",
    )
    return _drop_group(out, group)


def report_averages(report: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., average, precision, recall, f1, support): 'macro avg' and 'weighted avg'."""
    df = _with_group(report, group)
    g = _groups(group)
    total = F.sum("support")

    def weighted(m):
        return F.sum(F.col(m) * F.col("support")) / total

    agg = df.groupBy(*g).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        weighted("precision").alias("wp"), weighted("recall").alias("wr"), weighted("f1").alias("wf"),
        total.cast("bigint").alias("support"),
    )
    out = agg.select(
        *g,
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("average"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                         F.col("mf").alias("f1")),
                F.struct(F.lit("weighted avg").alias("average"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                         F.col("wf").alias("f1")),
            )
        ).alias("a"),
        "support",
    ).select(*g, "a.average", "a.precision", "a.recall", "a.f1", "support")
    return _drop_group(out, group)


def accuracy(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """(group..., n_pairs, n_correct, accuracy)."""
    g = _groups(group)
    out = counts.groupBy(*g).agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        F.sum(F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_pairs"))
    return _drop_group(out, group)


def metrics_table(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The full report as one table: a row per label (as text), 'macro avg',
    'weighted avg' and 'accuracy' (f1 = share correct, precision and recall NULL)."""
    g = list(group)
    report = class_report(counts, group)
    per_label = report.select(*g, F.col("label").cast("string").alias("label"), "precision", "recall", "f1", "support")
    averages = report_averages(report, group).select(
        *g, F.col("average").alias("label"), "precision", "recall", "f1", "support"
    )
    acc = accuracy(counts, group).select(
        *g,
        F.lit("accuracy").alias("label"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.col("accuracy").alias("f1"),
        F.col("n_pairs").alias("support"),
    )
    return per_label.unionByName(averages).unionByName(acc)

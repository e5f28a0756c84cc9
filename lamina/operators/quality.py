"""Data-quality operators: missing-value profiles, cleaning and label checks.

Every profile is a single aggregate over the table (one scan, partial
aggregation on each partition), then reshaped to one row per column with
``stack``. Nothing row-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import any_infinite, any_missing, col, infinite, missing, trimmed


class MissingLabelError(ValueError):
    """A label check found missing labels where the job needs none."""


def _literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stack(labels: Sequence[str], value_groups: Sequence[Sequence[str]], names: Sequence[str]) -> str:
    """A ``stack`` expression turning one wide row into one row per label.

    ``value_groups[i]`` are the wide columns that fill row ``i``; ``names`` are
    the output column names, the label column first.
    """
    parts = [", ".join([_literal(label)] + list(values)) for label, values in zip(labels, value_groups)]
    return f"stack({len(labels)}, {', '.join(parts)}) as ({', '.join(names)})"


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all present (not NULL, not NaN). Infinity stays."""
    return df.where(~any_missing(df, columns))


def split_clean(df: DataFrame, features: Sequence[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Training rows and quarantined rows.

    Rows with a missing feature or label are dropped. Rows that are otherwise
    complete but hold an infinite feature cannot be scaled; they go to the
    quarantine side instead of the training side.
    """
    complete = df.where(~any_missing(df, list(features) + [label]))
    inf = any_infinite(df, features)
    return complete.where(~inf), complete.where(inf)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, n_missing) for each column: NULL, or NaN in floating-point columns."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)])
    stacked = _stack(columns, [[f"m{i}"] for i in range(len(columns))], ["column", "n_missing"])
    return wide.select(F.expr(stacked)).select("column", F.col("n_missing").cast("bigint"))


def has_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: whether any of ``columns`` is missing anywhere, and in how many rows."""
    n = F.count_if(any_missing(df, columns))
    return df.agg(n.alias("n_rows_affected")).select(
        (F.col("n_rows_affected") > 0).alias("has_missing"),
        F.col("n_rows_affected").cast("bigint").alias("n_rows_affected"),
    )


def input_profile(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Missing values per labelled column before and after dropping incomplete rows.

    Repeated rows are counted. ``infinite_after`` counts rows that survive the
    drop still holding infinity in that column.
    """
    columns = list(features) + [label]
    incomplete = any_missing(df, columns)
    aggs = [F.count(F.lit(1)).alias("rows_before"), F.count_if(~incomplete).alias("rows_after")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(missing(df, c)).alias(f"mb{i}"))
        aggs.append(F.count_if(~incomplete & missing(df, c)).alias(f"ma{i}"))
        aggs.append(F.count_if(~incomplete & infinite(df, c)).alias(f"ia{i}"))
    wide = df.agg(*aggs)
    stacked = _stack(
        columns,
        [[f"mb{i}", f"ma{i}", f"ia{i}"] for i in range(len(columns))],
        ["column", "missing_before", "missing_after", "infinite_after"],
    )
    return wide.select("rows_before", "rows_after", F.expr(stacked)).select(
        "column",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("missing_before").cast("bigint").alias("missing_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        F.col("missing_after").cast("bigint").alias("missing_after"),
        F.col("infinite_after").cast("bigint").alias("infinite_after"),
    )


def label_check(df: DataFrame, label: str, check: str) -> DataFrame:
    """(check, n_rows, n_missing, passed) for one table's label column."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(missing(df, label)).cast("bigint").alias("n_missing"),
    ).select(F.lit(check).alias("check"), "n_rows", "n_missing", (F.col("n_missing") == 0).alias("passed"))


def enforce(checks: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise :class:`MissingLabelError` naming the first required check that failed.

    The check table is a handful of rows, so collecting it is bounded.
    """
    rows = {r["check"]: r for r in checks.collect()}
    for name in required:
        row = rows.get(name)
        if row is not None and not row["passed"]:
            raise MissingLabelError(f"label check '{name}' failed: {row['n_missing']} missing labels")
    return checks


def assert_no_missing_label(df: DataFrame, label: str, check: str) -> None:
    """Fail the job when ``df`` holds a missing label."""
    enforce(label_check(df, label, check), [check])


def site_key(c) -> F.Column:
    """Canonical site code: trimmed, upper case; blank codes become NULL."""
    s = F.upper(trimmed(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def usable(df: DataFrame, features: Sequence[str], label: str) -> F.Column:
    """Features and label all present and finite."""
    return ~any_missing(df, list(features) + [label]) & ~any_infinite(df, features)


def site_missing_profile(df: DataFrame, site_col: str, features: Sequence[str], label: str) -> DataFrame:
    """Per collection site: specimens, usable specimens and missing labels.

    Grouping by site is a partial aggregate, so a site holding a large share of
    the rows costs no more than any other: each partition sends one row per
    site to the shuffle.
    """
    return (
        df.groupBy(site_key(col(site_col)).alias("site"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_samples"),
            F.count_if(usable(df, features, label)).cast("bigint").alias("n_usable"),
            F.count_if(missing(df, label)).cast("bigint").alias("n_missing_target"),
        )
        .withColumn("usable_share", F.col("n_usable") / F.col("n_samples"))
    )


def table_shape(stages: Sequence[tuple[str, DataFrame]], n_columns: int) -> DataFrame:
    """(stage, n_rows, n_columns) for named stages of one preparation."""
    out = None
    for name, df in stages:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(n_columns).cast("int").alias("n_columns")
        )
        out = row if out is None else out.unionByName(row)
    return out

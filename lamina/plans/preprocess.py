"""Preprocessing jobs over the measurements table.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Training rows are the labelled columns of measurements
(``sample_id``, four features, ``target``), one row per specimen; rows with a
missing feature or label are dropped and rows with an infinite feature are
set aside (they cannot be scaled). The split is the exact seeded split of
:mod:`lamina.operators.split` (seed 42, test share 0.2).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..operators import quality, split
from ..operators.scaler import fit_scaler, transform
from ..sources.csv_files import read_labelled_csv, write_labelled_csv
from ..sources.tables import (
    MEASUREMENT_FEATURES as FEATURES,
    MEASUREMENT_KEY as KEY,
    MEASUREMENT_LABEL as LABEL,
    measurements_labelled,
    read_table,
)
from ..session import run_folder, saved
from . import workflow

SEED = 42
TEST_SIZE = 0.2


def prepared_measurements(spark: SparkSession, base_dir: str, fit_on: str = "all") -> workflow.Prepared:
    """Cleaned, split and scaled measurements (the kept rows are persisted; call ``release``)."""
    return workflow.prepare(measurements_labelled(spark, base_dir), KEY, FEATURES, LABEL, SEED, TEST_SIZE, fit_on)


def scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted scaler: mean, population standard deviation (1 when zero) and rows used, per feature.

    The state is kept as a table in the run folder.
    """
    kept, _ = quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)
    return saved(fit_scaler(kept, FEATURES).to_frame(spark).coalesce(1), f"{run_folder(spark, 'scaler_fit')}/scaler")


def scaler_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept specimen with its features replaced by z-scores."""
    kept, _ = quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)
    state = fit_scaler(kept, FEATURES)
    return transform(kept, state)


def kept_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and label of every kept specimen, written once for the jobs that read them several times."""
    kept, _ = quality.split_clean(measurements_labelled(spark, base_dir), FEATURES, LABEL)
    return saved(kept.select(KEY, LABEL), run_folder(spark, "kept_labels"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """sample_id and 'train' or 'test' for every kept specimen."""
    kept = kept_labels(spark, base_dir).select(KEY)
    return split.label_split(kept, split.find_cutoff(kept, KEY, SEED, TEST_SIZE), KEY, SEED)


def class_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label codes of the training split: label, dense index, rows per side."""
    kept = kept_labels(spark, base_dir)
    test = split.is_test(split.find_cutoff(kept, KEY, SEED, TEST_SIZE), KEY, SEED)
    per = kept.groupBy(col(LABEL).alias("label")).agg(
        F.count_if(~test).cast("bigint").alias("n_train"), F.count_if(test).cast("bigint").alias("n_test")
    )
    # The label set is one row per class: a single-partition window over it is bounded.
    ranked = per.where(F.col("n_train") > 0).withColumn("class_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    return ranked.select(F.col("label").cast("int"), "class_index", "n_train", "n_test")


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the labelled input at each preparation stage."""
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    info = split.find_cutoff(kept_labels(spark, base_dir), KEY, SEED, TEST_SIZE)
    n_cols = len(FEATURES) + 1
    counts = spark.createDataFrame(
        [("train", info.n_train, n_cols), ("test", info.n_test, n_cols), ("cleaned", info.n, n_cols)],
        "stage string, n_rows bigint, n_columns int",
    )
    return quality.table_shape([("input", raw), ("deduplicated", raw.dropDuplicates([KEY]))], n_cols).unionByName(counts)


#: The four written datasets of a preparation: name, side of the split, and whether it holds the features or the label.
DATASETS = (("train", "train", True), ("test", "test", True), ("ytrain", "train", False), ("ytest", "test", False))


def write_datasets(spark: SparkSession, base_dir: str, out: str) -> None:
    """Clean, split and scale the measurements and write the four datasets of :data:`DATASETS` under ``out``.

    Beside them: ``profile`` (missing values before cleaning), ``scaler`` (the fitted
    mean and scale) and ``quarantine`` (rows with an infinite feature). A missing
    label in a written dataset fails the job.
    """
    # De-duplicated once, read by the profile and by the preparation.
    raw = measurements_labelled(spark, base_dir).persist()
    profile = saved(quality.null_counts(raw, [KEY, *FEATURES, LABEL]), f"{out}/profile")
    prepared = workflow.prepare(raw, KEY, FEATURES, LABEL, SEED, TEST_SIZE)
    shape = f"{prepared.info.n} complete rows of {len(FEATURES)} features and a label"
    print(shape, "- missing before cleaning:", {r["column"]: r["n_missing"] for r in profile.collect()}, file=sys.stderr)
    try:
        prepared.quarantined.write.parquet(f"{out}/quarantine")
        prepared.state.to_frame(spark).write.parquet(f"{out}/scaler")
        for name, side, features in DATASETS:
            columns = FEATURES if features else (LABEL,)
            prepared.scaled.where(F.col("split") == side).select(KEY, *columns).write.parquet(f"{out}/{name}")
    finally:
        prepared.release()
        raw.unpersist()
    checks = [quality.label_check(spark.read.parquet(f"{out}/{name}"), LABEL, name) for name in ("ytrain", "ytest")]
    quality.enforce(checks[0].unionByName(checks[1]), ["ytrain", "ytest"])


def prepare_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept specimens with split, z-scored features and label, joined from the written datasets."""
    out = run_folder(spark, "prepare_splits")
    write_datasets(spark, base_dir, out)
    sides = [
        spark.read.parquet(f"{out}/{side}").join(spark.read.parquet(f"{out}/y{side}"), KEY).withColumn("split", F.lit(side))
        for side in ("train", "test")
    ]
    return sides[0].unionByName(sides[1]).select(KEY, "split", *FEATURES, LABEL)


def split_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the four written datasets as read back, to check the written files themselves."""
    out = run_folder(spark, "split_datasets")
    write_datasets(spark, base_dir, out)
    result = None
    for name, _, _ in DATASETS:
        part = spark.read.parquet(f"{out}/{name}").withColumn("dataset", F.lit(name))
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    return result.select(KEY, "dataset", *FEATURES, LABEL)


def drop_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measurements row whose labelled columns are all present (repeats kept)."""
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    return quality.drop_nulls(raw, [*FEATURES, LABEL])


def has_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether any labelled cell is missing, and in how many rows."""
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    return quality.has_nulls(raw, [*FEATURES, LABEL])


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw measurements table (all columns, repeats counted)."""
    return quality.null_counts(read_table(spark, base_dir, "measurements"))


def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per labelled column before and after dropping incomplete rows."""
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    return quality.input_profile(raw, FEATURES, LABEL)


def assert_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label checks on the raw and cleaned measurements and on hold-out labels.

    The cleaned rows must hold no missing label; the job fails naming the check otherwise.
    """
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    cleaned = quality.drop_nulls(raw, [*FEATURES, LABEL])
    holdout = read_table(spark, base_dir, "holdout_labels").select("target")
    checks = (
        quality.label_check(raw, LABEL, "measurements_input")
        .unionByName(quality.label_check(cleaned, LABEL, "measurements_cleaned"))
        .unionByName(quality.label_check(holdout, "target", "holdout_labels"))
    )
    out = run_folder(spark, "assert_not_null")
    checks.write.parquet(out)
    checks = spark.read.parquet(out)
    quality.enforce(checks, ["measurements_cleaned"])
    return checks


def site_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens, usable specimens and missing labels per collection site."""
    df = read_table(spark, base_dir, "measurements").select(KEY, "site_code", *FEATURES, LABEL).dropDuplicates([KEY])
    return quality.site_missing_profile(df, "site_code", FEATURES, LABEL)


def export_labeled_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the labelled columns as a headed CSV folder and return it read back."""
    out = run_folder(spark, "export_labeled_csv")
    raw = measurements_labelled(spark, base_dir, deduplicate=False)
    write_labelled_csv(raw, [*FEATURES, LABEL], out)
    return read_labelled_csv(spark, out, FEATURES, LABEL)


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Each statement states what the job of the same subject returns.

_FEATURE_LIST = ", ".join(FEATURES)
_PRESENT = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES) + " AND target IS NOT NULL"
_FINITE = " AND ".join(f"NOT isinf({f})" for f in FEATURES)

#: Labelled specimens (one per sample_id), kept rows, and their seeded split.
KEPT_SPECIMENS_SQL = f"""
specimens AS (
    SELECT DISTINCT ON (sample_id) sample_id, {_FEATURE_LIST}, target FROM measurements
),
kept AS (
    SELECT * FROM specimens WHERE {_PRESENT} AND {_FINITE}
),
ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS rn,
           count(*) OVER () AS n_kept
    FROM kept
),
split AS (
    SELECT *, CASE WHEN rn <= CAST(ceil(0.2 * n_kept) AS BIGINT) THEN 'test' ELSE 'train' END AS split
    FROM ranked
)"""

_STATS_UNION = "\n    UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS sd, count(*) AS n FROM kept" for f in FEATURES
)

#: Mean, population standard deviation (1 when zero) and rows used, per feature.
SCALER_STATISTICS_SQL = f"""
WITH {KEPT_SPECIMENS_SQL},
stats AS (
    {_STATS_UNION}
)
SELECT feature,
       mean AS mean,
       CASE WHEN sd = 0 OR sd < 1e-12 * abs(mean) THEN 1.0 ELSE sd END AS scale,
       CAST(n AS BIGINT) AS n
FROM stats
"""

_Z_COLUMNS = ",\n       ".join(
    f"({f} - (SELECT mean FROM stats WHERE feature = '{f}')) / "
    f"(SELECT scale FROM stats WHERE feature = '{f}') AS {f}"
    for f in FEATURES
)

_SCALE_CTE = f"""stats AS (
    SELECT feature, mean, CASE WHEN sd = 0 OR sd < 1e-12 * abs(mean) THEN 1.0 ELSE sd END AS scale
    FROM ({_STATS_UNION})
)"""

#: Kept specimens with z-scored features.
STANDARDISED_SPECIMENS_SQL = f"""
WITH {KEPT_SPECIMENS_SQL},
{_SCALE_CTE}
SELECT sample_id,
       {_Z_COLUMNS},
       target
FROM kept
"""

#: Train or test for every kept specimen.
SPLIT_MEMBERSHIP_SQL = f"""
WITH {KEPT_SPECIMENS_SQL}
SELECT sample_id, split FROM split
"""

#: Class codes of the training split with rows per side.
CLASS_CODES_SQL = f"""
WITH {KEPT_SPECIMENS_SQL},
per AS (
    SELECT target AS label,
           CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS n_train,
           CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS n_test
    FROM split GROUP BY target
)
SELECT CAST(label AS INTEGER) AS label,
       CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index,
       n_train, n_test
FROM per WHERE n_train > 0
"""

#: Rows of the labelled input at each preparation stage.
STAGE_SHAPES_SQL = f"""
WITH {KEPT_SPECIMENS_SQL}
SELECT 'input' AS stage, CAST(count(*) AS BIGINT) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM measurements
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM specimens
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM kept
UNION ALL SELECT 'train', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM split WHERE split = 'train'
UNION ALL SELECT 'test', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM split WHERE split = 'test'
"""

#: Kept specimens with split and z-scored features.
PREPARED_SPLITS_SQL = f"""
WITH {KEPT_SPECIMENS_SQL},
{_SCALE_CTE}
SELECT sample_id, split,
       {_Z_COLUMNS},
       target
FROM split
"""

#: Rows of the four written datasets.
WRITTEN_DATASETS_SQL = f"""
WITH {KEPT_SPECIMENS_SQL},
{_SCALE_CTE},
prepared AS (SELECT sample_id, split, {_Z_COLUMNS}, target FROM split)
SELECT sample_id, split AS dataset, {_FEATURE_LIST}, CAST(NULL AS INTEGER) AS target FROM prepared
UNION ALL
SELECT sample_id, 'y' || split, {", ".join("NULL" for _ in FEATURES)}, target FROM prepared
"""

#: Measurements rows whose labelled columns are all present (repeats kept).
COMPLETE_ROWS_SQL = f"""
SELECT sample_id, {_FEATURE_LIST}, target FROM measurements WHERE {_PRESENT}
"""

#: Whether any labelled cell is missing, and in how many rows.
ANY_MISSING_SQL = f"""
SELECT count(*) FILTER (WHERE NOT ({_PRESENT})) > 0 AS has_missing,
       CAST(count(*) FILTER (WHERE NOT ({_PRESENT})) AS BIGINT) AS n_rows_affected
FROM measurements
"""

_RAW_COLUMNS = ("sample_id", "site_code", "collected_at", "ingested_at", *FEATURES, "target", "remarks")
_MISSING_TESTS = {c: (f"{c} IS NULL OR isnan({c})" if c in FEATURES else f"{c} IS NULL") for c in _RAW_COLUMNS}

#: Missing values per column of the raw measurements table.
MISSING_PER_COLUMN_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {t}) AS BIGINT) AS n_missing FROM measurements"
    for c, t in _MISSING_TESTS.items()
)

#: Missing values per labelled column before and after dropping incomplete rows.
CLEANING_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column,
       CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE {_MISSING_TESTS[c]}) AS BIGINT) AS missing_before,
       CAST(count(*) FILTER (WHERE {_PRESENT}) AS BIGINT) AS rows_after,
       CAST(0 AS BIGINT) AS missing_after,
       CAST(count(*) FILTER (WHERE {_PRESENT} AND {'isinf(' + c + ')' if c in FEATURES else 'false'}) AS BIGINT) AS infinite_after
FROM measurements"""
    for c in (*FEATURES, "target")
)

#: Label checks on raw and cleaned measurements and on hold-out labels.
LABEL_CHECKS_SQL = f"""
SELECT 'measurements_input' AS "check", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE target IS NULL) = 0 AS passed
FROM measurements
UNION ALL
SELECT 'measurements_cleaned', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT),
       count(*) FILTER (WHERE target IS NULL) = 0
FROM measurements WHERE {_PRESENT}
UNION ALL
SELECT 'holdout_labels', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT),
       count(*) FILTER (WHERE target IS NULL) = 0
FROM holdout_labels
"""

#: Specimens, usable specimens and missing labels per canonical site code.
SITE_QUALITY_SQL = f"""
WITH specimens AS (
    SELECT DISTINCT ON (sample_id) * FROM measurements
)
SELECT CASE WHEN trim(site_code) = '' THEN NULL ELSE upper(trim(site_code)) END AS site,
       CAST(count(*) AS BIGINT) AS n_samples,
       CAST(count(*) FILTER (WHERE {_PRESENT} AND {_FINITE}) AS BIGINT) AS n_usable,
       CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS n_missing_target,
       count(*) FILTER (WHERE {_PRESENT} AND {_FINITE}) / count(*) AS usable_share
FROM specimens
GROUP BY 1
"""

#: The labelled columns as they read back from the exported CSV (NaN becomes NULL).
EXPORTED_ROWS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in FEATURES
) + ", target FROM measurements"

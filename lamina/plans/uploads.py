"""Jobs over uploaded CSV files: ingestion, per-file profile, and the workflow
run end to end from headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.logreg import NEWTON
from ..sources import csv_uploads as up
from ..sources.tables import MEASUREMENT_FEATURES, MEASUREMENT_LABEL, read_table
from ..session import run_folder, saved, workspace
from . import workflow

_UPLOAD_COLUMNS = ("upload_id", "site_code", "file_name", "uploaded_at", "content")
#: Names of the labelled columns in typed tables.
ROW_COLUMNS = (*MEASUREMENT_FEATURES, MEASUREMENT_LABEL)


def parsed_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.parse_uploads(read_table(spark, base_dir, "csv_uploads").select(*_UPLOAD_COLUMNS))


def ingest_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of each upload; new accepted rows join the table of all uploads.

    ``upload_rows`` in the workspace is that table: typed rows (upload_id,
    line_no, row_id, four features, target) of every upload accepted so far. Rows
    that it holds already are not added again, so a repeated run completes one that was cut off. The run folder gets the rejected
    files with a reason.
    """
    out = run_folder(spark, "ingest_csv_uploads")
    parsed = saved(parsed_uploads(spark, base_dir), f"{out}/parsed")
    up.rejected_files(parsed).write.parquet(f"{out}/quarantine")
    rows = saved(up.accepted_rows(parsed, names=ROW_COLUMNS), f"{out}/rows")
    table = f"{workspace(spark)}/upload_rows"
    rows.limit(0).write.mode("append").parquet(table)
    held = saved(spark.read.schema(rows.schema).parquet(table).select("row_id"), f"{out}/held")
    rows.join(held, "row_id", "left_anti").select(rows.columns).write.mode("append").parquet(table)
    return up.upload_outcomes(parsed)


def upload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed labelled rows of all accepted uploads, numbered as in their files."""
    parsed = saved(parsed_uploads(spark, base_dir), run_folder(spark, "parsed_uploads"))
    return up.accepted_rows(parsed, names=ROW_COLUMNS)


def upload_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted file and column: missing cells and the range and mean of present values.

    The parsed files are written once and read back, so the array aggregates of
    the profile read the parsed records instead of re-parsing each file per column.
    """
    out = run_folder(spark, "upload_profile")
    parsed_uploads(spark, base_dir).write.parquet(f"{out}/parsed")
    return up.upload_profile(spark.read.parquet(f"{out}/parsed"))


def train_evaluate_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workflow from uploaded CSV files to hold-out confusion counts.

    Writes the quarantined files, the typed labelled rows, the split datasets,
    the stored model with its manifest row, the metrics and the confusion counts.
    """
    out = run_folder(spark, "train_evaluate_csv")
    parsed_uploads(spark, base_dir).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    up.rejected_files(parsed).write.parquet(f"{out}/quarantine")
    up.accepted_rows(parsed).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    features = list(up.UPLOAD_FEATURES)
    workflow.run(spark, rows, "row_id", features, up.UPLOAD_LABEL, f"{out}/workflow", "flora-clf-csv", settings=NEWTON)
    return spark.read.parquet(f"{out}/workflow/confusion")


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names. Fields are read with a quoted-or-plain field pattern.

_UPLOAD_COLUMNS_SQL = ", ".join("'" + c + "'" for c in (*up.UPLOAD_FEATURES, up.UPLOAD_LABEL))
_TOKENS_SQL = ", ".join("'" + t + "'" for t in up.MISSING_TOKENS)

#: Uploaded files split into non-blank lines and cleaned fields, with each file's verdict.
#: Defines ``lines``, ``headers``, ``cells`` and ``verdicts``.
PARSED_UPLOADS_SQL = f"""
raw_lines AS (
    SELECT upload_id, line_no, regexp_replace(line, chr(13) || '$', '') AS line
    FROM (
        SELECT upload_id, unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS line_no
        FROM (SELECT upload_id, string_split(regexp_replace(content, '^' || chr(65279), ''), chr(10)) AS parts
              FROM csv_uploads)
    )
),
lines AS (
    SELECT upload_id, line_no,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: trim(CASE WHEN length(trim(f)) >= 2 AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
                                   THEN replace(trim(f)[2:-2], '""', '"') ELSE trim(f) END)) AS fields,
           row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS rn
    FROM raw_lines WHERE trim(line) <> ''
),
headers AS (
    SELECT upload_id, fields AS header, len(fields) AS width,
           list_transform([{_UPLOAD_COLUMNS_SQL}], lambda c: coalesce(list_position(fields, c), 0)) AS pos
    FROM lines WHERE rn = 1
),
cells AS (
    SELECT l.upload_id, l.line_no, len(l.fields) AS n_fields, h.width,
           list_transform(h.pos, lambda p: CASE WHEN p > 0 AND p <= len(l.fields)
               AND l.fields[p] <> '' AND l.fields[p] NOT IN ({_TOKENS_SQL}) THEN l.fields[p] END) AS c
    FROM lines l JOIN headers h USING (upload_id)
    WHERE l.rn > 1
),
line_checks AS (
    SELECT upload_id, line_no, c, n_fields > width AS too_wide,
           list_bool_or(list_transform(range(1, 5), lambda k: c[k] IS NOT NULL AND NOT (
               regexp_matches(c[k], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
               OR regexp_matches(c[k], '(?i)^[+-]?(inf|infinity)$'))))
           OR (c[5] IS NOT NULL AND NOT regexp_matches(c[5], '^[+-]?[0-9]+$')) AS bad_number,
           len(c) - list_count(c) AS n_missing
    FROM cells
),
verdicts AS (
    SELECT u.upload_id,
           CASE WHEN h.upload_id IS NULL THEN 'empty_file'
                WHEN list_contains(h.pos, 0) THEN 'missing_column'
                WHEN coalesce(bool_or(k.too_wide), false) THEN 'too_many_fields'
                WHEN coalesce(bool_or(k.bad_number), false) THEN 'unparsable_number' END AS reason,
           count(k.line_no) AS data_rows,
           coalesce(sum(k.n_missing), 0) AS missing_cells
    FROM csv_uploads u LEFT JOIN headers h USING (upload_id) LEFT JOIN line_checks k USING (upload_id)
    GROUP BY u.upload_id, h.upload_id, h.pos
)"""

#: Outcome of each upload: accepted or rejected, data rows and missing cells.
UPLOAD_OUTCOMES_SQL = f"""
WITH {PARSED_UPLOADS_SQL}
SELECT upload_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CAST(CASE WHEN reason IS NULL THEN data_rows ELSE 0 END AS BIGINT) AS data_rows,
       CAST(CASE WHEN reason IS NULL THEN missing_cells ELSE 0 END AS BIGINT) AS missing_cells
FROM verdicts
"""

#: Typed labelled rows of accepted uploads.
UPLOAD_ROWS_SQL = f"""
WITH {PARSED_UPLOADS_SQL}
SELECT l.upload_id, CAST(l.line_no AS INTEGER) AS line_no, l.upload_id || ':' || l.line_no AS row_id,
       {", ".join(f"CAST(l.c[{k}] AS DOUBLE) AS {name}" for k, name in enumerate(MEASUREMENT_FEATURES, 1))},
       CAST(l.c[5] AS INTEGER) AS target
FROM line_checks l JOIN verdicts v USING (upload_id) WHERE v.reason IS NULL
"""

#: Per accepted file and labelled column: data rows, missing cells, min, max and mean.
UPLOAD_COLUMN_PROFILE_SQL = f"""
WITH {PARSED_UPLOADS_SQL},
accepted AS (SELECT upload_id, data_rows FROM verdicts WHERE reason IS NULL),
columns AS (SELECT unnest([{_UPLOAD_COLUMNS_SQL}]) AS column, unnest(range(1, 6)) AS k),
values_long AS (
    SELECT a.upload_id, c.column, TRY_CAST(l.c[c.k] AS DOUBLE) AS v
    FROM accepted a CROSS JOIN columns c LEFT JOIN line_checks l ON l.upload_id = a.upload_id
)
SELECT a.upload_id, c.column, CAST(a.data_rows AS BIGINT) AS n_rows,
       CAST(a.data_rows - (SELECT count(v) FROM values_long v WHERE v.upload_id = a.upload_id AND v.column = c.column)
            AS BIGINT) AS n_missing,
       (SELECT min(v) FROM values_long v WHERE v.upload_id = a.upload_id AND v.column = c.column) AS min,
       (SELECT max(v) FROM values_long v WHERE v.upload_id = a.upload_id AND v.column = c.column) AS max,
       (SELECT avg(v) FROM values_long v WHERE v.upload_id = a.upload_id AND v.column = c.column) AS mean
FROM accepted a CROSS JOIN columns c
"""

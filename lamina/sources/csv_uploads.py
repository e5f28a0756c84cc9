"""Uploaded CSV files (one file per row of ``csv_uploads``) as typed labelled rows.

Each upload is parsed inside its own row, so ingestion is a narrow map with no
shuffle: files are independent, and a site that uploads many files adds rows,
not skew. The whole file is split into lines, lines into fields (commas
outside double quotes), and the lines are kept as an array of parsed records;
the file's verdict and profile are array aggregates over that record, and the
accepted rows are one ``explode`` of it.

Rules: a leading byte-order mark, CR before LF, blank lines and double quotes
around a field are ignored; white space around a cell is trimmed. Columns are
found by exact header name in any order; extra columns are ignored. Empty
cells and the tokens in :data:`MISSING_TOKENS` are missing, and a short line
has its trailing cells missing. A file is rejected when it is empty, its
header lacks a required column, a line has more fields than the header, or a
present cell is not a number (the label: not an integer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import trimmed
from .csv_files import MISSING_TOKENS

#: Header names of the labelled columns in uploaded files, in training order.
UPLOAD_FEATURES = ("sepal length (cm)", "sepal width (cm)", "petal length (cm)", "petal width (cm)")
UPLOAD_LABEL = "target"

_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)[+-]?(inf|infinity)$"
_INTEGER = r"^[+-]?[0-9]+$"

REJECT_REASONS = ("empty_file", "missing_column", "too_many_fields", "unparsable_number")


def _unquote(c: Column) -> Column:
    t = trimmed(c)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(F.substring(t, 2, 1 << 30), '"$', "")
    return trimmed(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(t))


def _missing_to_null(t: Column) -> Column:
    return F.when((t == "") | t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, _FIELD_SPLIT, -1), _unquote)


def parse_uploads(
    uploads: DataFrame,
    features: Sequence[str] = UPLOAD_FEATURES,
    label: str = UPLOAD_LABEL,
) -> DataFrame:
    """One row per upload with ``status``, ``reason``, ``records`` and counts.

    ``records`` is an array of (line_no, c0..c{d}) for the non-blank data
    lines, ``c*`` being the cleaned cell texts of the labelled columns (NULL
    when missing). ``line_no`` is the 1-based line number in the file.
    """
    columns = list(features) + [label]
    text = F.regexp_replace(F.col("content"), r"^\uFEFF", "")
    lines = F.split(text, "\n", -1)
    numbered = F.transform(lines, lambda l, i: F.struct((i + 1).alias("line_no"), F.regexp_replace(l, "\r$", "").alias("text")))
    nonblank = F.filter(numbered, lambda x: trimmed(x["text"]) != "")
    df = uploads.select("upload_id", "site_code", "file_name", "uploaded_at", nonblank.alias("_lines"))
    header = F.transform(F.split(F.col("_lines")[0]["text"], _FIELD_SPLIT, -1), _unquote)
    df = df.withColumn("_header", F.when(F.size("_lines") > 0, header))
    positions = [F.array_position(F.col("_header"), name).cast("int") for name in columns]
    df = df.withColumn("_pos", F.array(*positions)).withColumn("_width", F.size("_header"))

    def split_line(line):
        return F.struct(line["line_no"].alias("line_no"), _fields(line["text"]).alias("f"))

    def record(line):
        fields = line["f"]

        def cell(k):
            pos = F.col("_pos")[k]
            return _missing_to_null(F.when((pos > 0) & (pos <= F.size(fields)), F.element_at(fields, pos)))

        return F.struct(
            line["line_no"].alias("line_no"),
            F.size(fields).alias("n_fields"),
            *[cell(k).alias(f"c{k}") for k in range(len(columns))],
        )

    # Each line is split into fields once; the cells read the split fields.
    split_lines = F.transform(F.slice("_lines", 2, 1 << 30), split_line)
    df = df.withColumn("records", F.transform(split_lines, record))
    n = len(columns)

    def bad_cell(r):
        checks = [r[f"c{k}"].isNotNull() & ~r[f"c{k}"].rlike(_NUMBER) for k in range(n - 1)]
        # try_cast also rejects integers too large for a label.
        label_ok = r[f"c{n - 1}"].rlike(_INTEGER) & r[f"c{n - 1}"].try_cast("int").isNotNull()
        checks.append(r[f"c{n - 1}"].isNotNull() & ~label_ok)
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out

    missing_column = F.exists("_pos", lambda p: p == 0)
    reason = (
        F.when(F.size("_lines") == 0, F.lit("empty_file"))
        .when(missing_column, F.lit("missing_column"))
        .when(F.exists("records", lambda r: r["n_fields"] > F.col("_width")), F.lit("too_many_fields"))
        .when(F.exists("records", bad_cell), F.lit("unparsable_number"))
    )
    missing_cells = F.aggregate(
        "records",
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + sum((F.when(r[f"c{k}"].isNull(), 1).otherwise(0) for k in range(n)), F.lit(0)),
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
        .withColumn("data_rows", F.when(F.col("reason").isNull(), F.size("records")).otherwise(0).cast("bigint"))
        .withColumn("missing_cells", F.when(F.col("reason").isNull(), missing_cells).otherwise(0).cast("bigint"))
        .drop("_lines", "_header", "_pos", "_width")
    )


def upload_outcomes(parsed: DataFrame) -> DataFrame:
    """(upload_id, status, data_rows, missing_cells) per upload."""
    return parsed.select("upload_id", "status", "data_rows", "missing_cells")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Rejected uploads with their reason (the quarantine)."""
    return parsed.where(F.col("status") == "rejected").select("upload_id", "site_code", "file_name", "uploaded_at", "reason")


def accepted_rows(
    parsed: DataFrame,
    features: Sequence[str] = UPLOAD_FEATURES,
    label: str = UPLOAD_LABEL,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Typed rows of accepted files: upload_id, line_no, row_id ('<upload_id>:<line_no>'),
    DOUBLE features and INT label, named by ``names`` (default: the header names)."""
    columns = list(features) + [label]
    names = list(names or columns)
    rows = parsed.where(F.col("status") == "accepted").select("upload_id", F.explode("records").alias("r"))
    return rows.select(
        "upload_id",
        F.col("r.line_no").cast("int").alias("line_no"),
        F.concat(F.col("upload_id").cast("string"), F.lit(":"), F.col("r.line_no").cast("string")).alias("row_id"),
        *[F.col(f"r.c{k}").cast("double").alias(names[k]) for k in range(len(columns) - 1)],
        F.col(f"r.c{len(columns) - 1}").cast("int").alias(names[-1]),
    )


def upload_profile(
    parsed: DataFrame,
    features: Sequence[str] = UPLOAD_FEATURES,
    label: str = UPLOAD_LABEL,
) -> DataFrame:
    """Per accepted file and labelled column: data rows, missing cells, min, max and mean."""
    columns = list(features) + [label]
    acc = parsed.where(F.col("status") == "accepted")
    per_col = []
    def cell(k):
        return lambda r: r[f"c{k}"].cast("double")

    for k, name in enumerate(columns):
        vals = F.filter(F.transform("records", cell(k)), lambda x: x.isNotNull())
        total = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x)
        per_col.append(
            F.struct(
                F.lit(name).alias("column"),
                F.size("records").cast("bigint").alias("n_rows"),
                (F.size("records") - F.size(vals)).cast("bigint").alias("n_missing"),
                F.array_min(vals).alias("min"),
                F.array_max(vals).alias("max"),
                F.when(F.size(vals) > 0, total / F.size(vals)).alias("mean"),
            )
        )
    return acc.select("upload_id", F.explode(F.array(*per_col)).alias("p")).select("upload_id", "p.*")

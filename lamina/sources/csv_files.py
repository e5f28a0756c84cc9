"""Headed CSV datasets of labelled rows (the artifact passed between steps).

Writing: one header line in every part file, no index column, NULL and NaN as
the empty field, infinity as ``inf`` / ``-inf``, numbers in a text form that
reads back as the same double.

Reading: every column is read as text first, because Spark accepts only one
null token and would infer a column holding ``NA`` as a string. Cells are
trimmed, the usual missing-value tokens become NULL and the rest is cast; an
unparsable number fails the read (ANSI cast), as it would in the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, trimmed

#: Cell texts read as missing values, besides the empty cell.
MISSING_TOKENS = ("NA", "N/A", "#N/A", "NaN", "nan", "NULL", "null", "None", "<NA>")


def _double_text(c: Column) -> Column:
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(c.cast("string"))
    )


def write_labelled_csv(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write ``columns`` of ``df`` as a headed CSV folder (header in each file)."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            out.append(_double_text(c.cast("double")).alias(name))
        else:
            out.append(c.cast("string").alias(name))
    (
        df.select(*out)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", False)
        .csv(path)
    )


def clean_cell(c: Column) -> Column:
    """Trimmed cell text, NULL for the empty cell and the missing-value tokens."""
    t = trimmed(c)
    return F.when(t.isNull() | (t == "") | t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def read_labelled_csv(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    label: str,
    label_type: str = "int",
) -> DataFrame:
    """Read a headed CSV folder into DOUBLE features and a typed label.

    Columns are found by header name, and all files of the folder must have the
    same header. They are read as text and cast after missing tokens are removed,
    so ``NA`` and friends become NULL and an unparsable number raises.
    """
    raw = spark.read.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)
    return raw.select(
        *[clean_cell(col(f)).cast("double").alias(f) for f in features],
        clean_cell(col(label)).cast(label_type).alias(label),
    )

"""Column expressions shared by all operators.

"Missing" follows the labelled-table convention: a cell is missing when it is
NULL, or NaN in a floating-point column. Infinity is a present value; it is
kept by cleaning and rejected by scaling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\r\f\v\u00a0"

_FLOATING = (T.DoubleType, T.FloatType)


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column) -> Column:
    """``text`` without white space around it."""
    return F.trim(text, F.lit(WHITE_SPACE))


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN in a floating-point column."""
    c = col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def infinite(df: DataFrame, name: str) -> Column:
    """True for +/- infinity in a floating-point column, false otherwise (NULL stays false)."""
    if not is_floating(df, name):
        return F.lit(False)
    return F.coalesce(F.abs(col(name)) == F.lit(float("inf")), F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    out = F.lit(False)
    for cond in conditions:
        out = out | cond
    return out


def all_of(conditions: Iterable[Column]) -> Column:
    out = F.lit(True)
    for cond in conditions:
        out = out & cond
    return out


def any_missing(df: DataFrame, names: Iterable[str]) -> Column:
    return any_of(missing(df, n) for n in names)


def any_infinite(df: DataFrame, names: Iterable[str]) -> Column:
    return any_of(infinite(df, n) for n in names)


def finite(c: Column) -> Column:
    """True when ``c`` is a present, finite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def column_name(feature: Column) -> Column:
    """Column name of a stored feature name: lower case, runs of other characters
    become one underscore, none at the end ('sepal length (cm)' -> 'sepal_length_cm')."""
    return F.regexp_replace(F.regexp_replace(F.lower(feature), "[^a-z0-9]+", "_"), "_$", "")


def sql_ident(name: str) -> str:
    """Quote a column name for use inside a SQL statement."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A double literal that Spark SQL reads back bit for bit."""
    return f"({float(value)!r}D)"

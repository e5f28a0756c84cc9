"""Compare a Spark job's result with a reference SQL statement run in DuckDB.

The input tables of a folder are registered in DuckDB as views under their own
names; rows are compared as multisets after rounding doubles.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "measurements", "csv_uploads", "predict_requests", "model_registry", "model_params",
    "holdout_labels", "holdout_predictions", "orders", "embeddings",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 8) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(spark_df, base_dir: str, sql: str, digits: int = 8) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    names, sql_rows = duckdb_rows(base_dir, sql)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark={len(spark_rows)} sql={len(sql_rows)}")
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    only_spark, only_sql = a - b, b - a
    if only_spark or only_sql:
        problems.append(
            f"{sum(only_spark.values())} rows only in spark (e.g. {list(only_spark)[:3]}), "
            f"{sum(only_sql.values())} only in sql (e.g. {list(only_sql)[:3]})"
        )
    return problems

"""Readers for the input tables of a workload folder.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers only
select the columns a job needs, so the scan's ReadSchema stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

#: Feature columns of the measurements table, in training order.
MEASUREMENT_FEATURES = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")
#: Label column of the measurements table.
MEASUREMENT_LABEL = "target"
#: Key of a measured specimen.
MEASUREMENT_KEY = "sample_id"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def measurements_labelled(spark: SparkSession, base_dir: str, deduplicate: bool = True) -> DataFrame:
    """``sample_id``, the four features and ``target`` of the measurements table.

    Re-sent copies share their ``sample_id`` and all values, so with
    ``deduplicate`` each specimen counts once. The de-duplication is a
    hash aggregate on the key with a map-side partial step, so copies
    collapse before the shuffle.
    """
    df = read_table(spark, base_dir, "measurements").select(
        MEASUREMENT_KEY, *MEASUREMENT_FEATURES, MEASUREMENT_LABEL
    )
    if deduplicate:
        df = df.dropDuplicates([MEASUREMENT_KEY])
    return df


def distinct_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows that repeat a key are copies: keep one per key."""
    return df.dropDuplicates(key)


def latest_per(df: DataFrame, key: str, order_col: str, tie_col: str | None = None) -> DataFrame:
    """The row with the largest ``order_col`` (then ``tie_col``) for each ``key``."""
    cols = df.columns
    order = [F.col(order_col)] + ([F.col(tie_col)] if tie_col else [])
    packed = F.struct(*order, F.struct(*[F.col(c) for c in cols]).alias("row"))
    return df.groupBy(key).agg(F.max(packed).alias("m")).select("m.row.*")


def earliest_per(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` for each ``key``, with the key's row count."""
    cols = [c for c in df.columns]
    packed = F.struct(F.col(order_col), F.struct(*[F.col(c) for c in cols]).alias("row"))
    return df.groupBy(key).agg(F.min(packed).alias("m"), F.count(F.lit(1)).alias("n_deliveries")).select(
        "m.row.*", "n_deliveries"
    )

"""Intermediate tables in the shared folder, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

#: Rows up to which a lookup table is sent whole to every executor.
BROADCAST_ROWS = 200_000


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files, not a
    repeat of all the work before them.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast only if it has at most ``rows`` rows; else joined by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def whole_row() -> Column:
    """All columns of a table as one struct, so that added columns cannot clash with them."""
    return F.struct("*").alias("row")

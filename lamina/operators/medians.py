"""Exact medians of many groups without sorting or collecting their values.

Each pass counts the values of a group in ranges and keeps the range that holds the
median; the next pass divides that range further, until it holds a single value.
Two or three passes are usual, and only counts of ranges reach the driver.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges per factor e in the first pass, and the ranges that each later pass divides one into.
FIRST_RANGES, LATER_RANGES = 64, 4096

Range = tuple[float, float, int]


def _ranges(values: DataFrame, keys: list[str], bucket: Column) -> dict[tuple, list[Range]]:
    """For each key the ``least, most, count`` of its values in every bucket, in order."""
    found = defaultdict(list)
    counted = values.groupBy(*keys, bucket.alias("bucket")).agg(F.min("value").alias("least"), F.max("value").alias("most"), F.count("value").alias("n"))
    for r in counted.collect():
        found[tuple(r[k] for k in keys)].append((r["least"], r["most"], r["n"]))
    return {key: sorted(of) for key, of in found.items()}


def _holding(ranges: list[Range], rank: int) -> Range:
    """The range with the value at a 1-based rank, with the rank inside it in place of the count."""
    for least, most, n in ranges:
        if rank <= n:
            return least, most, rank
        rank -= n
    raise ValueError("no value has that rank")


def exact_medians(values: DataFrame) -> dict[str, float]:
    """The median of ``value`` for each ``key``: the mean of the middle two if their number is even.

    Values are positive and finite, keys are strings without nulls. ``values`` should be stored.
    """
    first = _ranges(values, ["key"], F.floor(F.log("value") * FIRST_RANGES))
    middle = {}
    for (key,), ranges in first.items():
        n = sum(count for *_, count in ranges)
        for side, rank in enumerate(((n + 1) // 2, n // 2 + 1)):
            middle[key, side] = _holding(ranges, rank)
    while wide := sorted({(key, least, most) for (key, _), (least, most, _) in middle.items() if least < most}):
        wanted = values.sparkSession.createDataFrame(wide, "key string, low double, high double")
        # A few rows for each key: Spark knows the size of this table.
        within = values.join(wanted, "key").where(F.col("value").between(F.col("low"), F.col("high")))
        share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
        finer = _ranges(within, ["key", "low", "high"], F.floor(share * LATER_RANGES))
        for (key, side), (least, most, rank) in middle.items():
            if least < most:
                middle[key, side] = _holding(finer[key, least, most], rank)
    return {key: (middle[key, 0][0] + middle[key, 1][0]) / 2 for key, side in middle if side == 0}

"""How well scores rank positives above negatives: the area under the ROC curve, exactly, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved


def roc_auc(counts: DataFrame, group: str, path: str) -> DataFrame:
    """``group, roc_auc``: share of all positive-negative pairs in which the positive scores higher, ties counting half.

    ``counts`` has one row per ``group`` and ``score`` with the rows that are
    ``positive`` and ``negative``. They are dealt over tasks by ranges of the score and
    written to ``path``; the negatives below a score are then those of lower ranges plus
    the lower ones in its own. So no task sorts a whole group. Without pairs the area is NULL.
    """
    dealt = saved(counts.repartitionByRange(group, "score").withColumn("slice", F.spark_partition_id()), path)
    lower_slices = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "slice").agg(F.sum("negative").alias("n")).select(
        group, "slice", F.coalesce(F.sum("n").over(lower_slices), F.lit(0)).alias("start")
    )
    lower = Window.partitionBy(group, "slice").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("start") + F.coalesce(F.sum("negative").over(lower), F.lit(0))
    won = F.col("positive") * (below.cast("double") + F.col("negative") / 2)
    area = F.sum("won") / (F.sum("positive").cast("double") * F.sum("negative"))
    pairs = (F.sum("positive") > 0) & (F.sum("negative") > 0)
    return dealt.join(starts, [group, "slice"]).withColumn("won", won).groupBy(group).agg(F.when(pairs, area).alias("roc_auc"))

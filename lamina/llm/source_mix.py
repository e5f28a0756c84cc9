"""Mix text sources to target weights, in words, without sorting documents.

Each document gets a fixed pseudo-random position from a hash of its id. Per
source, a budget of words becomes a threshold on that position: a histogram of
words by leading hash bits finds the bucket in which the budget runs out, and
only that bucket is refined by the next bits. A source whose target exceeds its
size is taken whole as often as it fits, and the threshold picks the rest. What a long
document at the threshold leaves open goes to the documents behind it that fit best.

Defined results: a null text has no words and a null source is a source of its
own. Documents without words are never taken. Rows that repeat a ``doc_id``
share one position, so they are taken together. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared_tables import whole_row, written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: Most copies of a document in the mix.
REPEATS = 2
#: Bits of the hash position, and bits that one histogram resolves.
POSITION_BITS, LEVEL_BITS = 60, 15
#: Documents of a source that may be added behind its threshold, each the one that comes nearest to the target.
LAST_PICKS = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Target words per source from ``source, source_size``.

    The sources share ``share`` times all words by weight. A target stops at
    ``repeats`` times the size of its source and the excess goes to the others
    by weight. Sources fill up in the order of limit per weight, so running sums
    in that order give the common level at once. The table has one row per
    source, not per document.
    """
    everyone = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("number", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(cycle, ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * float(repeats)).withColumn("total", F.sum("source_size").over(everyone) * share)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.withColumn(
        "level",
        (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    ).withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "number", "level"))).over(everyone)["level"]
    return levels.select(
        "number", "source", "source_size",
        F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"),
    )


def below_budget(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the threshold below which its items together stay within the budget.

    ``items`` has ``number, size, position`` and ``budgets`` has ``number,
    budget``. Returns ``number, threshold, used``: the words at positions below
    ``threshold`` sum to ``used``, and one more position would pass the budget.
    """
    found = budgets.select("number", "budget", F.lit(0).cast("long").alias("threshold"), F.lit(0).cast("long").alias("used"))
    for shift in range(POSITION_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        parent = F.shiftright("position", shift + LEVEL_BITS)
        inside = items.join(found, "number").where(parent == F.shiftright("threshold", shift + LEVEL_BITS))
        buckets = inside.groupBy("number", F.shiftright("position", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
        fits = buckets.join(found, "number").withColumn("sum", F.col("used") + running).groupBy("number").agg(
            F.max(F.when(F.col("sum") <= F.col("budget"), F.col("sum"))).alias("sum"),
            F.min(F.when(F.col("sum") > F.col("budget"), F.col("bucket"))).alias("over"),
        )
        # Where no bucket passes the budget, the threshold moves behind the last position.
        end = F.lit(1 << POSITION_BITS)
        found = written(
            found.join(fits, "number", "left").select(
                "number", "budget",
                F.coalesce(F.shiftleft("over", shift), F.when(F.col("sum").isNotNull(), end), F.col("threshold")).alias("threshold"),
                F.coalesce("sum", "used").alias("used"),
            ),
            "mix_thresholds",
        )
    return found


def _with_best_pick(items: DataFrame, cuts: DataFrame) -> DataFrame:
    """``cuts`` with one more pick for each source: the document whose size comes nearest to the room left, if it comes nearer at all."""
    free = items.join(cuts, "number").where(
        (F.col("position") >= F.col("threshold")) & (F.col("size") < 2 * F.col("room")) & ~F.array_contains("picks", F.struct("position", "size"))
    )
    # One number orders by distance, then position, so that each task keeps only the best of a source.
    distance = F.abs(F.col("size") - F.floor("room")).cast("decimal(18,0)")
    rank = distance * F.lit(1 << POSITION_BITS).cast("decimal(19,0)") + F.col("position")
    best = free.groupBy("number").agg(F.min(rank).alias("best"))
    nearest = free.join(best, "number").where(rank == F.col("best")).groupBy("number").agg(F.min("position").alias("position"), F.min("size").alias("size"))
    pick = F.when(F.col("size").isNotNull(), F.array(F.struct("position", "size"))).otherwise(F.array())
    return cuts.join(nearest, "number", "left").select(
        "number", "threshold", (F.col("room") - F.coalesce("size", F.lit(0))).alias("room"), F.concat("picks", pick).alias("picks")
    )


def mix(documents: DataFrame, **shares) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, copies``, where ``taken``
    is ``copies * size``. ``shares`` are the parameters of ``source_targets``.
    """
    sized = written(
        documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"),
            (F.xxhash64(F.lit("mix"), "doc_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))).alias("position"),
        ),
        "mix_sizes",
    )
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares), "mix_targets")
    items = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        "doc_id", "size", "position", "number", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("whole"),
    )
    budgets = targets.select("number", F.when(F.col("source_size") > 0, F.col("target") % F.col("source_size")).otherwise(0.0).alias("budget"))
    cut = below_budget(items.where("size > 0").select("number", "size", "position"), budgets)
    picked = F.lit(None).cast("array<struct<position: bigint, size: bigint>>")
    cut = written(cut.select("number", "threshold", (F.col("budget") - F.col("used")).alias("room"), F.coalesce(picked, F.array()).alias("picks")), "mix_cuts")
    behind = items.where("size > 0").select("number", "size", "position")
    for _ in range(LAST_PICKS):
        cut = written(_with_best_pick(behind, cut), "mix_cuts")
    with_cuts = items.join(cut, "number", "left")
    extra = (F.col("position") < F.col("threshold")) | F.array_contains("picks", F.struct("position", "size"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")).otherwise(0)
    return with_cuts.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def mixed_documents(documents: DataFrame, **shares) -> DataFrame:
    """The mix itself: the columns of ``documents``, one row per copy that the mix takes."""
    copies = mix(documents, **shares).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = documents.select(whole_row(), F.col("doc_id").alias("id")).join(copies, F.col("id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of every row of ``documents``."""
    return mix(read_table(spark, base_dir, "documents"))

"""Repair measured specimens before training: units and placeholder values."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import col, finite
from ..operators.medians import exact_medians
from ..operators.quality import site_key
from ..session import run_folder, saved
from ..sources.tables import MEASUREMENT_FEATURES as FEATURES, MEASUREMENT_KEY as KEY, MEASUREMENT_LABEL as LABEL, read_table


def _group(feature: str) -> Column:
    """Specimens with the same label are compared; those without one form a group."""
    return F.concat_ws(":", F.lit(feature), F.col(LABEL).cast("string"))


def _distance(factor: float) -> Column:
    """How far the features, divided by ``factor``, lie from the typical values of their label."""
    return reduce(add, [F.coalesce(F.abs(F.log(col(f) / F.lit(factor) / F.col("typical")[_group(f)])), F.lit(0.0)) for f in FEATURES])


def repaired(specimens: DataFrame) -> DataFrame:
    """Add ``unit`` and give all features in centimetres; values that are not positive and finite become NULL.

    A specimen was written in millimetres if its values lie closer to the typical ones
    of its label after division by ten. ``specimens`` holds such NULLs already and is stored.
    """
    each = F.explode(F.array(*[F.struct(_group(f).alias("key"), col(f).alias("value")) for f in FEATURES]))
    typical = exact_medians(specimens.select(each.alias("of")).select("of.*").where(F.col("value").isNotNull()))
    # One number for each feature and label.
    known = specimens.sparkSession.createDataFrame([(typical,)], "typical map<string, double>")
    unit = F.when(_distance(10.0) < _distance(1.0), "mm").otherwise("cm")
    judged = specimens.crossJoin(known).withColumn("unit", unit).drop("typical")
    return judged.withColumns({f: F.when(F.col("unit") == "mm", col(f) / 10).otherwise(col(f)) for f in FEATURES})


def repair_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every specimen once, with its ``unit`` as written and its features in centimetres.

    The run folder gets the repaired table for training (``repaired``) and the number
    of repaired specimens and blanked values of each site (``sites``).
    """
    out = run_folder(spark, "repair_measurements")
    measured = read_table(spark, base_dir, "measurements").select(KEY, "site_code", *FEATURES, LABEL).dropDuplicates([KEY])
    usable = {f: F.when(finite(col(f)) & (col(f) > 0), col(f)) for f in FEATURES}
    blanked = reduce(add, [(col(f).isNotNull() & usable[f].isNull()).cast("int") for f in FEATURES])
    specimens = measured.select(KEY, site_key(F.col("site_code")).alias("site"), *[c.alias(f) for f, c in usable.items()], LABEL, blanked.alias("blanked"))
    rows = saved(repaired(saved(specimens, f"{out}/usable")), f"{out}/repaired")
    rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_specimens"), F.count_if(F.col("unit") == "mm").alias("n_repaired"), F.sum("blanked").alias("n_blanked")
    ).write.parquet(f"{out}/sites")
    return rows.select(KEY, "unit", *FEATURES, LABEL)


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names.

#: Specimens with their unit and centimetre values.
REPAIRED_SPECIMENS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT ON (sample_id) sample_id, target,
           {", ".join(f"CASE WHEN isfinite({f}) AND {f} > 0 THEN {f} END AS {f}" for f in FEATURES)}
    FROM measurements
),
typical AS (SELECT target, {", ".join(f"median({f}) AS m_{f}" for f in FEATURES)} FROM usable GROUP BY target),
judged AS (
    SELECT u.*, {" + ".join(f"coalesce(abs(ln({f} / 10 / m_{f})), 0)" for f in FEATURES)}
              < {" + ".join(f"coalesce(abs(ln({f} / m_{f})), 0)" for f in FEATURES)} AS mm
    FROM usable u JOIN typical t ON u.target IS NOT DISTINCT FROM t.target
)
SELECT sample_id, CASE WHEN mm THEN 'mm' ELSE 'cm' END AS unit,
       {", ".join(f"CASE WHEN mm THEN {f} / 10 ELSE {f} END AS {f}" for f in FEATURES)}, target
FROM judged
"""

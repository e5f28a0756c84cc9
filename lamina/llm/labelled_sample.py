"""Which rows may be learned from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared_tables import lookup, written

#: One row in this many is held out from learning.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text, modulo the folds, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, where there are fewer), the same ones on every run."""
    counts = rows.groupBy(F.col(label).alias("of")).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("share"))
    position = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # One row for each label. Where these are few, they are sent to the rows, so that no text moves before it is chosen.
    return rows.join(lookup(written(counts, "label_shares")), F.col(label) == F.col("of")).where(position < F.col("share")).select(rows.columns)

"""Exact, seeded, unstratified train/test split without a global sort.

Definition: with ``n`` rows, ``n_test = ceil(test_size * n)``; the test rows are
the first ``n_test`` rows ordered by ``(md5('<seed>:' || id), id)``. The order
is a pure function of the id, so membership does not depend on partitioning,
input order or executor loss, and a retried task recomputes the same labels.

``randomSplit`` cannot do this: its sizes are approximate and depend on the
partitioning. A global sort or window would funnel all rows through one task.
Instead the cut-off key is found from a histogram of hash prefixes:

1. count rows per 4-hex-digit prefix of the hash (at most 65,536 groups, a
   partial aggregate);
2. on the driver, accumulate the counts to find the bucket holding row
   ``n_test`` and its rank ``k`` inside the bucket;
3. do the same once more with the next 4 hex digits inside that bucket, which
   leaves about one row in 4 billion;
4. take the k-th smallest (hash, id) among those.

Labelling is then a narrow comparison against the cut-off key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col

#: Hex digits of the hash by which the rows are counted, one step after the other.
PREFIX_DIGITS = (4, 8)


class SplitError(ValueError):
    """The split cannot give both sides at least one row."""


@dataclass(frozen=True)
class SplitInfo:
    n: int
    n_test: int
    cut_hash: str
    cut_id: object

    @property
    def n_train(self) -> int:
        return self.n - self.n_test


def split_hash(id_col: str, seed: int = 42) -> Column:
    """Lowercase hex md5 of '<seed>:' followed by the id as text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(id_col).cast("string")))


def test_count(n: int, test_size: float) -> int:
    """Test rows for ``n`` rows: ``ceil(test_size * n)`` in double precision."""
    return int(math.ceil(test_size * n))


def _rows_at(keyed: DataFrame, ranks: Callable[[int], list[int]]) -> tuple[int, list[tuple[str, object]]]:
    """The number of rows n, and the (hash, id) of the rows at the 1-based ``ranks(n)`` in order.

    One histogram serves all ranks, and a second one all buckets that hold one.
    """
    counts = sorted_counts(keyed.groupBy(F.substring("_h", 1, PREFIX_DIGITS[0]).alias("p")).count())
    n = sum(c for _, c in counts)
    wanted = [_bucket_of(counts, k) for k in ranks(n)]
    within = keyed.where(F.substring("_h", 1, PREFIX_DIGITS[0]).isin([p for p, _ in wanted]))
    finer = sorted_counts(within.groupBy(F.substring("_h", 1, PREFIX_DIGITS[1]).alias("p")).count())
    wanted = [_bucket_of([c for c in finer if c[0].startswith(p)], k) for p, k in wanted]
    found = [keyed.where(F.col("_h").startswith(p)).orderBy("_h", "_id").offset(k - 1).first() for p, k in wanted]
    return n, [(r["_h"], r["_id"]) for r in found]


def sorted_counts(histogram: DataFrame) -> list[tuple[str, int]]:
    rows = histogram.collect()
    if any(r["p"] is None for r in rows):
        raise SplitError("row ids must not be NULL")
    return sorted((r["p"], int(r["count"])) for r in rows)


def _bucket_of(counts: list[tuple[str, int]], rank: int) -> tuple[str, int]:
    """The prefix of the row at a 1-based rank, and the row's rank among those with that prefix."""
    for prefix, count in counts:
        if rank <= count:
            return prefix, rank
        rank -= count
    raise SplitError("no row has that rank")


def _keyed(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    return df.select(split_hash(id_col, seed).alias("_h"), col(id_col).alias("_id"))


def find_cutoff(df: DataFrame, id_col: str, seed: int = 42, test_size: float = 0.2) -> SplitInfo:
    """Size of the split and the (hash, id) of its last test row."""

    def last_test_row(n: int) -> list[int]:
        if n < 2:
            raise SplitError(f"a split needs at least two rows, got {n}")
        if not 0 < test_count(n, test_size) < n:
            raise SplitError(f"test size {test_size} leaves an empty side for {n} rows")
        return [test_count(n, test_size)]

    n, [(cut_hash, cut_id)] = _rows_at(_keyed(df, id_col, seed), last_test_row)
    return SplitInfo(n=n, n_test=test_count(n, test_size), cut_hash=cut_hash, cut_id=cut_id)


def with_folds(df: DataFrame, id_col: str, folds: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Add the fold of every row: equal parts, from 0, of the order by which :func:`find_cutoff` splits."""

    def last_rows(n: int) -> list[int]:
        if n < folds:
            raise SplitError(f"{n} rows leave one of {folds} folds empty")
        return [-(-n * fold // folds) for fold in range(1, folds)]

    _, cuts = _rows_at(_keyed(df, id_col, seed), last_rows)
    h = split_hash(id_col, seed)
    after = [(h > F.lit(cut)) | ((h == F.lit(cut)) & (col(id_col) > F.lit(cut_id))) for cut, cut_id in cuts]
    return df.withColumn(name, sum((passed.cast("int") for passed in after), F.lit(0)))


def is_test(info: SplitInfo, id_col: str, seed: int = 42) -> Column:
    h = split_hash(id_col, seed)
    return (h < F.lit(info.cut_hash)) | ((h == F.lit(info.cut_hash)) & (col(id_col) <= F.lit(info.cut_id)))


def label_split(df: DataFrame, info: SplitInfo, id_col: str, seed: int = 42, name: str = "split") -> DataFrame:
    """Add column ``name`` with 'test' or 'train' to every row."""
    return df.withColumn(name, F.when(is_test(info, id_col, seed), F.lit("test")).otherwise(F.lit("train")))


def exact_split(
    df: DataFrame,
    id_col: str,
    seed: int = 42,
    test_size: float = 0.2,
    name: str = "split",
) -> tuple[DataFrame, SplitInfo]:
    """Label every row of ``df`` as train or test; ``df`` is read three times, so
    callers should persist it first."""
    info = find_cutoff(df, id_col, seed, test_size)
    return label_split(df, info, id_col, seed, name), info

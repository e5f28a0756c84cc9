"""Find stretches of text that occur more than once, without comparing documents in pairs.

A *window* is a run of ``window`` symbols (bytes or words). Inside each window the
gram of ``gram`` symbols with the smallest hash is its anchor, so equal windows
have equal anchors at equal offsets, and neighbouring windows mostly share one.
Only anchors are shuffled. An anchor that occurs once rules out all its windows.

The windows of one anchor form a stretch. Stretches that are equal as a whole
are settled by counting. Where one anchor has different stretches, as at the edges
of a copied passage, one sample of each is cut out with its surroundings and
examined closely by the caller.

An anchor may have more samples than one task should examine. Then the windows are
divided by how far they begin before the anchor. All windows of a half share a longer
core, so samples meet only if they agree on that, and those that agree on all of the half
are settled by counting. Halves that are still crowded are divided again, at the latest
until all their windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_tables import written
from .text_arrays import (
    U64, Texts, Words, mixed, prefix_hashes, ranges, span_hashes, split_words, text_slices, word_hashes,
)

#: Samples of one anchor up to which they are examined together in one task.
CROWD = 2_000
#: Bytes of samples that a task examines at once.
BLOCK_BYTES = 8 << 20
SPANS = "doc_id long, first int, windows int"
ANCHORS = "gram long, stretch long, doc_id long, first int, windows int, anchor int"
SAMPLES = "gram long, doc_id long, anchor int, before int, text binary"
HALVES = SAMPLES + ", span long, windows int, low int, high int"


@dataclass(frozen=True)
class Unit:
    """What a window is made of."""

    window: int
    gram: int
    words: bool

    @property
    def reach(self) -> int:
        """Symbols by which a window can begin before its anchor."""
        return self.window - self.gram

    def symbols(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, Words | None]:
        """Symbols of all texts, where each text begins among them, and the words."""
        if not self.words:
            return texts.data, texts.ends, None
        words = split_words(texts.data, texts.ends)
        return word_hashes(texts.data, words), words.of, words


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(U64).max, U64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchor_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from ``doc_id, text`` to the anchors of each text."""

    def run(batches):
        for texts in text_slices(batches):
            symbols, of, _ = unit.symbols(texts)
            if len(symbols) < unit.window:
                continue
            prefix = prefix_hashes(symbols)
            n = len(symbols) - unit.gram + 1
            grams = mixed(span_hashes(prefix, slice(0, n), slice(unit.gram, unit.gram + n)))
            lowest = sliding_min((grams & U64(0xFFFFFFFF00000000)) | np.arange(n, dtype=U64), unit.reach + 1)
            windows = np.maximum(np.diff(of) - unit.window + 1, 0)
            start = ranges(of[:-1], windows)
            if not len(start):
                continue
            doc = np.repeat(np.arange(len(windows)), windows)
            anchor = (lowest[start] & U64(0xFFFFFFFF)).astype(np.int64)
            head = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
            count = np.diff(np.r_[head, len(start)])
            first, anchor, doc = start[head], anchor[head], doc[head]
            stretch = mixed(span_hashes(prefix, first, first + count - 1 + unit.window))
            yield pa.record_batch([
                pa.array(grams[anchor].view(np.int64)), pa.array(stretch.view(np.int64)), texts.rows.column("doc_id").take(pa.array(doc)),
                pa.array((first - of[doc]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array((anchor - of[doc]).astype(np.int32)),
            ], names=["gram", "stretch", "doc_id", "first", "windows", "anchor"])

    return run


def sample_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from ``doc_id, text, grams, anchors`` to each anchor with the text in reach."""

    def run(batches):
        for texts in text_slices(batches):
            _, of, words = unit.symbols(texts)
            anchors = texts.rows.column("anchors")
            doc = np.repeat(np.arange(len(texts.rows)), anchors.value_lengths().to_numpy(zero_copy_only=False))
            at = anchors.flatten().to_numpy(zero_copy_only=False) + of[doc]
            first, last = np.maximum(at - unit.reach, of[doc]), np.minimum(at + unit.window, of[doc + 1])
            start, end = (first, last) if words is None else (words.start[first], words.end[last - 1])
            yield pa.record_batch([
                texts.rows.column("grams").flatten(), texts.rows.column("doc_id").take(pa.array(doc)), anchors.flatten(),
                pa.array((at - first).astype(np.int32)), byte_spans(texts.data, start, end),
            ], names=["gram", "doc_id", "anchor", "before", "text"])

    return run


def _pieces(table: pa.Table, size: int, key: str) -> Iterator[pa.Table]:
    """The table in pieces of about ``size`` bytes that split no key."""
    keys = table.column(key).to_numpy()
    ends = np.r_[np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    rows, start = max(1, len(keys) * size // max(table.nbytes, 1)), 0
    while start < len(keys):
        fits = int(np.searchsorted(ends, start + rows, "right")) - 1
        end = int(ends[fits]) if fits >= 0 and ends[fits] > start else int(ends[fits + 1])
        yield table.slice(start, end - start)
        start = end


def in_blocks(examine: Callable[[pa.Table], Iterator[pa.RecordBatch]], size: int, key: str = "gram"):
    """Arrow function that hands rows sorted by ``key`` to ``examine`` in blocks that split no key."""

    def run(batches):
        held, held_bytes = [], 0
        for batch in batches:
            held.append(batch)
            held_bytes += batch.nbytes
            if held_bytes < size:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            grams = table.column(key).to_numpy()
            cut = int(np.flatnonzero(grams != grams[-1])[-1]) + 1 if grams[0] != grams[-1] else 0
            if cut:
                for piece in _pieces(table.slice(0, cut), size, key):
                    yield from examine(piece)
            held, held_bytes = table.slice(cut).to_batches(), table.slice(cut).nbytes
        if held and sum(map(len, held)):
            for piece in _pieces(pa.Table.from_batches(held).combine_chunks(), size, key):
                yield from examine(piece)

    return run


def half_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from samples to their halves.

    A row stands for the windows that begin ``low`` to ``high`` symbols before its anchor.
    In the result, ``gram`` is a hash of what all windows of the half share, and ``span``
    one of all that they cover.
    """

    def run(batches):
        for texts in text_slices(batches):
            symbols, of, words = unit.symbols(texts)
            prefix = prefix_hashes(symbols)
            before, low, high = (texts.rows.column(name).to_numpy().astype(np.int64) for name in ("before", "low", "high"))
            at, middle = of[:-1] + before, (low + high) >> 1
            for near, far in ((low, middle), (middle + 1, high)):
                last, first = np.minimum(far, before), np.maximum(near, unit.window - (of[1:] - at))
                rows = np.flatnonzero(first <= last)
                if not len(rows):
                    continue
                a, near, far, first, last = at[rows], near[rows], far[rows], first[rows], last[rows]
                core = mixed(span_hashes(prefix, a - near, a - far + unit.window) + near.astype(U64))
                begin, end = a - last, a - first + unit.window
                span = mixed(span_hashes(prefix, begin, end) + last.astype(U64) * U64(77))
                start, stop = (begin, end) if words is None else (words.start[begin], words.end[end - 1])
                yield pa.record_batch([
                    pa.array(core.view(np.int64)), texts.rows.column("doc_id").take(pa.array(rows)), texts.rows.column("anchor").take(pa.array(rows)),
                    pa.array(last.astype(np.int32)), byte_spans(texts.data, start, stop), pa.array(span.view(np.int64)),
                    *[pa.array(x.astype(np.int32)) for x in (last - first + 1, near, far)],
                ], names=["gram", "doc_id", "anchor", "before", "text", "span", "windows", "low", "high"])

    return run


def byte_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    sizes = end - start
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start, sizes)])])


def divided(samples: DataFrame, unit: Unit, keep_first: bool, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Samples of crowded anchors, divided until each group has at most ``crowd``; and the windows settled on the way."""
    left = samples.withColumns({"low": F.lit(0), "high": F.lit(unit.reach)})
    groups, settled = [], []
    while True:
        halves = written(left.mapInArrow(half_rows(unit), HALVES), "sample_halves")
        kinds = halves.groupBy("gram", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "anchor")).alias("sample"))
        joined = halves.join(kinds, ["gram", "span"]).withColumn("is_sample", F.struct("doc_id", "anchor").eqNullSafe(F.col("sample")))
        joined = written(joined, "sample_copies")
        repeated = joined.where(F.col("copies") > 1)
        repeated = repeated.where(~F.col("is_sample")) if keep_first else repeated
        settled.append(repeated.select("doc_id", (F.col("anchor") - F.col("before")).alias("first"), "windows"))
        samples = joined.where("is_sample").dropDuplicates(["gram", "span"])
        sizes = samples.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        samples = written(samples.join(sizes, "gram").select(*halves.columns, "size"), "divided_samples")
        groups.append(samples.where(F.col("size") <= crowd).select("gram", "doc_id", "anchor", "before", "text"))
        left = samples.where(F.col("size") > crowd).drop("size")
        if left.isEmpty():
            return reduce(DataFrame.union, groups), reduce(DataFrame.union, settled)


def repeated_windows(documents: DataFrame, unit: Unit, examine: Callable, keep_first: bool, crowd: int = CROWD, block: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, first, windows``: runs of windows that also occur elsewhere.

    With ``keep_first`` the earliest occurrence of a window, by ``doc_id`` and
    place, is left out. ``examine`` gets samples that share anchors, as an Arrow
    table sorted by gram, and yields such runs for them.
    """
    texts = documents.select("doc_id", "text")
    anchors = texts.mapInArrow(anchor_rows(unit), ANCHORS)
    # Written first, so that the join below can split the rows of a very common anchor.
    counts = written(anchors.groupBy("gram").count().where("count > 1").select("gram"), "recurring_grams")
    recurring = written(anchors.join(counts, "gram"), "recurring_anchors")
    place = F.struct("doc_id", "first", "windows", "anchor")
    stretches = written(
        recurring.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("sample")), "recurring_stretches"
    )
    copies = stretches.where("copies > 1").select("gram", "stretch", "sample")
    settled = recurring.join(copies, ["gram", "stretch"])
    if keep_first:
        settled = settled.where(~(F.col("doc_id").eqNullSafe(F.col("sample.doc_id")) & (F.col("first") == F.col("sample.first"))))
    settled = settled.select("doc_id", "first", "windows")

    kinds = stretches.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    probes = stretches.join(kinds, "gram").groupBy("sample.doc_id").agg(
        F.collect_list(F.struct("gram", "kinds", "sample.anchor")).alias("probes")
    )
    found = texts.join(probes.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", "text", F.col("probes.gram").alias("grams"), F.col("probes.anchor").alias("anchors")
    )
    samples = written(found.mapInArrow(sample_rows(unit), SAMPLES), "samples")
    crowded = written(kinds.where(F.col("kinds") > crowd).select("gram"), "crowded_anchors")
    near = samples.join(crowded, "gram", "left_anti")
    if not crowded.isEmpty():
        groups, equal = divided(samples.join(crowded, "gram", "left_semi"), unit, keep_first, crowd)
        near, settled = near.union(groups), settled.union(equal)
    near = near.repartition("gram").sortWithinPartitions("gram", "doc_id", "anchor")
    examined = near.mapInArrow(in_blocks(examine, block), SPANS)
    return settled.union(examined)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, firsts, counts``: each document with its runs of windows; null lists if none."""
    lists = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first", "windows")).alias("spans")).withColumnRenamed("doc_id", "id")
    return documents.select("doc_id", "text").join(lists, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "text", F.col("spans.first").alias("firsts"), F.col("spans.windows").alias("counts")
    )


def covered(rows: pa.RecordBatch, of: np.ndarray, window: int) -> np.ndarray:
    """Whether each symbol lies in a window of the runs in ``firsts, counts``."""
    firsts, counts = rows.column("firsts"), rows.column("counts")
    doc = np.repeat(np.arange(len(rows)), firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start = firsts.flatten().to_numpy(zero_copy_only=False) + of[doc]
    steps = np.zeros(int(of[-1]) + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + counts.flatten().to_numpy(zero_copy_only=False) - 1 + window, -1)
    return np.cumsum(steps[:-1]) > 0

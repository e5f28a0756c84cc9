"""Remove long byte strings that occur more than once, by a hash-compared suffix sort.

Passages that share an anchor are sorted as suffixes. Two suffixes are compared
through their common length, which a binary search over prefix hashes finds in
a logarithmic number of steps. After sorting, the longest match of a suffix is
next to it, and its bytes are compared directly, so a hash collision cannot
remove text.

Defined results: a null text is empty. Matches never cross documents. ``doc_id``
tells documents apart; rows that repeat one count as further copies and share its
removed bytes. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .recurring_text import CROWD, Unit, covered, repeated_windows, with_spans
from .text_arrays import prefix_hashes, ranges, span_hashes, text_slices

#: Bytes of the shortest string that counts as repeated.
WINDOW = 400
#: Bytes of an anchor.
GRAM = 100
#: Bytes of samples that are sorted at once; the sort needs about fifty times as much memory.
BLOCK_BYTES = 2 << 20
#: Bytes that are compared directly at once.
COMPARED_BYTES = 1 << 20
#: Suffixes that are sorted at once, unless a single group has more.
SORTED_SUFFIXES = 100_000


class SuffixText:
    """Bytes whose suffixes can be compared in logarithmic time."""

    def __init__(self, data: np.ndarray):
        self.data, self.prefix = data, prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at ``a`` and ``b``, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        for _ in range(int(most.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = span_hashes(self.prefix, a, a + middle) == span_hashes(self.prefix, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a, a_end, b, b_end) -> np.ndarray:
        """-1, 0 or 1 as the suffix at ``a`` sorts before, with or after that at ``b``."""
        most = np.minimum(a_end - a, b_end - b)
        length = self.common(a, b, most)
        last = len(self.data) - 1
        left = np.where(length < a_end - a, self.data[np.minimum(a + length, last)].astype(np.int64), -1)
        right = np.where(length < b_end - b, self.data[np.minimum(b + length, last)].astype(np.int64), -1)
        return np.sign(left - right)

    def verified(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The common lengths after a direct comparison of the bytes, some at a time."""
        part = np.cumsum(length) // COMPARED_BYTES
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(length)]
        return np.concatenate([self._verified(a[i:j], b[i:j], length[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)])

    def _verified(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        wrong = self.data[ranges(a, length)] != self.data[ranges(b, length)]
        if not wrong.any():
            return length
        owner, inside = np.repeat(np.arange(len(length)), length)[wrong], ranges(np.zeros_like(length), length)[wrong]
        length = length.copy()
        np.minimum.at(length, owner, inside)
        return length


def merge_sort(text: SuffixText, size: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of suffixes within consecutive groups of the given sizes: all groups are merged at once."""
    head = np.repeat(np.cumsum(size) - size, size)
    members = np.repeat(size, size)
    order, width = np.arange(len(start)), 1
    rank = order - head
    while width < size.max(initial=0):
        run = rank // width
        low = np.minimum((run ^ 1) * width, members)
        base, high = low.copy(), np.minimum(low + width, members)
        right = run & 1
        for _ in range(width.bit_length()):
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) >> 1
            own, other = order[open_], order[head[open_] + middle]
            sign = text.before(start[other], end[other], start[own], end[own])
            # Equal suffixes keep their order: those of the left run come first.
            earlier = (sign < 0) | ((sign == 0) & (right[open_] == 1))
            low[open_] = np.where(earlier, middle + 1, low[open_])
            high[open_] = np.where(earlier, high[open_], middle)
        place = head + (run & ~1) * width + (rank - run * width) + (low - base)
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, width * 2
    return order


def longest_matches(text: SuffixText, size: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Longest common start of each suffix with another of its group."""
    order = merge_sort(text, size, start, end)
    best = np.zeros(len(start), np.int64)
    group = np.repeat(np.arange(len(size)), size)
    a, b = order[:-1][group[1:] == group[:-1]], order[1:][group[1:] == group[:-1]]
    length = text.common(start[a], start[b], np.minimum(end[a] - start[a], end[b] - start[b]))
    length = text.verified(start[a], start[b], length)
    np.maximum.at(best, a, length)
    np.maximum.at(best, b, length)
    return best


def examine(samples: pa.Table, window: int, reach: int):
    """Runs of repeated windows in samples that share anchors.

    For each anchor, suffixes that begin ``offset`` bytes before it are sorted.
    The further back they begin, the less far beyond the anchor any match can
    reach, so equal reach at two offsets settles all offsets between them, and
    only the rest is halved and sorted again.
    """
    grams = samples.column("gram").to_numpy()
    before = samples.column("before").to_numpy().astype(np.int64)
    texts = samples.column("text").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    text = SuffixText(np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]])
    ends = ends - ends[0]
    at, stop = ends[:-1] + before, ends[1:]
    head = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    size = np.diff(np.r_[head, len(grams)])
    # reached[i, o]: how far beyond the anchor a match reaches that begins o bytes before it.
    reached = np.full((len(grams), reach + 1), -1, np.int16)

    def sort_at(groups: np.ndarray, offsets: np.ndarray) -> None:
        part = np.cumsum(size[groups]) // SORTED_SUFFIXES
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(groups)]
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            sort_some(groups[i:j], offsets[i:j])

    def sort_some(groups: np.ndarray, offsets: np.ndarray) -> None:
        rows, offset = ranges(head[groups], size[groups]), np.repeat(offsets, size[groups])
        task = np.repeat(np.arange(len(groups)), size[groups])
        real = before[rows] >= offset
        rows, offset, task = rows[real], offset[real], task[real]
        members = np.bincount(task, minlength=len(groups))
        reached[rows, offset] = longest_matches(text, members[members > 0], at[rows] - offset, stop[rows]) - offset

    groups = np.arange(len(head))
    low, high = np.zeros(len(head), np.int64), np.full(len(head), reach, np.int64)
    sort_at(groups, low)
    sort_at(groups, high)
    found = []

    def keep(rows: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        """Windows that begin ``near`` to ``far`` bytes before the anchor are repeated."""
        far = np.minimum(far, before[rows])
        real = near <= far
        found.append((rows[real], near[real], far[real]))

    rows = np.arange(len(grams))
    for edge in (0, reach):
        hit = reached[:, edge] + edge >= window
        keep(rows[hit], np.full(hit.sum(), edge), np.full(hit.sum(), edge))
    while len(groups):
        rows, task = ranges(head[groups], size[groups]), np.repeat(np.arange(len(groups)), size[groups])
        near, far = reached[rows, low[task]].astype(np.int64), reached[rows, high[task]].astype(np.int64)
        last = np.minimum(high[task] - 1, before[rows])
        unsure = (near != far) & (last + near >= window) & (low[task] + 1 + far < window) & (low[task] + 1 <= last)
        split = np.zeros(len(groups), bool)
        split[task[unsure]] = True
        done = ~split[task]
        keep(rows[done], np.maximum(low[task] + 1, window - far)[done], (high[task] - 1)[done])
        groups, low, high = groups[split], low[split], high[split]
        middle = (low + high) >> 1
        sort_at(groups, middle)
        rows, task = ranges(head[groups], size[groups]), np.repeat(np.arange(len(groups)), size[groups])
        hit = reached[rows, middle[task]] + middle[task] >= window
        keep(rows[hit], middle[task][hit], middle[task][hit])
        groups, low, high = np.r_[groups, groups], np.r_[low, middle], np.r_[middle, high]
        wide = high - low > 1
        groups, low, high = groups[wide], low[wide], high[wide]
    rows, near, far = (np.concatenate(x) for x in zip(*found, strict=True))
    anchor = samples.column("anchor").to_numpy()[rows]
    yield pa.record_batch([
        samples.column("doc_id").combine_chunks().take(pa.array(rows)), pa.array((anchor - far).astype(np.int32)), pa.array((far - near + 1).astype(np.int32)),
    ], names=["doc_id", "first", "windows"])


def _kept_bytes(window: int):
    def run(batches):
        for texts in text_slices(batches):
            gone = covered(texts.rows, texts.ends, window)
            kept, sizes = texts.data[~gone], np.diff(texts.ends)
            removed = np.diff(np.r_[0, np.cumsum(gone)][texts.ends])
            starts = gone & ~np.r_[False, gone[:-1]]
            inner = texts.ends[:-1][sizes > 0]
            starts[inner] = gone[inner]
            spans = np.diff(np.r_[0, np.cumsum(starts)][texts.ends])
            ends = np.r_[0, np.cumsum(sizes - removed)]
            yield pa.record_batch([
                texts.rows.column("doc_id"), pa.array(sizes), pa.array(removed), pa.array(spans),
                pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """What is left of each document without strings of ``window`` bytes that start anywhere else too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. Strings are
    judged on the input, so every copy of a passage goes.
    """
    unit = Unit(window, gram, words=False)
    spans = repeated_windows(documents, unit, partial(examine, window=window, reach=unit.reach), keep_first=False, crowd=crowd, block=BLOCK_BYTES)
    return with_spans(documents, spans).mapInArrow(
        _kept_bytes(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated strings removed from every row of ``documents``."""
    return remove_repeated_bytes(read_table(spark, base_dir, "documents"))

"""Remove passages that occurred earlier, located by sharded Aho-Corasick automata.

Passages that recur are confirmed by counting, compiled into one automaton per
shard of the anchors, and the surroundings of every anchor of the shard stream
through it. The automaton reports each occurrence, and all but the earliest are
removed. Each word of a block becomes one character, so a pattern is as long as
its passage has words and whole words are compared.

Defined results: a null text has no words. ``doc_id`` and place in the text give
the order; rows that repeat a ``doc_id`` share its removed words. An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .recurring_text import CROWD, Unit, covered, repeated_windows, with_spans
from .text_arrays import prefix_hashes, ranges, span_hashes, split_words, text_slices

#: Words of the shortest passage that counts as repeated.
WINDOW = 20
#: Words of an anchor.
GRAM = 5
#: Bytes of text whose passages go into one automaton.
BLOCK_BYTES = 2 << 20
#: First code point given to a word: beyond the surrogates, which are no characters.
FIRST_CODE = 0xE000


def examine(samples: pa.Table, window: int):
    """Windows of the samples that also begin earlier, as runs of one."""
    (texts,) = text_slices(samples.to_batches(), limit=samples.nbytes)
    words = split_words(texts.data, texts.ends)
    raw = texts.data.tobytes()
    codes: dict[bytes, int] = {}
    symbols = np.fromiter(
        (codes.setdefault(raw[a:b], len(codes)) for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)), np.uint32, len(words.start)
    )
    characters = (symbols + FIRST_CODE).astype("<u4").tobytes().decode("utf-32-le")
    counts = np.maximum(np.diff(words.of) - window + 1, 0)
    start = ranges(words.of[:-1], counts)
    hashes = span_hashes(prefix_hashes(symbols), start, start + window)
    _, first, times = np.unique(hashes, return_index=True, return_counts=True)
    automaton = ahocorasick.Automaton()
    for number, place in enumerate(start[first[times > 1]].tolist()):
        automaton.add_word(characters[place : place + window], number)
    if not len(automaton):
        return
    automaton.make_automaton()
    hits = []
    for row, (a, b) in enumerate(zip(words.of[:-1].tolist(), words.of[1:].tolist(), strict=True)):
        hits.extend((number, row, end - window + 1 - a) for end, number in automaton.iter(characters, a, b))
    pattern, row, inside = np.array(hits, np.int64).reshape(-1, 3).T
    doc = texts.rows.column("doc_id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)[row]
    place = (texts.rows.column("anchor").to_numpy() - texts.rows.column("before").to_numpy())[row] + inside
    order = np.lexsort((place, doc, pattern))
    pattern, doc, place, row = pattern[order], doc[order], place[order], row[order]
    head = np.flatnonzero(np.r_[True, pattern[1:] != pattern[:-1]])
    owner = np.repeat(head, np.diff(np.r_[head, len(pattern)]))
    later = (doc != doc[owner]) | (place != place[owner])
    yield pa.record_batch([
        texts.rows.column("doc_id").take(pa.array(row[later])), pa.array(place[later].astype(np.int32)), pa.array(np.ones(later.sum(), np.int32)),
    ], names=["doc_id", "first", "windows"])


def _kept_words(window: int):
    def run(batches):
        for texts in text_slices(batches):
            words = split_words(texts.data, texts.ends)
            gone = covered(texts.rows, words.of, window)
            total = np.r_[0, np.cumsum(gone)][words.of]
            start, sizes = words.start[~gone], (words.end - words.start)[~gone]
            # Every kept word with the byte before the next one, which becomes a space.
            ends = np.cumsum(sizes + 1)
            data = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
            data[ranges(ends - sizes - 1, sizes)] = texts.data[ranges(start, sizes)]
            bounds = np.r_[0, ends][words.of - total]
            yield pa.record_batch([
                texts.rows.column("doc_id"), pa.array(np.diff(words.of)), pa.array(np.diff(total)),
                pa.array([hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()),
            ], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_repeated_phrases(documents: DataFrame, window: int = WINDOW, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """What is left of each document without runs of ``window`` words that began earlier.

    Returns ``doc_id, n_words, n_removed, kept_sha256``; the kept words are
    joined by one space. Passages are judged on the input.
    """
    spans = repeated_windows(documents, Unit(window, gram, words=True), partial(examine, window=window), keep_first=True, crowd=crowd, block=BLOCK_BYTES)
    return with_spans(documents, spans).mapInArrow(_kept_words(window), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def repeated_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages removed from every row of ``documents``."""
    return remove_repeated_phrases(read_table(spark, base_dir, "documents"))

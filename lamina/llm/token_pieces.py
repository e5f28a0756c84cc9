"""Documents as token ids, cut into pieces that fit a training sequence.

Words repeat, so a worker tokenises each distinct word once and remembers it for the tasks
that follow. A text may be cut
at white space, and between a plain letter or digit and a following mark: no token
of a tokenizer that splits there crosses such a place.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .text_arrays import SPACE, ranges, split_words, text_slices

#: Bytes of text whose words are looked up together.
SLICE_BYTES = 4 << 20
#: Distinct words that a worker remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
MARKS = np.isin(np.arange(256), list(b".,;:!?"))
PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
PIECES = "doc_id long, piece int, start long, length int, ids binary, block int, number long"


class KnownWords:
    """Token ids of the words seen so far, one after another."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, spans: pa.Array) -> np.ndarray:
        """Places of the spans; ``ends[p]`` to before ``ends[p + 1]`` are the ids of place p."""
        words = pc.ascii_rtrim_whitespace(spans.cast(pa.large_string()))
        if self.ignores_case:
            words = pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)
        words = words.dictionary_encode()
        return self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.places]
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            found = [e.ids for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
            self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32)]
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))]
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


@lru_cache(maxsize=1)
def known_words(tokenizer: str) -> KnownWords:
    return KnownWords(tokenizer)


def _token_ids(known: KnownWords, data: np.ndarray, ends: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by the id ``last``, and where each text begins among them."""
    words = split_words(data, ends, SPACE)
    starts = np.zeros(len(data) + 1, bool)
    starts[words.start] = True
    starts[1:-1] |= MARKS[data[1:]] & PLAIN[data[:-1]]
    # A word reaches to the next one; the white space between them has no tokens.
    start = np.flatnonzero(starts)
    of = np.searchsorted(start, ends)
    if len(start):
        offsets = np.r_[start, len(data)].astype(np.int64)
        spans = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        place = known.find(spans.dictionary)[spans.indices.to_numpy()]
        lengths = known.ends[place + 1] - known.ends[place]
        ids = known.ids[ranges(known.ends[place], lengths)]
        of = np.r_[0, np.cumsum(lengths)][of]
    else:
        ids = np.zeros(0, np.uint32)
    return np.insert(ids, of[1:], last).astype("<u4"), of + np.arange(len(of))


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, last: int) -> DataFrame:
    """``doc_id, piece, start, length, ids, block, number`` of all documents.

    ``tokenizer`` is the JSON text of a tokenizer. ``ids`` holds little-endian 32-bit
    numbers. The pieces of one length are numbered within each ``block``, the rows
    that one task read. A null text has only the id ``last``.
    """

    def run(batches):
        known, block, seen = known_words(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for texts in text_slices(batches, limit=SLICE_BYTES):
            ids, of = _token_ids(known, texts.data, texts.ends, last)
            sizes = np.diff(of)
            count = -(-sizes // capacity)
            doc, piece = np.repeat(np.arange(len(sizes)), count), ranges(np.zeros_like(count), count)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            number, total = np.empty_like(length), np.bincount(length, minlength=capacity + 1)
            number[order] = np.arange(len(order)) - (np.cumsum(total) - total)[length[order]]
            number += seen[length]
            seen += total
            # Pieces follow each other in the ids, so they need no copy.
            offsets = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
            yield pa.record_batch([
                texts.rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                pa.array(np.full(len(doc), block, np.int32)), pa.array(number),
            ], names=["doc_id", "piece", "start", "length", "ids", "block", "number"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)

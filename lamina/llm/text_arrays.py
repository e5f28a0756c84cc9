"""Texts of an Arrow batch as NumPy arrays of bytes, words and hashes.

All functions work on the UTF-8 bytes of many texts at once, so no Python code
runs per text or word. Hashes are polynomials modulo 2**64 over prefix sums:
the hash of any span costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
#: Bytes of a word that one polynomial covers.
WORD_BLOCK = 64
U64 = np.uint64

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """``data`` holds the bytes of all texts; text i is ``data[ends[i]:ends[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of rows with about ``limit`` bytes of text; a null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield Texts(batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last


@lru_cache(maxsize=None)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, U64), np.full(size, pow(BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    return _powers(max(SLICE_BYTES + 1, 1 << int(size - 1).bit_length()))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Running hash before each symbol and after the last."""
    out = np.zeros(len(symbols) + 1, U64)
    terms = symbols.astype(U64)
    terms += U64(1)
    terms *= powers(len(out))[0][: len(symbols)]
    np.cumsum(terms, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans from ``start`` to before ``end``: equal spans have equal hashes."""
    return (prefix[end] - prefix[start]) * powers(len(prefix))[1][: len(prefix)][start]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on all others."""
    x = values ^ (values >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Words(NamedTuple):
    """Byte spans of all words; text i has words ``of[i]`` to before ``of[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    of: np.ndarray


def split_words(data: np.ndarray, ends: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Runs of bytes that are no separators; no run crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = ends[(ends > 0) & (ends < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    start[cut] = end[cut] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    return Words(start, end, np.searchsorted(start, ends))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hash of each word. Polynomials modulo 2**64 fail on long periodic strings, so long words are hashed in blocks."""
    prefix, size = prefix_hashes(data), words.end - words.start
    if size.max(initial=0) <= WORD_BLOCK:
        return mixed(span_hashes(prefix, words.start, words.end))
    blocks = -(-size // WORD_BLOCK)
    nth, of = ranges(np.zeros_like(blocks), blocks), np.repeat(np.arange(len(size)), blocks)
    start = words.start[of] + nth * WORD_BLOCK
    hashes = mixed(span_hashes(prefix, start, np.minimum(start + WORD_BLOCK, words.end[of])) + nth.astype(U64) * U64(BASE))
    # The first block counts as it is, so that words of one block hash alike in any company.
    return np.add.reduceat(hashes, np.cumsum(blocks) - blocks)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, from its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= U64(BASE)
        out += hashes[k : k + n]
    return mixed(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]``, ``starts[i] + 1``, ... (``lengths[i]`` of them) for each i in turn."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))

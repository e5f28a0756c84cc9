"""Phrases whose words occur together more often than their parts would suggest.

Counting goes by direct addresses. The words of a block of text get ids by falling
frequency, and pairs of ids fall into square tiles: the few tiles that hold most pairs
are counted in a dense array, the others as sorted coordinates. Frequent pairs then get
ids by frequency themselves and pair up with the next word, and so on.

The counts of a block leave it as packed arrays, one for each bucket of phrases, and are
added up bucket by bucket. So Spark moves a few large rows instead of one per phrase, nearly
all of which are too rare to be kept.

A phrase can only be frequent if its parts are. A bit array of fixed size that holds the
frequent phrases of one length rules out most longer ones before they are shuffled. It may
let others pass, however full it is, but never holds a frequent one back.

Defined results: a null text is empty; a null language is ``und``; repeated rows count
again; an empty table has no phrases. Other columns are ignored.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .shared_tables import lookup, written
from .text_arrays import BASE, LOWER, U64, Texts, Words, mixed, split_words, text_slices, word_hashes

LEAST_COUNT = 10
MOST_WORDS = 3
#: A phrase goes if a longer one has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"

#: Bytes of text whose pairs are counted together.
BLOCK_BYTES = 3 << 20
#: A tile spans 2 to this power ids each way.
TILE_BITS = 10
#: Pairs from which a tile is counted in a dense array.
DENSE_PAIRS = 1 << 15
#: Bits of a filter, as a power of two.
FILTER_BITS = 26
#: Words of text for each bucket of phrases, and the most buckets, as powers of two.
BUCKET_WORDS_BITS = 20
MOST_BUCKETS_BITS = 16
#: Parts in which the phrases of a language are ranked before the final ranking.
RANK_PARTS = 64
KEY_BYTES = 8

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SEPARATORS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])
SCALE = 1_000_000


def _words(texts: Texts, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Words]:
    """Lower-case bytes, the hash of each word with its language, its piece, its text, and the words."""
    data = LOWER[texts.data]
    words = split_words(data, texts.ends, SEPARATORS)
    doc = np.repeat(np.arange(len(texts.rows)), np.diff(words.of))
    langs = texts.rows.column("lang").dictionary_encode()
    salts = np.array([zlib.crc32(f"{seed} {lang}".encode()) for lang in langs.dictionary.to_pylist()] or [0], U64)
    codes = mixed(word_hashes(data, words) + salts[langs.indices.to_numpy()][doc] * U64(BASE))
    piece = np.r_[0, np.cumsum(BREAKS[data])][words.start] + doc
    return data, codes, piece, doc, words


def _keys(codes: np.ndarray) -> pa.Array:
    """Keys of phrases: the hashes of their words, one after another."""
    size = codes.shape[1] * KEY_BYTES
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer((np.arange(len(codes) + 1) * size).astype(np.int32)), pa.py_buffer(codes.astype(">u8"))])


def _word_counts(seed: int):
    """Arrow function from ``text, lang`` to ``lang, word, key, n``."""

    def run(batches):
        for texts in text_slices(batches, limit=BLOCK_BYTES):
            data, codes, _, doc, words = _words(texts, seed)
            found, first, n = np.unique(codes, return_index=True, return_counts=True)
            text = data.tobytes()
            yield pa.record_batch([
                texts.rows.column("lang").take(pa.array(doc[first])),
                pa.array([text[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)], pa.binary()).cast(pa.string()),
                _keys(found[:, None]), pa.array(n),
            ], names=["lang", "word", "key", "n"])

    return run


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the values by falling frequency, and for each id where its value occurs first."""
    _, first, inverse, n = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[inverse], first[order]


def tile_counts(left: np.ndarray, right: np.ndarray, dense: int = DENSE_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs."""
    across = int(right.max(initial=0) >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * across + (right >> TILE_BITS)
    full = np.bincount(tile, minlength=1) >= dense
    sparse = ~full[tile]
    keys, n = np.unique((left[sparse] << 32) | right[sparse], return_counts=True)
    found = [(keys >> 32, keys & 0xFFFFFFFF, n)]
    low = (1 << TILE_BITS) - 1
    for t in np.flatnonzero(full):
        here = tile == t
        cells = np.bincount(((left[here] & low) << TILE_BITS) | (right[here] & low))
        cell = np.flatnonzero(cells)
        found.append((((t // across) << TILE_BITS) | (cell >> TILE_BITS), ((t % across) << TILE_BITS) | (cell & low), cells[cell]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _joined_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each phrase whose words are at the same place of all ``parts``."""
    return reduce(lambda done, part: mixed(done * U64(BASE) + part), parts)


def _phrase_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    n = max(0, len(codes) - size + 1)
    return _joined_hashes([codes[k : k + n] for k in range(size)])


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut at ``ends``."""
    width = values.itemsize * (values.size // max(1, len(values)))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _phrase_counts(size: int, frequent: np.ndarray, seed: int, bucket_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from ``text, lang`` to ``bucket, codes, n``: phrases whose parts pass the filter of frequent ones."""

    def run(batches):
        for texts in text_slices(batches, limit=BLOCK_BYTES):
            _, codes, piece, _, _ = _words(texts, seed)
            if len(codes) < size:
                continue
            passed = in_filter(frequent, _phrase_hashes(codes, size - 1))
            at = np.flatnonzero((piece[size - 1 :] == piece[: len(piece) - size + 1]) & passed[:-1] & passed[1:])
            if not len(at):
                continue
            words, word_at = ranked(codes)
            left, left_at = words[at], word_at
            for k in range(1, size - 1):
                left, first = ranked((left << 32) | words[at + k])
                left_at = at[first]
            a, b, n = tile_counts(left, words[at + size - 1])
            parts = [codes[left_at[a] + k] for k in range(size - 1)] + [codes[word_at[b]]]
            bucket = (_joined_hashes(parts) >> U64(64 - MOST_BUCKETS_BITS)).astype(np.uint16) >> (MOST_BUCKETS_BITS - bucket_bits)
            order = np.argsort(bucket, kind="stable")
            ends = np.r_[0, np.cumsum(np.bincount(bucket, minlength=1 << bucket_bits))]
            filled = np.flatnonzero(np.diff(ends))
            ends = np.r_[ends[filled], len(order)]
            yield pa.record_batch([
                pa.array(filled.astype(np.int32)), _packed(np.stack(parts, axis=1)[order], ends), _packed(n[order].astype(np.int64), ends)
            ], names=["bucket", "codes", "n"])

    return run


def _groups(ordered: Sequence[np.ndarray]) -> np.ndarray:
    """Where runs of equal rows start; a row has one value in each of the ``ordered`` arrays."""
    return np.flatnonzero(np.r_[True, reduce(np.logical_or, [x[1:] != x[:-1] for x in ordered])])


def bucket_totals(codes: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``codes`` whose ``n`` add up to at least ``least``, and these sums."""
    if len(codes):
        # Hashes rule out nearly all rows; phrases that share one by chance are told apart below.
        hashes = _joined_hashes(list(codes.T))
        order = np.argsort(hashes)
        start = _groups([hashes[order]])
        enough = np.add.reduceat(n[order], start) >= least
        rows = order[np.repeat(enough, np.diff(np.r_[start, len(order)]))]
        codes, n = codes[rows], n[rows]
    if not len(codes):
        return codes, n
    order = np.lexsort(codes.T)
    codes, n = codes[order], n[order]
    start = _groups(list(codes.T))
    total = np.add.reduceat(n, start)
    return codes[start][total >= least], total[total >= least]


def _frequent_phrases(size: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Arrow function from the rows of a bucket to ``key, a`` of its frequent phrases."""

    def run(bucket):
        codes, n = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), kind) for c, kind in (("codes", U64), ("n", np.int64)))
        codes, total = bucket_totals(codes.reshape(-1, size), n, least)
        return pa.table({"key": _keys(codes), "a": pa.array(total)})

    return run


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & U64((1 << FILTER_BITS) - 1)
    return (bits[(place >> U64(6)).astype(np.int64)] >> (place & U64(63))) & U64(1) > 0


def _filter(phrases: DataFrame, size: int) -> np.ndarray:
    """Bit array of fixed size that holds all ``phrases``."""

    def run(batches):
        for batch in batches:
            keys = b"".join(batch.column("key").to_pylist())
            codes = np.frombuffer(keys, ">u8").astype(U64)
            place = _phrase_hashes(codes, size)[::size] & U64((1 << FILTER_BITS) - 1)
            yield pa.record_batch([pa.array((place >> U64(6)).astype(np.int64)), pa.array((U64(1) << (place & U64(63))).view(np.int64))], names=["slot", "bits"])

    rows = phrases.select("key").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), U64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(U64)
    return bits


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """``lang, word, key, n`` of all words, with a seed that gives each its own key."""
    for seed in itertools.count():
        words = texts.mapInArrow(_word_counts(seed), "lang string, word string, key binary, n long")
        words = written(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("key").count().where("count > 1").isEmpty():
            return words, seed


def _scored(counts: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words with their text and their lowest-scoring cut."""
    left = known.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("left_phrase"), F.col("a").alias("l"))
    right = known.select(F.col("key").alias("right"), F.col("phrase").alias("right_phrase"), F.col("a").alias("r"))
    cuts = counts.withColumn("k", F.explode(F.array(*[F.lit(k) for k in range(1, size)])))
    cuts = cuts.withColumns({"left": F.expr(f"substring(key, 1, k * {KEY_BYTES})"), "right": F.expr(f"substring(key, k * {KEY_BYTES} + 1)")})
    wide = [F.col(c).cast("decimal(15,0)") for c in ("a", "a", "l", "r")]
    above, below = wide[0] * wide[1] * F.lit(SCALE).cast("decimal(7,0)"), wide[2] * wide[3]
    # Adaptive execution splits the rows of a word that very many phrases begin or end with.
    rows = cuts.join(left, "left").join(right, "right").withColumns({"above": above, "below": below}).withColumn("score", F.expr("above div below"))
    phrase = F.concat_ws(" ", "left_phrase", "right_phrase").alias("phrase")
    return rows.groupBy("key").agg(F.min(F.struct("score", "k", "l", "r", "lang", phrase, "a")).alias("best")).select(
        "key", F.lit(size).alias("size"), "best.lang", "best.phrase", "best.a", "best.l", "best.r", "best.score"
    )


def _covered(phrases: DataFrame, most: int) -> DataFrame:
    """``key, longer``: phrases inside longer ones, with the most occurrences of such a longer one."""
    inner = [(start, size) for size in range(2, most) for start in range(most - size + 1)]
    parts = F.array(*[
        F.when(F.col("size") >= start + size, F.expr(f"substring(key, {start * KEY_BYTES + 1}, {size * KEY_BYTES})")) for start, size in inner
    ])
    parts = phrases.where("size > 2").select(F.explode(parts).alias("part"), F.col("key").alias("whole"), "a").where("part is not null and part != whole")
    return parts.groupBy(F.col("part").alias("key")).agg(F.max("a").alias("longer"))


def collocations(
    documents: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, top: int = TOP, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``most_words`` words that occurs ``a`` times, at least
    ``least_count``, is cut in two where ``a * a / (l * r)`` is lowest, for ``l`` and
    ``r`` occurrences of the parts. ``score`` is that ratio in millionths, and ``n``
    counts all words of the language.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    words, seed = _vocabulary(texts)
    known = words.where(F.col("n") >= least_count).select("key", F.lit(1).alias("size"), "lang", F.col("word").alias("phrase"), F.col("n").alias("a"))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    bucket_bits = min(MOST_BUCKETS_BITS, max(6, (n_words >> BUCKET_WORDS_BITS).bit_length()))
    last, phrases = known, None
    for size in range(2, most_words + 1):
        counts = texts.mapInArrow(_phrase_counts(size, _filter(last, size - 1), seed, bucket_bits), "bucket int, codes binary, n binary")
        counts = written(counts.groupBy("bucket").applyInArrow(_frequent_phrases(size, least_count), "key binary, a long"), "phrase_counts")
        last = written(_scored(counts, lookup(known), size), "phrases")
        known = known.unionByName(last.select(known.columns))
        phrases = last if phrases is None else phrases.unionByName(last)

    kept = phrases.join(_covered(phrases, most_words), "key", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("key"), F.lit(RANK_PARTS))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranks = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranks.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of ``documents``."""
    return collocations(read_table(spark, base_dir, "documents"))

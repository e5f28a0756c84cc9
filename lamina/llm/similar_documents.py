"""Link documents with similar sets of word shingles, by filters under several token orders.

If two sets are similar enough, then under any order of all shingles the first
few of one set share a member with the first few of the other, and somewhat longer
beginnings share several. Two orders run across the cluster. Under the first, a
document that shares too few of its early shingles with any other is similar to
none and leaves. Under the second, rare shingles first, the documents left that
share an early shingle meet in the block of that shingle's smallest document. There
a bitmap of each set, about one bit per shingle, bounds how much two sets differ,
and only documents that it leaves in doubt are compared closer: two more orders
must agree before a pair is verified on the whole sets.

Equal sets are one class, and only its representative is compared with others. Pairs
that are already connected through others are not verified again, so large groups of
copies never turn into all their pairs.

Defined results: a null or empty text has an empty set and links with nothing.
``doc_id`` tells documents apart; rows that repeat one with the same text share its
component, and where the texts differ only one of them is compared with others. An
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .linked_groups import components
from .recurring_text import in_blocks
from .shared_tables import whole_row, written
from .text_arrays import LOWER, U64, Texts, gram_hashes, list_array, mixed, ranges, split_words, text_slices, word_hashes

#: Words in a shingle, and the least similarity of linked sets in percent.
SHINGLE, PERCENT = 4, 85
#: Under the first order, similar sets must share this percentage of the shingles that they have in common at least.
#: More shingles are counted for a higher one, and fewer documents stay.
AGREEMENT = 8
#: The frequency sketch has two to this power counters of fixed size, however large the corpus.
SKETCH_BITS = 20
SKETCH_PARTS = 64
#: Shingles that one side of a comparison task holds at most, on average.
TILE_SHINGLES = 1_000_000
BLOCK_BYTES = 4 << 20
#: Further global orders that a pair must pass: each is the order of hashes under another constant.
ORDERS = (U64(0x5851F42D4C957F2D), U64(0x14057B7EF767814F))


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z in lower case."""
    data = LOWER[texts.data]
    words = split_words(data, texts.ends)
    hashes = word_hashes(data, words)
    grams = gram_hashes(hashes, size)
    for a, b in zip(words.of[:-1].tolist(), words.of[1:].tolist(), strict=True):
        found = np.sort(grams[a : b - size + 1]) if b - a >= size else gram_hashes(hashes[a:b], b - a) if b > a else grams[:0]
        yield found[np.r_[True, found[1:] != found[:-1]]] if len(found) > 1 else found


def early(size: int, percent: int) -> int:
    """How many of the first shingles can hold the only ones shared with a similar set."""
    return size - -(-size * percent // 100) + 1 if size else 0


def agreement(size: int, percent: int) -> tuple[int, int]:
    """How many of the first shingles to count, and how many of these a set with a similar one can have alone.

    Two sets with c common shingles share at least k of them in their first ``size - c + k``.
    The similar set may be the smaller one, which counts fewer.
    """
    least = lambda n: -(-n * percent // 100)
    extra = lambda n: 1 + (least(n) - 1) * AGREEMENT // 100
    count = size - least(size) + extra(size)
    return (count, count - extra(max(least(size), 1))) if size else (0, 0)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of one to two bits per shingle; a bit tells whether an odd number of shingles fall on it."""
    bits = max(64, 1 << int(len(shingles)).bit_length())
    odd = np.bincount(shingles & U64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _identities(shingle: int, percent: int):
    """Size and two hashes of each set, and how many of its first shingles it may have alone."""

    def run(batches):
        for texts in text_slices(batches):
            sets = list(shingle_sets(texts, shingle))
            one = np.array([s.sum(dtype=U64) for s in sets], U64).view(np.int64)
            two = np.array([mixed(s).sum(dtype=U64) for s in sets], U64).view(np.int64)
            alone = pa.array([agreement(len(s), percent)[1] for s in sets], pa.int64())
            yield pa.record_batch(
                [texts.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(one), pa.array(two), alone],
                names=["doc_id", "size", "one", "two", "may_be_alone"],
            )

    return run


def _first_shingles(shingle: int, percent: int):
    """The first shingles of each set in the order of their hashes."""

    def run(batches):
        for texts in text_slices(batches):
            sets = [s[: agreement(len(s), percent)[0]] for s in shingle_sets(texts, shingle)]
            doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            yield pa.record_batch([pa.array(np.concatenate(sets).view(np.int64)), texts.rows.column("doc_id").take(pa.array(doc))], names=["shingle", "doc_id"])

    return run


def _with_relatives(texts: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The texts of representatives that share enough of their first shingles with other documents.

    Copies share all of theirs, so the representative of several documents always stays.
    """
    first = texts.mapInArrow(_first_shingles(shingle, percent), "shingle long, doc_id long")
    alone = first.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
    alone = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    # Rows that repeat an id are counted together, so they stay too.
    documents = members.where("size > 0 AND doc_id = class_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("may_be_alone").alias("may_be_alone"))
    kept = documents.join(alone, "doc_id", "left").where("rows > 1 OR alone IS NULL OR alone <= may_be_alone")
    return texts.join(written(kept.select("doc_id"), "related_ids"), "doc_id", "left_semi")


PROFILE = "doc_id long, size long, bits binary, part int, counts binary"


def _profiles(shingle: int):
    """Size and bitmap of each set; at the end of a task, its part of the frequency sketch."""

    def run(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for texts in text_slices(batches):
            sets = list(shingle_sets(texts, shingle))
            counts += np.bincount(np.concatenate(sets) >> U64(64 - SKETCH_BITS), minlength=len(counts))
            n, bits = len(sets), [parity_bits(s).tobytes() for s in sets]
            yield pa.record_batch(
                [texts.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(bits, pa.binary()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "size", "bits", "part", "counts"],
            )
        if counts.any():
            parts = [x.tobytes() for x in np.split(counts, SKETCH_PARTS)]
            none = pa.nulls(SKETCH_PARTS, pa.int64())
            yield pa.record_batch(
                [none, none, pa.nulls(SKETCH_PARTS, pa.binary()), pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())],
                names=["doc_id", "size", "bits", "part", "counts"],
            )

    return run


def _add_up(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    if sums:
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "counts"])


def frequency_levels(profiles: DataFrame) -> np.ndarray:
    """For each leading hash, how far its count over all documents stands out: 0 for rare shingles.

    The driver receives one array of fixed size. It only sets the order of
    shingles, and any order gives the same links.
    """
    rows = profiles.where("part IS NOT NULL").select("part", "counts").repartition("part").mapInArrow(_add_up, "part int, counts binary").collect()
    if not rows:
        return np.zeros(1 << SKETCH_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)])
    excess = np.maximum(counts / (counts.mean() + 16) - 1, 1)
    return np.minimum(np.log2(excess) * 4, 63).astype(np.uint8)


def _early_shingles(shingle: int, percent: int, levels):
    """The early shingles of each set, with the set's band: sizes of similar sets lie in one band or two adjoining ones."""
    # Slightly wider bands than need be, so that rounding cannot put similar sizes two bands apart.
    width = np.log(100 / percent) * (1 + 1e-9) if percent < 100 else 1.0

    def run(batches):
        level = levels.value
        for texts in text_slices(batches):
            sets, sizes = [], []
            for s in shingle_sets(texts, shingle):
                sizes.append(max(len(s), 1))
                order = (level[s >> U64(64 - SKETCH_BITS)].astype(U64) << U64(58)) | (s & U64((1 << 58) - 1))
                count = early(len(s), percent)
                sets.append(s[np.argpartition(order, count - 1)[:count]] if 0 < count < len(s) else s)
            doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            band = (np.log(sizes) / width).astype(np.int32) % 64
            yield pa.record_batch([
                pa.array(np.concatenate(sets).view(np.int64)), texts.rows.column("doc_id").take(pa.array(doc)), pa.array(band[doc]),
            ], names=["shingle", "doc_id", "band"])

    return run


def doubtful_groups(sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """A number for each set; similar sets have the same one.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    A longer bitmap is folded to the length of a shorter one.
    """
    group, length = np.arange(len(sizes)), np.array([len(b) for b in bits])
    for size in np.unique(length):
        own, longer = np.flatnonzero(length == size), np.flatnonzero(length == 2 * size)
        rows = np.r_[own, longer]
        maps = np.frombuffer(b"".join(bits[k] for k in own), U64).reshape(len(own), size // 8)
        halves = np.frombuffer(b"".join(bits[k] for k in longer), U64).reshape(len(longer), 2, size // 8)
        maps = np.concatenate([maps, halves[:, 0] ^ halves[:, 1]])
        for i in range(len(own)):
            rest = np.flatnonzero(group[rows[i + 1 :]] != group[rows[i]]) + i + 1
            a, b = sizes[rows[i]], sizes[rows[rest]]
            rest = rest[np.minimum(a, b) * 100 >= np.maximum(a, b) * percent]
            apart = np.bitwise_count(maps[rest] ^ maps[i]).sum(axis=1, dtype=np.int64)
            close = rows[rest[apart * (100 + percent) <= (a + sizes[rows[rest]]) * (100 - percent)]]
            if len(close):
                group[np.isin(group, group[close])] = group[rows[i]]
    return group


def _doubtful(table: pa.Table, percent: int):
    """The documents of each tile that may link different roots there, by a number for each group of them."""
    tile, ids, roots = (table.column(name).to_numpy() for name in ("tile", "doc_id", "root"))
    sizes, bits = table.column("size").to_numpy(), table.column("bits").to_pylist()
    heads = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    tiles, docs = [], []
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(tile)], strict=True):
        group = doubtful_groups(sizes[a:b], bits[a:b], percent)
        least = np.full(b - a, np.iinfo(np.int64).max)
        most = np.full(b - a, np.iinfo(np.int64).min)
        np.minimum.at(least, group, roots[a:b])
        np.maximum.at(most, group, roots[a:b])
        several = np.flatnonzero((least < most)[group])
        tiles.append(mixed(tile[a].view(U64) + mixed(group[several].astype(U64) + U64(1))).view(np.int64))
        docs.append(ids[a:b][several])
    yield pa.record_batch([pa.array(np.concatenate(tiles)), pa.array(np.concatenate(docs))], names=["tile", "doc_id"])


def _sets_by_tile(shingle: int):
    def run(batches):
        for texts in text_slices(batches):
            sets = list(shingle_sets(texts, shingle))
            tiles = texts.rows.column("tiles")
            doc = np.repeat(np.arange(len(sets)), tiles.value_lengths().to_numpy(zero_copy_only=False))
            sizes = np.array([len(s) for s in sets])[doc]
            # A document in many tiles is written once for each, a slice of them at a time.
            for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(np.cumsum(sizes) // (1 << 20))) + 1):
                if len(part):
                    values = np.concatenate([sets[d] for d in doc[part]]).view(np.int64)
                    yield pa.record_batch([
                        tiles.flatten().take(pa.array(part)), texts.rows.column("doc_id").take(pa.array(doc[part])),
                        list_array(values, np.r_[0, np.cumsum(sizes[part])], pa.int64()),
                    ], names=["tile", "doc_id", "shingles"])

    return run


def _first_in_order(tokens: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int, constant: np.uint64) -> np.ndarray:
    """Positions of the shingles that come early in their set under one order."""
    order = np.lexsort((mixed(tokens ^ constant), owner))
    count = np.array([early(int(n), percent) for n in sizes])
    return order[ranges(np.cumsum(sizes) - sizes, count)]


class _Postings:
    """Which sets hold each shingle of a tile."""

    def __init__(self, codes: np.ndarray, owner: np.ndarray, n_codes: int):
        order = np.argsort(codes, kind="stable")
        self.owner, self.of = owner[order], np.r_[0, np.cumsum(np.bincount(codes, minlength=n_codes))]

    def count(self, codes: np.ndarray, n_sets: int) -> np.ndarray:
        """For each set, how many of the given shingles it holds."""
        return np.bincount(self.owner[ranges(self.of[codes], self.of[codes + 1] - self.of[codes])], minlength=n_sets)


def _links(table: pa.Table, percent: int):
    """Links that connect all similar sets of each tile, without those that only close a circle."""
    tile, lists = table.column("tile").to_numpy(), table.column("shingles").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ids, values = table.column("doc_id").to_numpy(), lists.flatten().to_numpy().view(U64)
    ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
    heads = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    found = []
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(tile)], strict=True):
        if b - a > 1:
            found += [(ids[a + i], ids[a + j]) for i, j in linked_sets(values[ends[a] : ends[b]], np.diff(ends[a : b + 1]), percent)]
    one, two = np.array(found, np.int64).reshape(-1, 2).T
    yield pa.record_batch([pa.array(one), pa.array(two)], names=["a", "b"])


def linked_sets(tokens: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets, from their concatenated members."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, codes = np.unique(tokens, return_inverse=True)
    n_codes, ends = int(codes.max()) + 1, np.r_[0, np.cumsum(sizes)]
    everything, filters = _Postings(codes, owner, n_codes), []
    if n > 2:
        for constant in ORDERS:
            first = _first_in_order(tokens, owner, sizes, percent, constant)
            filters.append((_Postings(codes[first], owner[first], n_codes), codes[first], np.r_[0, np.cumsum(np.bincount(owner[first], minlength=n))]))
    group, links = np.arange(n), []
    for i in range(n - 1):
        # Sizes must fit, and pairs that are connected already need no look.
        open_ = (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent)
        open_[:i] = False
        for postings, firsts, of in filters:
            if open_.any():
                open_ &= postings.count(firsts[of[i] : of[i + 1]], n) > 0
        if not open_.any():
            continue
        shared = everything.count(codes[ends[i] : ends[i + 1]], n)
        for j in np.flatnonzero(open_ & (shared * 100 >= (sizes + sizes[i] - shared) * percent)).tolist():
            if group[i] != group[j]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _connect(tiles: DataFrame, bitmaps: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar documents of each tile (``tile, doc_id, size, root``)."""
    near = tiles.join(bitmaps, "doc_id").repartition("tile").sortWithinPartitions("tile", "doc_id")
    near = written(near.mapInArrow(in_blocks(partial(_doubtful, percent=percent), BLOCK_BYTES, "tile"), "tile long, doc_id long"), "shingle_tiles")
    wanted = near.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("tile").alias("tiles"))
    sets = texts.join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "tiles").mapInArrow(
        _sets_by_tile(shingle), "tile long, doc_id long, shingles array<long>"
    ).repartition("tile").sortWithinPartitions("tile", "doc_id")
    return written(sets.mapInArrow(in_blocks(partial(_links, percent=percent), BLOCK_BYTES, "tile"), "a long, b long"), "shingle_links")


def _tile(*place) -> Column:
    return F.xxhash64("leader", *place)


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _connect_blocks(blocks: DataFrame, bitmaps: DataFrame, texts: DataFrame, shingle: int, percent: int, tile_shingles: int) -> DataFrame:
    """Links that connect all similar documents of each block (``leader, doc_id, size``).

    A large block is dealt into parts. First each part is searched together with
    the block's first document, which connects most of a group of near copies. Only
    documents that are still apart from it are then compared with all
    parts, so a large group is not compared with itself part by part.
    """
    parts = F.ceil(F.sum("size") / tile_shingles).cast("int")
    part_of = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    counts = written(blocks.groupBy("leader").agg(
        parts.alias("parts"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    ).where("first < last").drop("last"), "block_parts")
    blocks = blocks.join(counts, "leader").withColumn("part", part_of("parts"))
    tiles = F.when(F.col("doc_id") == F.col("first"), F.transform(_numbers("parts"), lambda k: _tile(k))).otherwise(F.array(_tile("part")))
    links = _connect(blocks.select("doc_id", "size", F.col("doc_id").alias("root"), F.explode(tiles).alias("tile")), bitmaps, texts, shingle, percent)

    if counts.where("parts > 1").isEmpty():
        return links
    roots = components(links)
    wide = blocks.where("parts > 1").join(roots, F.col("doc_id") == F.col("id"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("id")
    firsts = wide.where("doc_id = first").select("leader", F.col("root").alias("main"))
    wide = written(wide.join(firsts, "leader").withColumn("apart", F.col("root") != F.col("main")), "wide_blocks")
    apart = written(wide.where("apart").groupBy("leader").agg(parts.alias("apart_parts")), "apart_parts")
    if apart.isEmpty():
        return links
    everyone = F.transform(_numbers("apart_parts"), lambda k: _tile(k, "part"))
    against_all = F.transform(_numbers("parts"), lambda k: _tile(part_of("apart_parts"), k))
    tiles = F.array_distinct(F.when(F.col("apart"), F.concat(everyone, against_all)).otherwise(everyone))
    rest = wide.join(apart, "leader").select("doc_id", "size", "root", F.explode(tiles).alias("tile"))
    return links.union(_connect(rest, bitmaps, texts, shingle, percent))


def similar_groups(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links of similar documents reach.

    Two documents link when they share at least ``percent`` in a hundred of
    all their distinct runs of ``shingle`` words.
    """
    spark, texts = documents.sparkSession, documents.select("doc_id", "text")
    sets = written(texts.mapInArrow(_identities(shingle, percent), "doc_id long, size long, one long, two long, may_be_alone long"), "shingle_sets")
    classes = sets.groupBy("size", "one", "two").agg(F.min("doc_id").alias("class_id"))
    class_id = F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id")
    members = written(sets.join(classes, ["size", "one", "two"]).select("doc_id", "size", "may_be_alone", class_id), "shingle_classes")

    texts = written(_with_relatives(texts, members, shingle, percent), "related_texts")
    profiles = written(texts.mapInArrow(_profiles(shingle), PROFILE), "shingle_profiles")
    levels = spark.sparkContext.broadcast(frequency_levels(profiles))
    profiles = written(profiles.where("part IS NULL").groupBy("doc_id").agg(F.first("size").alias("size"), F.first("bits").alias("bits")), "shingle_bitmaps")
    shingles = texts.mapInArrow(_early_shingles(shingle, percent, levels), "shingle long, doc_id long, band int")
    leaders = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.expr("bit_or(shiftleft(1L, band)) AS bands"), F.count(F.lit(1)).alias("n")
    ).where("leader < last").select("shingle", "leader", "bands", F.expr("bit_count(bands) < n AS shared_band"))
    # A document whose size is unlike that of all others with the shingle need not meet them.
    fits = F.expr("shared_band OR bands & (shiftleft(1L, (band + 1) % 64) | shiftleft(1L, (band + 63) % 64)) != 0")
    meetings = shingles.join(leaders, "shingle").where(fits).select("leader", "doc_id").repartition("doc_id").distinct()
    blocks = written(meetings.join(profiles.select("doc_id", "size"), "doc_id").select("leader", "doc_id", "size"), "shingle_blocks")
    roots = components(_connect_blocks(blocks, profiles.select("doc_id", "bits"), texts, shingle, percent, tile_shingles))
    return members.join(roots, F.col("class_id") == F.col("id"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "class_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, **limits) -> DataFrame:
    """The rows of ``documents`` whose id is the smallest of its group, with their columns."""
    kept = similar_groups(documents, **limits).where("NOT doc_id <=> component_id").select(F.col("doc_id").alias("dropped_id"))
    rows = documents.select(whole_row(), F.col("doc_id").alias("id"))
    return rows.join(kept, F.col("id").eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents over every row of ``documents``."""
    return similar_groups(read_table(spark, base_dir, "documents"))

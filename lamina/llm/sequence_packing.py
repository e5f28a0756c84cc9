"""Pack documents into as few training sequences as possible.

Only the lengths of pieces matter for a packing, and there are no more of them than a
sequence has tokens. So the driver plans with counts by length, however many documents
there are, and every piece finds its place from its number among those of its length.

The plan first reduces the problem by dominance, after Martello and Toth: it fixes a set
of pieces for a sequence for good if any other set with the same longest piece could be
exchanged for it without needing more sequences. Best fit, longest first, packs the rest.

Defined results: a null text has only the closing token; repeated rows are packed as
documents of their own; an empty table has no sequences; other columns are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .shared_tables import written
from .token_pieces import token_pieces

#: Tokens of a sequence.
CAPACITY = 4096
#: Token that closes every document.
LAST_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


class Shelf(NamedTuple):
    """Equal sequences, numbered from ``first``, that are filled up to ``used``."""

    first: int
    count: int
    used: int


class Share(NamedTuple):
    """Pieces of one length from number ``start`` on: ``each`` of them go to every sequence from ``first``, at ``offset``."""

    length: int
    start: int
    each: int
    first: int
    offset: int


class Packing:
    """Places for pieces that are known only by their counts: ``counts[n]`` pieces have n tokens."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.left, self.taken = capacity, counts.astype(np.int64), np.zeros_like(counts, np.int64)
        self.sequences, self.shares = 0, []
        self.reduce()
        self.best_fit()

    def _take(self, shelf: Shelf, length: int, each: int) -> Shelf:
        """Put ``each`` pieces of a length into every sequence of the shelf."""
        self.shares.append(Share(length, int(self.taken[length]), each, shelf.first, shelf.used))
        self.taken[length] += each * shelf.count
        self.left[length] -= each * shelf.count
        return shelf._replace(used=shelf.used + each * length)

    def _open(self, count: int) -> Shelf:
        self.sequences += count
        return Shelf(self.sequences - count, count, 0)

    def _smallest(self, above: int, without: int, n: int) -> list[int]:
        """The ``n`` shortest remaining pieces longer than ``above``, one piece of length ``without`` left out."""
        found = []
        for length in np.flatnonzero(self.left[above + 1 :])[: n + 1] + above + 1:
            found += [int(length)] * min(n, int(self.left[length]) - (length == without))
        return found[:n]

    def _largest(self, room: int, without: list[int]) -> int:
        """The longest remaining piece that fits ``room`` besides those in ``without``; 0 if there is none."""
        for length in np.flatnonzero(self.left[: room + 1])[::-1]:
            if self.left[length] > without.count(length):
                return int(length)
        return 0

    def _best_pair(self, room: int, longest: int) -> int:
        """The most that two remaining pieces besides ``longest`` fill of ``room``."""
        free = self.left[: room + 1].copy()
        if longest <= room:
            free[longest] -= 1
        lengths = np.flatnonzero(free > 0)
        partner = np.searchsorted(lengths, room - lengths, "right") - 1
        real = (partner >= 0) & ((lengths[partner] != lengths) | (free[lengths] > 1))
        lower = partner - 1
        real_lower = ~real & (lower >= 0)
        return int(max((lengths + lengths[partner])[real].max(initial=0), (lengths + lengths[lower])[real_lower].max(initial=0)))

    def _dominant(self, longest: int) -> list[int] | None:
        """Companions of the longest piece that no other choice can beat, or None if that is not certain."""
        room = self.capacity - longest
        companion = self._largest(room, [longest])
        if not companion or companion == room:
            return [companion] if companion else []
        shortest = self._smallest(0, longest, 3)
        if len(shortest) < 2 or sum(shortest[:2]) > room:
            return [companion]
        if len(shortest) == 3 and sum(shortest) <= room:
            return None
        # At most two more pieces fit. One piece is enough if it is as long as any two together.
        if companion >= self._best_pair(room, longest):
            return [companion]
        second = self._largest(room - companion, [longest, companion])
        if second and sum((self._smallest(second, longest, 2) + [room, room])[:2]) > room:
            return [companion, second]
        return None

    def reduce(self) -> None:
        """Fix dominating sets, longest pieces first."""
        for longest in range(self.capacity, 0, -1):
            while self.left[longest] and (companions := self._dominant(longest)) is not None:
                pieces = defaultdict(int)
                for length in [longest, *companions]:
                    pieces[length] += 1
                # While all these lengths last, fewer other pieces remain, so the same set stays dominant.
                shelf = self._open(min(int(self.left[length]) // n for length, n in pieces.items()))
                for length, n in pieces.items():
                    shelf = self._take(shelf, length, n)

    def best_fit(self) -> None:
        """Fill the fullest sequence that has room, for pieces of falling length."""
        shelves: dict[int, list[Shelf]] = defaultdict(list)
        rooms = np.zeros(self.capacity + 1, np.int64)

        def put(shelf: Shelf) -> None:
            room = self.capacity - shelf.used
            if shelf.count and room:
                shelves[room].append(shelf)
                rooms[room] += 1

        for length in np.flatnonzero(self.left)[::-1]:
            length = int(length)
            for room in np.flatnonzero(rooms[length:]) + length:
                each = int(room) // length
                while self.left[length] and shelves[room]:
                    shelf = shelves[room].pop()
                    rooms[room] -= 1
                    full = min(shelf.count, int(self.left[length]) // each)
                    put(self._take(shelf._replace(count=full), length, each)) if full else None
                    first, rest = shelf.first + full, shelf.count - full
                    if rest and self.left[length]:
                        put(self._take(Shelf(first, 1, shelf.used), length, int(self.left[length])))
                        first, rest = first + 1, rest - 1
                    put(Shelf(first, rest, shelf.used))
                if not self.left[length]:
                    break
            each = self.capacity // length
            if full := int(self.left[length]) // each:
                put(self._take(self._open(full), length, each))
            if self.left[length]:
                put(self._take(self._open(1), length, int(self.left[length])))


def _placed(shares: list[Share]):
    """Arrow function that turns the number of a piece among those of its length into its place."""
    length, start, each, first, offset = np.array(sorted(shares), np.int64).reshape(-1, 5).T
    keys = (length << 44) | start

    def run(batches):
        for rows in batches:
            size, number = rows.column("length").to_numpy().astype(np.int64), rows.column("number").to_numpy()
            share = np.searchsorted(keys, (size << 44) | number, "right") - 1
            nth = number - start[share]
            columns = {name: rows.column(name) for name in rows.schema.names if name != "number"}
            columns |= {"sequence_id": pa.array(first[share] + nth // each[share]), "offset": pa.array(offset[share] + nth % each[share] * size)}
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return run


def packed_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The place of each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``pieces`` is a stored table as ``token_pieces`` makes it. At most ``capacity`` counts reach the driver.
    """
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "block", "number")
    blocks = written(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = slim.join(before, ["length", "block"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    return numbered.mapInArrow(
        _placed(Packing(counts, capacity).shares),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def training_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids``: the packed sequences themselves; ids are little-endian 32-bit numbers."""
    parts = pieces.select("doc_id", "piece", "ids").join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    return parts.groupBy("sequence_id").agg(sorted_parts).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda done, more: F.concat(done, more)).alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all pieces of ``documents``, tokenised with the file in ``tokenizer_dir`` (or ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = token_pieces(read_table(spark, base_dir, "documents"), tokenizer, CAPACITY, LAST_ID)
    return packed_pieces(written(pieces, "token_pieces"))

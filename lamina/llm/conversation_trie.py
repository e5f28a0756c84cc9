"""The prefix trie of conversations: how many share their first turns, and what sharing them saves.

Identical conversations collapse into one weighted sequence first, so however many
copies there are, only one spells out its prefixes. Sequences that are no proper
prefix of another are the leaves. Weighted prefixes then add up to the nodes.

No step gathers a conversation, a node or a group of copies in one task: a long
conversation spreads over several parts, whose totals are carried on, and lists of
members are hashed in blocks of ids.

Defined results: a null role or text is empty, turns without a number come first, and
turns that share a number are ordered by role, the first letters and a hash of the text.
An empty table has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared_tables import written

#: Letters of a text that order turns of the same number.
ORDER_LETTERS = 32
#: Members are joined in blocks of 2 to this power ids.
BLOCK_BITS = 16
#: A node: its depth, and two independent hashes of all turns down to it.
NODE = ["depth", "one", "two"]
PARENT = ["parent_depth", "parent_one", "parent_two"]

Total = tuple[Callable[[Column], Column], Callable[[Column, Column], Column], Column]


def _running(rows: DataFrame, order: str, totals: dict[str, Total]) -> DataFrame:
    """``rows`` with running totals over each conversation.

    Each total has an aggregate, a function that adds two of its results, and a column.
    Only a conversation that continues from one part to the next carries totals on,
    so there are fewer rows to broadcast than parts.
    """
    here = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[total(column).alias(name) for name, (total, _, column) in totals.items()])
    carried = parts.select(
        F.col("conv_id").alias("of"), F.col("part").alias("in"), *[total(F.col(name)).over(earlier).alias(f"carried_{name}") for name, (total, _, _) in totals.items()]
    ).where(F.col(f"carried_{next(iter(totals))}").isNotNull())
    within = rows.select("*", *[total(column).over(here).alias(f"within_{name}") for name, (total, _, column) in totals.items()])
    joined = within.join(F.broadcast(carried), (F.col("conv_id") == F.col("of")) & (F.col("part") == F.col("in")), "left")
    return joined.select(*rows.columns, *[
        F.coalesce(add(F.col(f"within_{name}"), F.col(f"carried_{name}")), F.col(f"within_{name}")).alias(name) for name, (_, add, _) in totals.items()
    ])


def _turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, depth, one, two, chars``: every turn with its place, hashes of turn and place, and length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, ORDER_LETTERS).alias("head"),
        F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit("second"), role, text).alias("second"), F.length(text).cast("long").alias("chars"),
    )
    order = ["conv_id", "turn", "role", "head", "first"]
    # After a sort by range, these ids grow from turn to turn: the part in the upper bits, the row below.
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.monotonically_increasing_id().alias("at"), "first", "second", "chars")
    dealt = written(dealt.withColumn("part", F.shiftright("at", 33)), "conversation_turns")
    placed = _running(dealt, "at", {"depth": (F.sum, lambda a, b: a + b, F.lit(1))})
    return placed.select(
        "conv_id", "part", "depth", F.xxhash64("depth", "first", "second").alias("one"), F.xxhash64("second", "first", "depth").alias("two"), "chars"
    )


def _hashed_members(batches):
    """SHA-256 of each node's members, which arrive in order as blocks of joined ids."""
    node, digest, rows = None, None, []

    def ended():
        return [*node, digest.hexdigest()]

    def batch(rows):
        return pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names=[*NODE, "ends_sha256"])

    for block in batches:
        columns = [block.column(name).to_pylist() for name in [*NODE, "ids"]]
        for *key, ids in zip(*columns, strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    rows.append(ended())
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if rows:
            yield batch(rows)
            rows = []
    if node:
        yield batch([ended()])


def _member_hashes(wholes: DataFrame) -> DataFrame:
    """``depth, one, two, ends_sha256`` of each whole sequence: its conversations in ascending order, joined by commas."""
    blocks = wholes.groupBy(*NODE, F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(
        _hashed_members, "depth long, one long, two long, ends_sha256 string"
    )


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns.

    ``conversations`` has ``conv_id, turn, role, text``; ``ids`` may name further
    conversations, which have no turns. Returns

    * ``conv_id`` (the smallest of the node's conversations), ``depth``, ``parent_conv_id``
    * ``n_convs, n_children``, and ``n_leaves``, the nodes without children at or below this one
    * ``saved_tokens``: letters that need not be read again where conversations share turns at or below this node
    * ``ends_sha256``: hash of the conversations that end here
    """
    spelled = written(_turns(conversations), "conversation_steps")
    members = spelled.select("conv_id")
    roots = (members.union(ids.select("conv_id")) if ids is not None else members).distinct()
    roots = written(roots.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "one", "two", "chars")]), "conversation_roots")

    # Whole sequences: exclusive or adds up the hashes of turns in any order.
    wholes = written(spelled.drop("part").unionByName(roots).groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.sum("chars").alias("total")
    ), "conversation_wholes")
    sequences = written(wholes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.min("total").alias("total")
    ), "conversation_sequences")

    xor = Column.bitwiseXOR
    steps = spelled.join(sequences.select("conv_id"), "conv_id", "left_semi").withColumnsRenamed({"one": "step_one", "two": "step_two"})
    running = _running(steps, "depth", {
        "one": (F.bit_xor, xor, F.col("step_one")), "two": (F.bit_xor, xor, F.col("step_two")), "through": (F.sum, lambda a, b: a + b, F.col("chars")),
    }).select(
        "conv_id", *NODE, (F.col("through") - F.col("chars")).alias("before"),
        (F.col("depth") - 1).alias("parent_depth"), xor(F.col("one"), F.col("step_one")).alias("parent_one"), xor(F.col("two"), F.col("step_two")).alias("parent_two"),
    )
    starts = roots.join(sequences.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", *NODE, F.col("chars").alias("before"), *[F.lit(None).cast("long").alias(c) for c in PARENT]
    )
    prefixes = written(running.unionByName(starts), "conversation_prefixes")

    inner = prefixes.where("parent_depth is not null").select(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)]).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = written(prefixes.join(
        sequences.select("conv_id", "weight", "total").join(leaves, "conv_id", "left"), "conv_id"
    ), "conversation_weighted")
    nodes = written(weighted.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min_by("before", "conv_id").alias("before"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"), F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("read"), *[F.min(p).alias(p) for p in PARENT],
    ), "conversation_nodes")

    # Each node's text is needed once. It counts for the smallest conversation through the node, whose
    # nodes are all those below its first one, so the text below any node adds up without visiting it.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    needed = weighted.join(owned, "conv_id").groupBy(*NODE).agg(F.sum(F.col("total") - F.greatest("before", "owned_from")).alias("needed"))
    children = nodes.where("parent_depth is not null").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE, strict=True)], "n_children")
    parents = nodes.select(*[F.col(n).alias(p) for p, n in zip(PARENT, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(needed, NODE).join(children, NODE, "left").join(_member_hashes(wholes), NODE, "left").join(parents, PARENT, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
            (F.col("read") - F.col("needed")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

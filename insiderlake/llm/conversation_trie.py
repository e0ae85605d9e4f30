"""Trie of conversations that begin with the same turns, built shard by shard.

1. A conversation becomes its path: one fixed-size symbol per turn, so that
   paths sort like the nodes of their trie, each node before its children.
2. Paths are dealt into ranges.  The paths at the borders of the ranges, the
   splitters, form a small trie, the skeleton: only its nodes can have members
   in several ranges.  It is broadcast in its compact form, as the number of
   turns that the two paths at each border share.
3. Every range is sorted and finishes all its other nodes by itself.  Of the
   skeleton's nodes it gives partial counts.
4. The partial counts are summed by node and handed up the skeleton.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from insiderlake.llm.store import stored
from insiderlake.operators.joins import bounded_broadcast

DIGEST = 16  # bytes of a symbol that tell turns apart
SYMBOL = DIGEST + 4  # the rest holds the number of code points of the turn's text
# Bytes of paths in one range, each path counted with one symbol more.  A task
# holds one range in memory, with some hundred bytes per symbol.
RANGE_BYTES = 8_000_000

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("range long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long, ends string, ends_sha256 string")
SKELETON = "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_symbol(role: Column, text: Column) -> Column:
    """A turn's symbol in hexadecimal digits; a null role or text counts as an empty one."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(said, 256), 1, 2 * DIGEST), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, the symbols of its turns in order.

    Only symbols are shuffled, never texts.
    """
    symbols = turns.select("conv_id", F.struct("turn", turn_symbol(F.col("role"), F.col("text")).alias("symbol")).alias("said"))
    if conversations is not None:
        symbols = symbols.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("said")), lambda s: s["symbol"])
    return symbols.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that both paths begin with."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // SYMBOL
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // SYMBOL


def range_borders(paths: DataFrame) -> DataFrame:
    """For each ``range``, how many turns its first and its last path share with the range before and after (-1: no such range)."""

    @F.arrow_udf("bigint")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if None in pair else shared_turns(*pair) for pair in zip(a.to_pylist(), b.to_pylist())], pa.int64())

    ends = paths.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row per range passes through this window.
    order = Window.orderBy("range")
    beside = ends.select("range", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    return beside.select("range", shared("before", "first").alias("with_before"), shared("last", "after").alias("with_after"))


def path_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on a path, from the root down to ``depth``."""
    keys = [b""]
    for d in range(depth):
        keys.append(xxh3_128_digest(keys[-1] + path[d * SYMBOL:(d + 1) * SYMBOL]))
    return keys


def finish_range(table: pa.Table) -> pa.Table:
    """The nodes of one range of paths; those of the skeleton have a ``key`` and partial counts."""
    table = table.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths = table["path"].to_pylist()
    with_before, with_after = table["with_before"][0].as_py(), table["with_after"][0].as_py()
    parent, depth, chars, ends = [0], [0], [0], [[]]
    open_nodes, before = [0], b""  # the nodes on the path last seen
    for path, conversation in zip(paths, table["conv_id"].to_pylist()):
        shared = shared_turns(before, path)
        del open_nodes[shared + 1:]
        for d in range(shared, len(path) // SYMBOL):
            parent.append(open_nodes[-1])
            depth.append(d + 1)
            chars.append(int.from_bytes(path[d * SYMBOL + DIGEST:(d + 1) * SYMBOL], "big"))
            ends.append([])
            open_nodes.append(len(parent) - 1)
        ends[open_nodes[-1]].append(conversation)
        before = path

    # The first path opened the nodes 0, 1, 2, ...; the last one left its nodes open.
    keys = dict(enumerate(path_keys(paths[0], with_before))) if with_before >= 0 else {}
    if with_after >= 0:
        keys |= zip(open_nodes, path_keys(paths[-1], with_after))
    first = [min(e, default=None) for e in ends]
    members = [len(e) for e in ends]
    children, leaves, saved = ([0] * len(parent) for _ in range(3))
    for i in range(len(parent) - 1, -1, -1):  # children come after their parents
        if i not in keys:
            leaves[i] = leaves[i] or 1
            saved[i] += (members[i] - 1) * chars[i]
        if i:
            p = parent[i]
            members[p] += members[i]
            first[p] = first[i] if first[p] is None else min(first[p], first[i])
            if i not in keys:
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i]

    above = [None, *parent[1:]]
    listed = [",".join(map(str, e)) for e in ends]
    columns = [
        [table["range"][0].as_py()] * len(parent), [keys.get(i) for i in range(len(parent))], [keys.get(p) for p in above], first, depth,
        [None if p is None or p in keys else first[p] for p in above], members, children, leaves, saved, chars,
        [text if i in keys else None for i, text in enumerate(listed)],
        [None if i in keys else sha256(text.encode()).hexdigest() for i, text in enumerate(listed)],
    ]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, NODE_TYPES)], NODE_NAMES)


ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
NODE_NAMES = [column.split()[0] for column in NODES.split(", ")]
NODE_TYPES = [ARROW[column.split()[1]] for column in NODES.split(", ")]


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of conversations, which arrive in order, joined by commas.

    The digest has to read a node's list from its start to its end, so one
    task does it; it holds one batch at a time.
    """
    rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()))
    for key, lists in groupby(rows, key=lambda row: row[0]):
        digest, comma = sha256(), b""
        for _, ends in lists:
            digest.update(comma + ends.encode())
            comma = b","
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def hand_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the skeleton's nodes, which arrive deepest first, and add each one's counts to its parent's.

    What waits for its parent is one entry per node of a depth, at most one for each border of ranges.
    """
    waiting: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = waiting.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row.pop("chars")
            if row["depth"]:
                sums = waiting.setdefault(row["parent_key"], [0, 0, 0])
                for i, more in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                    sums[i] += more
        names, kinds = zip(*(column.split() for column in SKELETON.split(", ")))
        yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], ARROW[kind]) for name, kind in zip(names, kinds)], list(names))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` may add ids (``conv_id``) of conversations
    without turns.  Turns are taken in the order of ``turn``, nulls first and
    ties in a fixed order; null roles and texts count as empty ones, and
    repeated rows are turns of their own.  Rows without an id are left out.
    Without conversations there are no nodes.

    A node's members are the conversations that begin with it.  Columns:
    ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (code points that need
    no second reading if every text at or below it is read once for all
    members of its node), and ``ends_sha256`` (of the comma-joined ids of
    members that end there, ascending).
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    size = paths.agg(F.sum(F.length("path") + SYMBOL)).first()[0] or 0
    ranges = max(size // range_bytes + 1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = stored(paths.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id().cast("bigint")), "ranges")
    # Two numbers for each range.
    borders = F.broadcast(stored(range_borders(dealt), "borders"))
    nodes = stored(dealt.join(borders, "range").groupBy("range").applyInArrow(finish_range, NODES), "nodes")

    partial = nodes.where("key is not null")
    sums = partial.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("chars").alias("chars"),
        *[F.sum(c).alias(c) for c in COUNTS])
    skeleton = stored(sums.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(hand_up, SKELETON), "skeleton")
    digests = (
        partial.where("ends <> ''").select("key", "range", "ends").repartition("key").sortWithinPartitions("key", "range")
        .select("key", "ends").mapInArrow(hash_ends, "key binary, ends_sha256 string")
    )
    whole = skeleton.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    settled = nodes.where("key is null and parent_key is null").select(columns)
    below = nodes.where("key is null and parent_key is not null").drop("parent_conv_id").select("parent_key", *[c for c in columns if c != "parent_conv_id"])
    below = below.unionByName(whole.select(below.columns))
    names = bounded_broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    return settled.unionByName(below.join(names, "parent_key", "left").select(columns))

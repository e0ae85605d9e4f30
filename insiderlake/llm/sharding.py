"""Sharding of documents by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group that must stay together.  Groups enter
shards in order of falling size, each the shard whose remaining capacity fits
it most tightly.  The remaining capacities are kept in order and searched by
halving, as in a balanced tree.

Only items of a size that matters are packed one by one: a group above a
``PARTS``-th of a shard is an item of its own, and smaller groups are put into
``PARTS`` crates per shard by the hash of their text first.  So at most
``2 * PARTS`` items per shard reach the driver, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.llm.store import stored

PARTS = 256
ROW_BYTES = 8  # what a document takes besides its text
# Documents numbered by one task at a time.
NUMBERED_ROWS = 20_000


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Bin of each size (given in falling order) for bins of one capacity.

    Opens a bin only if no open one has room.  None if more than ``most`` bins
    are needed.  A size above the capacity has a bin of its own.
    """
    free: list[tuple[int, int]] = []
    placed, bins = [], 0
    for size in sizes:
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, bin_ = free.pop(at)
        else:
            if bins == most:
                return None
            room, bin_, bins = max(capacity, size), bins, bins + 1
        insort(free, (room - size, bin_))
        placed.append(bin_)
    return placed


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Bin of each size (in falling order) with the smallest capacity at which best fit needs no more than ``bins``.

    A size above an even share of what is left takes a bin of its own first.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(bins - 1, len(sizes)) and sizes[alone] * (bins - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    low, high = rest // (bins - alone), 2 * rest // (bins - alone) + max(sizes[alone:], default=0)
    while low < high:
        middle = (low + high) // 2
        if best_fit(sizes[alone:], middle, bins - alone) is None:
            low = middle + 1
        else:
            high = middle
    return [*range(alone), *(alone + b for b in best_fit(sizes[alone:], high) or [])]


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    With ``shards``, fills that many shards as evenly as their groups allow;
    with ``capacity``, fills as few shards of that many bytes as best fit
    needs (a larger group has a shard of its own).  A null text counts as an
    empty one.  ``slot`` numbers a shard's documents from 0 without gaps, in
    an order fixed by their ids and texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    part = max(1, (capacity or -(-total // shards)) // PARTS)
    crates = max(1, -(-total // part))

    crate = F.pmod(F.xxhash64("digest"), F.lit(crates))
    items = (
        groups.groupBy(F.when(F.col("size") > part, F.col("digest")).alias("digest"), F.when(F.col("size") <= part, crate).alias("crate"))
        .agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "digest", "crate").collect()
    )
    sizes = [item["size"] for item in items]
    bins = best_fit(sizes, capacity) if capacity else even_bins(sizes, shards)
    spark = docs.sparkSession
    placed = [(item["digest"], item["crate"], b) for item, b in zip(items, bins)]
    large = spark.createDataFrame([(d, b) for d, _, b in placed if d is not None], "digest binary, own int")
    small = spark.createDataFrame([(c, b) for _, c, b in placed if c is not None], "crate bigint, shared int")

    blocks = n_rows // (NUMBERED_ROWS * max(bins, default=0) + NUMBERED_ROWS) + 8
    sharded = (
        rows.join(F.broadcast(large), "digest", "left").withColumn("crate", crate).join(F.broadcast(small), "crate", "left")
        .withColumn("shard", F.coalesce("own", "shared")).withColumn("block", F.pmod(F.xxhash64("id", "digest"), F.lit(blocks)))
    )
    counts = sharded.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("id", "digest")
    return (
        sharded.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )

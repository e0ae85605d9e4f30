"""Fixity audit of replicated WARC files by Merkle trees over offset ranges.

The leaves of a file's tree are the hashes of its records.  Records that start
in the same range of ``RANGE_BYTES`` offsets share a node, ``FAN_OUT``
neighbouring ranges share the next one, and so on up to one root per file.
Two replicas of a file are equal if their roots are; where they differ, the
audit descends into differing branches only and ends at the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.llm.store import stored

RANGE_BYTES = 65_536
FAN_OUT = 16


def warc_record(uri: Column, payload: Column, record_id: Column, date: Column) -> Column:
    """A WARC 1.0 resource record, as bytes, ending in two line breaks; a null payload is empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), record_id, F.lit(">\r\nWARC-Date: "),
        F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def leaves(records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and the hash of each record's length and bytes (null bytes count as missing)."""
    return records.where("file is not null and offset is not null and record is not null").select(
        "file", F.col("offset").cast("bigint").alias("place"), F.sha2(F.concat(F.octet_length("record").cast("string").cast("binary"),
                                                                              F.lit(b" "), "record"), 256).alias("hash"))


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes over ``width`` neighbouring places each: the hash of their children in order."""
    children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))),
                                        lambda c: F.concat_ws(":", c["place"].cast("string"), c["hash"])), " ")
    return nodes.groupBy("replica", "file", F.floor(F.col("place") / width).alias("place")).agg(F.sha2(children, 256).alias("hash"))


def merkle_trees(first: DataFrame, second: DataFrame) -> tuple[DataFrame, int]:
    """All nodes of both replicas' trees by ``level`` (0: records), and the level of the roots."""
    nodes = leaves(first).withColumn("replica", F.lit(1)).union(leaves(second).withColumn("replica", F.lit(2)))
    nodes = stored(nodes.select("replica", "file", "place", "hash"), "record-hashes")
    ranges = (nodes.agg(F.max("place")).first()[0] or 0) // RANGE_BYTES
    tree, level, width = nodes.withColumn("level", F.lit(0)), 0, RANGE_BYTES
    while True:
        level += 1
        nodes = parents(nodes, width)
        tree = tree.unionByName(nodes.withColumn("level", F.lit(level)))
        if not ranges:
            return stored(tree, "merkle-trees"), level
        ranges, width = ranges // FAN_OUT, FAN_OUT


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset``, ``first_hash``, ``second_hash``, ``finding``.

    Both inputs have ``file``, ``offset`` (where the record starts) and
    ``record`` (its bytes).  ``finding`` is ``changed``, ``missing in first`` or
    ``missing in second``.  Rows without file, offset or bytes count as
    missing records; repeated rows are compared as the set of their hashes.
    """
    tree, level = merkle_trees(first, second)

    def differing(nodes: DataFrame) -> DataFrame:
        sides = [F.array_join(F.array_sort(F.collect_set(F.when(F.col("replica") == i, F.col("hash")))), " ") for i in (1, 2)]
        return nodes.groupBy("file", "place").agg(*[F.nullif(side, F.lit("")).alias(f"hash_{i}") for i, side in enumerate(sides, 1)]).where(
            ~F.col("hash_1").eqNullSafe(F.col("hash_2")))

    found = differing(tree.where(F.col("level") == level))
    while level:
        level -= 1
        width = FAN_OUT if level else RANGE_BYTES
        branches = found.select(F.col("file").alias("in_file"), F.col("place").alias("branch"))
        nodes = tree.where(F.col("level") == level)
        found = differing(nodes.join(branches, (F.col("file") == F.col("in_file")) & (F.floor(F.col("place") / width) == F.col("branch")), "left_semi"))
    finding = F.when(F.col("hash_1").isNull(), "missing in first").when(F.col("hash_2").isNull(), "missing in second").otherwise("changed")
    return found.select("file", F.col("place").alias("offset"), F.col("hash_1").alias("first_hash"), F.col("hash_2").alias("second_hash"),
                        finding.alias("finding"))

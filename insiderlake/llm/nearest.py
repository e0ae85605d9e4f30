"""Nearest neighbours by largest inner product, with collision-counting hashing.

Vectors get one more component that makes their lengths equal, and queries are
scaled to that length, so that the largest inner product is the smallest
distance.  Each of ``PROJECTIONS`` random lines holds all vectors of an index in
sorted order.  A query opens a window around its own place on every line and
counts in how many windows each vector lies.  The windows widen step by step,
which stands for hashing anew with wider buckets, until enough vectors lie in at
least ``COLLISIONS`` of them; those are verified with their exact inner products.

The vectors are cut into segments and the queries into blocks; each segment
meets each block in a task of its own.  A segment has one index for each range of
lengths, since a few long vectors would otherwise make all others look equally
far away.  The best of all indexes are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROJECTIONS = 48
COLLISIONS = 32
# Vectors of an index that are verified for a query, at least: a multiple of
# the wanted neighbours and a share of the index.
VERIFIED_TIMES = 10
VERIFIED_SHARE = 0.2
STEPS = 16  # widths from the narrowest to the widest window
SEGMENT_ROWS = 32_768
QUERY_ROWS = 1_024


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, above zero also where the squares are too small for a float."""
    return np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(np.float64).tiny)


def length_ranges(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the vectors longer than half the longest one, of those longer than a quarter, and so on."""
    found = lengths(vectors)
    halvings = np.floor(np.log2(found.max() / found))
    return [np.flatnonzero(halvings == h) for h in np.unique(halvings)]


class Index:
    """Sorted projections of vectors of similar length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        lines = np.random.default_rng(11).standard_normal((PROJECTIONS, vectors.shape[1] + 1))
        self.lines = lines[:, :-1]
        self.length = lengths(self.vectors).max()
        rest = np.sqrt(np.maximum(0, self.length**2 - (self.vectors**2).sum(axis=1)))
        places = self.lines @ self.vectors.T + lines[:, -1:] * rest
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        # Window widths: from a tenth of a line's standard deviation up to all of it.
        self.widths = np.append(np.geomspace(0.1, 2.5, STEPS - 1) * places.std(), np.inf)

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last places of each query's windows: arrays of query, width and line."""
        own = queries * (self.length / lengths(queries))[:, None] @ self.lines.T
        low, high = (np.empty((len(queries), STEPS, PROJECTIONS), np.int64) for _ in range(2))
        for i, places in enumerate(self.places):
            low[:, :, i] = np.searchsorted(places, own[:, i, None] - self.widths)
            high[:, :, i] = np.searchsorted(places, own[:, i, None] + self.widths, side="right")
        return low, high

    def search(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors found, other than the query's own."""
        wanted = min(len(self.ids), VERIFIED_TIMES * k + int(VERIFIED_SHARE * len(self.ids)))
        counts = np.zeros(len(self.ids), np.int64)
        before_low = before_high = low[0]
        # Narrow windows that cannot hold enough vectors together are opened at once.
        first = int(np.argmax((high - low).sum(axis=1) >= wanted * COLLISIONS))
        for step in range(first, STEPS):
            parts = [o[a:b] for o, a, b in zip(self.order, low[step], before_low)]
            parts += [o[a:b] for o, a, b in zip(self.order, before_high, high[step])]
            counts += np.bincount(np.concatenate(parts), minlength=len(counts))
            before_low, before_high = low[step], high[step]
            found = np.flatnonzero(counts >= COLLISIONS)
            if len(found) >= wanted:
                break
        found = found[self.ids[found] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[found], query)
        if len(found) > k:
            worst = -np.partition(-scores, k - 1)[k - 1]
            found, scores = found[scores >= worst], scores[scores >= worst]
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not all zero, and no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, its ``k`` nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the inner product in double precision; ties go to the smaller
    id.  Vectors that are null, zero or hold null or non-finite components
    take no part, nor do rows without an id.  Rows that repeat an id and its
    vector count once.  All vectors have the same number of components.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    segments, blocks = -(-count // SEGMENT_ROWS) or 1, -(-asking // QUERY_ROWS) or 1
    place = F.xxhash64("id")
    held = rows.select("id", "vector", F.pmod(place, F.lit(segments)).alias("segment"),
                       F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = rows.where("asks").select("id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(segments - 1).cast("bigint"))).alias("segment"))

    def search(segment: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if segment.num_rows and block.num_rows:
            own_ids, vectors, queries = segment["id"].to_numpy(), matrix(segment["vector"]), matrix(block["vector"])
            for alike in length_ranges(vectors):
                index = Index(own_ids[alike], vectors[alike])
                for query_id, query, low, high in zip(block["id"].to_pylist(), queries, *index.windows(queries)):
                    ids, scores = index.search(query_id, query, low, high, k)
                    found.append((np.full(len(ids), query_id), ids, scores))
        parts = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(parts[0], pa.int64()), pa.array(parts[1], pa.int64()), pa.array(parts[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    found = held.groupBy("segment", "block").cogroup(asked.groupBy("segment", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

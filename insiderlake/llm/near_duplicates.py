"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

1. Every text becomes the set of its word shingles.  Texts with equal sets are
   one node from here on, so exact copies cost nothing further.
2. Two small collections of band keys are made from 2 x 16 minima.  Each pair
   of a key from the first and one from the second is a table key: 64 tables
   for the hashing work of 8.
3. Nodes that share a table key meet through the smallest node of that key,
   which gives one pair per node and key, never all pairs.  Pairs whose minima
   agree often enough connect neighbourhoods.
4. Each neighbourhood is settled on full sets: every two of its nodes whose
   sets are similar enough end up in one component.  Neighbourhoods too large
   for one task are cut into blocks, and each two blocks meet in a task of
   their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from insiderlake.llm.components import connected_components
from insiderlake.llm.store import stored
from insiderlake.llm.text import slices

BANDS = 8  # keys in each of the two collections
ROWS = 2  # minima in a key
# Minima (of 32) in which two texts must agree to share a neighbourhood.  Texts
# with a similarity of 0.8 agree in fewer with a probability below 1e-5.
MIN_AGREEING = 14
# Shingles that one task compares at once; a larger neighbourhood is cut into blocks.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, 2 * BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, 2 * BANDS * ROWS, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd 64-bit constant that mixes positions


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ total >> np.uint64(29)) * STEP + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(total)


def signatures(text: Column, size: int) -> Column:
    """Struct column: set size, 128-bit set digest as two longs, minima, and the two collections of band keys."""

    kinds = [("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("minima", pa.list_(pa.int32())),
             ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64()))]

    @F.arrow_udf("struct<n: bigint, d1: bigint, d2: bigint, minima: array<int>, left: array<bigint>, right: array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = np.arange(2 * BANDS, dtype=np.uint64)
        for batch in batches:
            columns: list[list] = [[] for _ in kinds]
            for run in slices(batch):
                for text in run.to_pylist():
                    found = shingle_hashes(text, size)
                    if not len(found):
                        row = [0, None, None, None, None, None]
                    else:
                        minima = np.concatenate([(FACTORS[:, None] * part + OFFSETS[:, None]).min(axis=1)[:, None]
                                                 for part in np.array_split(found, len(found) // 20_000 + 1)], axis=1).min(axis=1)
                        keys = number
                        for i in range(ROWS):
                            keys = (keys ^ keys >> np.uint64(31)) * STEP + minima[i::ROWS]
                        keys = keys.view(np.int64)
                        row = [len(found), *np.frombuffer(xxh3_128_digest(found.tobytes()), np.int64).tolist(),
                               (minima >> np.uint64(32)).astype(np.uint32).view(np.int32), keys[:BANDS], keys[BANDS:]]
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])

    return sign(text)


def shingle_sets(text: Column, size: int) -> Column:
    """Struct column: the sorted distinct shingle hashes, and the first long of their digest."""

    @F.arrow_udf("struct<shingles: array<bigint>, d1: bigint>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_hashes(text, size) for run in slices(batch) for text in run.to_pylist()]
            digests = [int(np.frombuffer(xxh3_128_digest(s.tobytes()), np.int64)[0]) for s in sets]
            yield pa.StructArray.from_arrays([pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                              pa.array(digests, pa.int64())], ["shingles", "d1"])

    return cut(text)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under links of ``percent`` Jaccard similarity or more.

    One set after another marks its shingles, and the marks are counted in all
    sets outside its component; nothing is compared once it is linked.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(flat), bool)
    label = np.arange(len(sets))
    for i in range(len(sets)):
        others = np.flatnonzero(label != label[i])
        if not len(others):
            break
        own = flat[starts[i]:starts[i + 1]]
        marked[own] = True
        if 2 * len(others) > len(sets):
            common = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)[others]
        else:
            parts = np.concatenate([flat[starts[k]:starts[k + 1]] for k in others])
            common = np.add.reduceat(marked[parts], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        similar = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        if len(similar):
            joined = np.unique(np.append(label[similar], label[i]))
            label[np.isin(label, joined)] = joined[0]
    return label


def settle(neighbourhoods: DataFrame, percent: int) -> DataFrame:
    """Links (``u``, ``v``) that join all similar nodes of each neighbourhood.

    ``neighbourhoods`` has ``area``, ``node``, ``n`` (set size) and ``shingles``.
    """
    sizes = neighbourhoods.groupBy("area").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tasks = (
        neighbourhoods.join(sizes, "area")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("area", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
    )

    def link(table: pa.Table) -> pa.Table:
        order = np.argsort(table["node"].to_numpy())
        nodes = table["node"].to_numpy()[order]
        shingles = table["shingles"].combine_chunks()
        values, ends = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        label = similar_sets([values[ends[k]:ends[k + 1]] for k in order], percent)
        moved = label != np.arange(len(nodes))
        return pa.table({"u": nodes[moved], "v": nodes[label[moved]]})

    return tasks.groupBy("area", "i", "j").applyInArrow(link, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Texts are linked if their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the document with that id.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Rows without an id are
    linked with nothing and kept, with a null component.  Rows that repeat an
    id are judged by their own texts.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(rows.withColumn("s", signatures(F.col("text"), shingle_words)).select("id", "s.*"), "signatures")
    nodes = (
        signed.where("id is not null and n > 0").groupBy("d1", "d2")
        .agg(F.min(F.struct("id", "n", "minima", "left", "right")).alias("s")).select("d1", "d2", "s.*")
    )
    nodes = stored(nodes, "nodes")

    keys = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    entries = nodes.select("id", F.explode(keys).alias("key"))
    meeting = entries.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    pairs = entries.join(meeting, "key").where("id <> first").select("id", "first").distinct()
    minima = nodes.select("id", "minima")
    agreeing = F.size(F.filter(F.zip_with("a", "b", lambda a, b: a == b), lambda same: same))
    near = (
        pairs.join(minima.withColumnRenamed("minima", "a"), "id")
        .join(minima.select(F.col("id").alias("first"), F.col("minima").alias("b")), "first")
        .where(agreeing >= MIN_AGREEING).select(F.col("id").alias("u"), F.col("first").alias("v"))
    )
    areas = connected_components(near)
    areas = areas.select(F.col("u").alias("node"), F.col("v").alias("area")).union(areas.select(F.col("v").alias("node"), F.col("v").alias("area")).distinct())
    areas = areas.join(nodes.select(F.col("id").alias("node"), "d1", "n"), "node")

    cut = (
        rows.join(areas, F.col("id") == F.col("node"))
        .select("area", "node", "n", "d1", shingle_sets(F.col("text"), shingle_words).alias("s"))
        .where("s.d1 = d1").select("area", "node", "n", "s.shingles")
    )
    components = connected_components(settle(cut, percent))

    named = nodes.select("d1", "d2", F.col("id").alias("u")).join(components, "u", "left").select("d1", "d2", F.coalesce("v", "u").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        signed.select("id", "n", "d1", "d2").join(named, ["d1", "d2"], "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    )

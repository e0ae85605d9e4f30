"""Removes long passages that repeat earlier documents, by seed and extend.

1. Every stretch of ``length`` words owns one seed: among its short word runs
   the one with the smallest hash (winnowing).  Equal stretches have equal
   seeds, so documents that share a passage meet on its seeds.  Neighbouring
   stretches mostly have the same seed; together they are its reach.
2. Documents are joined on their seeds.  Where a whole reach is the same, the
   match extends to both its ends at once.
3. Where reaches differ, in the margins of a passage or around a changed word,
   the first document with each reach is extended stretch by stretch, which
   finds the part that an earlier document has as well.
4. What extends to ``length`` words or more is kept as a repeat; overlapping
   repeats of a document merge into maximal ones.

A passage that very many documents hold costs one row per seed and document,
never a pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from insiderlake.llm.runs import Runs
from insiderlake.llm.store import stored
from insiderlake.llm.text import slices

# Reaches from which on a seed's stretches are dealt out over many tasks.
MANY_REACHES = 10_000


def word_runs(text: bytes) -> tuple[int, Runs]:
    """Number of words in a text (runs of bytes other than ASCII white space), and their hashes."""
    words = text.split()
    return len(words), Runs(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))


def owners(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring hashes, the place of the smallest (ties: the first)."""
    reached, place = 1, np.arange(len(hashes))
    while reached < width:
        step = min(reached, width - reached)
        left, right = place[:-step], place[step:]
        place = np.where(hashes[right] < hashes[left], right, left)
        reached += step
    return place


def seeds(text: Column, length: int) -> Column:
    """Array of a text's seeds: ``seed`` (hash), ``reach`` (hash of its reach), and the reach's ``start`` and ``stop`` in words."""
    width = 1 + 5 * length // 8  # runs that compete for a stretch
    run = length - width + 1  # words in such a run
    kinds = [("seed", pa.int64()), ("reach", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]

    @F.arrow_udf("array<struct<seed: bigint, reach: bigint, start: int, stop: int>>")
    def sow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, counts = [[np.zeros(0, np.int64)] * 4], [0]
            for text in (text for some in slices(batch) for text in some.to_pylist()):
                count, runs = word_runs(text or b"")
                if count < length:
                    counts.append(0)
                    continue
                at = np.arange(count - run + 1)
                hashes = runs.hashes(at, at + run)
                owner = owners(hashes, width)
                start = np.flatnonzero(np.diff(owner, prepend=-1))
                stop = np.append(start[1:], len(owner)) + length - 1
                parts.append([hashes[owner[start]].view(np.int64), runs.hashes(start, stop).view(np.int64), start, stop])
                counts.append(len(start))
            columns = [pa.array(np.concatenate(c), kind, safe=False) for c, (_, kind) in zip(zip(*parts), kinds)]
            flat = pa.StructArray.from_arrays(columns, [name for name, _ in kinds])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), flat)

    return sow(text)


def stretches(text: Column, starts: Column, stops: Column, length: int) -> Column:
    """For each reach from ``starts`` to ``stops``, the hashes of its stretches of ``length`` words."""

    @F.arrow_udf("array<array<bigint>>")
    def extend(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        found = []
        for text, start, stop in zip(texts, starts, stops):
            _, runs = word_runs(text.as_py())
            rows = []
            for a, b in zip(start.as_py(), stop.as_py()):
                at = np.arange(a, b - length + 1)
                rows.append(runs.hashes(at, at + length).view(np.int64))
            found.append(rows)
        return pa.array(found, pa.list_(pa.list_(pa.int64())))

    return extend(text, starts, stops)


def extended(reaches: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The part of each of the ``reaches`` that documents with a smaller id have as well.

    ``reaches`` has ``seed``, ``reach``, ``n_reaches`` (of the seed), ``id``,
    ``row``, ``start`` and ``stop``.  The result has ``seed``, ``reach``, and
    ``lead`` and ``size``: where the part starts, counted from the start of the
    reach, and its number of words.
    """
    names = ["seed", "reach", "n_reaches", "start", "stop"]
    listed = reaches.groupBy("row").agg(F.min("id").alias("id"), F.collect_list(F.struct(*names)).alias("r"))
    hashed = docs.select("row", "text").dropDuplicates(["row"]).join(listed, "row").select("id", F.explode(F.arrays_zip("r", stretches(F.col("text"), F.col("r.start"), F.col("r.stop"), length).alias("h"))).alias("z"))
    hashed = hashed.select("id", "z.r.seed", "z.r.reach", "z.r.n_reaches", F.col("z.h").alias("hashes"))

    def opened(rows: DataFrame) -> DataFrame:
        return rows.select("id", "seed", "reach", F.posexplode("hashes").alias("lead", "stretch"))

    # One row per reach moves to the task of its seed and is opened there.
    key = ["seed", "stretch"]
    few = opened(hashed.where(F.col("n_reaches") < MANY_REACHES).repartition("seed")).withColumn("first", F.min("id").over(Window.partitionBy(key)))
    # A seed with very many reaches is opened first and summed up before anything moves.
    many = opened(hashed.where(F.col("n_reaches") >= MANY_REACHES))
    many = many.join(many.groupBy(key).agg(F.min("id").alias("first")), key)
    matches = few.select("seed", "reach", "lead", "id", "first").unionByName(many.select("seed", "reach", "lead", "id", "first")).where("first < id")
    return matches.groupBy("seed", "reach").agg(F.min("lead").alias("lead"), (F.max("lead") - F.min("lead") + length).alias("size"))


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has ``held``, the number of rows of each.

    Groups with over a thousandth of all rows are fewer than a thousand.  They
    are broadcast, so that their rows stay where they are.
    """
    large = F.col("held") * 1000 > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(*key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(hot, key).unionByName(rest).drop("held")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``row`` and ``spans`` (start and stop in words) of what documents repeat from others with a smaller id.

    ``docs`` has ``id``, ``text`` (binary) and ``row``, which tells different rows apart.
    """
    sown = docs.where("id is not null").select("id", "row", F.explode(seeds(F.col("text"), length)).alias("s")).select("id", "row", "s.*")
    sown = stored(sown, "seeds")
    shared = sown.groupBy("seed").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.min("reach").alias("low"), F.max("reach").alias("high"), F.count("*").alias("held"))
    shared = stored(shared.where("least < most").select("seed", (F.col("low") < F.col("high")).alias("differ"), F.col("held").alias("n_reaches"), "held"), "shared")
    sown = stored(join_groups(sown, shared, ["seed"], sown.count()), "shared-seeds")

    firsts = sown.groupBy("seed", "reach").agg(F.min(F.struct("id", "row", "start", "stop")).alias("first"), F.max("id").alias("most"), F.min("n_reaches").alias("n_reaches"), F.max("differ").alias("differ"), F.count("*").alias("held"))
    firsts = stored(firsts.select("seed", "reach", "n_reaches", "differ", "most", "held", "first.*"), "reaches")
    parts = extended(firsts.where("differ"), docs, length)
    known = firsts.select("seed", "reach", "most", "held", F.col("id").alias("first")).join(parts, ["seed", "reach"], "left").where("first < most or lead is not null")
    known = stored(known, "known-reaches")

    copied = F.col("id") > F.col("first")
    start = F.when(copied, F.col("start")).otherwise(F.col("start") + F.col("lead"))
    stop = F.when(copied, F.col("stop")).otherwise(F.col("start") + F.col("lead") + F.col("size"))
    spans = join_groups(sown, known, ["seed", "reach"], sown.count()).select("row", F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop")).alias("span")).where("span.start is not null")
    return spans.groupBy("row").agg(F.collect_list("span").alias("spans"))


def without_spans(text: Column, spans: Column, kind: str = "text") -> Column:
    """Struct column ``n_words``, ``n_removed``, and ``text``: the other words joined by one space (or ``kind`` 'sha256': its digest)."""

    @F.arrow_udf(f"struct<n_words: bigint, n_removed: bigint, {kind}: string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(texts, spans):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if found.is_valid:
                    gone = np.zeros(len(words), bool)
                    for span in found.as_py():
                        gone[span["start"]:span["stop"]] = True
                    words = [words[i] for i in np.flatnonzero(~gone)]
                n_removed.append(n_words[-1] - len(words))
                rest = b" ".join(words)
                kept.append(sha256(rest).hexdigest() if kind == "sha256" else rest.decode())
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", kind])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, kind: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and the text that is left (see ``without_spans``).

    A word goes if it lies in ``length`` consecutive words that a document with
    a smaller id holds as well; what earlier documents lose does not matter.
    Null, empty and short texts lose nothing, nor do rows without an id, and
    nothing is compared with those.  Rows that repeat an id are judged by their
    own texts and do not count as earlier than each other.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    left = rows.join(repeated_spans(rows, length), "row", "left").select("id", without_spans(F.col("text"), F.col("spans"), kind).alias("t"))
    return left.select(F.col("id").alias(id_col), "t.*")

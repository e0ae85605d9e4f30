"""Groups spelling variants: rare words that differ by one letter from a much more frequent word.

Every prefix of a word is a node of a trie, and every suffix a node of the
trie of reversed words.  Both have numbers, and a word is listed under pairs of
them: for each letter the nodes before and after it (the letter is skipped),
and for each gap the nodes on its two sides (a letter could be inserted).

Two words differ in one letter exactly if they share a pair of skipped
letters, and by one letter more exactly if a skip of the longer word meets a
gap of the shorter one.  A pair has one gap entry at most and one skip for each
letter of the alphabet, so the groups that meet are small however many words
there are, and they hold neighbours only.

A node's number is a 64-bit hash of its letters, so that all tasks number
alike without a shared table; pairs have 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.llm.runs import Runs, mixed
from insiderlake.llm.store import stored
from insiderlake.llm.text import slices

GAP, SKIP, LATER_SKIP = 0, 1, 2


def word_pairs(word: Column) -> Column:
    """Array of ``prefix``, ``suffix`` (node numbers) and ``kind`` for a word.

    Of equal letters in a row, all but the first are later skips: leaving any
    of them out gives the same shorter word, which should be met only once.
    """
    kinds = [("prefix", pa.int64()), ("suffix", pa.int64()), ("kind", pa.int8())]

    @F.arrow_udf("array<struct<prefix: bigint, suffix: bigint, kind: tinyint>>")
    def pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([listed(run.to_pylist()) for run in slices(batch, 500_000)])

    def listed(words: list[str]) -> pa.Array:
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        runs = Runs(mixed(letters.astype(np.uint64) + np.uint64(1)))
        # Word w has the entries 0, 1, ..., 2 * length: the even ones are gaps, the odd ones skips.
        entries = 2 * lengths + 1
        ends = np.cumsum(entries)
        place = np.arange(entries.sum()) - np.repeat(ends - entries, entries)
        start, stop = np.repeat(starts, entries), np.repeat(starts + lengths, entries)
        left = start + place // 2
        skipped = place % 2
        again = np.zeros(len(place), bool)
        inner = np.flatnonzero((skipped == 1) & (left > start))
        again[inner] = letters[left[inner]] == letters[left[inner] - 1]
        columns = [runs.hashes(start, left).view(np.int64), runs.hashes(left + skipped, stop).view(np.int64), (skipped + again).astype(np.int8)]
        flat = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], [name for name, _ in kinds])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), flat)

    return pairs(word)


def nearest_forms(words: DataFrame) -> DataFrame:
    """For each word with neighbours: ``id``, ``n_near`` and its most frequent neighbour as ``near_n`` and ``near_id``.

    ``words`` has ``id`` (in the order of the words), ``word`` and ``n``.
    """
    entries = words.select("id", "n", F.explode(word_pairs(F.col("word"))).alias("e")).select("e.prefix", "e.suffix", F.struct("e.kind", F.col("n").alias("near_n"), F.col("id").alias("near_id")).alias("member"))
    groups = entries.groupBy("prefix", "suffix").agg(F.collect_list("member").alias("members")).where("size(members) > 1")

    def met(own: Column) -> Column:
        """The group's neighbours of one member: all others, but a gap and a later skip do not meet."""
        return F.filter("members", lambda other: (other["near_id"] != own["near_id"]) & (other["kind"] + own["kind"] != F.when(
            (other["kind"] == GAP) | (own["kind"] == GAP), F.lit(LATER_SKIP)).otherwise(F.lit(-1))))

    found = groups.select(F.explode(F.transform("members", lambda own: F.struct(own["near_id"].alias("id"), met(own).alias("near")))).alias("f")).where("size(f.near) > 0")
    best = F.array_max(F.transform("f.near", lambda o: F.struct(o["near_n"], (-o["near_id"]).alias("order"))))
    each = found.select("f.id", F.size("f.near").alias("size"), best.alias("best")).select("id", "size", "best.*")
    # The greatest count comes first, then the smallest id.
    return each.groupBy("id").agg(F.sum("size").alias("n_near"), F.max(F.struct("near_n", "order")).alias("best")).select(
        "id", "n_near", "best.near_n", (-F.col("best.order")).alias("near_id"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where a word ends that follows ``forms`` (``id``, ``form_id``) as far as they go.

    Each step doubles the distance.  A form is several times as frequent as
    its word, so chains are short and a few steps suffice.
    """
    roots = forms.select("id", F.col("form_id").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        jumped = stored(roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = jumped.select("id", "root")
        if jumped.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``counts`` has ``word`` and ``n``; rows that repeat a word are added up.
    Words with fewer than ``min_length`` code points or ``min_count``
    occurrences are left out, and so are nulls.  Two words are near if one
    letter was inserted, deleted or replaced.  A word's ``form`` is its near
    word with most occurrences (ties: the smallest in code-point order), if it
    has ``ratio`` times those of the word; ``root`` is the last form reached
    from the word, or the word itself.
    """
    words = counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") >= min_count)
    # Sorted into ranges, so that the ids follow the order of the words.
    words = stored(words.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = stored(nearest_forms(words), "near")
    forms = near.join(words.select("id", "n"), "id").where(F.col("near_n") >= ratio * F.col("n")).select("id", F.col("near_id").alias("form_id"), F.col("near_n").alias("form_n"))
    forms = stored(forms, "forms")
    named = forms.join(last_forms(forms), "id")
    for column, name in (("form_id", "form"), ("root", "root")):
        named = named.withColumnRenamed(column, "named").join(words.select(F.col("id").alias("named"), F.col("word").alias(f"{name}_word")), "named").drop("named")
    return words.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")

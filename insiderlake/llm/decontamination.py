"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet where they share a seed, a run of
``SEED_WORDS`` words with the same rolling (Karp-Rabin) hash; an item of fewer
words is one seed as a whole.  Seeds on one diagonal make up a maximal match.  The longest match between a document and an
item is marked as a tile, and so on with the longest match among the words
still unmarked, until none of seed length is left.  The share of the item's
words under tiles is its coverage; since tiles may lie in any order, passages
whose sentences were moved around are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.llm.text import chunks, slices

SEED_WORDS = 5
# Share of an item's words that a document must hold.
MIN_COVERAGE = 0.6
# Benchmark text sent to the executors at a time; a larger benchmark takes
# several passes over the documents.
BLOCK_BYTES = 32_000_000
MAX_KNOWN = 500_000
# Pairs of seed positions looked at together, which bounds memory where texts repeat themselves.
BLOCK_PAIRS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd base of the rolling hash

NOT_WORD = re.compile(r"[\W_]+")
# Letters of scripts written without spaces (Thai to Tibetan, Burmese, Khmer, kana, Han): each counts as a word.
UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def split(text: str | None) -> list[str]:
    """The words of a text with case and punctuation."""
    return chunks(text if not text or text.isascii() else UNSPACED.sub(r" \1 ", text))


def plain(chunk: str) -> str:
    """A word without case and punctuation; empty if nothing else is left."""
    return NOT_WORD.sub("", chunk.lower())


def rolling(words: np.ndarray, width: int = SEED_WORDS) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` word numbers; 0 where a run holds an unknown word (number 0)."""
    count = len(words) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total, known = np.zeros(count, np.uint64), np.ones(count, bool)
    for i in range(width):
        part = words[i:count + i]
        total = total * BASE + part
        known &= part > 0
    return np.where(known, total, np.uint64(0))


def tiles(matches: np.ndarray, item_words: int, width: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling from maximal matches (rows of document position, item position, length).

    Returns such rows, longest first; ties go to the earliest position.  What
    is left of a match after a longer one took some of its words waits in a heap.
    """
    first = int(matches[:, 0].min())
    doc_marks = np.zeros(int((matches[:, 0] + matches[:, 2]).max()) - first, bool)
    item_marks = np.zeros(item_words, bool)
    whole = iter(matches[np.lexsort((matches[:, 1], matches[:, 0], -matches[:, 2]))])
    rest: list[tuple[int, int, int]] = []
    found = []

    def following() -> tuple[int, int, int] | None:
        row = next(whole, None)
        return None if row is None else (-int(row[2]), int(row[0]), int(row[1]))

    upcoming = following()
    while (upcoming or rest) and not item_marks.all():
        if rest and (upcoming is None or rest[0] < upcoming):
            n, p, q = heappop(rest)
        else:
            n, p, q = upcoming
            upcoming = following()
        taken = np.flatnonzero(doc_marks[p - first:p - first - n] | item_marks[q:q - n])
        if not len(taken):
            doc_marks[p - first:p - first - n] = item_marks[q:q - n] = True
            found.append((p, q, -n))
            continue
        edges = np.concatenate([[-1], taken, [-n]])
        for at in np.flatnonzero(np.diff(edges) > width):
            before, after = int(edges[at]), int(edges[at + 1])
            heappush(rest, (before + 1 - after, p + before + 1, q + before + 1))
    return found


class Seeds(NamedTuple):
    """Seeds of one width, sorted by hash: the item and position each comes from, and the hashes beside it (0: none)."""

    width: int
    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    before: np.ndarray
    after: np.ndarray


class Benchmark(NamedTuple):
    """A block of benchmark items: numbers of their words, ids and sizes, and their seeds by width."""

    numbers: dict[str, int]
    ids: list[int]
    sizes: list[int]
    seeds: list[Seeds]


def seeds_of(width: int, items: list[tuple[int, np.ndarray]]) -> Seeds:
    edge = np.zeros(1, np.uint64)
    rows = [(owner, rolling(words, width)) for owner, words in items]
    flat = np.concatenate([h for _, h in rows])
    order = np.argsort(flat, kind="stable")
    columns = (
        flat,
        np.repeat([owner for owner, _ in rows], [len(h) for _, h in rows]),
        np.concatenate([np.arange(len(h)) for _, h in rows]),
        np.concatenate([part for _, h in rows for part in (edge, h[:-1])]),
        np.concatenate([part for _, h in rows for part in (h[1:], edge)]),
    )
    return Seeds(width, *[column[order] for column in columns])


def indexed(items: list[tuple[int, str]]) -> Benchmark:
    numbers: dict[str, int] = {}
    sizes: list[int] = []
    by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
    for owner, (_, text) in enumerate(items):
        words = [w for w in map(plain, split(text)) if w]
        sizes.append(len(words))
        if words:
            found = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.uint64)
            by_width.setdefault(min(len(words), SEED_WORDS), []).append((owner, found))
    return Benchmark(numbers, [i for i, _ in items], sizes, [seeds_of(*row) for row in by_width.items()])


def maximal_matches(words: np.ndarray, seeds: Seeds) -> tuple[np.ndarray, np.ndarray]:
    """The item of each maximal match, in order, and its document position, item position and length.

    Only the first and the last seed of a match are kept.  Sorted by item,
    diagonal and position, the n-th first seed belongs to the n-th last one.
    """
    hashes = rolling(words, seeds.width)
    at = np.flatnonzero(hashes)
    low = np.searchsorted(seeds.hashes, hashes[at])
    hit = low < len(seeds.hashes)
    at, low = at[hit], low[hit]
    hit = seeds.hashes[low] == hashes[at]
    at, low = at[hit], low[hit]
    count = np.searchsorted(seeds.hashes, hashes[at], side="right") - low
    beside = np.concatenate([[np.uint64(0)], hashes, [np.uint64(0)]])
    ends: tuple[list, list] = ([], [])
    total, start = np.cumsum(count), 0
    while start < len(at):
        stop = max(start + 1, int(np.searchsorted(total, total[start] - count[start] + BLOCK_PAIRS, side="right")))
        n = count[start:stop]
        seed = np.repeat(low[start:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
        place = np.repeat(at[start:stop], n)
        for kept, other, near in ((ends[0], seeds.before[seed], beside[place]), (ends[1], seeds.after[seed], beside[place + 2])):
            outer = (other == 0) | (other != near)
            kept.append(np.column_stack([seeds.owners[seed[outer]], place[outer], seeds.places[seed[outer]]]))
        start = stop
    if not ends[0]:
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    first, last = (rows[np.lexsort((rows[:, 1], rows[:, 1] - rows[:, 2], rows[:, 0]))] for rows in map(np.concatenate, ends))
    return first[:, 0], np.column_stack([first[:, 1:], last[:, 1] - first[:, 1] + seeds.width])


class Matcher:
    """Tiles documents with the items of a block."""

    def __init__(self, benchmark: Benchmark):
        self.benchmark = benchmark
        self.known: dict[str, int] = {}

    def numbers(self, text: str | None) -> np.ndarray:
        """Benchmark word numbers of a text's words; 0 for words that no item holds."""
        words = split(text)
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        for word in set(words).difference(self.known):
            bare = plain(word)
            self.known[word] = self.benchmark.numbers.get(bare, 0) if bare else -1
        found = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return found[found >= 0].astype(np.uint64)

    def match(self, text: str | None) -> list[dict]:
        """Items of which the text holds a seed, with coverage and tiles."""
        b = self.benchmark
        words = self.numbers(text)
        found = []
        for seeds in b.seeds:
            owners, matches = maximal_matches(words, seeds)
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(owners)]):
                owner = owners[start]
                laid = tiles(matches[start:stop], b.sizes[owner], seeds.width)
                found.append({"item_id": b.ids[owner], "coverage": sum(n for *_, n in laid) / b.sizes[owner],
                              "tiles": [{"doc_word": p, "item_word": q, "words": n} for p, q, n in laid]})
        return found


MATCHES = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<doc_word: int, item_word: int, words: int>>>>"
MATCHES_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))]))


def tiled(df: DataFrame, text: Column, items: list[tuple[int, str]], min_coverage: float) -> Column:
    sent = df.sparkSession.sparkContext.broadcast(tuple(indexed(items)))

    @F.arrow_udf(MATCHES)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(Benchmark(*sent.value))
        for batch in batches:
            yield pa.array([[m for m in matcher.match(text) if m["coverage"] >= min_coverage]
                            for run in slices(batch) for text in run.to_pylist()], MATCHES_ARROW)

    return match(text)


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
          min_coverage: float = MIN_COVERAGE) -> Column:
    """Array column for ``docs`` with the benchmark items that each text holds.

    An item counts if tiles of at least ``SEED_WORDS`` words cover
    ``min_coverage`` of its words.  An item of fewer words counts where all of
    it occurs in one run, which can be by chance; its tiles are as short.
    Null or empty texts on either side match nothing.  Positions in ``tiles``
    count words, leaving out runs of punctuation.
    """
    items = benchmark.select(F.col(item_id_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        found.append(tiled(docs, F.col(text_col), [tuple(row) for row in part.orderBy("id", "text").collect()], min_coverage))
    return found[0] if blocks == 1 else F.concat(*found)

"""Tiling against a plain search, long repetitive texts, short items and scripts without spaces."""

from __future__ import annotations

import random
import tracemalloc

import corpus_pipeline
from insiderlake.llm.decontamination import SEED_WORDS, Matcher, indexed


def brute_tiles(doc: list[str], item: list[str]) -> list[tuple[int, int, int]]:
    """Mark the longest common run of unmarked words, the earliest of equals, until none of seed length is left."""
    width = min(SEED_WORDS, len(item))
    doc, item, found = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for p in range(len(doc)):
            for q in range(len(item)):
                n = 0
                while p + n < len(doc) and q + n < len(item) and doc[p + n] is not None and doc[p + n] == item[q + n]:
                    n += 1
                best = min(best, (-n, p, q))
        n, p, q = best
        if -n < width or not width:
            return found
        doc[p:p - n] = item[q:q - n] = [None] * -n
        found.append((p, q, -n))


def test_tiles_equal_a_plain_search():
    rng = random.Random(5)
    some = 0
    for _ in range(300):
        letters = "abcdef"[:rng.randint(1, 6)]
        items = [[rng.choice(letters) for _ in range(rng.choice([0, 1, 3, 5, 12, 25]))] for _ in range(3)]
        doc = [rng.choice(letters + "x") for _ in range(10)]
        for item in rng.sample(items, 2):
            cut = rng.randint(0, len(item))
            doc += item[cut:] + [rng.choice(letters)] + item[:cut]
        found = {m["item_id"]: m for m in Matcher(indexed([(i, " ".join(words)) for i, words in enumerate(items)])).match(" ".join(doc))}
        for i, words in enumerate(items):
            want = brute_tiles(doc, words)
            some += len(want) > 1
            assert [tuple(t.values()) for t in found[i]["tiles"]] == want if want else i not in found
            assert not want or found[i]["coverage"] == sum(n for *_, n in want) / len(words)
    assert some > 50


def test_memory_stays_bounded_where_both_texts_repeat_one_word():
    matcher = Matcher(indexed([(1, "word " * 2000)]))
    tracemalloc.start()
    (found,) = matcher.match("word " * 80_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["coverage"] == 1 and len(found["tiles"]) == 1
    assert peak < 500e6


def test_short_items_and_scripts_without_spaces():
    items = [(1, "New York"), (2, "今日は良い天気ですね"), (3, "ok"), (4, "..."), (5, "")]
    matcher = Matcher(indexed(items))

    def held(text: str | None) -> dict[int, float]:
        return {m["item_id"]: m["coverage"] for m in matcher.match(text)}

    assert held("in new, york today") == {1: 1.0}
    assert held("york new") == held("") == held(None) == held("...") == {}
    assert held("彼は「今日は良い天気ですね」と言った") == {2: 1.0}
    assert held("OK!") == {3: 1.0}


def test_the_pipeline_keeps_texts_with_short_items_only(spark, tmp_path):
    items = [(1, "New York"), (2, "one two three four five six")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "in New York today"), (2, "so one two three four five six"), (3, None)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 3}

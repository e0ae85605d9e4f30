"""Spelling variants, repeated passages and the conversation trie against brute force on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from insiderlake.llm import repeats
from insiderlake.llm.conversation_trie import conversation_trie
from insiderlake.llm.repeats import remove_repeats
from insiderlake.llm.spelling import spelling_variants

# Spelling ---------------------------------------------------------------------


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(n: dict[str, int]) -> set[tuple]:
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[word]:
            form[word] = best
    found = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return found


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    n = Counter({"aaaaaaa": 5000, "aaaaaaaa": 400, "aaaaaaaaa": 30, "aaaaaaab": 3, "éaaaaaa": 3, "😀aaaaaa": 3, "sixsix": 99, "aaaaaaac": 1})
    for stem in ("conversation", "committee", "occurrence"):
        n[stem] = 1000
        for _ in range(40):
            word = list(stem)
            for _ in range(rng.integers(1, 3)):
                at = rng.integers(0, len(word))
                word[at:at + rng.integers(0, 2)] = rng.choice(list("abcot"), rng.integers(0, 2))
            n["".join(word)] += int(rng.integers(1, 90))
    rows = [(w, c - c // 2, 0) for w, c in n.items()] + [(w, c // 2, 1) for w, c in n.items()] + [(None, 7, 0)]
    counts = spark.createDataFrame(rows, "word string, n bigint, id int")
    found = [tuple(r) for r in spelling_variants(counts).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_variants(n)
    assert spelling_variants(counts.limit(0)).isEmpty()


def test_a_very_long_word(spark):
    counts = spark.createDataFrame([("ab" * 50_000, 30), ("ab" * 50_000 + "c", 2)], "word string, n bigint")
    assert {(len(r.word), r.form and len(r.form), r.n_near) for r in spelling_variants(counts).collect()} == {(100_000, None, 1), (100_001, 100_000, 1)}


# Repeats ----------------------------------------------------------------------


def brute_repeats(docs: list[tuple[int | None, str | None]], length: int) -> Counter:
    split = [(i, (text or "").split(" ") if text else []) for i, text in docs]
    first: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - length + 1 if i is not None else 0):
            key = tuple(words[at:at + length])
            first[key] = min(first.get(key, i), i)
    left = Counter()
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1 if i is not None else 0):
            if first[tuple(words[at:at + length])] < i:
                gone.update(range(at, at + length))
        left[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return left


@pytest.mark.parametrize("length", [1, 4, 10])
@pytest.mark.parametrize("many", [2, 10_000])
def test_repeats_equal_brute_force(spark, monkeypatch, length, many):
    monkeypatch.setattr(repeats, "MANY_REACHES", many)
    rng = np.random.default_rng(length)
    passages = [[f"p{x}" for x in rng.integers(0, 30, 25)] for _ in range(4)]
    docs: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (None, " ".join(passages[0])), (902, "same " * 60 + "end"), (903, "same " * 40 + "end"), (7, "a b c d e f g h i j k l")]
    for i in range(60):
        words = []
        for _ in range(4):
            words += [f"w{x}" for x in rng.integers(0, 500, rng.integers(0, 12))]
            words += passages[rng.integers(0, 4)][rng.integers(0, 10):rng.integers(10, 26)]
        docs.append((int(rng.integers(0, 50)), " ".join(words)))  # some ids repeat
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs + docs[-3:]], "doc_id bigint, text string, row int, start string")
    found = Counter(tuple(r) for r in remove_repeats(table, length=length).collect())
    assert found == brute_repeats(docs + docs[-3:], length)
    assert remove_repeats(table.limit(0), length=length).isEmpty()


# Conversations ----------------------------------------------------------------


def brute_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for i, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
             sha256(",".join(str(i) for i in sorted(ids) if tuple(said[i]) == path).encode()).hexdigest()) for path, ids in members.items()}


@pytest.mark.parametrize("range_bytes", [200, 8_000_000])
def test_trie_equals_brute_force(spark, range_bytes):
    rng = np.random.default_rng(1)
    said = {int(i): [(["user", "assistant"][d % 2], f"é{rng.integers(0, 3)}" * int(rng.integers(1, 3))) for d in range(rng.integers(0, 6))] for i in rng.permutation(150)}
    said |= {i: [("user", "hi"), ("assistant", "hi")] * 3 for i in range(200, 290)}  # one very common conversation
    rows = [(i, None if d == 0 else d, role, text or None, "x") for i, turns in said.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x")], "conv_id bigint, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(i,) for i in said], "conv_id bigint")
    found = [tuple(r) for r in conversation_trie(turns, ids, range_bytes).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_trie(said)


def test_tries_of_little(spark):
    turns = spark.createDataFrame([(3, None, None, None)], "conv_id bigint, turn int, role string, text string")
    assert conversation_trie(turns.limit(0)).isEmpty()
    assert {tuple(r) for r in conversation_trie(turns).collect()} == brute_trie({3: [("", "")]})

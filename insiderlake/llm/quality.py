"""Ordinal quality classifier: cumulative-link regression on graded texts.

A text gets one score, the sum of shared weights over its hashed features.
Ordered thresholds cut the score into grades: the probability of a grade of at
least ``k`` is ``sigmoid(score - threshold[k])``.  From these follow the
expected grade and the probability of the top grade, by which texts are
selected.

Features of a text are, for each distinct run of non-white characters, its
letters in lower case and the first four of them, and, for the text as a
whole, how large a share of its words are in capitals, end in repeated marks,
hold no letter, or repeat the word before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from insiderlake.llm.store import stored
from insiderlake.llm.text import chunks, slices

# Graded texts used to fit the model, at most: those whose ids have the
# smallest hashes.  The fit runs in one task, whose memory this bounds.
MAX_TRAINING_ROWS = 20_000
# Bytes of features that the fit reads, at most.  Very long texts make the
# sample smaller; each text in it counts as a whole.
MAX_TRAINING_BYTES = 300_000_000

BUCKETS = 1 << 18
STEM = 4  # leading letters that stand for a word's stem
STEPS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7)  # a share has one feature for each step it exceeds
MAX_KNOWN = 400_000

MARKS = re.compile(r"([^\w\s])\1+$")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def word_features(chunk: str) -> list[int]:
    """Hash buckets of one run of non-white characters; none without letters."""
    letters = NOT_LETTERS.sub("", chunk.lower())
    if not letters:
        return []
    buckets = [xxh32_intdigest(letters) % BUCKETS]
    if len(letters) > STEM:
        buckets.append(xxh32_intdigest("^" + letters[:STEM]) % BUCKETS)
    return buckets


def shapes(chunk: str) -> int:
    """Which shapes a chunk has, as a number whose 40-bit fields can be summed over chunks."""
    return (len(chunk) > 1 and chunk.isupper()) | bool(MARKS.search(chunk)) << 40 | (not any(map(str.isalpha, chunk))) << 80


def text_features(words: list[str], shape_sum: int) -> list[int]:
    """Hash buckets of the text-wide shares."""
    repeats = sum(map(eq, words, words[1:])) / len(words)
    shares = [(shape_sum >> 40 * i & 0xFFFFFFFFFF) / len(words) for i in range(3)] + [repeats]
    return [xxh32_intdigest(f"share {i} over {step}") % BUCKETS for i, share in enumerate(shares) for step in STEPS if share > step]


@dataclass
class OrdinalModel:
    """Weights by hash bucket, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each score."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def features(text: str | None) -> np.ndarray:
    """All hash buckets of a text, repeated as often as they occur."""
    words = chunks(text)
    if not words:
        return np.zeros(0, np.int32)
    distinct = set(words)
    found = [b for word in distinct for b in word_features(word)]
    return np.array(found + text_features(words, sum(map({w: shapes(w) for w in distinct}.__getitem__, words))), np.int32)


def fit(texts: list[np.ndarray], grades: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.3,
        sparsity: float = 0.3, seed: int = 7) -> OrdinalModel:
    """Fit by mini-batch gradient steps with per-weight step sizes (Adagrad)."""
    levels = max(int(grades.max(initial=0)), 1)
    weights, power = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    threshold_power = np.full(levels, 1e-6)
    # Thresholds stay ordered: the first one and then positive gaps.
    shares = np.clip([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, levels + 1)], 0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(1 / shares - 1) + 1e-3 * np.arange(levels))
    rng = np.random.default_rng(seed)
    at_least = grades[:, None] >= np.arange(1, levels + 1)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            lengths = np.array([len(texts[i]) for i in rows])
            owner = np.repeat(np.arange(len(rows)), lengths)
            buckets = np.concatenate([texts[i] for i in rows])
            scores = np.bincount(owner, weights[buckets], len(rows))
            # Cumulative probabilities and the gradient of -log(P[grade] - P[grade + 1]).
            p = 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds, -30, 30)))
            upper = np.hstack([np.ones((len(rows), 1)), p])
            lower = np.hstack([p, np.zeros((len(rows), 1))])
            grade = grades[rows]
            pick = np.arange(len(rows))
            high, low = upper[pick, grade], lower[pick, grade]
            slope = -(1 - high - low)
            step = np.bincount(buckets, slope[owner], BUCKETS)
            touched = np.unique(buckets)
            gradient = step[touched]
            power[touched] += gradient**2
            pace = rate / np.sqrt(power[touched])
            moved = weights[touched] - pace * gradient
            weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
            share = np.clip(high - low, 1e-6, None)
            moves = np.zeros(levels)
            np.add.at(moves, np.clip(grade - 1, 0, None), np.where(grade > 0, high * (1 - high) / share, 0))
            np.add.at(moves, np.clip(grade, None, levels - 1), np.where(grade < levels, -low * (1 - low) / share, 0))
            threshold_power += moves**2
            thresholds = np.maximum.accumulate(thresholds - rate * moves / np.sqrt(threshold_power))
    return OrdinalModel(weights.astype(np.float32).astype(np.float64), thresholds)


def train(graded: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
          max_rows: int = MAX_TRAINING_ROWS) -> OrdinalModel:
    """Fit the model to graded texts (integer grades from 0; rows without grade or text take no part).

    A table of more than ``max_rows`` rows, or of more features than one task
    can hold, is sampled by the hash of the id, the same rows every time.
    """
    rows = graded.select(F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"),
                         F.col(grade_col).cast("int").alias("grade")).where("grade >= 0")
    # The sample is settled on hashes alone, so that only its own texts are read.
    last = rows.select("place").orderBy("place").limit(max_rows).agg(F.max("place")).first()[0]

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text).tobytes() for run in slices(batch["text"]) for text in run.to_pylist()]
            yield pa.record_batch([batch["place"], batch["grade"], pa.array(found, pa.binary())], ["place", "grade", "features"])

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["place", "grade", "features"])
        model = fit([np.frombuffer(f, np.int32) for f in frame["features"]], frame["grade"].to_numpy(np.int64))
        return pd.DataFrame({"weights": [model.weights.astype(np.float32).tobytes()], "thresholds": [model.thresholds.tobytes()]})

    read = rows.where((F.col("place") <= F.lit(last)) & F.col("text").isNotNull()).mapInArrow(buckets, "place bigint, grade int, features binary")
    read = stored(read, "training-features")
    sizes = read.select("place", "grade", F.octet_length("features").alias("size")).orderBy("place", "grade", "size").limit(max_rows).collect()
    fitting = int(np.searchsorted(np.cumsum([row.size for row in sizes]), MAX_TRAINING_BYTES, side="right"))
    found = (
        read.orderBy("place", "grade", "features").limit(max(fitting, 1))
        .groupBy().applyInPandas(fitted, "weights binary, thresholds binary").collect()
    )
    if not found:
        return OrdinalModel(np.zeros(BUCKETS), np.zeros(1))
    return OrdinalModel(np.frombuffer(found[0]["weights"], np.float32).astype(np.float64), np.frombuffer(found[0]["thresholds"], np.float64))


class Scorer:
    """Scores whole texts, keeping each distinct word's weight and shapes between texts."""

    def __init__(self, model: OrdinalModel):
        self.model = model
        self.weight: dict[str, float] = {}
        self.shape: dict[str, int] = {}

    def score(self, texts: list[str | None]) -> np.ndarray:
        weights, scores = self.model.weights, []
        for text in texts:
            words = chunks(text)
            if not words:
                scores.append(0.0)
                continue
            distinct = set(words)
            if len(self.weight) > MAX_KNOWN:
                self.weight.clear()
                self.shape.clear()
            for word in distinct.difference(self.weight):
                self.weight[word] = float(sum(weights[b] for b in word_features(word)))
                self.shape[word] = shapes(word)
            whole = text_features(words, sum(map(self.shape.__getitem__, words)))
            scores.append(sum(map(self.weight.__getitem__, distinct)) + float(weights[whole].sum()))
        return np.array(scores)


def graded_text(df: DataFrame, text: Column, model: OrdinalModel) -> Column:
    """Struct column ``expected_grade``, ``top_probability`` for a string column of ``df``.

    Null, empty and blank texts have nothing to judge: both values are 0.
    """
    sent = df.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.arrow_udf("struct<expected_grade: double, top_probability: double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = OrdinalModel(*sent.value)
        scorer = Scorer(model)
        for batch in batches:
            found = [np.zeros((0, len(model.thresholds)))]
            for run in slices(batch):
                texts = run.to_pylist()
                empty = np.array([not chunks(text) for text in texts], bool)
                found.append(np.where(empty[:, None], 0.0, model.probabilities(scorer.score(texts))))
            p = np.concatenate(found)
            yield pa.StructArray.from_arrays([pa.array(p.sum(axis=1)), pa.array(p[:, -1])], ["expected_grade", "top_probability"])

    return grade(text)


def graded_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``grade``: 2 for good and harmless texts, one less for each of poor quality and toxicity."""
    grades = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    return docs.select("doc_id", "text").join(grades, "doc_id")


def with_grades(docs: DataFrame, model: OrdinalModel, text_col: str = "text", min_probability: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_probability`` and ``kept``.

    Texts whose top grade has a probability of at least ``min_probability``
    are kept; null, empty and blank texts are not.  All rows and other columns
    stay; columns with the added names are replaced.
    """
    judged = docs.withColumn("expected_grade", graded_text(docs, F.col(text_col), model))
    return judged.withColumns({
        "top_probability": F.col("expected_grade.top_probability"),
        "kept": F.col("expected_grade.top_probability") >= min_probability,
        "expected_grade": F.col("expected_grade.expected_grade"),
    })

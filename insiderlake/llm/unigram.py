"""Token counts of whole texts under a unigram model, with a trie of words.

A text's words are segmented into the vocabulary pieces of greatest total
log-probability.  The distinct words of a run of texts form a trie; a
depth-first walk carries the forward scores (best log-probability and its
number of pieces) of every prefix on the current path, so a prefix shared by
several words is scored once.  Each word's count is kept where its path ends
and a text's count is the sum over its words.

The vocabulary is a ``sentencepiece`` model file.  Its pieces are listed by
falling frequency, so a piece's probability follows from its position by
Zipf's law; no tokenizer is trained.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.llm.text import chunks, slices

# Counted words kept between texts; the store starts anew beyond this number.
MAX_KNOWN = 500_000
SPACE = "▁"  # stands for the white space before a word


def piece_scores(vocabulary: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor

    with open(vocabulary, "rb") as file:
        model = SentencePieceProcessor(model_proto=file.read())
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {model.id_to_piece(i): -log(rank * total) for rank, i in enumerate(pieces, 1)}


class PieceCounter:
    """Counts the pieces of texts.

    A character without a piece of its own counts one token for each of its
    UTF-8 bytes, at a score below that of every piece.
    """

    def __init__(self, scores: dict[str, float]):
        # Scores of pieces, and None for what pieces only end in: where a run of
        # characters is in neither group, no longer one is a piece.
        self.endings = {piece[i:]: None for piece in scores for i in range(1, len(piece))} | scores
        self.missing = min(scores.values()) - 10
        self.counts: dict[str, int] = {}

    def count_words(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Number of pieces of each distinct word (sorted words walk their trie depth first)."""
        best, counts, before = [0.0], [0], ""
        endings = self.endings
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1:], counts[shared + 1:]
            for stop in range(shared + 1, len(word) + 1):
                last = word[stop - 1]
                top, count = best[stop - 1] + self.missing, counts[stop - 1] + len(last.encode("utf-8", "surrogatepass"))
                for start in range(stop - 1, -1, -1):
                    score = endings.get(word[start:stop], 0)
                    if score == 0:
                        break
                    if score is not None and (score := score + best[start]) > top:
                        top, count = score, counts[start] + 1
                best.append(top)
                counts.append(count)
            yield word, counts[-1]
            before = word

    def count(self, texts: list[str | None]) -> Iterator[int]:
        split = [chunks(text) for text in texts]
        words = set().union(*split)
        new = words.difference(self.counts)
        if len(self.counts) + len(new) > MAX_KNOWN:
            self.counts.clear()
            new = words
        for word, count in self.count_words(SPACE + word for word in new):
            self.counts[word[1:]] = count
        for parts in split:
            yield sum(map(self.counts.__getitem__, parts))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of a string column; 0 for null, empty and blank texts."""
    scores = spark.sparkContext.broadcast(piece_scores(vocabulary))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(scores.value)
        for batch in batches:
            yield pa.array([n for run in slices(batch) for n in counter.count(run.to_pylist())], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with an added column ``n_tokens``; every row and other column stays.

    A column named ``n_tokens`` is replaced.
    """
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, F.col(text_col), vocabulary))

"""Byte-pair encoding and decoding of whole texts by a walk over a trie of words.

The distinct words of a run of texts form a trie.  A depth-first walk keeps,
for every prefix on the current path, the last token of that prefix's
encoding.  That state is enough to extend the path by one symbol: the new
last token is the one suffix that the vocabulary holds and that stays apart
from the token before it when both are encoded together.  Prefixes shared by
several words are therefore encoded once, and a word's tokens are read off by
stepping back from its end.

Encodings equal those of the ``tokenizers`` library for a vocabulary file with
an end-of-word suffix, lower-casing, a split pattern that drops white space,
and no decoder.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from math import inf

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.llm.text import chunks, slices

# Encoded words kept between texts; the store starts anew beyond this number.
MAX_KNOWN = 300_000
MAX_PAIRS = 1_000_000  # the same for pairs of neighbouring tokens


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(other)}


class WordEncoder:
    """Encodes texts with one vocabulary file (its JSON text)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.made = {a + b: (a, b, rank) for (a, b), rank in self.ranks.items()}
        if len(self.made) < len(self.ranks):
            raise ValueError("two merges of the vocabulary make the same token")
        self.end = model["end_of_word_suffix"]
        self.longest = max(map(len, self.vocab))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.packed = {t: i.to_bytes(4, "little") for t, i in (self.vocab | self.special).items()}
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.lines = regex.compile(f"\\n|{split['pattern']['Regex']}")
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.after: dict[tuple[str, str], bool] = {}
        self.reached = dict.fromkeys(self.vocab.keys() - self.made.keys(), True)
        self.edges: tuple[dict[str, list], dict[str, list]] = ({}, {})
        self.word_ids: dict[str, bytes] = {}
        self.word_text: dict[str, str] = {}
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand in turn at one edge of ``token`` while merging builds it.

        Each comes with the rank of the merge that absorbs it (none for the
        token itself).  Side 0 is the left edge, side 1 the right one.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, at, rank = [], token, inf
            while True:
                known.append((at, rank))
                if at not in self.made:
                    break
                *halves, rank = self.made[at]
                at = halves[side]
            known = self.edges[side][token] = known[::-1]
        return known

    def meeting(self, left: str, right: str) -> tuple[str, str] | None:
        """The first two tokens that merge across the border when the tokens are encoded together.

        Merges happen in the order of their ranks and, within a rank, from the
        left; so two neighbours at the border merge if their rank comes before
        the merges that absorb either of them.
        """
        ours, theirs = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            rank = self.ranks.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                return a, b
            if a_ends == b_ends == inf:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def whole(self, token: str) -> bool:
        """Whether encoding the token's own text gives the token back."""
        known = self.reached.get(token)
        if known is None:
            left, right, _ = self.made[token]
            known = self.whole(left) and self.whole(right) and self.meeting(left, right) == (left, right)
            self.reached[token] = known
        return known

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can come after ``left`` in an encoding (``left`` may be empty)."""
        known = self.after[left, right] = self.whole(right) and (not left or self.meeting(left, right) is None)
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """The tokens of each distinct word (in byte symbols).

        Words in sorted order are the leaves of their trie in depth-first
        order, so the walk only has to keep the states of the current path.
        """
        vocab, after, follows, longest = self.vocab, self.after, self.follows, self.longest
        path, before = [""], ""  # the last tokens of the word's prefixes
        for word in sorted(words):
            length = len(word)
            shared = min(len(path) - 1, length)
            while before[:shared] != word[:shared]:
                shared -= 1
            del path[shared + 1:]
            for stop in range(shared + 1, length + 1):
                whole = stop == length
                for start in range(max(0, stop - longest), stop):
                    token = word[start:] + self.end if whole else word[start:stop]
                    if token in vocab:
                        border = path[start], token
                        known = after.get(border)
                        if known or known is None and follows(*border):
                            break
                else:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                if not whole:
                    path.append(token)
            tokens = [token]
            at = length + len(self.end) - len(token)
            while at:
                token = path[at]
                tokens.append(token)
                at -= len(token)
            tokens.reverse()
            yield word, tokens
            before = word[:-1]

    def keep(self, word: str, tokens: list[str]) -> None:
        """Keep a word's ids (as little-endian 32-bit integers in a row) and the text they decode to."""
        self.word_ids[word] = b"".join([self.packed[token] for token in tokens])
        self.word_text[word] = " ".join(tokens)

    def split(self, runs: list[str]) -> Iterator[list[str]]:
        """The words of each run of non-white characters, lower-cased; special tokens stay whole.

        All runs are split in one go, each on a line of its own.
        """
        lines = "\n".join(runs)
        if self.parts and self.parts.search(lines):
            for run in runs:
                yield [word for part in self.parts.split(run) for word in ([part] if part in self.special else self.words.findall(self.lowered(part)))]
            return
        words: list[str] = []
        for word in self.lines.findall(self.lowered(lines) + "\n"):
            if word == "\n":
                yield words
                words = []
            else:
                words.append(word)

    @staticmethod
    def lowered(text: str) -> str:
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def learn(self, new: set[str]) -> None:
        """Encode and decode the given runs of non-white characters and keep the results."""
        if len(self.after) > MAX_PAIRS:
            self.after.clear()
        if len(self.word_ids) + len(new) > MAX_KNOWN:
            self.word_ids.clear()
            self.word_text.clear()
        for token in self.special:
            self.keep(token, [token])
        runs = list(new)
        split = list(self.split(runs))
        missing = list(set().union(*split).difference(self.word_ids))
        plain = {word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.symbols): word for word in missing}
        for symbols, tokens in self.encode_words(plain):
            self.keep(plain[symbols], tokens)
        word_ids, word_text = self.word_ids, self.word_text
        for run, words in zip(runs, split):
            if len(words) == 1:
                self.ids[run], self.decoded[run] = word_ids[words[0]], word_text[words[0]]
            else:
                self.ids[run] = b"".join([word_ids[word] for word in words])
                self.decoded[run] = " ".join([word_text[word] for word in words])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """Each text's ids (little-endian 32-bit integers in a row) and their decoded text."""
        split = [chunks(text) for text in texts]
        runs = set().union(*split)
        new = runs.difference(self.ids)
        if len(self.ids) + len(new) > MAX_KNOWN:  # what these texts need stays
            self.ids, self.decoded = ({run: store[run] for run in runs - new} for store in (self.ids, self.decoded))
        if new:
            self.learn(new)
        for parts in split:
            yield b"".join(map(self.ids.__getitem__, parts)), " ".join(map(self.decoded.__getitem__, parts))


def read_file(path: str) -> str:
    """A vocabulary file's text, read once where the job is planned and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Struct column ``ids`` (array of int), ``decoded`` (string) for a string column."""
    spec = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(spec.value)
        for batch in batches:
            parts = []
            for run in slices(batch):
                found = list(encoder.encode(run.to_pylist()))
                offsets = [0]
                for ids, _ in found:
                    offsets.append(offsets[-1] + len(ids) // 4)
                flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids for ids, _ in found))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
                parts.append(pa.StructArray.from_arrays([lists, pa.array([t for _, t in found], pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts)

    return encode(text)


def encoding_digests(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Struct column with the number of tokens and SHA-256 digests of ids and decoded text.

    The digests are taken where the text is encoded, so that neither the ids
    nor the decoded text travel back to the JVM.
    """
    spec = spark.sparkContext.broadcast(read_file(vocabulary))

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(spec.value)
        for batch in batches:
            counts, ids_hex, decoded_hex = [], [], []
            for run in slices(batch):
                for ids, decoded in encoder.encode(run.to_pylist()):
                    counts.append(len(ids) // 4)
                    ids_hex.append(sha256(ids).hexdigest())
                    decoded_hex.append(sha256(decoded.encode()).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(decoded_hex, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with an added column ``tokens``: the ids and the decoded text of every row.

    A null or empty text has no ids and decodes to the empty string.  Other
    columns pass through untouched; a column named ``tokens`` is replaced.
    """
    return docs.withColumn("tokens", encoded(docs.sparkSession, F.col(text_col), vocabulary))

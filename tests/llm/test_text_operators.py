"""Encoding, token counts, decontamination, quality and chat formatting on small rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from insiderlake.llm import bpe, chat_format, decontamination, quality, unigram

# Made-up texts with odd characters, long and repeated words, and control strings.
TEXTS = [None, "", "  \n ", "Hello, WORLD! it's 2024", "Σίσυφος ΣΑΣ e\u0301 日本語 😀", "a\x1cb \x85c\x00", "hahaha" * 40, "x<|endoftext|>y <|ENDOFTEXT|>",
         "same text", "same text", "word " * 3000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, tokens string, leaks int")


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    found = {r.doc_id: r.tokens for r in bpe.encode_texts(docs, vocabulary("word_bpe_49k.json")).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_an_independent_unigram_model(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = vocabulary("piece_bpe_32k.model")
    pieces = [("<unk>", 0.0), *unigram.piece_scores(path).items(), *((f"<0x{b:02X}>", -99.0) for b in range(256))]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    plain = docs.where("doc_id not in (5)")  # its control characters split differently there
    found = {r.doc_id: r.n_tokens for r in unigram.count_tokens(plain, path).collect()}
    assert found == {i: len(library.encode(t or "").ids) for i, t in enumerate(TEXTS) if i != 5}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert bpe.encode_texts(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert unigram.count_tokens(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert chat_format.format_conversations(none.selectExpr("doc_id conv_id", "doc_id turn", "text role", "text")).count() == 0


def test_tiling_finds_reordered_passages_and_spares_others(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    texts = ["before Seven eight nine, ten eleven twelve! then one two three four five six after", f"{item} {item}", "one two three four", None, "",
             "one x two x three x four x five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.l for r in docs.select("doc_id", decontamination.leaks(docs, benchmark).alias("l")).collect()}
    assert [len(found[i]) for i in range(6)] == [1, 1, 0, 0, 0, 0]
    assert found[0][0].coverage == 1 and sorted(t.words for t in found[0][0].tiles) == [6, 6]
    assert docs.where(F.size(decontamination.leaks(docs, benchmark.limit(0))) > 0).count() == 0


def test_grades_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in ("ka", "mo", "ti", "re") for b in ("lon", "ser", "bi") for c in ("a", "en", "u")]

    def text(grade: int) -> str:
        plain = list(rng.choice(words, 60))
        return " ".join(plain + ["awful"] * (grade < 2) + ["JUNK!!!"] * 20 * (grade < 1))

    rows = [(i, text(i % 3), i % 3) for i in range(900)]
    graded = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    odd = spark.createDataFrame([(None, "a b", 1), (901, None, 2), (902, "x", None)], graded.schema)
    model = quality.train(graded.where("doc_id < 600").union(odd))
    found = quality.with_grades(graded.where("doc_id >= 600").union(odd.where("doc_id = 901")), model).collect()
    assert [r.kept for r in found if r.doc_id == 901] == [False]
    assert np.mean([round(r.expected_grade) == r.grade for r in found if r.doc_id < 900]) > 0.95
    untrained = quality.train(graded.limit(0))
    assert quality.with_grades(graded, untrained).count() == 900


# Made-up turns that hold the template's control strings.
TURNS = [(1, 1, "assistant", " </s>[INST] ok "), (1, 0, "user", "a\\b <\\/s> [/INST]"), (1, 2, "tool\n", None), (2, None, None, "[ROLE]"), (2, 0, "assistant", "")]


def test_the_fit_reads_long_texts_to_their_end(spark):
    # Made-up texts of 68,000 characters; those of the lowest grade differ in their last words only.
    river = F.repeat(F.lit("calm river stone "), 4000)
    foul = F.concat(river, F.lit("vile nasty rotten"))
    graded = spark.range(200).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, foul).otherwise(river).alias("text"), (F.col("id") % 2 * 2).alias("grade"))
    found = quality.with_grades(graded.where("doc_id < 2"), quality.train(graded)).collect()
    assert {r.doc_id: r.kept for r in found} == {0: False, 1: True}


def test_formatted_turns_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.read_instructions(found[1].formatted) == [("user", "a\\b <\\/s> [/INST]"), ("assistant", " </s>[INST] ok "), ("tool\n", "")]
    assert chat_format.read_instructions(found[2].formatted) == [("", "[ROLE]"), ("assistant", "")]
    masked = [chat_format.unescape(found[1].formatted[s.start:s.end]) for s in found[1].loss_spans]
    assert masked == [" </s>[INST] ok "] and not found[1].rewrites_history


def test_templates_that_rewrite_history_are_flagged(spark):
    rows = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")

    def counting(turns):
        return f"{len(turns)} turns: " + "|".join(text for _, text in turns)

    assert all(r.rewrites_history for r in chat_format.format_conversations(rows, counting).collect())

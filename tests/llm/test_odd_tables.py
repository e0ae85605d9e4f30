"""Every corpus job gives its defined result on empty tables and on rows full of nulls.

All rows are made up for the test.
"""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from insiderlake.llm import chat_format, fixity, queries

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, tokens string, s string, id bigint, block int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string, host string",
    "embeddings": "vec_id bigint, embedding array<float>, rank int",
}
WORDS = " ".join(f"word{i}" for i in range(40))
ROWS = {
    "documents": [
        (1, None, None, None, None, None, None, None, None), (2, "", "en", "a", 0, "x", "y", 1, 2), (3, " \t\n", "en", "a", 3, "x", "y", 1, 2),
        (5, WORDS, "en", "a", 9, "x", "y", 1, 2), (4, WORDS, None, None, None, None, None, None, None), (5, WORDS, "en", "a", 9, "x", "y", 1, 2),
        (None, WORDS, "en", "a", 9, "x", "y", 1, 2), (6, "long " * 100_000 + "end", "en", "a", 9, "x", "y", 1, 2),
    ],
    "labels": [(5, 1, 0), (5, 1, 0), (6, 0, None), (None, 1, 1), (2, None, 0), (1, 0, 1)],
    "benchmark": [(1, None), (2, ""), (None, "five words without an id"), (3, "a b c")],
    "pages": [(1, None, None, None), (2, "no host", "", "x"), (None, "http://Sub.Example.NET/en/a?b", None, None), (2, "no host", "", "x")],
    "embeddings": [(0, None, 1), (20, [0.0, 0.0], 1), (40, [1.0, None], 1), (60, [float("nan"), 1.0], 1), (80, [1.0, 0.0], 1), (1, [1.0, 5.0], 1),
                   (2, [1.0, 6.0], 1), (2, [1.0, 6.0], 1), (None, [9.0, 9.0], 1)],
}


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(spark, request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(request.param))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(ROWS[name] if request.param == "odd" else [], schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


@pytest.mark.parametrize("job", [queries.near_duplicate_documents, queries.encoded_documents, queries.document_token_counts,
                                 queries.graded_documents, queries.judged_pages, queries.sharded_documents], ids=lambda job: job.__name__)
def test_one_row_per_row(spark, folder, job):
    table = "pages" if job is queries.judged_pages else "documents"
    rows = job(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()


def test_copies_without_words_stay_apart(spark, folder):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, folder).collect()}
    if found:
        assert found == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (37, 4, True), 5: (37, 4, False), None: (37, None, True), 6: (2, 6, True)}


def test_nothing_leaks_without_long_items(spark, folder):
    assert {r.item_id for r in queries.benchmark_leaks(spark, folder).collect()} == set()


def test_unusable_vectors_take_no_part(spark, folder):
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()]
    assert sorted(found) in ([], [(80, 1, 1, 1.0), (80, 2, 2, 1.0)])


def test_pipeline(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == ["doc_id", "ids", "decoded"]
    assert {r.doc_id for r in done.collect()} <= {4, 5, 6, None}


def test_empty_conversations_and_archives(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert chat_format.conversation_digests(chat_format.format_conversations(turns)).isEmpty()
    records = spark.createDataFrame([], "file string, offset bigint, record binary")
    assert fixity.audit(records, records).isEmpty()


def test_one_document_of_each_group_stays_whatever_its_id(spark, folder):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, WORDS, 0), (2, WORDS, 0), (2, other, 0), (4, other + " end", 0), (None, WORDS, 0), (None, WORDS, 0), (9, "alone " * 9, 0), (9, "alone " * 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.text[:5] for r in kept.collect()) == ["alone", "other", "word0"]

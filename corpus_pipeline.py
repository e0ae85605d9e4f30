"""Pipeline that turns the documents table into tokenized training data.

Low-quality and toxic documents go, then all but one of each group of near
duplicates, then documents that hold benchmark items; the rest is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.llm import bpe, decontamination, near_duplicates, quality
from insiderlake.llm.queries import table, vocabulary
from insiderlake.llm.store import stored


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that most likely have the top grade.  Null, empty and blank texts go."""
    model = quality.train(quality.graded_by_labels(docs, table(spark, tables_dir, "labels")))
    return docs.where(quality.graded_text(docs, F.col("text"), model)["top_probability"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by id and text together, so ids may repeat or be
    missing.  Of rows that are equal in both, one stays.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    surplus = near_duplicates.near_duplicates(rows, id_col=row).where("not kept").select(row)
    return rows.join(surplus, row, "left_anti").dropDuplicates([row, "doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Items shorter than a seed do not count, since phrases of a few words occur by chance.
    """
    leaks = decontamination.leaks(docs, table(spark, tables_dir, "benchmark"))
    return docs.where(~F.exists(leaks, lambda item: F.exists(item["tiles"], lambda tile: tile["words"] >= decontamination.SEED_WORDS)))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    tokens = bpe.encoded(spark, F.col("text"), vocabulary("word_bpe_49k.json"))
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.ids", "tokens.decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages in turn, each to what the one before it stored."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The operators applied to a folder of corpus tables.

Each function takes (spark, tables_dir) and works on whole tables.  The folder
holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).  Vocabulary files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.llm import bpe, decontamination, near_duplicates, nearest, quality, repeats, sharding, unigram, url_rules
from insiderlake.llm.url_rules import Rule
from insiderlake.sources.tables import table_path

# Hosts that are settled whatever their pages look like.
PAGE_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component under shared four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document and digests of its ids and decoded text."""
    digests = bpe.encoding_digests(spark, F.col("text"), vocabulary("word_bpe_49k.json"))
    return table(spark, tables_dir, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the item's coverage."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.leaks(docs, table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("l")).select("doc_id", "l.item_id", "l.coverage", F.size("l.tiles").alias("n_tiles"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return unigram.count_tokens(docs, vocabulary("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the top grade, and whether it is selected."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(quality.graded_by_labels(docs, table(spark, tables_dir, "labels")))
    return quality.with_grades(docs, model).select("doc_id", "expected_grade", "top_probability", "kept")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL.

    A page shows the document whose number ends its URL's path, and has that document's label.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    _, path = url_rules.host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]+)(?:\.html)?/?$", 1).try_cast("bigint")
    mined = url_rules.mine(pages.withColumn("doc_id", number).join(labels, "doc_id"))
    return url_rules.judge(pages, PAGE_RULES, mined).select("page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document in 24 shards of near equal size."""
    shards = sharding.shard_documents(table(spark, tables_dir, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat 50 or more words of an earlier document, and a digest of the rest."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"), kind="sha256")
    return left.withColumnRenamed("sha256", "kept_sha256")

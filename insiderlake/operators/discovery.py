"""Discovery reports over filing references from histories and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.functions.columns import OK, utc_date

FEED_PAGE_SIZE = 100


def discovery_stats(ciks: DataFrame, references: DataFrame, added: DataFrame) -> DataFrame:
    """Per directory company: Form 4 accessions its histories list and how many were queued.

    Counting distinct accessions per CIK first aggregates on (cik, accession)
    and then on cik, so a company with far more filings than others is
    spread over many tasks before its final count.
    """
    found = references.select("cik", "accession_number").distinct().groupBy("cik").agg(
        F.count(F.lit(1)).alias("found")
    )
    new = added.groupBy("cik").agg(F.count(F.lit(1)).alias("added"))
    return (
        ciks.select("cik")
        .join(found, "cik", "left")
        .join(new, "cik", "left")
        .select(
            "cik",
            F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        )
    )


def discovery_totals(stats: DataFrame) -> DataFrame:
    """One row: companies, Σfound and Σadded (0, 0, 0 when empty)."""
    return stats.agg(
        F.count(F.lit(1)).cast("bigint").alias("ciks"),
        F.coalesce(F.sum("found"), F.lit(0)).cast("bigint").alias("found"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("added"),
    )


def history_gaps(ciks: DataFrame, fetches: DataFrame) -> DataFrame:
    """Companies of ``ciks`` without a readable history: why, how often it was fetched, and when last.

    The reason is the outcome of the latest fetch ('unreadable' if it was ok),
    or 'never_fetched'.  See ``sources.submissions.history_fetches``.
    """
    per_company = fetches.groupBy("cik").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("outcome", F.struct("fetched_at", "fetch_id")).alias("outcome"),
        F.max("readable").alias("readable"),
    )
    reason = F.when(F.col("outcome") == OK, F.lit("unreadable")).otherwise(F.coalesce("outcome", F.lit("never_fetched")))
    return ciks.select("cik").join(per_company, "cik", "left").where(~F.coalesce("readable", F.lit(False))).select(
        "cik", reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_fetched_at")


def feed_history_reconcile(feed_refs: DataFrame, history_refs: DataFrame) -> DataFrame:
    """Per accession found by either source: which found it and the feed's CIKs."""
    feed = feed_refs.groupBy("accession_number").agg(F.array_sort(F.collect_set("cik")).alias("feed_ciks"))
    hist = history_refs.select("accession_number").distinct().withColumn("in_history", F.lit(True))
    return feed.join(hist, "accession_number", "full").select(
        "accession_number",
        F.col("feed_ciks").isNotNull().alias("in_feed"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("feed_ciks", F.array().cast("array<string>")).alias("feed_ciks"),
    )


def daily_filing_counts(positions: DataFrame) -> DataFrame:
    """Distinct accessions per UTC acceptance day and verbatim form."""
    valid = positions.filter(F.col("acceptance_datetime").isNotNull()).select(
        "accession_number", "form", "acceptance_datetime"
    ).distinct()
    return valid.groupBy(utc_date(F.col("acceptance_datetime")).alias("day"), "form").agg(
        F.count_distinct("accession_number").alias("filings")
    )


def amendments_excluded(positions: DataFrame) -> DataFrame:
    """Amended filings (form exactly '4/A') from the histories, one row per accession."""
    return (
        positions.filter((F.col("form") == "4/A") & F.col("acceptance_datetime").isNotNull())
        .groupBy("accession_number")
        .agg(F.min("cik").alias("cik"), F.min("acceptance_datetime").alias("acceptance_datetime"))
    )


def feed_page(feed_refs: DataFrame, page: int = 0) -> DataFrame:
    """Rows 100·page+1 .. 100·page+100 of the distinct feed references, newest first.

    The top ``100·(page+1)`` rows are taken with a top-k (each partition keeps
    only its best rows) and ranked afterwards; nothing else is sorted.
    """
    if page < 0:
        raise ValueError("page must be >= 0")
    order = [F.desc("acceptance_datetime"), F.asc("accession_number"), F.asc("cik")]
    distinct = feed_refs.select("cik", "accession_number", "acceptance_datetime").distinct()
    top = distinct.orderBy(*order).limit(FEED_PAGE_SIZE * (page + 1))
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") > FEED_PAGE_SIZE * page).select(
        "rank", "cik", "accession_number", "acceptance_datetime"
    )

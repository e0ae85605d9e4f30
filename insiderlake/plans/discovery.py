"""Discovery jobs: landed histories and feed pages -> references -> backlog rows.

Deduplication state is the backlog and the ledger themselves, which never
expire; there is no watermark, so filings accepted long ago are still
queued when they first appear.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.operators import backlog as backlog_ops
from insiderlake.operators import companies, discovery
from insiderlake.operators.joins import bounded_broadcast
from insiderlake.plans.common import as_of, directory, tables
from insiderlake.plans.store import TradeStore, new_attempt
from insiderlake.session import keep, materialize, new_store_dir, shared_root
from insiderlake.sources import feed, submissions
from insiderlake.sources.responses import response_counts, triage
from insiderlake.sources.tables import Tables

REFERENCE_COLUMNS = ["cik", "accession_number", "acceptance_datetime"]


@dataclass
class DiscoveryResult:
    store: TradeStore
    batch_id: int
    added: int

    def rows(self) -> DataFrame:
        """Backlog rows this run appended."""
        return self.store.read("backlog").filter(F.col("batch_id") == self.batch_id).select(
            *backlog_ops.BACKLOG_COLUMNS
        )

    def report(self, table: str) -> DataFrame:
        """What this run stored in ``stats``, ``totals``, ``triage`` or ``gaps``."""
        return self.store.read(table).filter(F.col("batch_id") == self.batch_id).drop("batch_id", "attempt")


def history_references(t: Tables, ciks: DataFrame | None = None) -> DataFrame:
    """Form 4 references from ok histories, optionally only for directory CIKs."""
    refs = submissions.submission_filings(t.submission_responses)
    if ciks is not None:
        refs = refs.join(bounded_broadcast(ciks.select("cik")), "cik", "left_semi")
    return refs


def enqueue(store: TradeStore, references: DataFrame, run_ts: datetime, triaged: DataFrame,
            ciks: DataFrame | None = None, gaps: DataFrame | None = None) -> DiscoveryResult:
    """Append new backlog rows for ``references`` as the next store batch.

    The run's report is committed with them: how many of the ``triaged``
    responses had which outcome and, given the companies asked for, what each
    one added and which of them had no readable history.
    """
    batch_id, attempt = store.next_batch_id(), new_attempt()
    if ciks is not None:
        references = materialize(references)  # read again for the counts
    added = materialize(backlog_ops.backlog_enqueue(references, store.backlog(), store.ledger(), run_ts))
    store.write("triage", batch_id, response_counts(triaged), attempt)
    if ciks is not None:
        stats = keep(discovery.discovery_stats(ciks, references, added))
        store.write("stats", batch_id, stats, attempt)
        store.write("totals", batch_id, discovery.discovery_totals(stats), attempt)
        stats.unpersist()
    if gaps is not None:
        store.write("gaps", batch_id, gaps, attempt)
    store.write("backlog", batch_id, added, attempt)
    store.commit(batch_id, attempt)
    return DiscoveryResult(store, batch_id, added.count())


def _store(spark: SparkSession, t: Tables, name: str) -> TradeStore:
    shared_root(spark)
    return TradeStore.over(t, new_store_dir(spark, name))


def run_discovery(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
                  store: TradeStore | None = None) -> DiscoveryResult:
    """Directory -> company list; histories -> Form 4 references -> new backlog rows."""
    t = tables(spark, tables_dir)
    store = store or _store(spark, t, "discovery")
    run_ts = as_of(run_ts, t.directory_responses, t.submission_responses)
    ciks = materialize(companies.company_ciks(directory(t)).select("cik"))
    triaged = triage(t.directory_responses, "directory").unionByName(triage(t.submission_responses, "submissions"))
    gaps = discovery.history_gaps(ciks, submissions.history_fetches(t.submission_responses))
    return enqueue(store, history_references(t, ciks), run_ts, triaged, ciks, gaps)


def run_feed_discovery(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
                       store: TradeStore | None = None) -> DiscoveryResult:
    """Feed pages -> references (forms unfiltered) -> new backlog rows."""
    t = tables(spark, tables_dir)
    store = store or _store(spark, t, "feed-discovery")
    run_ts = as_of(run_ts, t.feed_responses)
    references = feed.feed_filings(t.feed_responses).select(*REFERENCE_COLUMNS)
    return enqueue(store, references, run_ts, triage(t.feed_responses, "feed"))


# Query entry points (spark, tables_dir) --------------------------------------


def submission_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form 4 references from every ok submission-history fetch."""
    return submissions.submission_filings(tables(spark, tables_dir).submission_responses)


def feed_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References from every ok current-feed page."""
    return feed.feed_filings(tables(spark, tables_dir).feed_responses)


def feed_page(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    """One page of 100 of the newest distinct feed references."""
    return discovery.feed_page(feed_filings(spark, tables_dir), page)


def daily_filing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per UTC acceptance day and form, from the histories."""
    return discovery.daily_filing_counts(submissions.history_positions(tables(spark, tables_dir).submission_responses))


def amendments_excluded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amended filings (4/A) listed in histories, which discovery leaves out."""
    return discovery.amendments_excluded(submissions.history_positions(tables(spark, tables_dir).submission_responses))


def history_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose latest history names older files that are not followed."""
    latest = submissions.latest_histories(tables(spark, tables_dir).submission_responses)
    return latest.filter(F.col("older_files") > 0).select(
        "cik", F.col("recent_entries").cast("int").alias("recent_entries"),
        F.col("older_files").cast("int").alias("older_files"),
    )


def feed_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accession by accession, which of feed and histories discovered it."""
    t = tables(spark, tables_dir)
    return discovery.feed_history_reconcile(
        feed.feed_filings(t.feed_responses), submissions.submission_filings(t.submission_responses)
    )


def backlog_enqueue(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """New backlog rows from history and feed references, appended to the backlog."""
    t = tables(spark, tables_dir)
    run_ts = as_of(run_ts, t.submission_responses, t.feed_responses)
    refs = submissions.submission_filings(t.submission_responses).select(*REFERENCE_COLUMNS).unionByName(
        feed.feed_filings(t.feed_responses).select(*REFERENCE_COLUMNS)
    )
    triaged = triage(t.submission_responses, "submissions").unionByName(triage(t.feed_responses, "feed"))
    return enqueue(_store(spark, t, "enqueue"), refs, run_ts, triaged).rows()


def discover_filings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Whole discovery job; returns the backlog rows it added."""
    return run_discovery(spark, tables_dir, run_ts).rows()


def discovery_stats(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Per directory company: Form 4 accessions listed and newly queued."""
    t = tables(spark, tables_dir)
    run_ts = as_of(run_ts, t.submission_responses)
    ciks = companies.company_ciks(directory(t))
    refs = history_references(t)
    added = backlog_ops.backlog_enqueue(refs, t.to_process, t.processed_filings, run_ts)
    return discovery.discovery_stats(ciks, refs, added)


def discovery_totals(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Companies processed, filings found and filings added by a discovery run."""
    return discovery.discovery_totals(discovery_stats(spark, tables_dir, run_ts))


def feed_discovery(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Whole feed job; returns the backlog rows it added."""
    return run_feed_discovery(spark, tables_dir, run_ts).rows()


def history_gaps(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Companies whose filings a discovery run could not see, with the reason, as stored with the run."""
    return run_discovery(spark, tables_dir, run_ts).report("gaps")

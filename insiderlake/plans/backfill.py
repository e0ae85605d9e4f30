"""Full recompute: trades rebuilt from every landed filing payload, ignoring the ledger.

Every accession with a usable payload is loadable.  Its CIK and acceptance
time come from its backlog row, else from the discovered reference (history
or feed) with the smallest (cik, acceptance_datetime); accessions known from
neither are left out.  The result is written as a new trades table with a
matching ledger, in a fresh store that starts empty.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.operators.backlog import PENDING
from insiderlake.plans.common import as_of, tables
from insiderlake.plans.discovery import REFERENCE_COLUMNS
from insiderlake.plans.load import LoadResult, run_load
from insiderlake.plans.store import TradeStore
from insiderlake.session import new_store_dir, shared_root
from insiderlake.sources import feed, submissions
from insiderlake.sources.tables import Tables


def known_filings(t: Tables, run_ts: datetime) -> DataFrame:
    """Backlog rows plus one row per accession known only from discovery."""
    queued = t.to_process.dropDuplicates(["accession_number"])
    refs = submissions.submission_filings(t.submission_responses).select(*REFERENCE_COLUMNS).unionByName(
        feed.feed_filings(t.feed_responses).select(*REFERENCE_COLUMNS)
    )
    discovered = (
        refs.join(queued.select("accession_number"), "accession_number", "left_anti")
        .groupBy("accession_number")
        .agg(F.min(F.struct("cik", "acceptance_datetime")).alias("ref"))
        .select(
            F.col("ref.cik").alias("cik"),
            "accession_number",
            F.lit(PENDING).alias("status"),
            F.col("ref.acceptance_datetime").alias("acceptance_datetime"),
            F.lit(run_ts).cast("timestamp").alias("created_at"),
        )
    )
    return queued.unionByName(discovered)


def run_backfill(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None,
                 store_root: str | None = None) -> LoadResult:
    t = tables(spark, tables_dir)
    shared_root(spark)
    run_ts = as_of(run_ts, t.filing_responses)
    store = TradeStore.empty(spark, store_root or new_store_dir(spark, "backfill"), known_filings(t, run_ts))
    return run_load(spark, tables_dir, run_ts, store=store)


def backfill_trades(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Trades rebuilt from every landed payload, as written to the new trades table."""
    return run_backfill(spark, tables_dir, run_ts).trades()

"""The first run on an empty store: discovery of all filings, then loading them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from insiderlake.plans.common import tables
from insiderlake.plans.discovery import run_discovery, run_feed_discovery
from insiderlake.plans.load import LoadResult, run_load
from insiderlake.plans.store import TradeStore
from insiderlake.session import new_store_dir, shared_root
from insiderlake.sources.responses import triage


def run_initial_load(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, store: TradeStore | None = None) -> LoadResult:
    """Histories, then the feed, fill the backlog, and every landed filing in it is loaded.

    The landed backlog, ledger and trades are not read.  A second run on the
    same store adds nothing.
    """
    shared_root(spark)
    store = store or TradeStore.empty(spark, new_store_dir(spark, "initial"))
    run_discovery(spark, tables_dir, run_ts, store=store)
    run_feed_discovery(spark, tables_dir, run_ts, store=store)
    return run_load(spark, tables_dir, run_ts, store=store, triaged=triage(tables(spark, tables_dir).filing_responses, "filing"))


def initial_load(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Whole first run; returns the trades it wrote."""
    return run_initial_load(spark, tables_dir, run_ts).trades()

"""Backlog jobs: status at run start, next claim, health summary, ledger flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insiderlake.operators import backlog
from insiderlake.plans.common import tables
from insiderlake.sources.responses import usable_payloads

# Filings a load round claims by default.
DEFAULT_CLAIM = 500


def backlog_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished backlog at the start of a load run, every row pending."""
    t = tables(spark, tables_dir)
    return backlog.backlog_status(t.to_process, t.processed_filings)


def backlog_next_batch(spark: SparkSession, tables_dir: str, n: int = DEFAULT_CLAIM) -> DataFrame:
    """The n oldest pending backlog filings, ranked."""
    return backlog.backlog_next_batch(backlog_status(spark, tables_dir), n)


def backlog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished filings by stored status and payload state."""
    t = tables(spark, tables_dir)
    unfinished = backlog.unfinished_backlog(t.to_process, t.processed_filings)
    states = backlog.payload_state(t.filing_responses, usable_payloads(t.filing_responses))
    return backlog.backlog_summary(unfinished, states)


def stale_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished rows left 'in_progress' by a stopped run."""
    t = tables(spark, tables_dir)
    unfinished = backlog.unfinished_backlog(t.to_process, t.processed_filings)
    return backlog.stale_in_progress(unfinished, usable_payloads(t.filing_responses))


def processed_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed filing accession with whether the ledger has it."""
    t = tables(spark, tables_dir)
    return backlog.processed_flag(t.filing_responses, t.processed_filings)

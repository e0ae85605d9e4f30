"""Shared pieces of the whole-job plans: table access, run time, parsed payloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.operators.backlog import unfinished_backlog
from insiderlake.operators.trades import filing_facts, loadable_filings
from insiderlake.session import utc
from insiderlake.sources.directory import company_directory
from insiderlake.sources.filings import parsed_for_keys
from insiderlake.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def as_of(run_ts: datetime | None, *responses: DataFrame) -> datetime:
    """The run time: ``run_ts`` if given, else the newest landed fetch time.

    Deriving the default from the data makes a rerun over the same landed
    input produce identical rows.  The maximum is one aggregate over a
    single column, answered from Parquet statistics or a tiny scan.
    """
    if run_ts is not None:
        return utc(run_ts)
    latest = None
    for df in responses:
        value = df.agg(F.max("fetched_at")).first()[0]
        if value is not None and (latest is None or value > latest):
            latest = value
    if latest is None:
        raise ValueError("no landed responses to derive the run time from; pass run_ts")
    return utc(latest)


def directory(t: Tables) -> DataFrame:
    return company_directory(t.directory_responses)


def loadable_facts(t: Tables, envelope_tz: str = "UTC") -> DataFrame:
    """Per-filing facts of the loadable set: unfinished backlog rows with a usable payload."""
    unfinished = unfinished_backlog(t.to_process, t.processed_filings)
    return filing_facts(loadable_filings(unfinished, parsed_for_keys(t.filing_responses, unfinished)), envelope_tz)

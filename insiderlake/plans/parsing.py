"""Parsing jobs: documents, headers, roles, times, lines, trades and validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.functions.columns import utc_month
from insiderlake.operators import documents, lines, trades, validation
from insiderlake.plans.common import as_of, loadable_facts, tables
from insiderlake.plans.store import TradeStore, new_attempt
from insiderlake.session import materialize, new_store_dir, shared_root
from insiderlake.sources.filings import parsed_filings


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_filings(tables(spark, tables_dir).filing_responses)


def filing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable payload: document presence, well-formedness, owner and line counts."""
    return documents.filing_documents(_parsed(spark, tables_dir))


def filing_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker and first owner name of each well-formed filing."""
    return documents.filing_header(_parsed(spark, tables_dir))


def insider_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role flags and display title of each filing's first reporting owner."""
    return documents.insider_roles(_parsed(spark, tables_dir))


def multi_owner_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings naming several reporting owners, of which only the first is loaded."""
    return documents.multi_owner_filings(_parsed(spark, tables_dir))


def transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction lines of every filing with a header."""
    return lines.transaction_lines(documents.with_header(_parsed(spark, tables_dir)))


def undated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that yield no trade because their date is missing or unreadable."""
    return lines.undated_lines(documents.with_header(_parsed(spark, tables_dir)))


def unparsed_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose share count was not an integer and so counted as zero."""
    return lines.unparsed_quantity_lines(documents.with_header(_parsed(spark, tables_dir)))


def filing_timestamps(spark: SparkSession, tables_dir: str, envelope_tz: str = "UTC") -> DataFrame:
    """Filing time of each loadable filing, flagging an invalid envelope time."""
    return documents.filing_timestamps(loadable_facts(tables(spark, tables_dir), envelope_tz), envelope_tz)


def combine_trades(spark: SparkSession, tables_dir: str, envelope_tz: str = "UTC") -> DataFrame:
    """One trade per filing, code, date and type, with summed amounts and weighted price."""
    return trades.combine_trades(loadable_facts(tables(spark, tables_dir), envelope_tz))


def conform_trades(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Combined trades as trades-table rows with stable ids and the run time."""
    t = tables(spark, tables_dir)
    return trades.conform_trades(loadable_facts(t), as_of(run_ts, t.filing_responses))


def validate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-filing outcome, trade count and sorted rejection reasons."""
    t = tables(spark, tables_dir)
    return validation.validate_filings(loadable_facts(t), as_of(None, t.filing_responses))


def filing_rejections(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Quarantine list of rejected filings by reason, written to the store's quarantine."""
    t = tables(spark, tables_dir)
    groups = materialize(trades.conform_groups(trades.trade_groups(loadable_facts(t)), as_of(None, t.filing_responses)))
    rejected = validation.filing_rejections(validation.validate_groups(groups), groups)
    shared_root(spark)
    store = TradeStore.over(t, store_root or new_store_dir(spark, "quarantine"))
    batch_id = store.next_batch_id()
    attempt = new_attempt()
    store.write("quarantine", batch_id, rejected, attempt)
    store.commit(batch_id, attempt)
    return store.read("quarantine").filter(F.col("batch_id") == batch_id).drop("batch_id", "attempt")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected loadable filings per UTC acceptance month and reason.

    A filing with several reasons counts once under each of them.
    """
    t = tables(spark, tables_dir)
    groups = trades.conform_groups(trades.trade_groups(loadable_facts(t)), as_of(None, t.filing_responses))
    checked = validation.validate_groups(groups, carry=("acceptance_datetime",))
    return (
        checked.filter(F.col("outcome") == "rejected")
        .select(utc_month(F.col("acceptance_datetime")).alias("month"), F.explode("reasons").alias("reason"))
        .groupBy("month", "reason")
        .agg(F.count(F.lit(1)).alias("filings"))
    )

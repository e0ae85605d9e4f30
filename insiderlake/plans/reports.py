"""Reports over loaded trades and the ledger, and JSON interchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insiderlake.operators import analytics, companies, interchange, surveillance
from insiderlake.plans.common import directory, tables
from insiderlake.sources.responses import usable_payloads


def _committed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return analytics.committed_trades(t.sec_filing_transactions, t.processed_filings)


def insider_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net insider buying and selling per ticker."""
    return analytics.insider_net_flow(_committed(spark, tables_dir))


def insider_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insider: filings, trades, net value, date range and tickers."""
    return analytics.insider_activity(_committed(spark, tables_dir))


def top_trades_by_value(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k loaded trades with the largest absolute value."""
    return analytics.top_trades_by_value(_committed(spark, tables_dir), k)


def processing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly time from acceptance to load for loaded filings."""
    t = tables(spark, tables_dir)
    return analytics.processing_latency(t.sec_filing_transactions, t.processed_filings)


def approx_distinct_insiders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct insiders per ticker."""
    return analytics.approx_distinct_insiders(_committed(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of absolute trade value per trade type."""
    return analytics.approx_value_quantiles(_committed(spark, tables_dir))


def ledger_without_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger filings without a loaded trade, flagging reloadable ones."""
    t = tables(spark, tables_dir)
    return analytics.ledger_without_trades(
        t.processed_filings, t.sec_filing_transactions, usable_payloads(t.filing_responses)
    )


def orphan_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade rows whose filing never reached the ledger."""
    t = tables(spark, tables_dir)
    return analytics.orphan_trades(t.sec_filing_transactions, t.processed_filings)


def trades_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filing's trades as one JSON array of records with the loader's names."""
    return interchange.trades_to_json(tables(spark, tables_dir).sec_filing_transactions)


def json_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades read back from their JSON arrays (a round trip of the trades table)."""
    return interchange.json_to_trades(trades_to_json(spark, tables_dir))


def issuer_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly filings, trades and net flow per issuer CIK of the loaded trades."""
    t = tables(spark, tables_dir)
    committed = analytics.committed_trades(t.sec_filing_transactions, t.processed_filings)
    return analytics.issuer_monthly_activity(committed, companies.ticker_to_cik(directory(t)))


def cluster_buys(spark: SparkSession, tables_dir: str, days: int = 30, min_insiders: int = 2) -> DataFrame:
    """Companies whose shares several insiders bought within a short time."""
    return analytics.cluster_buys(_committed(spark, tables_dir), days, min_insiders)


def suspect_prices(spark: SparkSession, tables_dir: str, days: int = 90, factor: float = 5, min_peers: int = 3) -> DataFrame:
    """Loaded trades priced far from other trades in the same shares around that date."""
    return surveillance.suspect_prices(_committed(spark, tables_dir), days, factor, min_peers)


def short_swing_profits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insiders' purchases and dearer sales of one company's shares less than six months apart."""
    return surveillance.short_swing_profits(_committed(spark, tables_dir))

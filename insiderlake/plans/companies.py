"""Directory jobs: entries, lookups, conflicts, and ticker resolution of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.functions.columns import trimmed
from insiderlake.operators import analytics, companies
from insiderlake.operators.documents import with_header
from insiderlake.operators.backlog import unfinished_backlog
from insiderlake.operators.trades import loadable_filings
from insiderlake.plans.common import directory, tables
from insiderlake.sources.filings import parsed_for_keys


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the latest ok directory fetch in document order, CIK padded."""
    return directory(tables(spark, tables_dir))


def ticker_to_cik(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased ticker -> CIK, the last directory entry winning."""
    return companies.ticker_to_cik(directory(tables(spark, tables_dir)))


def cik_to_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded CIK -> ticker in its original case, the last entry winning."""
    return companies.cik_to_ticker(directory(tables(spark, tables_dir)))


def company_ciks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directory CIKs with the position of their first appearance."""
    return companies.company_ciks(directory(tables(spark, tables_dir)))


def directory_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers and CIKs with more than one mapping in the directory."""
    return companies.directory_conflicts(directory(tables(spark, tables_dir)))


def trades_issuer_cik(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded trade with its issuer CIK resolved from the ticker."""
    t = tables(spark, tables_dir)
    lookup = companies.ticker_to_cik(directory(t))
    trades = t.sec_filing_transactions.select("id", "accession_number", "ticker")
    return companies.resolve_tickers(trades, "ticker", lookup).select("id", "accession_number", "ticker", "cik")


def unresolved_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers in loaded trades that the directory cannot resolve."""
    t = tables(spark, tables_dir)
    return analytics.unresolved_tickers(t.sec_filing_transactions, companies.ticker_to_cik(directory(t)))


def issuer_ticker_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable filings' tickers against the directory ticker of their backlog CIK."""
    t = tables(spark, tables_dir)
    unfinished = unfinished_backlog(t.to_process, t.processed_filings)
    headed = with_header(loadable_filings(unfinished, parsed_for_keys(t.filing_responses, unfinished)))
    lookup = companies.cik_to_ticker(directory(t))
    checked = companies.ticker_for_cik(headed.select("accession_number", "cik", "ticker"), "cik", lookup)
    both = F.col("ticker").isNotNull() & F.col("directory_ticker").isNotNull()
    same = F.upper(trimmed(F.col("ticker"))) == F.upper(trimmed(F.col("directory_ticker")))
    matches = F.when(both, same)
    return checked.select(
        "accession_number",
        "cik",
        F.col("ticker").alias("filing_ticker"),
        "directory_ticker",
        matches.alias("matches"),
    )

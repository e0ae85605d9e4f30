"""Directory lookups: ticker -> CIK, CIK -> ticker, CIK list and conflicts.

The directory is one document, so these tables are small (one row per
listed company) and are the sides that get broadcast in lookup joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import zfill10
from insiderlake.operators.joins import bounded_broadcast


def ticker_to_cik(directory: DataFrame) -> DataFrame:
    """One row per upper-cased ticker; the entry with the greatest pos wins."""
    return (
        directory.filter(F.col("ticker").isNotNull())
        .groupBy(F.upper("ticker").alias("ticker_key"))
        .agg(F.max_by("cik", "pos").alias("cik"))
    )


def cik_to_ticker(directory: DataFrame) -> DataFrame:
    """One row per padded CIK; the ticker (verbatim, maybe null) of its last entry."""
    return directory.groupBy("cik").agg(F.max_by("ticker", "pos").alias("ticker"))


def company_ciks(directory: DataFrame) -> DataFrame:
    """Distinct CIKs with the position of their first appearance."""
    return directory.groupBy("cik").agg(F.min("pos").cast("int").alias("first_pos"))


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Tickers mapped to several CIKs and CIKs mapped to several tickers.

    ``values`` are the distinct sorted alternatives, ``winner`` what the
    lookup returns (the last entry).
    """
    listed = directory.filter(F.col("ticker").isNotNull())
    by_ticker = (
        listed.groupBy(F.upper("ticker").alias("name"))
        .agg(F.array_sort(F.collect_set("cik")).alias("values"), F.max_by("cik", "pos").alias("winner"))
        .filter(F.size("values") >= 2)
        .select(F.lit("ticker").alias("kind"), "name", "values", "winner")
    )
    winners = cik_to_ticker(directory).withColumnRenamed("ticker", "winner")
    by_cik = (
        listed.groupBy(F.col("cik").alias("name"))
        .agg(F.array_sort(F.collect_set("ticker")).alias("values"))
        .filter(F.size("values") >= 2)
        .join(winners.withColumnRenamed("cik", "name"), "name")
        .select(F.lit("cik").alias("kind"), "name", "values", "winner")
    )
    return by_ticker.unionByName(by_cik)


def resolve_tickers(df: DataFrame, ticker_col: str, lookup: DataFrame) -> DataFrame:
    """Left-join the issuer CIK for the upper-case (untrimmed) ticker.

    The lookup has one row per listed ticker and is broadcast when its
    counted size allows (see ``bounded_broadcast``).
    """
    keyed = df.withColumn("_ticker_key", F.upper(F.col(ticker_col)))
    right = bounded_broadcast(lookup.withColumnRenamed("ticker_key", "_ticker_key"))
    return keyed.join(right, "_ticker_key", "left").drop("_ticker_key")


def ticker_for_cik(df: DataFrame, cik_col: str, lookup: DataFrame) -> DataFrame:
    """Left-join the directory ticker for a CIK, padding the key first."""
    keyed = df.withColumn("_cik_key", zfill10(F.col(cik_col)))
    right = lookup.select(F.col("cik").alias("_cik_key"), F.col("ticker").alias("directory_ticker"))
    return keyed.join(bounded_broadcast(right), "_cik_key", "left").drop("_cik_key")

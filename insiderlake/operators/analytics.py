"""Reports over loaded trades (trades whose filing is in the ledger)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.functions.columns import trimmed, utc_month


def committed_trades(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trades whose accession is in the ledger (``left_semi``)."""
    return trades.join(ledger.select("accession_number"), "accession_number", "left_semi")


def _dec28(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def insider_net_flow(trades: DataFrame) -> DataFrame:
    """Monthly net flow per trimmed, upper-cased ticker over dated trades."""
    dated = trades.filter(F.col("trade_date").isNotNull())
    return dated.groupBy(
        F.upper(trimmed(F.col("ticker"))).alias("ticker_key"), F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.sum("qty").cast("bigint").alias("net_qty"),
        F.sum("value").cast("decimal(28,2)").alias("net_value"),
        _dec28(F.when(F.col("trade_type") == "P", F.col("value"))).alias("buy_value"),
        _dec28(F.when(F.col("trade_type") == "S", F.col("value"))).alias("sell_value"),
        F.count_distinct("accession_number").alias("n_filings"),
        F.count_distinct("insider_name").alias("n_insiders"),
    )


def insider_activity(trades: DataFrame) -> DataFrame:
    """Per verbatim insider name: filings, trades, net value, date range, tickers."""
    return trades.groupBy("insider_name").agg(
        F.count_distinct("accession_number").alias("n_filings"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("value").cast("decimal(28,2)").alias("net_value"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
    )


def top_trades_by_value(trades: DataFrame, k: int = 100) -> DataFrame:
    """The k trades with the largest |value| (ties by id), ranked 1..k.

    ``orderBy(...).limit(k)`` is a top-k: each partition keeps k rows.
    """
    order = [F.abs("value").desc(), F.asc("id")]
    top = trades.filter(F.col("value").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "accession_number", "ticker", "insider_name", "trade_type", "qty", "value",
    )


def processing_latency(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Monthly count, mean and max seconds from acceptance to ledger entry.

    Latencies are summed as exact integer microseconds; the mean is that sum
    over the count, divided once into seconds, so it does not depend on the
    order in which partitions are added.  The maximum is truncated to whole
    seconds.
    """
    acceptance = trades.groupBy("accession_number").agg(F.min("acceptance_datetime").alias("acceptance"))
    joined = ledger.join(acceptance, "accession_number")
    micros = F.unix_micros("processed_at") - F.unix_micros("acceptance")
    per_month = joined.groupBy(utc_month(F.col("acceptance")).alias("month")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum(micros.cast("decimal(38,0)")).alias("total_micros"),
        F.max(micros).alias("max_micros"),
    )
    return per_month.select(
        "month",
        "filings",
        (F.col("total_micros").cast("double") / F.col("filings") / F.lit(1_000_000.0)).alias("mean_seconds"),
        F.expr("max_micros div 1000000").alias("max_seconds"),
    )


def approx_distinct_insiders(trades: DataFrame) -> DataFrame:
    """Distinct insider names per trimmed ticker, counted exactly.

    A sketch misses a small error bound for some of many tickers; the distinct
    pairs of ticker and name that an exact count shuffles are few.
    """
    return trades.groupBy(F.upper(trimmed(F.col("ticker"))).alias("ticker_key")).agg(
        F.count_distinct("insider_name").cast("double").alias("insiders_approx")
    )


def approx_value_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of |value| per trade type (null is a group).

    ``percentile_approx`` with accuracy 10,000 has rank error 1/10,000 of the
    group's rows, well inside the 1% allowed.
    """
    valued = trades.filter(F.col("value").isNotNull())
    q = F.percentile_approx(F.abs("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("trade_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "trade_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def ledger_without_trades(ledger: DataFrame, trades: DataFrame, usable_accessions: DataFrame) -> DataFrame:
    """Ledger rows with no loaded trade; whether a usable payload could reload them."""
    bare = ledger.join(trades.select("accession_number"), "accession_number", "left_anti")
    have = usable_accessions.select("accession_number").distinct().withColumn("_has", F.lit(True))
    return bare.join(have, "accession_number", "left").select(
        "accession_number", "processed_at", F.coalesce("_has", F.lit(False)).alias("has_payload")
    )


def orphan_trades(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trade rows whose accession is missing from the ledger."""
    return trades.join(ledger.select("accession_number"), "accession_number", "left_anti").select(
        "id", "accession_number", "created_at"
    )


def unresolved_tickers(trades: DataFrame, ticker_lookup: DataFrame) -> DataFrame:
    """Verbatim tickers whose upper case matches no directory ticker.

    Trades are first reduced to one row per ticker (partial aggregation, so
    a ticker holding a large share of all trades is combined map-side); only
    those rows meet the lookup.
    """
    per_ticker = trades.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_distinct("accession_number").alias("n_filings")
    )
    keys = ticker_lookup.select(F.col("ticker_key").alias("_key"))
    return (
        per_ticker.withColumn("_key", F.upper("ticker"))
        .join(keys, "_key", "left_anti")
        .select("ticker", "n_trades", "n_filings")
    )


def issuer_monthly_activity(trades: DataFrame, ticker_lookup: DataFrame) -> DataFrame:
    """Monthly trading per issuer CIK, resolving each trade's ticker through the directory.

    Trades are first aggregated per (verbatim ticker, month), which combines a
    heavily traded ticker map-side; only those rows meet the lookup (ticker
    upper-cased, not trimmed), and are then summed per (cik, month).  A
    filing names one ticker, so filing counts add up across tickers of one
    issuer.  Tickers the directory does not know stay together under a null
    cik.
    """
    from insiderlake.operators.companies import resolve_tickers

    dated = trades.filter(F.col("trade_date").isNotNull())
    per_ticker = dated.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.count_distinct("accession_number").alias("n_filings"),
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("qty").alias("net_qty"),
        F.sum("value").alias("net_value"),
        F.sum(F.when(F.col("trade_type") == "P", F.col("value"))).alias("buy_value"),
        F.sum(F.when(F.col("trade_type") == "S", F.col("value"))).alias("sell_value"),
    )
    resolved = resolve_tickers(per_ticker, "ticker", ticker_lookup)
    return resolved.groupBy("cik", "month").agg(
        F.sum("n_filings").cast("bigint").alias("n_filings"),
        F.sum("n_trades").cast("bigint").alias("n_trades"),
        F.sum("net_qty").cast("bigint").alias("net_qty"),
        F.sum("net_value").cast("decimal(28,2)").alias("net_value"),
        F.coalesce(F.sum("buy_value"), F.lit(0)).cast("decimal(28,2)").alias("buy_value"),
        F.coalesce(F.sum("sell_value"), F.lit(0)).cast("decimal(28,2)").alias("sell_value"),
    )


def cluster_buys(trades: DataFrame, days: int = 30, min_insiders: int = 2) -> DataFrame:
    """Days on which at least ``min_insiders`` bought shares of a company within ``days`` days up to then.

    Every purchase adds to the sums of its company from its day on and leaves
    them ``days`` later; an insider leaves when the last purchase does, or
    makes room for the own next purchase.  Summing these changes by company
    and day first keeps a much traded company to one row per calendar day,
    and a running sum over those gives all windows.
    """
    ticker_key = F.upper(trimmed(F.col("ticker")))
    bought = trades.where((F.col("trade_type") == "P") & F.col("trade_date").isNotNull() & ~ticker_key.isin("", "NONE"))
    daily = bought.groupBy(ticker_key.alias("ticker_key"), "insider_name", "trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("v"))
    again = F.lead("trade_date").over(Window.partitionBy("ticker_key", "insider_name").orderBy("trade_date"))
    expiry = F.date_add("trade_date", days)
    none, no_value = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")

    def change(day, insiders, n, v, bought_then):
        return F.struct(day.alias("trade_date"), F.lit(insiders).alias("insiders"), n.alias("n_trades"), v.alias("value"), F.lit(bought_then).alias("bought"))

    changes = daily.withColumn("again", again).select("ticker_key", F.explode(F.array(
        change(F.col("trade_date"), 1, F.col("n"), F.col("v"), True),
        change(F.least("again", expiry), -1, none, no_value, False),
        change(expiry, 0, -F.col("n"), (-F.col("v")).cast("decimal(38,2)"), False),
    )).alias("c")).select("ticker_key", "c.*")
    per_day = changes.groupBy("ticker_key", "trade_date").agg(
        *[F.sum(c).alias(c) for c in ("insiders", "n_trades", "value")], F.max("bought").alias("bought"))
    so_far = Window.partitionBy("ticker_key").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windows = per_day.select("ticker_key", "trade_date", "bought", F.sum("insiders").over(so_far).cast("bigint").alias("insiders"),
                             F.sum("n_trades").over(so_far).cast("bigint").alias("n_trades"), F.sum("value").over(so_far).cast("decimal(38,2)").alias("value"))
    return windows.where(F.col("bought") & (F.col("insiders") >= min_insiders)).drop("bought")

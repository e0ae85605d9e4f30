"""Checks on loaded purchases and sales: improbable prices, and profits within half a year."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.functions.columns import trimmed


def priced_trades(trades: DataFrame) -> DataFrame:
    """Dated purchases and sales at a price above zero, with the ``ticker_key`` of a named company."""
    return trades.withColumn("ticker_key", F.upper(trimmed(F.col("ticker")))).where(
        "trade_type in ('P', 'S') and trade_date is not null and price > 0 and ticker_key not in ('', 'NONE')"
    )


def suspect_prices(trades: DataFrame, days: int = 90, factor: float = 5, min_peers: int = 3) -> DataFrame:
    """Trades priced at least ``factor`` times above or below what others paid around that date.

    The typical price is the exact median over trades of the same shares in
    other filings, at most ``days`` days away.  It is the same for all trades
    of a filing and day.  Prices are counted by company and day first, so a
    much traded company has one row per calendar day.  Leaving out a filing's
    own k trades moves the median by at most k places, so each day hands only
    the prices around the middle of its window to the filings of that day.
    """
    def nearby(*keys: str):
        return Window.partitionBy(*keys).orderBy(F.unix_date("trade_date")).rangeBetween(-days, days)

    filed = priced_trades(trades).groupBy("ticker_key", "accession_number", "trade_date").agg(
        F.collect_list(F.struct("id", "price")).alias("trades"))
    filed = filed.withColumn("own", F.flatten(F.collect_list("trades.price").over(nearby("ticker_key", "accession_number"))))

    priced = filed.select("ticker_key", "trade_date", F.size("own").alias("own"), F.explode("trades.price").alias("price"))
    priced = priced.groupBy("ticker_key", "trade_date", "price").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
    daily = priced.groupBy("ticker_key", "trade_date").agg(
        F.collect_list(F.struct("price", "n")).alias("prices"), F.sum("n").alias("n"), F.max("own").alias("most_own"))
    around = daily.select(
        "ticker_key", "trade_date", "most_own",
        F.sum("n").over(nearby("ticker_key")).alias("n_around"),
        F.array_sort(F.flatten(F.collect_list("prices").over(nearby("ticker_key")))).alias("prices"),
    )
    # ``upto`` counts the trades at this price or below.
    middle = around.select("ticker_key", "trade_date", "n_around", F.expr("""
        aggregate(
            prices,
            named_struct('upto', 0L, 'kept', cast(array() as array<struct<price: decimal(14,2), upto: bigint>>)),
            (seen, next) -> named_struct(
                'upto', seen.upto + next.n,
                'kept', if(seen.upto + next.n >= (n_around - most_own + 1) div 2 and seen.upto < (n_around + most_own + 2) div 2,
                           concat(seen.kept, array(named_struct('price', next.price, 'upto', seen.upto + next.n))),
                           seen.kept)),
            seen -> seen.kept)""").alias("middle"))

    def peer_price(place: str):
        """The price at this place among the peers, from the lowest."""
        return F.expr(f"get(filter(middle, m -> m.upto - size(filter(own, p -> p <= m.price)) >= ({place}) div 2), 0).price")

    peers = filed.join(middle, ["ticker_key", "trade_date"]).withColumn("n_peers", F.col("n_around") - F.size("own"))
    typical = (peer_price("n_peers + 1") + peer_price("n_peers + 2")) * F.lit(Decimal("0.5"))
    judged = peers.where(F.col("n_peers") >= max(min_peers, 1)).select(
        "accession_number", "ticker_key", "trade_date", typical.cast("decimal(16,3)").alias("typical_price"), "n_peers",
        F.inline("trades"))
    times = F.lit(Decimal(str(factor)))
    return judged.where((F.col("price") >= F.col("typical_price") * times) | (F.col("price") * times <= F.col("typical_price"))).select(
        "id", "accession_number", "ticker_key", "trade_date", "price", "typical_price", "n_peers")


def short_swing_profits(trades: DataFrame, months: int = 6) -> DataFrame:
    """Purchases matched with dearer sales by the same insider less than ``months`` months apart.

    The dearest sale takes the cheapest purchases first, which gives the
    largest profit that the company can claim.  Each match depends on what
    earlier ones left, so an insider's trades in a company are matched in one
    task, but only as far as they hang together: after a pause of ``months``
    months matching starts anew, and spells of only purchases or only sales
    never reach Python.
    """
    insider = ["ticker_key", "insider_name"]
    own = Window.partitionBy(*insider).orderBy("trade_date")
    moves = priced_trades(trades).where("qty <> 0").select(
        *insider, "id", "trade_type", "trade_date", F.unix_date("trade_date").alias("day"),
        F.unix_date(F.add_months("trade_date", months)).alias("until"),
        (F.col("price") * 100).cast("bigint").alias("cents"), F.abs("qty").alias("shares"))
    paused = F.coalesce(F.col("day") >= F.lag("until").over(own), F.lit(False)).cast("int")
    spells = moves.withColumn("paused", paused).withColumn("spell", F.sum("paused").over(own))
    spell = Window.partitionBy(*insider, "spell")
    mixed = spells.withColumn("mixed", F.min("trade_type").over(spell) < F.max("trade_type").over(spell)).where("mixed")
    matches = mixed.select(*insider, "spell", "id", "trade_type", "day", "until", "cents", "shares").groupBy(*insider, "spell").applyInPandas(
        _matches, "ticker_key string, insider_name string, purchase_id bigint, sale_id bigint, purchase_day int, sale_day int, qty bigint, gain bigint")
    return matches.select(
        "purchase_id", "sale_id", *insider,
        F.date_from_unix_date("purchase_day").alias("purchase_date"), F.date_from_unix_date("sale_day").alias("sale_date"), "qty",
        (F.col("qty").cast("decimal(20,0)") * (F.col("gain").cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast("decimal(15,2)"))
        .cast("decimal(38,2)").alias("profit"))


def _matches(trades: pd.DataFrame) -> pd.DataFrame:
    """Matches within one spell of an insider's trades in a company."""
    bought = trades[trades.trade_type == "P"].sort_values(["cents", "day", "id"])
    sold = trades[trades.trade_type == "S"].sort_values(["cents", "day", "id"], ascending=[False, True, True])
    ids, cents, days, until, left = (bought[c].to_numpy(copy=True) for c in ("id", "cents", "day", "until", "shares"))
    found = []
    for sale in sold.itertuples():
        open_shares = sale.shares
        cheaper = slice(0, np.searchsorted(cents, sale.cents))
        for i in np.flatnonzero((left[cheaper] > 0) & (days[cheaper] < sale.until) & (until[cheaper] > sale.day)):
            shares = min(open_shares, left[i])
            found.append((ids[i], sale.id, days[i], sale.day, shares, sale.cents - cents[i]))
            left[i] -= shares
            open_shares -= shares
            if not open_shares:
                break
    matches = pd.DataFrame(found, columns=["purchase_id", "sale_id", "purchase_day", "sale_day", "qty", "gain"])
    matches.insert(0, "ticker_key", trades.ticker_key.iloc[0])
    matches.insert(1, "insider_name", trades.insider_name.iloc[0])
    return matches

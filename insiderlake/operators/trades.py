"""Loadable filings -> combined trades -> trades-table rows.

The chain is: backlog rows joined with parsed payloads (``loadable``) ->
per-filing facts (header, roles, filing time) -> dated lines -> one trade per
(accession, x, trade_date, trade_type) -> conformed trades-table rows.

Sums are exact decimals.  Wide intermediate columns (``*_wide``) keep values
that do not fit the table's types so that validation can reject the filing
instead of failing the job or silently wrapping.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import exact_cents_ratio, round_cents
from insiderlake.functions.ownership import first_owner_name, first_ticker
from insiderlake.operators.documents import role_columns, timestamp_columns
from insiderlake.operators.lines import raw_lines, typed_lines

HEADER_COLUMNS = [
    "acceptance_datetime", "filing_datetime", "ticker", "insider_name", "title",
    "is_officer", "is_dir", "is_10_percent_owner",
]
TRADE_KEY = ["accession_number", "x", "trade_date", "trade_type"]

COMBINED_COLUMNS = [
    "accession_number", "x", "acceptance_datetime", "filing_datetime", "trade_date", "ticker",
    "insider_name", "title", "is_officer", "is_dir", "is_10_percent_owner", "trade_type",
    "price", "qty", "value",
]
TRADES_COLUMNS = [
    "id", "x", "acceptance_datetime", "filing_datetime", "trade_date", "ticker", "accession_number",
    "insider_name", "title", "is_officer", "is_dir", "is_10_percent_owner", "trade_type",
    "price", "qty", "value", "created_at",
]

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1


def loadable_filings(unfinished: DataFrame, parsed: DataFrame) -> DataFrame:
    """Unfinished backlog rows that have a usable payload, with its parse.

    cik and acceptance_datetime come from the backlog row, not the payload.
    """
    return parsed.drop("cik").join(
        unfinished.select("accession_number", "cik", "acceptance_datetime"), "accession_number"
    )


def filing_facts(loadable: DataFrame, envelope_tz: str = "UTC") -> DataFrame:
    """Per loadable filing: header, roles, filing time and the parsed document."""
    return loadable.select(
        "accession_number",
        "cik",
        "acceptance_datetime",
        "envelope",
        "has_document",
        "well_formed",
        "doc",
        first_ticker().alias("ticker"),
        first_owner_name().alias("insider_name"),
        *role_columns(),
        *timestamp_columns(envelope_tz),
    ).withColumn(
        "has_header",
        F.coalesce(F.col("well_formed"), F.lit(False))
        & F.col("ticker").isNotNull()
        & F.col("insider_name").isNotNull(),
    )


def trade_groups(facts: DataFrame) -> DataFrame:
    """Every loadable filing's combined trades, in one pass over its document.

    Rows with ``is_trade`` are the merged trades: dated lines of filings with
    a header and a valid time, grouped by accession, code, date and type.
    Every other line, and a filing with no lines at all, falls into one
    placeholder row per filing (``is_trade`` false, null trade columns) that
    carries the filing's ``malformed`` flag.  So every loadable filing has at
    least one row, and validation needs no second pass over the documents.

    Grouping also uses the header columns (constant per filing), so header
    values ride along without a join and the buffer stays fixed-width for
    hash aggregation.  Wide sums are kept for validation.
    """
    ready = F.coalesce(F.col("has_header") & F.col("time_valid"), F.lit(False))
    malformed = F.coalesce(F.col("has_document") & ~F.col("well_formed"), F.lit(False))
    carry = (*HEADER_COLUMNS, "malformed", "_ready")
    base = facts.select("accession_number", *HEADER_COLUMNS, malformed.alias("malformed"),
                        ready.alias("_ready"), "doc")
    lines = typed_lines(raw_lines(base, keep=carry, outer=True), keep=carry, drop_bad_dates=False)
    is_trade = F.col("_ready") & F.col("line_no").isNotNull() & F.col("trade_date").isNotNull()

    def only(c: str):
        return F.when(F.col("is_trade"), F.col(c))

    keyed = lines.withColumn("is_trade", is_trade).select(
        "accession_number", *HEADER_COLUMNS, "malformed", "is_trade",
        only("x").alias("x"), only("trade_date").alias("trade_date"), only("trade_type").alias("trade_type"),
        only("qty_sum_part").alias("qty"), only("value_sum_part").alias("value"), only("price").alias("price"),
    )
    sums = keyed.groupBy(*TRADE_KEY, *HEADER_COLUMNS, "malformed", "is_trade").agg(
        F.try_sum("qty").alias("qty_sum"),
        F.try_sum("value").alias("value_sum"),
        F.try_sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    nonzero = F.coalesce(F.col("qty_sum") != 0, F.lit(False))
    price = F.when(nonzero, exact_cents_ratio(F.col("value_sum"), F.col("qty_sum"))).otherwise(
        exact_cents_ratio(F.col("price_sum"), F.col("n_lines"))
    )
    qty_ok = F.col("qty_sum").between(_BIGINT_MIN, _BIGINT_MAX)
    return sums.select(
        *TRADE_KEY,
        *HEADER_COLUMNS,
        "malformed",
        "is_trade",
        F.when(F.col("is_trade"), price).alias("price_wide"),
        F.when(F.col("is_trade") & qty_ok, F.col("qty_sum")).alias("qty_wide"),
        F.when(F.col("is_trade"), round_cents(F.col("value_sum"))).alias("value_wide"),
    )


def combine_wide(facts: DataFrame) -> DataFrame:
    """Combined trades of filings with a header and a valid time, wide amounts kept."""
    return trade_groups(facts).filter(F.col("is_trade")).drop("malformed", "is_trade")


def _narrow(wide: DataFrame) -> list[Column]:
    return [
        F.col("price_wide").try_cast("decimal(14,2)").alias("price"),
        F.col("qty_wide").try_cast("bigint").alias("qty"),
        F.col("value_wide").try_cast("decimal(18,2)").alias("value"),
    ]


def combine_trades(facts: DataFrame) -> DataFrame:
    """Combined trades with the table's price, qty and value types."""
    wide = combine_wide(facts)
    return wide.select(*[c for c in COMBINED_COLUMNS if c not in ("price", "qty", "value")], *_narrow(wide)).select(
        *COMBINED_COLUMNS
    )


def trade_id(cols: list[str]) -> Column:
    """Stable text id of a trade: SHA-256 of its accession and group key.

    The same filing conformed in any run gives the same ids; different
    group keys within a filing give different ids.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def conform_groups(groups: DataFrame, run_ts: datetime) -> DataFrame:
    """Trades-table columns for ``trade_groups`` rows, keeping wide and filing columns."""
    x = F.substring("x", 1, 1)
    trade_type = F.when(F.col("trade_type") == "", F.lit(None).cast("string")).otherwise(
        F.substring("trade_type", 1, 1)
    )
    return groups.select(
        trade_id(TRADE_KEY).alias("id"),
        x.alias("x"),
        "acceptance_datetime",
        "filing_datetime",
        "trade_date",
        "ticker",
        "accession_number",
        "insider_name",
        "title",
        "is_officer",
        "is_dir",
        "is_10_percent_owner",
        trade_type.alias("trade_type"),
        *_narrow(groups),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
        "price_wide",
        "qty_wide",
        "value_wide",
        "malformed",
        "is_trade",
    )


def conform_wide(facts: DataFrame, run_ts: datetime) -> DataFrame:
    """Trades-table rows with wide amount columns kept for validation."""
    return conform_groups(trade_groups(facts), run_ts).filter(F.col("is_trade")).drop("malformed", "is_trade")


def conform_trades(facts: DataFrame, run_ts: datetime) -> DataFrame:
    """Trades-table rows for every combined trade (no constraint check)."""
    return conform_wide(facts, run_ts).select(*TRADES_COLUMNS)

"""JSON interchange of trades: one JSON array of records per filing, and back.

Records use the loader's frame names.  Timestamps are written as ISO 8601 in
UTC with an explicit offset, dates as yyyy-MM-dd, nulls as JSON null.  Each
filing's trades are collected into one array; a filing holds a handful of
trades, so the group per accession is bounded by a single document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frame names of the 14 record fields, with the trades-table column each holds,
# in record order.
FRAME_NAMES = [
    ("X", "x"),
    ("Acceptance Date", "acceptance_datetime"),
    ("Filing Date", "filing_datetime"),
    ("Trade Date", "trade_date"),
    ("Ticker", "ticker"),
    ("Insider Name", "insider_name"),
    ("Title", "title"),
    ("IsOfficer", "is_officer"),
    ("IsDir", "is_dir"),
    ("Is10%", "is_10_percent_owner"),
    ("Trade Type", "trade_type"),
    ("Price", "price"),
    ("Qty", "qty"),
    ("Value", "value"),
]
_AMOUNTS = {"price", "qty", "value"}

JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

RECORD_SCHEMA = (
    "array<struct<`X`:string,`Acceptance Date`:string,`Filing Date`:string,`Trade Date`:string,"
    "`Ticker`:string,`Insider Name`:string,`Title`:string,`IsOfficer`:boolean,`IsDir`:boolean,"
    "`Is10%`:boolean,`Trade Type`:string,`Price`:decimal(14,2),`Qty`:bigint,`Value`:decimal(18,2)>>"
)

ROUNDTRIP_COLUMNS = ["accession_number"] + [c for _, c in FRAME_NAMES]


def _sort_key():
    # Ascending on the 11 non-amount fields with nulls last: each field is
    # preceded by its null flag (false sorts before true).
    parts = []
    for _, c in FRAME_NAMES:
        if c in _AMOUNTS:
            continue
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def trades_to_json(trades: DataFrame) -> DataFrame:
    """One row per accession: the JSON array text of its records and their count."""
    record = F.struct(*[F.col(c).alias(name) for name, c in FRAME_NAMES])
    per_filing = trades.groupBy("accession_number").agg(
        F.sort_array(F.collect_list(F.struct(_sort_key().alias("k"), record.alias("r")))).alias("rows")
    )
    records = F.transform("rows", lambda e: e["r"])
    return per_filing.select(
        "accession_number",
        F.size("rows").cast("int").alias("n_records"),
        F.to_json(records, JSON_OPTIONS).alias("records"),
    )


def json_to_trades(documents: DataFrame) -> DataFrame:
    """Typed trade rows from (accession_number, records) JSON arrays.

    Missing or null X becomes ''; empty Trade Date and Trade Type become
    null; missing flags are false.  accession_number comes from the row.
    """
    parsed = documents.select("accession_number", F.explode(F.from_json("records", RECORD_SCHEMA)).alias("r"))

    def text(name: str):
        return F.col("r")[name]

    def blank_null(name: str):
        return F.when(text(name) != "", text(name))

    return parsed.select(
        "accession_number",
        F.coalesce(text("X"), F.lit("")).alias("x"),
        text("Acceptance Date").try_cast("timestamp").alias("acceptance_datetime"),
        blank_null("Filing Date").try_cast("timestamp").alias("filing_datetime"),
        blank_null("Trade Date").try_cast("date").alias("trade_date"),
        text("Ticker").alias("ticker"),
        text("Insider Name").alias("insider_name"),
        text("Title").alias("title"),
        F.coalesce(text("IsOfficer"), F.lit(False)).alias("is_officer"),
        F.coalesce(text("IsDir"), F.lit(False)).alias("is_dir"),
        F.coalesce(text("Is10%"), F.lit(False)).alias("is_10_percent_owner"),
        blank_null("Trade Type").alias("trade_type"),
        text("Price").alias("price"),
        text("Qty").alias("qty"),
        text("Value").alias("value"),
    )

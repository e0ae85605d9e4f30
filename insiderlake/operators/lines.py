"""Transaction lines of parsed filings.

Non-derivative transactions come first, then derivative ones, in document
order; ``line_no`` numbers them 0-based before any line is dropped.  Holdings
are never read.  A line is one ``posexplode`` of a concatenated array, so the
step is narrow and keeps the accession partitioning of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import leading_iso_date
from insiderlake.functions.ownership import leaf_text, transactions

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Amounts beyond the working types count as these, which every range check rejects.
_MOST_SHARES = "9" * 30
_MOST_PRICE = "9" * 18
_MOST_VALUE = "9" * 30


def raw_lines(headed: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """Explode documents into one row per transaction with its leaf texts.

    ``headed`` needs accession_number and doc; ``keep`` names extra columns to
    carry along.  Output texts are verbatim (null when the leaf is absent).
    With ``outer`` a document without transactions keeps one row whose
    line columns are null.
    """
    nd, dv = (F.coalesce(transactions(kind), F.array()) for kind in ("nonDerivative", "derivative"))
    tagged = F.concat(
        F.transform(nd, lambda t: F.struct(F.lit(False).alias("is_derivative"), t.alias("t"))),
        F.transform(dv, lambda t: F.struct(F.lit(True).alias("is_derivative"), t.alias("t"))),
    )
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = headed.select("accession_number", *keep, explode(tagged).alias("line_no", "line"))
    t = F.col("line.t")
    amounts = t["transactionAmounts"]
    return exploded.select(
        "accession_number",
        *keep,
        F.col("line_no").cast("int").alias("line_no"),
        F.col("line.is_derivative").alias("is_derivative"),
        leaf_text(t["transactionDate"]).alias("date_text"),
        t["transactionCoding"]["transactionCode"].alias("code_text"),
        leaf_text(amounts["transactionAcquiredDisposedCode"]).alias("x_text"),
        leaf_text(amounts["transactionShares"]).alias("shares_text"),
        leaf_text(amounts["transactionPricePerShare"]).alias("price_text"),
    )


def typed_lines(raw: DataFrame, keep: tuple[str, ...] = (), drop_bad_dates: bool = True) -> DataFrame:
    """Parse leaf texts into the typed, signed line columns.

    trade_date is null for an absent or empty date; a date that does not
    start with a valid yyyy-MM-dd drops the line.  Shares must be an integer
    (optional sign, digits), else 0 with ``qty_unparsed`` set for non-empty
    text.  A price that is not a number is 0.  Amounts are negated only for
    the code 'D'; value = qty x price exactly.  Shares, quantity and value are
    null beyond their types; ``qty_sum_part`` and ``value_sum_part`` are what
    such a line adds to sums, far out of every accepted range.
    """
    date_text = F.col("date_text")
    trade_date = leading_iso_date(date_text)
    undated = date_text.isNull() | (date_text == "")
    shares_text = F.col("shares_text")
    integer = F.coalesce(shares_text.rlike(_INTEGER), F.lit(False))
    wide = F.when(integer, F.coalesce(shares_text.try_cast("decimal(30,0)"), F.lit(_MOST_SHARES).cast("decimal(30,0)"))).otherwise(
        F.lit(0).cast("decimal(30,0)"))
    shares = wide.try_cast("bigint")
    unparsed = shares_text.isNotNull() & (shares_text != "") & ~integer
    price_text = F.col("price_text")
    huge = F.when(F.trim(price_text).rlike(_NUMBER) & (F.abs(price_text.try_cast("double")) >= 1e17), F.lit(_MOST_PRICE).cast("decimal(24,6)"))
    price = F.coalesce(price_text.try_cast("decimal(24,6)"), huge, F.lit(0).cast("decimal(24,6)"))
    x = F.coalesce(F.col("x_text"), F.lit(""))
    sign = F.when(x == "D", F.lit(-1)).otherwise(F.lit(1))
    qty = F.try_multiply(shares, sign)
    value = F.try_multiply((wide * sign).cast("decimal(31,0)"), price).cast("decimal(38,6)")
    kept = raw.filter(undated | trade_date.isNotNull()) if drop_bad_dates else raw
    return kept.select(
        "accession_number",
        *keep,
        "line_no",
        "is_derivative",
        trade_date.alias("trade_date"),
        F.coalesce(F.col("code_text"), F.lit("")).alias("trade_type"),
        x.alias("x"),
        shares.alias("shares"),
        unparsed.alias("qty_unparsed"),
        price.alias("price"),
        qty.alias("qty"),
        value.alias("value"),
        (wide * sign).cast("decimal(38,0)").alias("qty_sum_part"),
        F.coalesce(value, F.lit(_MOST_VALUE).cast("decimal(38,6)")).alias("value_sum_part"),
        shares_text.alias("shares_text"),
    )


LINE_COLUMNS = [
    "accession_number", "line_no", "is_derivative", "trade_date", "trade_type", "x",
    "shares", "qty_unparsed", "price", "qty", "value",
]


def transaction_lines(headed: DataFrame) -> DataFrame:
    """Typed lines of filings that have a header (``has_header``)."""
    return typed_lines(raw_lines(headed.filter(F.col("has_header")))).select(*LINE_COLUMNS)


def undated_lines(headed: DataFrame) -> DataFrame:
    """Lines that cannot yield a trade because their date is missing or unreadable."""
    raw = raw_lines(headed.filter(F.col("has_header")))
    date_text = F.col("date_text")
    reason = (
        F.when(date_text.isNull() | (date_text == ""), F.lit("no_date"))
        .when(leading_iso_date(date_text).isNull(), F.lit("bad_date"))
    )
    return raw.select("accession_number", "line_no", reason.alias("reason"), date_text).filter(
        F.col("reason").isNotNull()
    )


def unparsed_quantity_lines(headed: DataFrame) -> DataFrame:
    """Lines whose share text was not an integer and so counted as zero."""
    lines = typed_lines(raw_lines(headed.filter(F.col("has_header"))))
    return lines.filter("qty_unparsed").select("accession_number", "line_no", "shares_text")

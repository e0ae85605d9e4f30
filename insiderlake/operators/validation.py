"""Whole-filing validation of conformed trades, and the quarantine list.

A filing is accepted or rejected as a whole, like a database transaction
that rolls back on the first constraint violation.  Each check is a boolean
per trade row; per filing they are reduced with ``max`` (a fixed-width hash
aggregate) and turned into a sorted array of reason names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.operators.trades import conform_groups, trade_groups

MALFORMED_XML = "malformed_xml"
# Row checks: reason name -> predicate over a conform_wide row.
_PRICE_LIMIT = 10**12
_VALUE_LIMIT = 10**16


def row_checks() -> dict[str, Column]:
    """Constraint violations of one trade row, by reason name (sorted names)."""
    return {
        "price_range": F.coalesce(F.abs(F.col("price_wide")) >= F.lit(_PRICE_LIMIT), F.lit(True)),
        "qty_range": F.col("qty_wide").isNull(),
        "ticker_length": F.coalesce(F.length("ticker") > 16, F.lit(False)),
        "value_range": F.coalesce(F.abs(F.col("value_wide")) >= F.lit(_VALUE_LIMIT), F.lit(True)),
        "x_code": ~F.coalesce(F.col("x").isin("D", "A", ""), F.lit(False)),
    }


def validate_groups(conformed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Outcome per loadable filing from its conformed ``trade_groups`` rows.

    'rejected' with any reason, else 'empty' without trades, else 'loaded'.
    Columns: accession_number, outcome, n_trades, reasons (distinct, sorted),
    then the ``carry`` columns (constant per filing, such as its acceptance
    time).  The rows are already clustered by accession, so this adds no
    exchange.
    """
    checks = row_checks()
    trade = F.col("is_trade")
    per_filing = conformed.groupBy("accession_number").agg(
        F.count_if(trade).cast("int").alias("n_trades"),
        F.max(F.col("malformed").cast("int")).alias(MALFORMED_XML),
        *[F.max((trade & pred).cast("int")).alias(name) for name, pred in checks.items()],
        *[F.min(c).alias(c) for c in carry],
    )
    names = sorted([MALFORMED_XML, *checks])
    reasons = F.array_compact(F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n in names]))
    return per_filing.select(
        "accession_number",
        F.when(F.size(reasons) > 0, F.lit("rejected"))
        .when(F.col("n_trades") == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
        .alias("outcome"),
        "n_trades",
        reasons.alias("reasons"),
        *carry,
    )


def validate_filings(facts: DataFrame, run_ts: datetime) -> DataFrame:
    """Whole-filing outcome of every loadable filing (see ``validate_groups``)."""
    return validate_groups(conform_groups(trade_groups(facts), run_ts))


def filing_rejections(validated: DataFrame, conformed: DataFrame) -> DataFrame:
    """One row per rejected filing and reason, with how many trade rows fail it.

    ``conformed`` holds conformed trade rows (``is_trade`` rows when given
    ``trade_groups`` output).
    """
    checks = row_checks()
    if "is_trade" in conformed.columns:
        conformed = conformed.filter(F.col("is_trade"))
    conformed_wide = conformed
    rejected = validated.filter(F.col("outcome") == "rejected").select(
        "accession_number", F.explode("reasons").alias("reason")
    )
    counts = conformed_wide.join(rejected.select("accession_number").distinct(), "accession_number", "left_semi")
    counts = counts.groupBy("accession_number").agg(
        *[F.sum(pred.cast("int")).cast("int").alias(name) for name, pred in checks.items()]
    )
    stacked = counts.select(
        "accession_number",
        F.explode(F.map_from_arrays(F.array(*[F.lit(n) for n in checks]), F.array(*[F.col(n) for n in checks]))).alias(
            "reason", "n_rows"
        ),
    )
    return rejected.join(stacked, ["accession_number", "reason"], "left").select(
        "accession_number",
        "reason",
        F.when(F.col("reason") == MALFORMED_XML, F.lit(None).cast("int"))
        .otherwise(F.coalesce(F.col("n_rows"), F.lit(0)))
        .cast("int")
        .alias("n_rows"),
    )

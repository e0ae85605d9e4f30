"""Jobs over amended filings, which land in a table of their own."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.functions.ownership import filed_date_text
from insiderlake.operators import revisions
from insiderlake.operators.trades import combine_wide, conform_groups, filing_facts, trade_groups
from insiderlake.operators.validation import validate_groups
from insiderlake.plans.common import tables
from insiderlake.session import materialize, new_store_dir, shared_root
from insiderlake.sources.filings import parsed_filings


AMENDED_TRADES_COLUMNS = [
    "accession_number", "original_accession", "x", "trade_date", "ticker", "insider_name", "title", "is_officer", "is_dir",
    "is_10_percent_owner", "trade_type", "price", "qty", "value",
]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All filings and amendments, parsed once: first for who amends whom, then for their trades."""
    t = tables(spark, tables_dir)
    shared_root(spark)
    parsed = parsed_filings(t.filing_responses.unionByName(t.amendment_responses), {"filed": filed_date_text(F.col("body"))})
    return materialize(parsed.withColumn("acceptance_datetime", F.lit(None).cast("timestamp")))


def trade_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trades each amended filing added, removed or changed, against the filing it amends."""
    parsed = _parsed(spark, tables_dir)
    amended = materialize(revisions.amended_filings(revisions.filing_identities(parsed)))
    concerned = amended.select("accession_number").union(amended.select("original_accession"))
    concerned = parsed.join(concerned, "accession_number", "left_semi")
    return revisions.trade_revisions(amended, combine_wide(filing_facts(concerned)))


def amended_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of all filings after their latest amendments, stored as a table of their own.

    A filing that would be rejected or has no trades neither counts nor replaces another.
    """
    parsed = _parsed(spark, tables_dir)
    identities = materialize(revisions.filing_identities(parsed).where(F.col("document_type").isin(revisions.ORIGINAL, revisions.AMENDMENT)))
    groups = conform_groups(trade_groups(filing_facts(parsed.join(identities, "accession_number", "left_semi"))), datetime(1970, 1, 1))
    groups = materialize(groups.drop("created_at"))
    loaded = validate_groups(groups).where("outcome = 'loaded'").select("accession_number")
    standing = revisions.standing_filings(identities, revisions.amended_filings(identities, same_period=True), loaded)
    corrected = groups.where("is_trade").join(standing.join(loaded, "accession_number", "left_semi"), "accession_number").select(*AMENDED_TRADES_COLUMNS)
    path = new_store_dir(spark, "amended-trades")
    corrected.write.parquet(path)
    return spark.read.schema(corrected.schema).parquet(path)

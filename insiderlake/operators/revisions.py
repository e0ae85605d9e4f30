"""Amended filings (4/A), the filings they amend, and what changed between the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.functions.columns import leading_iso_date
from insiderlake.functions.ownership import first

ORIGINAL, AMENDMENT = "4", "4/A"
LINE_KEY = ["x", "trade_date", "trade_type"]


def filed_date() -> Column:
    """The date in ``filed``, which holds the envelope's eight digits."""
    return leading_iso_date(F.regexp_replace("filed", "^(....)(..)(..)$", "$1-$2-$3"))


def filing_identities(parsed: DataFrame) -> DataFrame:
    """Who filed each well-formed document, when, about which company, and what it says to amend.

    ``parsed`` has ``filed``, the envelope's date as eight digits.
    """
    amends = first("dateOfOriginalSubmission")
    return parsed.where("well_formed").select(
        "accession_number",
        first("documentType").alias("document_type"),
        first("issuer", "issuerCik").alias("issuer_cik"),
        first("reportingOwner", "reportingOwnerId", "rptOwnerCik").alias("owner_cik"),
        filed_date().alias("filed"),
        first("periodOfReport").alias("period"),
        (F.coalesce(amends, F.lit("")) != "").alias("names_day"),
        leading_iso_date(amends).alias("amends_day"),
    )


def amended_filings(identities: DataFrame, same_period: bool = False) -> DataFrame:
    """``accession_number`` of each amendment and ``original_accession``, null if none is known.

    The original was filed by the same owner about the same company on the day
    that the amendment names; without such a day it is the latest one filed no
    later than the amendment (with ``same_period`` only one that reports on the
    same period).  Of several on one day the greatest accession counts.
    Originals are reduced to one per day first.  The latest one comes from a
    running value over an owner's filings, so no pairs are compared.
    """
    by = ["issuer_cik", "owner_cik"]
    filed = identities.where((F.col("document_type") == ORIGINAL) & F.col("filed").isNotNull())
    amendments = identities.where(F.col("document_type") == AMENDMENT)

    def originals() -> DataFrame:
        return filed.groupBy(*by, "filed").agg(F.max("accession_number").alias("original_accession"))

    named = amendments.where("names_day").join(originals().withColumnRenamed("filed", "amends_day"), [*by, "amends_day"], "left")
    if same_period:
        by.append("period")
    events = amendments.where("not names_day").select(*by, "filed", "accession_number").unionByName(originals(), allowMissingColumns=True)
    # On one day originals come first.  Rows that lack any of these match nothing.
    until = Window.partitionBy(*by).orderBy("filed", F.col("accession_number").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("filed").isNotNull()
    for column in by:
        known = known & F.col(column).isNotNull()
    latest = events.withColumn("latest", F.last("original_accession", ignorenulls=True).over(until)).where("accession_number is not null").select(
        "accession_number", F.when(known, F.col("latest")).alias("original_accession"))
    return named.select("accession_number", "original_accession").unionByName(latest)


def trade_revisions(amended: DataFrame, trades: DataFrame) -> DataFrame:
    """Every trade of an amendment or its original, with both versions and what changed.

    ``trades`` has the combined trades of all these filings with ``qty_wide``
    and ``value_wide``.  Both versions are stacked and meet in one aggregate.
    """
    amounts = trades.select("accession_number", *LINE_KEY, F.col("qty_wide").cast("decimal(38,0)").alias("qty"), F.col("value_wide").alias("value"), F.lit(True).alias("there"))

    def version(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("accession_number", "original_accession", *LINE_KEY, *[F.col(c).alias(f"{name}_{c}") for c in ("qty", "value", "there")])

    new = version("new", amended.join(amounts, "accession_number"))
    old = version("old", amended.join(amounts.withColumnRenamed("accession_number", "original_accession"), "original_accession"))
    versions = [f"{name}_{c}" for c in ("qty", "value", "there") for name in ("old", "new")]
    both = new.unionByName(old, allowMissingColumns=True).groupBy("accession_number", "original_accession", *LINE_KEY).agg(*[F.max(c).alias(c) for c in versions])
    same = F.col("old_qty").eqNullSafe(F.col("new_qty")) & F.col("old_value").eqNullSafe(F.col("new_value"))
    change = (
        F.when(F.col("original_accession").isNull(), "no_original").when(F.col("old_there").isNull(), "added")
        .when(F.col("new_there").isNull(), "removed").when(same, "same").otherwise("changed")
    )
    return both.select("accession_number", "original_accession", *LINE_KEY, "old_qty", "new_qty", "old_value", "new_value", change.alias("change"))


def standing_filings(identities: DataFrame, amended: DataFrame, traded: DataFrame) -> DataFrame:
    """Filings whose trades count, with the original that an amendment among them replaces.

    ``traded`` lists the filings that have trades; others replace nothing.  Of
    an original's amendments the one filed last counts, and neither the others
    nor the original do.
    """
    amendments = amended.join(traded, "accession_number", "left_semi").join(identities.select("accession_number", "filed"), "accession_number")
    # Nulls sort first in structs, so a missing day counts as the earliest.
    latest = amendments.where("original_accession is not null").groupBy("original_accession").agg(F.max(F.struct("filed", "accession_number"))["accession_number"].alias("accession_number"))
    alone = amendments.where("original_accession is null").select("accession_number", "original_accession")
    originals = identities.where(F.col("document_type") == ORIGINAL).select("accession_number").join(
        latest.select(F.col("original_accession").alias("accession_number")), "accession_number", "left_anti")
    return originals.withColumn("original_accession", F.lit(None).cast("string")).unionByName(alone).unionByName(latest)

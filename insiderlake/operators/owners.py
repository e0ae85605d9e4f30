"""Reporting owners: what they hold, and who files together with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import leading_iso_date, trimmed, zfill10
from insiderlake.functions.ownership import first, first_owner_name, leaf_text
from insiderlake.operators.revisions import filed_date
from insiderlake.session import materialize

POSITION = ["issuer_cik", "owner_cik", "security", "ownership", "nature"]


def insider_positions(parsed: DataFrame) -> DataFrame:
    """The latest holding that each insider reported, by issuer, security and kind of ownership.

    ``parsed`` has ``filed`` and ``positions`` (see ``position_lines``).  The
    document on the latest period counts, of several the one filed last, and in
    it the last line.  Positions are reduced where they are read, before any exchange.
    """
    documents = parsed.where("well_formed").select(
        "accession_number",
        first("issuer", "issuerCik").alias("issuer_cik"),
        first("reportingOwner", "reportingOwnerId", "rptOwnerCik").alias("owner_cik"),
        leading_iso_date(first("periodOfReport")).alias("as_of"),
        filed_date().alias("filed"),
        first_owner_name().alias("insider_name"),
        F.posexplode("positions").alias("line_no", "line"),
    ).where("issuer_cik <> '' and owner_cik <> ''")
    nature = F.col("line")["ownershipNature"]
    shares = trimmed(leaf_text(F.col("line")["postTransactionAmounts"]["sharesOwnedFollowingTransaction"]))
    lines = documents.select(
        "*",
        F.coalesce(leaf_text(F.col("line")["securityTitle"]), F.lit("")).alias("security"),
        F.coalesce(leaf_text(nature["directOrIndirectOwnership"]), F.lit("")).alias("ownership"),
        F.coalesce(leaf_text(nature["natureOfOwnership"]), F.lit("")).alias("nature"),
        F.when(shares.rlike(r"^[0-9]+(\.[0-9]+)?$"), shares.try_cast("decimal(38,6)")).alias("shares"),
    ).where("shares is not null")
    # Nulls sort first in structs, so a missing date counts as the earliest.
    latest = F.max(F.struct("as_of", "filed", "accession_number", "line_no", "shares", "insider_name")).alias("latest")
    return lines.groupBy(*POSITION).agg(latest).select(*POSITION, *[f"latest.{c}" for c in ("shares", "as_of", "accession_number", "insider_name")])


def filer_groups(parsed: DataFrame) -> DataFrame:
    """Owners who file together, directly or through others, with the least CIK of their group.

    Each filing links its owners to the least one among them, so the number of
    links grows with the owners named and not with their pairs.
    """
    names = F.flatten(F.filter(F.flatten(F.filter("doc.reportingOwner.reportingOwnerId", lambda ids: ids.isNotNull()))["rptOwnerCik"], lambda ciks: ciks.isNotNull()))
    ciks = F.array_distinct(F.transform(F.filter(F.transform(names, trimmed), lambda cik: cik != ""), zfill10))
    joint = materialize(parsed.where("well_formed").select(ciks.alias("owners")).where(F.size("owners") > 1))
    first_owner = F.array_min("owners")
    groups = least_reachable(joint.select(F.explode("owners").alias("owner"), first_owner.alias("least")))
    filings = joint.groupBy(first_owner.alias("owner_cik")).agg(F.count(F.lit(1)).alias("filings"))
    members = groups.join(filings, "owner_cik", "left")
    totals = members.groupBy("group_cik").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("filings").alias("joint_filings"))
    return groups.join(totals, "group_cik").select("owner_cik", "group_cik", "n_owners", "joint_filings")


def least_reachable(links: DataFrame) -> DataFrame:
    """``owner_cik`` of everyone in ``links`` (``owner``, ``least``) and ``group_cik``, the least one they are linked with.

    In turn, greater and smaller neighbours are linked to the least owner next
    to them, until every group is a star.  The number of turns grows with the
    logarithm of a group's size.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.where("owner > least").distinct())

    links = tidy(links)
    while not links.join(links.select(F.col("least").alias("owner")), "owner", "left_semi").isEmpty() or links.count() > links.select("owner").distinct().count():
        both = links.union(links.select("least", "owner")).toDF("owner", "other")
        nearest = both.groupBy("owner").agg(F.least("owner", F.min("other")).alias("least"))
        greater = both.where("other > owner").join(nearest, "owner").select(F.col("other").alias("owner"), "least").distinct()
        nearest = greater.groupBy("owner").agg(F.min("least").alias("new"))
        links = tidy(greater.join(nearest, "owner").select("least", "new").union(nearest).toDF("owner", "least"))
    members = links.select(F.col("owner").alias("owner_cik"), F.col("least").alias("group_cik"))
    return members.union(links.select("least", "least").distinct())

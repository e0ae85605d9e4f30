"""Per-filing facts read from parsed ownership documents.

All functions take the output of ``sources.filings.parsed_filings`` (one row
per accession, already hash-partitioned on accession_number) and stay narrow,
so chaining them adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import compact_wall_time, date_wall_midnight
from insiderlake.functions.ownership import first, first_owner_name, first_ticker, transactions

SEE_REMARKS = "See Remarks"
NO_TITLE = "No Title"


def filing_documents(parsed: DataFrame) -> DataFrame:
    """Document presence, well-formedness and element counts per payload."""
    wf = F.col("well_formed")

    def count(arr: Column) -> Column:
        return F.when(wf, F.coalesce(F.size(arr), F.lit(0)).cast("int"))

    return parsed.select(
        "accession_number",
        "cik",
        "has_document",
        "well_formed",
        count(F.col("doc.reportingOwner")).alias("n_owners"),
        count(transactions("nonDerivative")).alias("n_nonderivative"),
        count(transactions("derivative")).alias("n_derivative"),
    )


def with_header(parsed: DataFrame) -> DataFrame:
    """Add ticker, insider_name and has_header to well-formed documents."""
    return parsed.filter(F.col("well_formed")).select(
        "*",
        first_ticker().alias("ticker"),
        first_owner_name().alias("insider_name"),
    ).withColumn("has_header", F.col("ticker").isNotNull() & F.col("insider_name").isNotNull())


def filing_header(parsed: DataFrame) -> DataFrame:
    """Ticker and first owner name of each well-formed filing, verbatim."""
    return with_header(parsed).select("accession_number", "ticker", "insider_name", "has_header")


def _flag(text: Column) -> Column:
    return F.coalesce(F.lower(text).isin("true", "1"), F.lit(False))


def role_columns() -> list[Column]:
    """Flags and display title of the first reporting owner.

    An officer's title is the officerTitle text ('See Remarks' when absent),
    replaced by the document's remarks when it contains 'See Remarks' and a
    remarks element exists.  Parts are joined with ', '; no part gives
    'No Title'.  An empty officer title is kept as an empty part.
    """
    relationship = first("reportingOwner", "reportingOwnerRelationship")
    officer, director, ten = (_flag(first(name, of=relationship)) for name in ("isOfficer", "isDirector", "isTenPercentOwner"))
    raw = F.coalesce(first("officerTitle", of=relationship), F.lit(SEE_REMARKS))
    remarks = first("remarks")
    officer_title = F.when(raw.contains(SEE_REMARKS) & remarks.isNotNull(), remarks).otherwise(raw)
    parts = F.array_compact(
        F.array(
            F.when(officer, officer_title),
            F.when(director, F.lit("Director")),
            F.when(ten, F.lit("10% Owner")),
        )
    )
    title = F.when(F.size(parts) > 0, F.array_join(parts, ", ")).otherwise(F.lit(NO_TITLE))
    return [
        title.alias("title"),
        officer.alias("is_officer"),
        director.alias("is_dir"),
        ten.alias("is_10_percent_owner"),
    ]


def insider_roles(parsed: DataFrame) -> DataFrame:
    """Roles of the first reporting owner for every filing_header row."""
    return parsed.filter(F.col("well_formed")).select("accession_number", *role_columns())


def multi_owner_filings(parsed: DataFrame) -> DataFrame:
    """Filings naming two or more reporting owners; later names in order."""
    owners = F.col("doc.reportingOwner")
    later = F.slice(owners, 2, F.greatest(F.size(owners) - 1, F.lit(1)))
    return (
        with_header(parsed)
        .filter(F.size(owners) >= 2)
        .select(
            "accession_number",
            F.size(owners).cast("int").alias("n_owners"),
            F.col("insider_name").alias("first_owner"),
            F.array_compact(F.transform(later, lambda o: first("reportingOwnerId", "rptOwnerName", of=o))).alias(
                "other_owners"
            ),
        )
    )


def timestamp_columns(envelope_tz: str = "UTC") -> list[Column]:
    """filing_datetime and time_valid of a loadable filing.

    Envelope time when the envelope tag exists (invalid -> null, not valid);
    else the document's filingDate at midnight (unparseable -> not valid);
    else the acceptance time.  Needs columns envelope, doc, acceptance_datetime.
    """
    env = F.col("envelope")
    env_ts = compact_wall_time(env, envelope_tz)
    fdate = first("filingDate")
    fdate_ts = date_wall_midnight(fdate, envelope_tz)
    filing_dt = (
        F.when(env.isNotNull(), env_ts)
        .when(fdate.isNotNull(), fdate_ts)
        .otherwise(F.col("acceptance_datetime"))
    )
    valid = (
        F.when(env.isNotNull(), env_ts.isNotNull())
        .when(fdate.isNotNull(), fdate_ts.isNotNull())
        .otherwise(F.lit(True))
    )
    return [filing_dt.alias("filing_datetime"), valid.alias("time_valid")]


def filing_timestamps(loadable: DataFrame, envelope_tz: str = "UTC") -> DataFrame:
    """Filing time of each loadable filing (see ``timestamp_columns``)."""
    return loadable.select(
        "accession_number", "acceptance_datetime", "envelope", *timestamp_columns(envelope_tz)
    )

"""Filing payloads -> parsed ownership documents, one row per accession.

Parsing happens on every usable fetch *before* the exchange that keeps one
payload per accession.  A parsed document is a small fraction of the
submission text, so the shuffle moves compact structs instead of whole
filings; the few duplicate fetches are parsed twice, which is cheaper than
shipping every body across the network.  Filings never change, so which
copy is parsed does not matter for the result; the earliest usable fetch is
kept to match ``latest_ok_payloads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.ownership import envelope_time_text, has_document, parse_document, raw_document
from insiderlake.operators.joins import with_possible_match
from insiderlake.sources.responses import first_per_accession, usable_payloads

PARSED_COLUMNS = ["envelope", "has_document", "doc"]


def parse_fetches(usable: DataFrame, facts: dict[str, Column] | None = None) -> DataFrame:
    """Narrow step: each usable fetch -> envelope text, document flag, parsed document, and further ``facts`` of its body."""
    facts = facts or {}
    raw = usable.select(
        "accession_number",
        "cik",
        "fetch_id",
        "fetched_at",
        envelope_time_text(F.col("body")).alias("envelope"),
        raw_document(F.col("body")).alias("raw"),
        *[fact.alias(name) for name, fact in facts.items()],
    )
    return raw.select(
        "accession_number",
        "cik",
        "fetch_id",
        "fetched_at",
        "envelope",
        has_document(F.col("raw")).alias("has_document"),
        parse_document(F.col("raw")).alias("doc"),
        *facts,
    )


def first_parses(usable: DataFrame, facts: dict[str, Column] | None = None) -> DataFrame:
    """Parse usable fetches and keep the first per accession, with well-formedness.

    Columns: accession_number, cik (of the chosen fetch), fetch_id,
    fetched_at, envelope, has_document, well_formed, doc, ``facts``.  ``well_formed``
    is null without a document; ``doc`` is null unless well formed.
    """
    parsed = first_per_accession(parse_fetches(usable, facts), [*PARSED_COLUMNS, *(facts or {})])
    ok = F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    return parsed.select(
        "accession_number",
        "cik",
        "fetch_id",
        "fetched_at",
        "envelope",
        "has_document",
        F.when(F.col("has_document"), ok).alias("well_formed"),
        F.when(F.col("has_document") & ok, F.col("doc")).alias("doc"),
        *(facts or {}),
    )


def parsed_filings(filing_responses: DataFrame, facts: dict[str, Column] | None = None) -> DataFrame:
    """One parsed row per accession that has a usable payload (see ``first_parses``)."""
    return first_parses(usable_payloads(filing_responses), facts)


def parsed_for_keys(filing_responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Parsed first usable payload of every accession in ``keys``, and of a few others.

    Finished filings are filtered out where their payloads are read, so they
    are not parsed and no payload is shuffled.  The filter lets a few pass;
    callers join the parsed rows with ``keys``, which drops those.
    """
    usable = with_possible_match(usable_payloads(filing_responses), keys, "accession_number")
    return first_parses(usable.where("possible"))

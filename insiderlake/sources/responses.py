"""Triage of landed responses of all four kinds, and usable filing payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import OK, is_usable, response_outcome
from insiderlake.operators.joins import with_possible_match

# kind label and the column that names what a fetch was for.
KINDS = {
    "directory": lambda: F.lit(""),
    "submissions": lambda: F.col("cik"),
    "feed": lambda: F.col("page").cast("string"),
    "filing": lambda: F.col("accession_number"),
}


def triage(responses: DataFrame, kind: str) -> DataFrame:
    """One row per distinct fetch of one response table, with its outcome.

    Rows stored twice share a fetch_id and are identical, so ``dropDuplicates``
    on fetch_id keeps one of them without comparing bodies.
    """
    return (
        responses.select(
            F.lit(kind).alias("kind"),
            "fetch_id",
            KINDS[kind]().alias("key"),
            "status",
            response_outcome("status", "body").alias("outcome"),
            "fetched_at",
        )
        .dropDuplicates(["fetch_id"])
    )


def response_counts(triaged: DataFrame) -> DataFrame:
    """Number of responses per kind and outcome."""
    return triaged.groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("responses"))


def filing_fetches(filing_responses: DataFrame) -> DataFrame:
    """One row per distinct filing fetch: its outcome and whether its body is usable.

    Copies of a fetch collapse map-side before the exchange, so an accession
    fetched or stored very many times never lands whole in one task until it
    is a single row per fetch.
    """
    outcome = response_outcome("status", "body")
    slim = filing_responses.select("accession_number", "fetch_id", "fetched_at", outcome.alias("outcome"), F.col("body").isNotNull().alias("has_body"))
    return slim.dropDuplicates(["accession_number", "fetch_id"]).select(
        "accession_number", "fetch_id", "fetched_at", "outcome", ((F.col("outcome") == OK) & F.col("has_body")).alias("usable"))


def usable_payloads(filing_responses: DataFrame) -> DataFrame:
    """Filing fetches that are ok and carry a body (empty bodies included)."""
    return filing_responses.filter(is_usable("status", "body"))


def first_per_accession(df: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Keep, per accession, the row with the smallest (fetched_at, fetch_id).

    Duplicate stored rows tie on both and are identical, so either copy wins.
    Written as a ``min_by`` aggregate so that Spark combines map-side before
    the exchange on accession_number.
    """
    order = F.struct("fetched_at", "fetch_id")
    keep = F.struct(*[F.col(c) for c in ["cik", "fetch_id", "fetched_at", *payload_cols]])
    return (
        df.groupBy("accession_number")
        .agg(F.min_by(keep, order).alias("_first"))
        .select("accession_number", "_first.*")
    )


def latest_ok_payloads(filing_responses: DataFrame) -> DataFrame:
    """One usable landed payload per filing accession: the first usable fetch.

    Most accessions have one usable row, which is passed on where it is read.
    Only the bodies of accessions with several are shuffled and compared.
    """
    usable = usable_payloads(filing_responses)
    repeated = usable.groupBy("accession_number").count().where("count > 1")
    judged = with_possible_match(usable, repeated, "accession_number")
    first = first_per_accession(judged.where("possible"), ["body"])
    return first.unionByName(judged.where("not possible").select(first.columns))

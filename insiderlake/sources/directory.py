"""Company directory payload -> one row per directory entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insiderlake.functions.columns import OK, response_outcome, zfill10

# The directory is a JSON object whose members each describe one listing.
DIRECTORY_SCHEMA = "map<string,struct<cik_str:string,ticker:string,title:string>>"


def company_directory(directory_responses: DataFrame) -> DataFrame:
    """Entries of the latest ok directory fetch whose body is a JSON object.

    ``pos`` is the member's 0-based position in the text, ``cik`` the
    ``cik_str`` number as text padded to 10 digits (never truncated), and
    ``ticker``/``title`` are verbatim.  No usable fetch gives no rows.

    The directory table holds a handful of fetches, so the winner is chosen
    by a global ``max_by`` over small key columns and joined back; only the
    winning body is exploded.
    """
    parsed = directory_responses.filter(response_outcome("status", "body") == OK).select(
        "fetch_id", "fetched_at", F.from_json("body", DIRECTORY_SCHEMA).alias("entries")
    )
    winner = (
        parsed.filter(F.col("entries").isNotNull())
        .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
        .filter(F.col("fetch_id").isNotNull())
    )
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    chosen = parsed.join(F.broadcast(winner), "fetch_id", "left_semi")
    return chosen.select(F.posexplode("entries").alias("pos", "key", "entry")).select(
        F.col("pos").cast("int").alias("pos"),
        zfill10(F.col("entry.cik_str")).alias("cik"),
        F.col("entry.ticker").alias("ticker"),
        F.col("entry.title").alias("title"),
    )

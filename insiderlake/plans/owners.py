"""Jobs over everyone named as a reporting owner in filings and amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.functions.ownership import filed_date_text, position_lines
from insiderlake.operators import owners
from insiderlake.plans.common import tables
from insiderlake.session import shared_root
from insiderlake.sources.filings import parsed_filings


def insider_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported holding of each insider in each company's securities."""
    t = tables(spark, tables_dir)
    facts = {"filed": filed_date_text(F.col("body")), "positions": position_lines(F.col("body"))}
    return owners.insider_positions(parsed_filings(t.filing_responses.unionByName(t.amendment_responses), facts))


def filer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reporting owners who file together, such as a fund and its partners."""
    t = tables(spark, tables_dir)
    shared_root(spark)
    return owners.filer_groups(parsed_filings(t.filing_responses.unionByName(t.amendment_responses)))

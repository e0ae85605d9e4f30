"""Declared schemas and readers for the landed tables and the stored state.

Every table is read with an explicit column list and cast, never inferred:
CIKs are text with leading zeros, and instants are ``timestamp``.  Reading a
subset of columns goes through ``select`` so Parquet only decodes what a job
uses (check ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed HTTP responses, one row per fetch.
DIRECTORY_RESPONSES = {
    "fetch_id": "bigint", "url": "string", "status": "int", "body": "string", "fetched_at": "timestamp",
}
SUBMISSION_RESPONSES = {
    "fetch_id": "bigint", "cik": "string", "url": "string", "status": "int", "body": "string",
    "fetched_at": "timestamp",
}
FEED_RESPONSES = {
    "fetch_id": "bigint", "page": "int", "url": "string", "status": "int", "body": "string",
    "fetched_at": "timestamp",
}
FILING_RESPONSES = {
    "fetch_id": "bigint", "cik": "string", "accession_number": "string", "url": "string", "status": "int",
    "body": "string", "fetched_at": "timestamp",
}

# State left by earlier runs.
TO_PROCESS = {
    "cik": "string", "accession_number": "string", "status": "string", "acceptance_datetime": "timestamp",
    "created_at": "timestamp",
}
PROCESSED_FILINGS = {"accession_number": "string", "processed_at": "timestamp"}
SEC_FILING_TRANSACTIONS = {
    "id": "bigint", "x": "string", "acceptance_datetime": "timestamp", "filing_datetime": "timestamp",
    "trade_date": "date", "ticker": "string", "accession_number": "string", "insider_name": "string",
    "title": "string", "is_officer": "boolean", "is_dir": "boolean", "is_10_percent_owner": "boolean",
    "trade_type": "string", "price": "decimal(14,2)", "qty": "bigint", "value": "decimal(18,2)",
    "created_at": "timestamp",
}

SCHEMAS = {
    "directory_responses": DIRECTORY_RESPONSES,
    "submission_responses": SUBMISSION_RESPONSES,
    "feed_responses": FEED_RESPONSES,
    "filing_responses": FILING_RESPONSES,
    "amendment_responses": FILING_RESPONSES,
    "to_process": TO_PROCESS,
    "processed_filings": PROCESSED_FILINGS,
    "sec_filing_transactions": SEC_FILING_TRANSACTIONS,
}


def ddl(columns: dict[str, str]) -> str:
    """Spark DDL string of a column map, for streaming readers."""
    return ", ".join(f"`{k}` {v}" for k, v in columns.items())


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table inside a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project and cast ``df`` to a declared column map."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed or state table with its declared schema.

    The schema is given to the reader, so no file footer is opened to infer
    it; the cast keeps the declared types should a file store a narrower one.
    """
    columns = SCHEMAS[name]
    return typed(spark.read.schema(ddl(columns)).parquet(table_path(tables_dir, name)), columns)


class Tables:
    """Lazy readers for every table in one folder (each read set up once)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    @property
    def directory_responses(self) -> DataFrame:
        return self.read("directory_responses")

    @property
    def submission_responses(self) -> DataFrame:
        return self.read("submission_responses")

    @property
    def feed_responses(self) -> DataFrame:
        return self.read("feed_responses")

    @property
    def filing_responses(self) -> DataFrame:
        return self.read("filing_responses")

    @property
    def amendment_responses(self) -> DataFrame:
        return self.read("amendment_responses")

    @property
    def to_process(self) -> DataFrame:
        return self.read("to_process")

    @property
    def processed_filings(self) -> DataFrame:
        return self.read("processed_filings")

    @property
    def sec_filing_transactions(self) -> DataFrame:
        return self.read("sec_filing_transactions")

"""Append-only store for the load and discovery jobs, on plain Parquet.

Layout under one root folder (a path in the cluster's shared storage)::

    trades/batch_id=N/attempt=A/       trade rows written by load batch N
    attempts/batch_id=N/attempt=A/     outcome and reasons of every filing tried
    outcomes/batch_id=N/attempt=A/     filings and trades per outcome of a load run
    quarantine/batch_id=N/attempt=A/   rejected filings with one row per reason, each once
    ledger/batch_id=N/attempt=A/       filings batch N finished
    replaced/batch_id=N/attempt=A/     filings whose earlier trades give way to those of batch N
    backlog/batch_id=N/attempt=A/      backlog rows discovery batch N added
    stats/batch_id=N/attempt=A/        per-company discovery counts
    totals/batch_id=N/attempt=A/       companies, filings found and added by a discovery run
    triage/batch_id=N/attempt=A/       outcomes of the responses a discovery run read
    gaps/batch_id=N/attempt=A/         companies that a discovery run had no readable history of
    commits/                           one row per batch and finished attempt

The starting state is the landed ``to_process``, ``processed_filings`` and
``sec_filing_transactions`` tables, read in place and never copied.

Idempotence without transactions or deletes: every try of a batch writes all
its tables into ``attempt`` folders of its own and enters itself in
``commits`` last.  Readers join the tables with ``commits``, so a try that
stopped half-way stays invisible; the rerun writes a new attempt beside it and
nothing is ever overwritten or removed.  A batch with a commit is complete and
is skipped on replay.  Batches that are tried together share the attempt's name
and its entry, so readers see all of them or none.  Batch jobs number their batches upwards from 1; a
stream's micro-batches have negative ids made from the stream's own identity
and epoch, so the two never meet, and new work is checked against every other
commit.  One writer at a time is assumed.
"""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from insiderlake.sources.tables import PROCESSED_FILINGS, SEC_FILING_TRANSACTIONS, TO_PROCESS, Tables

TRADES_SCHEMA = (
    "id string, x string, acceptance_datetime timestamp, filing_datetime timestamp, trade_date date, "
    "ticker string, accession_number string, insider_name string, title string, is_officer boolean, "
    "is_dir boolean, is_10_percent_owner boolean, trade_type string, price decimal(14,2), qty bigint, "
    "value decimal(18,2), created_at timestamp"
)
COMMITS = "batch_id bigint, attempt string"
SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "attempts": "accession_number string, run_id string, outcome string, n_trades int, reasons array<string>",
    "quarantine": "accession_number string, reason string, n_rows int",
    "ledger": "accession_number string, processed_at timestamp",
    "backlog": "cik string, accession_number string, status string, acceptance_datetime timestamp, created_at timestamp",
    "stats": "cik string, found bigint, added bigint",
    "totals": "ciks bigint, found bigint, added bigint",
    "triage": "kind string, outcome string, responses bigint",
    "replaced": "accession_number string",
    "gaps": "cik string, reason string, attempts bigint, last_fetched_at timestamp",
    "outcomes": "outcome string, filings bigint, trades bigint",
}


def new_attempt() -> str:
    """A fresh attempt id for one try of a batch."""
    return uuid.uuid4().hex


def stream_batch_id(stream: str, epoch: int) -> int:
    """Store batch of a stream's micro-batch: always the same for the same stream and epoch, and below 0.

    ``stream`` is the id that Spark keeps in the stream's checkpoint, so a
    stream that starts anew at an old path counts as another one.
    """
    return -1 - (int.from_bytes(sha256(f"{stream}\n{epoch}".encode()).digest()[:8], "big") >> 1)


class TradeStore:
    """Batch-partitioned tables on top of the landed state tables.

    ``base_backlog``, ``base_ledger`` and ``base_trades`` are the state the
    store starts from (normally the landed ``to_process``,
    ``processed_filings`` and ``sec_filing_transactions``).
    """

    def __init__(self, spark: SparkSession, root: str, base_backlog: DataFrame, base_ledger: DataFrame,
                 base_trades: DataFrame):
        self.spark = spark
        self.root = root
        self.base_backlog = base_backlog.select(*TO_PROCESS)
        self.base_ledger = base_ledger.select(*PROCESSED_FILINGS)
        self.base_trades = base_trades.withColumn("id", F.col("id").cast("string")).select(*SEC_FILING_TRANSACTIONS)

    @classmethod
    def empty(cls, spark: SparkSession, root: str, backlog: DataFrame | None = None) -> "TradeStore":
        """A store that starts without a ledger and trades, and with the given backlog or none."""
        nothing = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("backlog", "ledger", "trades")}
        return cls(spark, root, nothing["backlog"] if backlog is None else backlog, nothing["ledger"], nothing["trades"])

    @classmethod
    def over(cls, t: Tables, root: str) -> "TradeStore":
        """A store starting from the state tables of a landed folder."""
        return cls(t.spark, root, t.to_process, t.processed_filings, t.sec_filing_transactions)

    def path(self, table: str, batch_id: int | None = None, attempt: str | None = None) -> str:
        p = os.path.join(self.root, table)
        if batch_id is not None:
            p = os.path.join(p, f"batch_id={batch_id}")
        return p if attempt is None else os.path.join(p, f"attempt={attempt}")

    def _read(self, table: str, columns: str) -> DataFrame:
        """A store folder as a table, empty while nothing was written there."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(self.path(table))

    def commits(self) -> DataFrame:
        """``batch_id`` and ``attempt`` of every finished try."""
        return self._read("commits", COMMITS)

    def read(self, table: str) -> DataFrame:
        """Rows of finished tries of a store table, with ``batch_id`` and ``attempt`` columns."""
        return self._read(table, f"{SCHEMAS[table]}, {COMMITS}").join(self.commits(), ["batch_id", "attempt"], "left_semi")

    def write(self, table: str, batch_id: int, df: DataFrame, attempt: str) -> None:
        """Write one table of a try.

        The folder is new, so the write never replaces or removes anything.
        """
        cols = StructType.fromDDL(SCHEMAS[table]).fieldNames()
        df.select(*cols).write.mode("errorifexists").parquet(self.path(table, batch_id, attempt))

    def write_batches(self, table: str, df: DataFrame, attempt: str, batches: int) -> None:
        """Write one table of ``batches`` batches that are tried together; ``df`` names each row's ``batch_id``.

        Each batch gets a new folder, as with ``write``, and one file.  Opening
        many files takes longer than filling them, so all cores share them,
        however few the rows are.
        """
        cols = StructType.fromDDL(SCHEMAS[table]).fieldNames()
        tasks = min(batches, self.spark.sparkContext.defaultParallelism)
        rows = df.select(*cols, "batch_id", F.lit(attempt).alias("attempt")).repartition(tasks, "batch_id")
        rows.write.mode("append").partitionBy("batch_id", "attempt").parquet(self.path(table))

    def commit(self, batch_id: int, attempt: str, batches: int = 1) -> None:
        """Make all that a try of ``batches`` batches from ``batch_id`` on wrote visible at once."""
        rows = self.spark.range(batch_id, batch_id + batches, numPartitions=1)
        rows.select(F.col("id").alias("batch_id"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.path("commits"))

    def is_complete(self, batch_id: int) -> bool:
        return not self.commits().where(F.col("batch_id") == batch_id).isEmpty()

    def next_batch_id(self) -> int:
        """One past the highest complete batch (streams apart)."""
        last = self.commits().agg(F.max("batch_id")).first()[0]
        return max(last or 0, 0) + 1

    # Views over base state plus store partitions ---------------------------

    def ledger(self) -> DataFrame:
        """Ledger rows: the landed ledger plus those of all batches."""
        return self.base_ledger.unionByName(self.read("ledger").select(*PROCESSED_FILINGS))

    def backlog(self) -> DataFrame:
        """Backlog rows: the landed backlog plus discovery partitions."""
        return self.base_backlog.unionByName(self.read("backlog").select(*TO_PROCESS))

    def quarantine(self) -> DataFrame:
        """Rejected filings and reasons, each once."""
        return self.read("quarantine")

    def committed_trades(self) -> DataFrame:
        """Trades that finished tries wrote."""
        return self.read("trades").select(*StructType.fromDDL(TRADES_SCHEMA).fieldNames())

    def all_trades(self) -> DataFrame:
        """Landed trades (ids as text) and committed store trades, each filing's only from its latest repair on."""
        repaired = self.read("replaced").groupBy("accession_number").agg(F.max("batch_id").alias("repair"))
        stored = self.base_trades.withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(self.read("trades").drop("attempt"))
        current = stored.join(repaired, "accession_number", "left").where("repair is null or batch_id = repair")
        return current.select(*StructType.fromDDL(TRADES_SCHEMA).fieldNames())

"""Backlog (to_process) and ledger (processed_filings) operators.

The backlog is append-only: finished filings leave it by appearing in the
ledger, never by deletion, and a row's status during a run is derived from
that run's attempts.  Set membership is always a ``left_anti`` or
``left_semi`` join on accession_number, which Spark plans as a shuffle join
or, when a side is small at run time, AQE turns into a broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from insiderlake.functions.columns import undashed
from insiderlake.operators.joins import bounded_broadcast
from insiderlake.session import materialize

BACKLOG_COLUMNS = ["cik", "accession_number", "status", "acceptance_datetime", "created_at"]
PENDING = "pending"
IN_PROGRESS = "in_progress"


def backlog_enqueue(references: DataFrame, to_process: DataFrame, processed: DataFrame, run_ts: datetime) -> DataFrame:
    """New backlog rows: each new accession once, as 'pending' at ``run_ts``.

    References already queued (any status) or loaded are dropped; among the
    rest, the one with the smallest (cik, acceptance_datetime) represents its
    accession.  Pre-aggregating with ``min`` over a struct keeps one row per
    accession per partition before the exchange.
    """
    refs = references.select("cik", "accession_number", "acceptance_datetime")
    fresh = refs.join(to_process.select("accession_number"), "accession_number", "left_anti").join(
        processed.select("accession_number"), "accession_number", "left_anti"
    )
    first = fresh.groupBy("accession_number").agg(
        F.min(F.struct("cik", "acceptance_datetime")).alias("ref")
    )
    return first.select(
        F.col("ref.cik").alias("cik"),
        "accession_number",
        F.lit(PENDING).alias("status"),
        F.col("ref.acceptance_datetime").alias("acceptance_datetime"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def backlog_status(to_process: DataFrame, processed: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Unfinished backlog at the start of (or during) a load run.

    Every unfinished row reads 'pending', including rows a stopped run left
    'in_progress'; with ``attempts`` (accessions attempted in the current
    run), those read 'in_progress'.  Attempts of earlier runs never count.
    """
    unfinished = unfinished_backlog(to_process, processed)
    if attempts is None:
        status = F.lit(PENDING)
    else:
        tried = attempts.select("accession_number").distinct().withColumn("_tried", F.lit(True))
        unfinished = unfinished.join(tried, "accession_number", "left")
        status = F.when(F.col("_tried"), F.lit(IN_PROGRESS)).otherwise(F.lit(PENDING))
    return unfinished.select("cik", "accession_number", status.alias("status"), "acceptance_datetime", "created_at")


def backlog_next_batch(status: DataFrame, n: int) -> DataFrame:
    """The ``n`` oldest pending rows (created_at, then accession), ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``):
    each partition keeps its own n best rows, so nothing is globally sorted.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    top = status.filter(F.col("status") == PENDING).orderBy("created_at", "accession_number").limit(n)
    # The ranking window runs over at most n rows.
    w = Window.orderBy("created_at", "accession_number")
    return top.select(*BACKLOG_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))


def drain_rounds(pending: DataFrame, n: int) -> DataFrame:
    """``pending`` with ``round``: 0 for the ``n`` oldest rows, 1 for the next ``n``, and so on.

    The rows are sorted over many tasks; a row's rank is its place in its own
    partition plus the sizes of the partitions before it, so only one number
    per partition is ever brought together.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    # The identifier counts rows from 0 in its lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = materialize(pending.orderBy("created_at", "accession_number").select(
        "*", F.spark_partition_id().alias("part"), place.alias("place")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    number = F.floor((F.col("start") + F.col("place")) / n).cast("int")
    return placed.join(F.broadcast(starts), "part").withColumn("round", number).drop("part", "place", "start")


def processed_flag(filing_responses: DataFrame, processed: DataFrame) -> DataFrame:
    """Every landed filing accession with whether the ledger has it."""
    landed = filing_responses.select("accession_number").distinct()
    done = processed.select("accession_number").distinct().withColumn("processed", F.lit(True))
    return landed.join(done, "accession_number", "left").select(
        "accession_number", F.coalesce(F.col("processed"), F.lit(False)).alias("processed")
    )


def payload_state(filing_responses: DataFrame, usable: DataFrame) -> DataFrame:
    """Per landed accession: 'usable' if it has a usable payload, else 'failed'."""
    fetched = filing_responses.select("accession_number").distinct()
    ok = usable.select("accession_number").distinct().withColumn("_usable", F.lit(True))
    return fetched.join(ok, "accession_number", "left").select(
        "accession_number",
        F.when(F.col("_usable"), F.lit("usable")).otherwise(F.lit("failed")).alias("payload"),
    )


def backlog_summary(unfinished: DataFrame, states: DataFrame) -> DataFrame:
    """Unfinished filings counted by stored status and payload state."""
    joined = unfinished.join(states, "accession_number", "left")
    return joined.groupBy(
        F.col("status").alias("stored_status"), F.coalesce("payload", F.lit("none")).alias("payload")
    ).agg(F.count(F.lit(1)).alias("filings"), F.min("created_at").alias("oldest_created_at"))


def stale_in_progress(unfinished: DataFrame, usable_accessions: DataFrame) -> DataFrame:
    """Unfinished rows stored 'in_progress' by a stopped run, with payload presence."""
    have = usable_accessions.select("accession_number").distinct().withColumn("_has", F.lit(True))
    return (
        unfinished.filter(F.col("status") == IN_PROGRESS)
        .join(have, "accession_number", "left")
        .select("accession_number", "cik", "created_at", F.coalesce("_has", F.lit(False)).alias("has_payload"))
    )


def filing_url(base: str) -> Column:
    """Archive address of a filing's full text from its cik and accession columns."""
    acc = F.col("accession_number")
    return F.concat(
        F.lit(base + "/Archives/edgar/data/"), F.col("cik"), F.lit("/"), undashed(acc), F.lit("/"), acc, F.lit(".txt")
    )


def fetch_manifest(spark: SparkSession, ciks: DataFrame, unfinished: DataFrame, base: str, feed_pages: int) -> DataFrame:
    """Addresses to fetch: the directory, every company history, feed pages, unfinished filings."""
    directory = spark.range(1).select(
        F.lit("directory").alias("kind"), F.lit("").alias("key"), F.lit(base + "/files/company_tickers.json").alias("url")
    )
    histories = ciks.select(
        F.lit("submissions").alias("kind"),
        F.col("cik").alias("key"),
        F.concat(F.lit(base + "/submissions/CIK"), F.col("cik"), F.lit(".json")).alias("url"),
    )
    feed = spark.range(feed_pages).select(
        F.lit("feed").alias("kind"),
        F.col("id").cast("string").alias("key"),
        F.concat(
            F.lit(base + "/cgi-bin/browse-edgar?action=getcurrent&type=4&owner=include&count=100&start="),
            (F.col("id") * 100).cast("string"),
            F.lit("&output=atom"),
        ).alias("url"),
    )
    filings = unfinished.select(
        F.lit("filing").alias("kind"), F.col("accession_number").alias("key"), filing_url(base).alias("url")
    )
    return directory.unionByName(histories).unionByName(feed).unionByName(filings)


def fetch_todo(unfinished: DataFrame, fetches: DataFrame, base: str) -> DataFrame:
    """Unfinished filings without a usable payload: address, attempts, last outcome.

    ``fetches`` has one row per fetch (see ``sources.responses.filing_fetches``).
    """
    last = fetches.groupBy("accession_number").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("outcome", F.struct("fetched_at", "fetch_id")).alias("last_outcome"),
        F.max("usable").alias("usable"),
    )
    waiting = unfinished.join(last, "accession_number", "left").where(~F.coalesce("usable", F.lit(False)))
    return waiting.select(
        "accession_number",
        "cik",
        filing_url(base).alias("url"),
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        "last_outcome",
    )


def unfinished_backlog(to_process: DataFrame, processed: DataFrame) -> DataFrame:
    """Backlog rows (one per accession) whose accession is not in the ledger."""
    return to_process.dropDuplicates(["accession_number"]).join(
        processed.select("accession_number"), "accession_number", "left_anti"
    )


def unfinished_among(to_process: DataFrame, processed: DataFrame, keys: DataFrame) -> DataFrame:
    """``unfinished_backlog`` restricted to the accessions in ``keys``.

    For a small key set (one micro-batch's payloads) the keys are broadcast
    into both the backlog and the ledger scans, so neither of those growing
    tables is shuffled; the anti-join then runs between two small sides.
    """
    keys = bounded_broadcast(keys.select("accession_number").distinct())
    queued = to_process.join(keys, "accession_number", "left_semi").dropDuplicates(["accession_number"])
    done = processed.select("accession_number").join(keys, "accession_number", "left_semi")
    return queued.join(done, "accession_number", "left_anti")

"""The load job: unfinished backlog -> parsed, combined, validated trades, written once.

One load batch, in order:

1. Claim: unfinished backlog rows (not in the ledger of earlier batches).
   Rows a stopped run left ``in_progress`` count as pending again.
2. Pair each claimed filing with its first usable payload, parse it, and
   combine and conform its lines in the same pass (``trade_groups``).  The
   conformed rows are checkpointed into the shared folder, so the several
   writes below reuse them and a lost executor never forces a re-parse.
3. Validate each filing from those rows (no further exchange).
4. Write trades of 'loaded' filings, then attempts (outcome and reasons of
   every claimed filing) and new entries of the quarantine, then the ledger
   partition ('loaded' and 'empty' filings), and commit.

See ``plans.store`` for why this write order makes reruns and replays safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.operators import backlog as backlog_ops
from insiderlake.operators.trades import TRADES_COLUMNS, conform_groups, filing_facts, loadable_filings, trade_groups
from insiderlake.operators.validation import filing_rejections, validate_groups
from insiderlake.plans.common import as_of, tables
from insiderlake.plans.store import TradeStore, new_attempt
from insiderlake.session import keep, materialize, new_store_dir, shared_root
from insiderlake.sources.filings import parsed_for_keys
from insiderlake.sources.responses import response_counts

LOADED, EMPTY, REJECTED = "loaded", "empty", "rejected"
NO_PAYLOAD, ALREADY_DONE = "no_payload", "already_done"
# Filings that a drain parses and writes together, as far as whole rounds allow.
FILINGS_AT_ONCE = 100_000


class LoadInterrupted(RuntimeError):
    """Raised when a run is told to stop between its trades and ledger writes."""


@dataclass
class LoadResult:
    store: TradeStore
    run_id: str
    run_ts: datetime
    batches: list[int] = field(default_factory=list)
    skipped: list[int] = field(default_factory=list)
    tries: list[str] = field(default_factory=list)

    def trades(self) -> DataFrame:
        """Trade rows of this run's batches."""
        return self.store.read("trades").filter(F.col("batch_id").isin(self.batches)).select(*TRADES_COLUMNS)

    def ledger_rows(self) -> DataFrame:
        return self.store.read("ledger").filter(F.col("batch_id").isin(self.batches)).select(
            "accession_number", "processed_at"
        )

    def attempts(self) -> DataFrame:
        """Outcome rows this run wrote (its own tries only)."""
        return self.store.read("attempts").filter(F.col("attempt").isin(self.tries))

    def outcome_counts(self) -> DataFrame:
        """Filings and trades per outcome of this run's attempts (the run report)."""
        return outcome_counts(self.attempts())


def outcome_counts(attempts: DataFrame) -> DataFrame:
    """Filings and trades per outcome."""
    return attempts.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("n_trades").cast("bigint").alias("trades")
    )


def load_batch(store: TradeStore, batch_id: int, claim: DataFrame, parsed: DataFrame, run_ts: datetime,
               run_id: str, envelope_tz: str = "UTC", stop_before_ledger: bool = False, report: bool = False,
               finished: bool = False, replace: bool = False, triaged: DataFrame | None = None) -> str | None:
    """Load the claimed backlog rows as batch ``batch_id``.

    Returns the attempt id of this try, or None when the batch is already
    complete.  With ``report`` the counts per outcome are stored as well, and
    so are those of ``triaged`` responses.
    ``finished`` filings are in the ledger already, which then stays as it is;
    with ``replace`` the trades written take the place of their earlier ones.
    """
    if store.is_complete(batch_id):
        return None
    attempt = new_attempt()

    def write(table: str, rows: DataFrame) -> None:
        store.write(table, batch_id, rows, attempt)

    if triaged is not None:
        write("triage", response_counts(triaged))
    write_load(store, write, claim, parsed, run_ts, run_id, envelope_tz, stop_before_ledger, report, finished, replace)
    store.commit(batch_id, attempt)
    return attempt


def load_rounds(store: TradeStore, batch_id: int, rounds: int, claims: DataFrame, parsed: DataFrame, run_ts: datetime,
                run_id: str, envelope_tz: str = "UTC", stop_before_ledger: bool = False) -> str:
    """Load the claims of ``rounds`` new batches from ``batch_id`` on in one go; ``claims`` names each row's ``batch_id``.

    Every batch has its own trades, attempts, quarantine and ledger rows, in
    that order, as if it had been loaded alone.
    """
    attempt = new_attempt()
    batches = claims.select("accession_number", "batch_id")

    def write(table: str, rows: DataFrame) -> None:
        store.write_batches(table, rows.join(batches, "accession_number"), attempt, rounds)

    write_load(store, write, claims, parsed, run_ts, run_id, envelope_tz, stop_before_ledger)
    store.commit(batch_id, attempt, rounds)
    return attempt


def write_load(store: TradeStore, write: Callable[[str, DataFrame], None], claim: DataFrame, parsed: DataFrame,
               run_ts: datetime, run_id: str, envelope_tz: str, stop_before_ledger: bool = False, report: bool = False,
               finished: bool = False, replace: bool = False) -> None:
    """Parse, combine and validate the claimed filings and ``write`` each table of the load, the ledger last."""
    facts = filing_facts(loadable_filings(claim, parsed), envelope_tz)
    groups = materialize(conform_groups(trade_groups(facts), run_ts))
    validated = keep(validate_groups(groups))

    loaded = validated.filter(F.col("outcome") == LOADED).select("accession_number")
    write("trades", groups.filter(F.col("is_trade")).join(loaded, "accession_number", "left_semi"))

    waiting = claim.join(validated.select("accession_number"), "accession_number", "left_anti").select(
        "accession_number",
        F.lit(NO_PAYLOAD).alias("outcome"),
        F.lit(0).alias("n_trades"),
        F.array().cast("array<string>").alias("reasons"),
    )
    written = validated.withColumn("n_trades", F.when(F.col("outcome") == LOADED, F.col("n_trades")).otherwise(0))
    attempts = written.unionByName(waiting).withColumn("run_id", F.lit(run_id))
    write("attempts", attempts)
    if report:
        write("outcomes", outcome_counts(attempts))
    if replace:
        write("replaced", loaded)
    rejections = filing_rejections(validated, groups)
    known = store.quarantine().select("accession_number", "reason")
    write("quarantine", rejections.join(known, ["accession_number", "reason"], "left_anti"))
    if stop_before_ledger:
        raise LoadInterrupted("stopped before the ledger write")
    if not finished:
        done = validated.filter(F.col("outcome").isin(LOADED, EMPTY)).select(
            "accession_number", F.lit(run_ts).cast("timestamp").alias("processed_at")
        )
        write("ledger", done)
    validated.unpersist()


def run_load(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, store_root: str | None = None,
             batch_id: int | None = None, envelope_tz: str = "UTC", store: TradeStore | None = None,
             run_id: str | None = None, triaged: DataFrame | None = None) -> LoadResult:
    """One load batch over every unfinished backlog filing."""
    t = tables(spark, tables_dir)
    shared_root(spark)
    store = store or TradeStore.over(t, store_root or new_store_dir(spark, "load"))
    run_ts = as_of(run_ts, t.filing_responses)
    batch_id = batch_id if batch_id is not None else store.next_batch_id()
    result = LoadResult(store, run_id or uuid.uuid4().hex, run_ts)
    # The claim feeds the key count, the payload filter, the pairing and the
    # no-payload attempts; computing its anti-join once keeps the ledger
    # scan and exchange to one.
    unfinished = keep(backlog_ops.unfinished_backlog(store.backlog(), store.ledger()))
    parsed = parsed_for_keys(t.filing_responses, unfinished)
    try:
        attempt = load_batch(store, batch_id, unfinished, parsed, run_ts, result.run_id, envelope_tz, report=True,
                             triaged=triaged)
        if attempt is None:
            result.skipped.append(batch_id)
        else:
            result.tries.append(attempt)
        result.batches.append(batch_id)
    finally:
        unfinished.unpersist()
    return result


def run_drain(spark: SparkSession, tables_dir: str, n: int = 500, run_ts: datetime | None = None,
              store: TradeStore | None = None, envelope_tz: str = "UTC", stop_before_ledger_of_round: int | None = None,
              run_id: str | None = None) -> LoadResult:
    """Load the backlog in rounds of the ``n`` oldest pending filings.

    Each round is a batch of its own.  No filing is in two rounds, so small
    rounds need not wait for each other: as many as hold ``FILINGS_AT_ONCE``
    filings are parsed and written together and committed before the next
    ones.  The store thus always holds whole rounds, the oldest first.
    """
    t = tables(spark, tables_dir)
    shared_root(spark)
    store = store or TradeStore.over(t, new_store_dir(spark, "drain"))
    run_ts = as_of(run_ts, t.filing_responses)
    result = LoadResult(store, run_id or uuid.uuid4().hex, run_ts)
    start = store.next_batch_id()
    at_once = max(1, FILINGS_AT_ONCE // n)
    claims = backlog_ops.drain_rounds(backlog_ops.unfinished_backlog(store.backlog(), store.ledger()), n)
    claims = by_part(claims.withColumn("batch_id", F.col("round").cast("bigint") + start).withColumn("part", F.floor(F.col("round") / at_once).cast("int")))
    last = claims.agg(F.max("round")).first()[0]
    total = 0 if last is None else last + 1
    stop = None if stop_before_ledger_of_round is None else stop_before_ledger_of_round - 1
    # Rounds behind the one to stop in are left to the next run, which parses their payloads.
    ahead = claims if stop is None or stop < 0 else claims.filter(F.col("round") <= stop)
    parsed = by_part(parsed_for_keys(t.filing_responses, ahead).join(ahead.select("accession_number", "part"), "accession_number"))
    for first in range(0, total, at_once):
        claim, payloads = (rows.filter(F.col("part") == first // at_once).drop("part") for rows in (claims, parsed))
        end = min(first + at_once, total)
        # A round to stop in is loaded alone, after those before it are committed.
        cuts = [first, stop, end] if stop is not None and first < stop < end else [first, end]
        for a, b in zip(cuts, cuts[1:]):
            stopping = a == stop
            b = a + 1 if stopping else b
            rounds = claim.filter(F.col("round").between(a, b - 1))
            result.tries.append(load_rounds(store, start + a, b - a, rounds, payloads, run_ts, result.run_id, envelope_tz,
                                            stop_before_ledger=stopping))
            result.batches.extend(range(start + a, start + b))
    return result


def by_part(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder with one folder per ``part``, and read back."""
    path = new_store_dir(rows.sparkSession, "rounds")
    rows.write.partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Query entry points (spark, tables_dir) --------------------------------------


def load_filings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Whole load job; returns the trade rows it wrote."""
    return run_load(spark, tables_dir, run_ts).trades()


def load_idempotent(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Outcome of each backlog filing in one load run, 'already_done' for ledger hits."""
    result = run_load(spark, tables_dir, run_ts)
    return _outcomes(spark, tables_dir, result)


def _outcomes(spark: SparkSession, tables_dir: str, result: LoadResult) -> DataFrame:
    t = tables(spark, tables_dir)
    rows = t.to_process.select("accession_number").distinct()
    attempts = result.attempts().select("accession_number", "outcome", "n_trades")
    joined = rows.join(attempts, "accession_number", "left")
    return joined.select(
        "accession_number",
        F.coalesce("outcome", F.lit(ALREADY_DONE)).alias("outcome"),
        F.coalesce("n_trades", F.lit(0)).cast("int").alias("n_trades"),
    )


def load_ledger(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Ledger rows a load run adds ('loaded' and 'empty' filings)."""
    return run_load(spark, tables_dir, run_ts).ledger_rows()


def load_stats(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Filings and trades per load outcome of one run."""
    return outcome_counts(load_idempotent(spark, tables_dir, run_ts))


def ledger_upsert(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The whole ledger after a run, keeping each accession's first processing time."""
    result = run_load(spark, tables_dir, run_ts)
    t = tables(spark, tables_dir)
    merged = t.processed_filings.select("accession_number", "processed_at").unionByName(result.ledger_rows())
    return merged.groupBy("accession_number").agg(F.min("processed_at").alias("processed_at"))


def backlog_drain(spark: SparkSession, tables_dir: str, n: int = 500, run_ts: datetime | None = None) -> DataFrame:
    """All trade rows written by a drain of the backlog in rounds of n."""
    return run_drain(spark, tables_dir, n, run_ts).trades()


def load_replay_batch(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Committed trades after running a load batch and replaying the same batch."""
    first = run_load(spark, tables_dir, run_ts)
    batch = first.batches[0]
    replay = run_load(spark, tables_dir, first.run_ts, store=first.store, batch_id=batch)
    if batch not in replay.skipped:
        raise RuntimeError("a complete batch was loaded again")
    return first.store.committed_trades()


def load_restart_recovery(spark: SparkSession, tables_dir: str, n: int = 500,
                          run_ts: datetime | None = None) -> DataFrame:
    """Committed trades after a drain stopped before a ledger write and rerun."""
    t = tables(spark, tables_dir)
    shared_root(spark)
    store = TradeStore.over(t, new_store_dir(spark, "recovery"))
    try:
        run_drain(spark, tables_dir, n, run_ts, store=store, stop_before_ledger_of_round=1)
    except LoadInterrupted:
        pass
    run_drain(spark, tables_dir, n, run_ts, store=store)
    return store.committed_trades()

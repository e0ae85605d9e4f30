"""Jobs that compare loaded trades with their landed payloads and fill in what is missing."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insiderlake.operators import analytics, audit
from insiderlake.operators.trades import TRADES_COLUMNS, conform_groups, filing_facts, loadable_filings, trade_groups
from insiderlake.operators.validation import validate_groups
from insiderlake.plans.backfill import known_filings
from insiderlake.plans.common import as_of, tables
from insiderlake.plans.load import LoadResult, load_batch
from insiderlake.plans.store import TradeStore
from insiderlake.session import materialize, new_store_dir, shared_root
from insiderlake.sources.filings import parsed_for_keys
from insiderlake.sources.responses import usable_payloads
from insiderlake.sources.tables import Tables


def _stored_filings(stored: DataFrame) -> DataFrame:
    """Filings with stored trades, as backlog rows accepted when their first trade says."""
    return stored.groupBy("accession_number").agg(F.min("acceptance_datetime").alias("acceptance_datetime")).withColumn("cik", F.lit(None).cast("string"))


def _audit(t: Tables, stored: DataFrame, run_ts: datetime) -> DataFrame:
    filings = _stored_filings(stored)
    facts = filing_facts(loadable_filings(filings, parsed_for_keys(t.filing_responses, filings)))
    groups = materialize(conform_groups(trade_groups(facts), run_ts))
    return audit.loaded_trade_audit(stored, groups, validate_groups(groups))


def loaded_trade_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded filing with a landed payload: stored trades against those that a load would write today."""
    t = tables(spark, tables_dir)
    shared_root(spark)
    return _audit(t, analytics.committed_trades(t.sec_filing_transactions, t.processed_filings), as_of(None, t.filing_responses))


def run_repair(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, store: TradeStore | None = None) -> LoadResult:
    """Replace the trades of loaded filings whose payloads give others today.

    Filings that would now be rejected or empty keep their trades; the rejected
    ones are quarantined.  The new trades and the list of filings whose old
    ones give way are committed together.
    """
    t = tables(spark, tables_dir)
    shared_root(spark)
    store = store or TradeStore.over(t, new_store_dir(spark, "repair"))
    run_ts = as_of(run_ts, t.filing_responses)
    result = LoadResult(store, uuid.uuid4().hex, run_ts)
    stored = analytics.committed_trades(store.all_trades(), store.ledger())
    differing = _audit(t, stored, run_ts).where("differs")
    claim = materialize(_stored_filings(stored).join(differing, "accession_number", "left_semi"))
    batch_id = store.next_batch_id()
    attempt = load_batch(store, batch_id, claim, parsed_for_keys(t.filing_responses, claim), run_ts, result.run_id, report=True, finished=True, replace=True)
    result.tries.append(attempt)
    result.batches.append(batch_id)
    return result


def repair_loaded_trades(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """All trades of finished filings after a repair."""
    store = run_repair(spark, tables_dir, run_ts).store
    return analytics.committed_trades(store.all_trades(), store.ledger()).select("accession_number", *[c for c in TRADES_COLUMNS if c not in ("id", "accession_number")])


def run_reload(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None, store: TradeStore | None = None) -> LoadResult:
    """Load finished filings that have no trades although their payload is landed.

    Their ledger rows stay as they are.  Filings that no backlog row,
    submission history or feed page describes are left out.
    """
    t = tables(spark, tables_dir)
    shared_root(spark)
    store = store or TradeStore.over(t, new_store_dir(spark, "reload"))
    run_ts = as_of(run_ts, t.filing_responses)
    result = LoadResult(store, uuid.uuid4().hex, run_ts)
    bare = analytics.ledger_without_trades(store.ledger(), store.all_trades(), usable_payloads(t.filing_responses)).where("has_payload")
    claim = materialize(known_filings(t, run_ts).join(bare, "accession_number", "left_semi"))
    batch_id = store.next_batch_id()
    attempt = load_batch(store, batch_id, claim, parsed_for_keys(t.filing_responses, claim), run_ts, result.run_id, report=True, finished=True)
    result.tries.append(attempt)
    result.batches.append(batch_id)
    return result


def reload_empty_filings(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Trades of filings that the ledger marked done without any, as after a failed download recorded as done."""
    return run_reload(spark, tables_dir, run_ts).trades()

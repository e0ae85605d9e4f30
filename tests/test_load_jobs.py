"""Load, drain, replay, recovery and streaming jobs agree with each other.

Runs over the sf0.001 tables.  Every job writes into a fresh store under the
session's checkpoint folder; results are compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from insiderlake.plans import discovery, load
from insiderlake.plans.store import TradeStore
from insiderlake.plans.common import tables
from insiderlake.session import new_store_dir

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def clean_run(spark, sf0001):
    return load.run_load(spark, sf0001, RUN)


@pytest.fixture(scope="module")
def clean_trades(clean_run):
    return rows(clean_run.trades())


def test_load_writes_trades_then_ledger(clean_run, clean_trades):
    assert sum(clean_trades.values()) > 0
    ledger = {r.accession_number for r in clean_run.ledger_rows().collect()}
    traded = {key[6] for key in clean_trades}  # accession_number column
    assert traded <= ledger
    outcomes = Counter(r.outcome for r in clean_run.attempts().collect())
    assert set(outcomes) <= {"loaded", "empty", "rejected", "no_payload"}


def test_second_run_loads_nothing_twice(spark, sf0001, clean_run):
    again = load.run_load(spark, sf0001, RUN, store=clean_run.store)
    assert again.trades().count() == 0
    assert again.ledger_rows().count() == 0
    ledger = clean_run.store.ledger().groupBy("accession_number").count()
    assert ledger.filter("count > 1").count() == 0


@pytest.mark.parametrize("n", [7, 500])
def test_drain_equals_single_load(spark, sf0001, clean_trades, n):
    assert rows(load.run_drain(spark, sf0001, n, RUN).trades()) == clean_trades


@pytest.mark.parametrize("at_once", [21, 100_000])
def test_small_rounds_are_loaded_together(spark, sf0001, clean_trades, monkeypatch, at_once):
    monkeypatch.setattr(load, "FILINGS_AT_ONCE", at_once)
    run = load.run_drain(spark, sf0001, 7, RUN)
    assert rows(run.trades()) == clean_trades
    tried = run.attempts().groupBy("batch_id").agg({"accession_number": "count"}).collect()
    sizes = [n for _, n in sorted(map(tuple, tried))]
    assert set(sizes[:-1]) == {7} and 0 < sizes[-1] <= 7
    assert len(run.batches) == len(sizes)
    assert len(run.tries) == -(-7 * len(sizes) // at_once)


def test_replay_of_committed_batch_is_skipped(spark, sf0001, clean_trades):
    first = load.run_load(spark, sf0001, RUN)
    replay = load.run_load(spark, sf0001, RUN, store=first.store, batch_id=first.batches[0])
    assert replay.skipped == first.batches
    assert rows(first.store.committed_trades()) == clean_trades


def test_restart_after_trades_before_ledger(spark, sf0001, clean_trades):
    store = TradeStore.over(tables(spark, sf0001), new_store_dir(spark, "test-recovery"))
    with pytest.raises(load.LoadInterrupted):
        load.run_drain(spark, sf0001, 50, RUN, store=store, stop_before_ledger_of_round=2)
    # Trades of the stopped round are written but not visible.
    partial = rows(store.committed_trades())
    assert sum(partial.values()) < sum(clean_trades.values())
    load.run_drain(spark, sf0001, 50, RUN, store=store)
    assert rows(store.committed_trades()) == clean_trades


def test_stop_among_rounds_that_are_loaded_together(spark, sf0001, clean_trades):
    store = TradeStore.over(tables(spark, sf0001), new_store_dir(spark, "test-recovery"))
    with pytest.raises(load.LoadInterrupted):
        load.run_drain(spark, sf0001, 7, RUN, store=store, stop_before_ledger_of_round=5)
    commits = store.commits().collect()
    assert sorted(r.batch_id for r in commits) == [1, 2, 3, 4]
    assert len({r.attempt for r in commits}) == 1
    load.run_drain(spark, sf0001, 7, RUN, store=store)
    assert rows(store.committed_trades()) == clean_trades
    assert store.read("ledger").groupBy("accession_number").count().where("count > 1").isEmpty()


def test_stopped_drain_parses_no_payload_of_later_rounds(spark, sf0001, monkeypatch):
    written = []

    def by_part(rows):
        written.append(kept(rows))
        return written[-1]

    kept = load.by_part
    monkeypatch.setattr(load, "by_part", by_part)
    with pytest.raises(load.LoadInterrupted):
        load.run_drain(spark, sf0001, 7, RUN, stop_before_ledger_of_round=2)
    claims, parsed = written
    assert claims.count() > 14
    reached = {r.accession_number for r in claims.where("round < 2").collect()}
    assert {r.accession_number for r in parsed.collect()} <= reached


def test_tasks_share_the_files_of_batches_written_together(spark, sf0001):
    store = TradeStore.over(tables(spark, sf0001), new_store_dir(spark, "test-batches"))
    done = spark.range(1, 41).selectExpr("id as batch_id", "string(id) as accession_number", "timestamp'2025-01-01' as processed_at")
    store.write_batches("ledger", done, "a", 40)
    store.commit(1, "a", 40)
    assert store.read("ledger").where("batch_id = accession_number").count() == 40
    files = [os.path.basename(f).split("-")[1] for f in spark.read.parquet(store.path("ledger")).inputFiles()]
    assert len(files) == 40 and len(set(files)) > 1


def test_results_do_not_depend_on_partitioning(spark, sf0001, clean_trades):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert rows(load.run_load(spark, sf0001, RUN).trades()) == clean_trades
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert rows(load.run_load(spark, sf0001, RUN).trades()) == clean_trades
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def arriving(sf0001):
    """The landed filing responses split into files that arrive in fetched_at order."""
    folder = tempfile.mkdtemp(prefix="arriving-")
    table = pq.read_table(os.path.join(sf0001, "filing_responses.parquet")).sort_by("fetched_at")
    parts = 4
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"filing_responses-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_discovery_twice_adds_nothing(spark, sf0001):
    first = discovery.run_discovery(spark, sf0001, RUN)
    again = discovery.run_discovery(spark, sf0001, RUN, store=first.store)
    assert first.added > 0
    assert again.added == 0

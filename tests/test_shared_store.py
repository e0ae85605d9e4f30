"""Batch jobs and streams that extend one store lose no filing and load none twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from filing_text import RUN
from insiderlake.plans import discovery, initial, load
from insiderlake.plans.common import tables
from insiderlake.plans.store import TradeStore
from insiderlake.session import new_store_dir


@pytest.fixture
def store(spark, sf0001):
    return TradeStore.over(tables(spark, sf0001), new_store_dir(spark, "test-shared"))


def trade_ids(store: TradeStore) -> list[str]:
    return sorted(r.id for r in store.committed_trades().select("id").collect())


def rows(df, *without: str) -> list[tuple]:
    return sorted(map(repr, df.drop("created_at", *without).collect()))


def test_initial_load_finds_and_loads_everything_once(spark, sf0001):
    run = initial.run_initial_load(spark, sf0001, RUN)
    store = run.store
    # The same discovery in single steps, without any earlier state.
    steps = TradeStore.empty(spark, new_store_dir(spark, "test-steps"))
    histories = discovery.run_discovery(spark, sf0001, RUN, store=steps)
    found = {r.accession_number for r in histories.rows().collect()}
    feed = discovery.run_feed_discovery(spark, sf0001, RUN, store=steps)
    assert feed.added > 0 and not found & {r.accession_number for r in feed.rows().collect()}
    assert rows(store.backlog()) == rows(steps.backlog())
    assert rows(run.trades()) == rows(load.run_load(spark, sf0001, RUN, store=steps).trades()) != []

    assert {r.kind for r in store.read("triage").collect()} == {"directory", "submissions", "feed", "filing"}
    assert store.read("totals").count() == 1
    assert sorted(map(tuple, store.read("outcomes").select("outcome", "filings", "trades").collect())) == sorted(map(tuple, run.outcome_counts().collect()))
    before = [store.read(table).count() for table in ("trades", "ledger", "backlog", "quarantine")]
    initial.run_initial_load(spark, sf0001, RUN, store)
    assert [store.read(table).count() for table in ("trades", "ledger", "backlog", "quarantine")] == before

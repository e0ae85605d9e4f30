"""Approximate reports stay within their error bounds; JSON interchange round-trips."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest

from insiderlake.operators import analytics
from insiderlake.plans import backfill, load, parsing, reports

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def committed(folder):
    trades = pd.read_parquet(os.path.join(folder, "sec_filing_transactions.parquet"))
    ledger = set(pd.read_parquet(os.path.join(folder, "processed_filings.parquet")).accession_number)
    return trades[trades.accession_number.isin(ledger)]


def test_distinct_insiders_within_five_percent(spark, folder, committed):
    exact = committed.groupby(committed.ticker.str.strip().str.upper()).insider_name.nunique()
    got = {r.ticker_key: r.insiders_approx for r in reports.approx_distinct_insiders(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_value_quantiles_rank_error(spark, folder, committed):
    valued = committed[committed.value.notna()].copy()
    valued["abs_value"] = valued.value.map(lambda v: abs(float(v)))
    groups = {k: sorted(g.abs_value) for k, g in valued.groupby(valued.trade_type.fillna("<null>"))}
    for r in reports.approx_value_quantiles(spark, folder).collect():
        values = groups[r.trade_type if r.trade_type is not None else "<null>"]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            lo, hi = (q - 0.01) * len(values), (q + 0.01) * len(values)
            assert any(lo - 1 <= k <= hi + 1 for k in ranks)


def test_json_records_sorted_and_typed(spark, folder):
    for r in reports.trades_to_json(spark, folder).collect():
        records = json.loads(r.records)
        assert len(records) == r.n_records
        keys = [(
            *[(rec[k] is None, rec[k] if rec[k] is not None else "") for k in (
                "X", "Acceptance Date", "Filing Date", "Trade Date", "Ticker", "Insider Name", "Title",
                "IsOfficer", "IsDir", "Is10%", "Trade Type")],
        ) for rec in records]
        assert keys == sorted(keys)
        for rec in records:
            assert len(rec) == 14
            if rec["Acceptance Date"] is not None:
                assert rec["Acceptance Date"].endswith("Z") or rec["Acceptance Date"][-6] in "+-"


def test_json_round_trip_returns_the_rows(spark, folder):
    source = spark.read.parquet(os.path.join(folder, "sec_filing_transactions.parquet"))
    cols = reports.json_to_trades(spark, folder).columns
    assert Counter(map(tuple, reports.json_to_trades(spark, folder).collect())) == Counter(
        map(tuple, source.select(*cols).collect())
    )


def test_backfill_agrees_with_load_on_loadable_filings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    loaded = load.run_load(spark, folder, RUN).trades()
    rebuilt = backfill.run_backfill(spark, folder, RUN).trades()
    accs = [r.accession_number for r in loaded.select("accession_number").distinct().collect()]
    subset = rebuilt.filter(rebuilt.accession_number.isin(accs))
    assert Counter(map(tuple, subset.collect())) == Counter(map(tuple, loaded.collect()))
    assert rebuilt.count() >= loaded.count()


def test_timestamps_follow_the_fallback_order(spark, folder):
    rows = parsing.filing_timestamps(spark, folder).collect()
    for r in rows:
        if r.envelope is not None:
            assert (r.filing_datetime is None) == (not r.time_valid)
        elif r.time_valid and r.filing_datetime != r.acceptance_datetime:
            assert r.filing_datetime.time() == dt.time(0, 0)


def test_greatest_latency_loses_its_fraction_toward_zero(spark):
    # A made-up clock that runs behind: the filing is loaded half a second before it is accepted.
    trades = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 0, 0, 1))], "accession_number string, acceptance_datetime timestamp")
    ledger = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 0, 0, 0, 500_000))], "accession_number string, processed_at timestamp")
    row = analytics.processing_latency(trades, ledger).first()
    assert (row.mean_seconds, row.max_seconds) == (-0.5, 0)

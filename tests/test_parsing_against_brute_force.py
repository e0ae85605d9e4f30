"""The Spark parse -> combine chain agrees with a plain-Python restatement.

Runs over the whole sf0.01 filing table: every usable payload is parsed both
ways and the headers, roles and combined trades are compared exactly.
"""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

import brute_force as bf
from insiderlake.plans import parsing


@pytest.fixture(scope="module")
def landed(sf001):
    return pd.read_parquet(os.path.join(sf001, "filing_responses.parquet"))


@pytest.fixture(scope="module")
def expected(landed):
    rows = {}
    for r in bf.latest_ok(landed).itertuples():
        has_doc, well, root = bf.parse(r.body)
        rows[r.accession_number] = (has_doc, well, root)
    return rows


def test_documents(spark, sf001, expected):
    got = {r.accession_number: (r.has_document, r.well_formed) for r in parsing.filing_documents(spark, sf001).collect()}
    want = {a: (h, w) for a, (h, w, _) in expected.items()}
    assert got == want


def test_header_and_roles(spark, sf001, expected):
    headers = {r.accession_number: (r.ticker, r.insider_name) for r in parsing.filing_header(spark, sf001).collect()}
    roles = {r.accession_number: (r.title, r.is_officer, r.is_dir, r.is_10_percent_owner)
             for r in parsing.insider_roles(spark, sf001).collect()}
    want_headers = {a: bf.header(root) for a, (_, w, root) in expected.items() if w}
    want_roles = {a: bf.roles(root) for a, (_, w, root) in expected.items() if w}
    assert headers == want_headers
    assert roles == want_roles


def test_combined_trades(spark, sf001, expected):
    tp = pd.read_parquet(os.path.join(sf001, "to_process.parquet"))
    done = set(pd.read_parquet(os.path.join(sf001, "processed_filings.parquet")).accession_number)
    loadable = set(tp.accession_number) - done
    times = {r.accession_number: r.time_valid for r in parsing.filing_timestamps(spark, sf001).collect()}
    want = set()
    for acc, (_, well, root) in expected.items():
        if acc not in loadable or not well or not times.get(acc, False):
            continue
        ticker, name = bf.header(root)
        if ticker is None or name is None:
            continue
        for t in bf.combine(bf.lines(root)):
            want.add((acc, t["x"], t["trade_date"], t["trade_type"], t["qty"], t["value"], t["price"]))
    got = {
        (r.accession_number, r.x, r.trade_date, r.trade_type, r.qty, r.value, r.price)
        for r in parsing.combine_trades(spark, sf001).collect()
    }
    assert len(want) > 1000
    assert got == want


def test_cent_rounding_is_exact():
    assert bf.cents(Decimal("100501.000000"), Decimal(100001)) == Decimal("1.00")


@pytest.fixture(scope="module")
def loadable(sf001, landed):
    tp = pd.read_parquet(os.path.join(sf001, "to_process.parquet")).drop_duplicates("accession_number")
    done = set(pd.read_parquet(os.path.join(sf001, "processed_filings.parquet")).accession_number)
    usable = bf.latest_ok(landed).set_index("accession_number")
    tp = tp[~tp.accession_number.isin(done) & tp.accession_number.isin(usable.index)]
    return {r.accession_number: (r.cik, r.acceptance_datetime, usable.loc[r.accession_number].body)
            for r in tp.itertuples()}


def test_filing_timestamps(spark, sf001, loadable, expected):
    want = {}
    for acc, (_, acceptance, body) in loadable.items():
        _, well, root = expected[acc]
        acc_naive = acceptance.tz_convert("UTC").tz_localize(None).to_pydatetime()
        want[acc] = bf.filing_time(body, root if well else None, acc_naive)
    got = {r.accession_number: (r.envelope, r.filing_datetime, r.time_valid)
           for r in parsing.filing_timestamps(spark, sf001).collect()}
    assert got == want


def test_validation_outcomes(spark, sf001, loadable, expected):
    times = {r.accession_number: r.time_valid for r in parsing.filing_timestamps(spark, sf001).collect()}
    want = {}
    for acc in loadable:
        has_doc, well, root = expected[acc]
        trades = []
        if well and times[acc]:
            ticker, name = bf.header(root)
            if ticker is not None and name is not None:
                trades = [dict(t, ticker=ticker) for t in bf.combine(bf.lines(root))]
        want[acc] = bf.outcome_of(root, well, has_doc, trades) + (len(trades),)
    got = {r.accession_number: (r.outcome, list(r.reasons), r.n_trades)
           for r in parsing.validate_filings(spark, sf001).collect()}
    assert got == want
    assert Counter(o for o, _, _ in want.values())["rejected"] > 0

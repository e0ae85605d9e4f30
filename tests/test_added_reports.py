"""Reports built on top of the checked queries agree with pandas restatements."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from insiderlake.plans import companies, parsing, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_rejection_summary(spark, folder):
    tp = pd.read_parquet(os.path.join(folder, "to_process.parquet")).drop_duplicates("accession_number")
    accepted = dict(zip(tp.accession_number, tp.acceptance_datetime))
    want = Counter()
    for r in parsing.validate_filings(spark, folder).collect():
        if r.outcome == "rejected":
            ts = accepted[r.accession_number].tz_convert("UTC")
            for reason in r.reasons:
                want[(ts.date().replace(day=1), reason)] += 1
    got = Counter({(r.month, r.reason): r.filings for r in parsing.rejection_summary(spark, folder).collect()})
    assert got == want


def test_issuer_monthly_activity(spark, folder):
    trades = pd.read_parquet(os.path.join(folder, "sec_filing_transactions.parquet"))
    ledger = set(pd.read_parquet(os.path.join(folder, "processed_filings.parquet")).accession_number)
    trades = trades[trades.accession_number.isin(ledger) & trades.trade_date.notna()]
    lookup = {r.ticker_key: r.cik for r in companies.ticker_to_cik(spark, folder).collect()}
    want = {}

    def add(total, v):
        # SQL sum: nulls are ignored, and a sum over only nulls is null.
        return total if v is None or v != v else (v if total is None else total + v)

    for r in trades.itertuples():
        key = (lookup.get(r.ticker.upper()), r.trade_date.replace(day=1))
        w = want.setdefault(key, [set(), 0, None, None, Decimal(0), Decimal(0)])
        value = r.value if isinstance(r.value, Decimal) else None
        w[0].add(r.accession_number)
        w[1] += 1
        w[2] = add(w[2], None if pd.isna(r.qty) else int(r.qty))
        w[3] = add(w[3], value)
        if r.trade_type == "P" and value is not None:
            w[4] += value
        if r.trade_type == "S" and value is not None:
            w[5] += value
    got = {(r.cik, r.month): (r.n_filings, r.n_trades, r.net_qty, r.net_value, r.buy_value, r.sell_value)
           for r in reports.issuer_monthly_activity(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1], v[2], v[3], v[4], v[5]) for k, v in want.items()}

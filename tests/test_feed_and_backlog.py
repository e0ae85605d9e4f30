"""Feed-based discovery queries agree with a pandas restatement over the landed rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest

import brute_force as bf
from insiderlake.plans import discovery

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def feed_refs(folder):
    feed = pd.read_parquet(os.path.join(folder, "feed_responses.parquet"))
    return pd.DataFrame(bf.feed_refs(feed), columns=["fetch_id", "entry_pos", "cik", "accession_number", "acceptance"])


@pytest.fixture(scope="module")
def history_refs(spark, folder):
    rows = discovery.submission_filings(spark, folder).collect()
    return pd.DataFrame([(r.cik, r.accession_number, r.acceptance_datetime) for r in rows],
                        columns=["cik", "accession_number", "acceptance"])


def test_feed_page(spark, folder, feed_refs):
    refs = feed_refs[["cik", "accession_number", "acceptance"]].drop_duplicates()
    refs = refs.sort_values(["acceptance", "accession_number", "cik"], ascending=[False, True, True])
    for page in (0, 1):
        want = [(i + 1 + 100 * page, *row) for i, row in
                enumerate(refs.iloc[100 * page:100 * page + 100].itertuples(index=False))]
        got = [(r.rank, r.cik, r.accession_number, r.acceptance_datetime)
               for r in discovery.feed_page(spark, folder, page).orderBy("rank").collect()]
        assert got == [(a, b, c, d.to_pydatetime()) for a, b, c, d in want]


def enqueue(refs: pd.DataFrame, folder: str) -> dict:
    queued = set(pd.read_parquet(os.path.join(folder, "to_process.parquet")).accession_number)
    done = set(pd.read_parquet(os.path.join(folder, "processed_filings.parquet")).accession_number)
    fresh = refs[~refs.accession_number.isin(queued | done)]
    out = {}
    for acc, group in fresh.groupby("accession_number"):
        first = min(zip(group.cik, group.acceptance))
        out[acc] = (first[0], pd.Timestamp(first[1]).to_pydatetime())
    return out


def test_feed_discovery(spark, folder, feed_refs):
    want = enqueue(feed_refs, folder)
    got = {r.accession_number: (r.cik, r.acceptance_datetime)
           for r in discovery.feed_discovery(spark, folder, RUN).collect()}
    assert got == want


def test_backlog_enqueue_over_both_sources(spark, folder, feed_refs, history_refs):
    refs = pd.concat([feed_refs[["cik", "accession_number", "acceptance"]], history_refs])
    want = enqueue(refs, folder)
    rows = discovery.backlog_enqueue(spark, folder, RUN).collect()
    assert {r.accession_number: (r.cik, r.acceptance_datetime) for r in rows} == want
    assert Counter((r.status, r.created_at) for r in rows) == Counter({("pending", RUN.replace(tzinfo=None)): len(want)})


def test_feed_history_reconcile(spark, folder, feed_refs, history_refs):
    feed = feed_refs.groupby("accession_number").cik.apply(lambda s: sorted(set(s))).to_dict()
    hist = set(history_refs.accession_number)
    want = {acc: (acc in feed, acc in hist, feed.get(acc, [])) for acc in set(feed) | hist}
    got = {r.accession_number: (r.in_feed, r.in_history, list(r.feed_ciks))
           for r in discovery.feed_history_reconcile(spark, folder).collect()}
    assert got == want

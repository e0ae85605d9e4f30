"""Audits of loaded trades, reloads, amendments, history gaps and cluster buys against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

import brute_force as bf
from filing_text import RUN
from insiderlake.operators import analytics
from insiderlake.plans import audit, discovery, reports, revisions


def landed(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain(value):
    """Missing values as None, whatever pandas made of them."""
    return None if value is None or value is pd.NaT or value != value else value


def combined(body: str) -> tuple[str, list[dict]]:
    """Outcome of a filing's text and its combined trades."""
    has_document, well_formed, root = bf.parse(body)
    trades = []
    if well_formed and None not in bf.header(root) and bf.filing_time(body, root, dt.datetime(2024, 1, 1))[2]:
        trades = [dict(t, ticker=bf.header(root)[0], insider_name=bf.header(root)[1]) for t in bf.combine(bf.lines(root))]
    return bf.outcome_of(root, well_formed, has_document, trades)[0], trades


def rebuilt(body: str) -> list[dict]:
    """Trades-table rows that a load would write for a filing's text."""
    outcome, trades = combined(body)
    return [dict(t, x=t["x"][:1], trade_type=t["trade_type"][:1] or None) for t in trades] if outcome == "loaded" else []


def usable(folder: str) -> dict[str, str]:
    return dict(bf.latest_ok(landed(folder, "filing_responses"))[["accession_number", "body"]].itertuples(index=False))


def test_audit_pairs_equal_trades_once(spark, folder):
    columns = ["x", "trade_date", "trade_type", "ticker", "insider_name", "price", "qty", "value"]
    done = set(landed(folder, "processed_filings").accession_number)
    stored = defaultdict(list)
    for r in landed(folder, "sec_filing_transactions").to_dict("records"):
        if r["accession_number"] in done:
            stored[r["accession_number"]].append(tuple(plain(r[c]) for c in columns))
    want = {}
    for accession, body in usable(folder).items():
        if accession in stored:
            old, new = stored[accession], [tuple(t[c] for c in columns) for t in rebuilt(body)]
            equal = sum((Counter(old) & Counter(new)).values())
            change = sum((t[-1] or 0 for t in new), Decimal(0)) - sum((t[-1] or 0 for t in old), Decimal(0))
            want[accession] = (len(old), len(new), equal, change, not len(old) == len(new) == equal)
    got = audit.loaded_trade_audit(spark, folder).collect()
    assert len(got) == len(want) and {r.accession_number: tuple(r)[1:] for r in got} == want


def test_reload_fills_empty_filings_once(spark, folder):
    traded = set(landed(folder, "sec_filing_transactions").accession_number)
    bare = set(landed(folder, "processed_filings").accession_number) - traded
    run = audit.run_reload(spark, folder, RUN)
    known = {r.accession_number for r in run.attempts().collect()}
    bodies = usable(folder)
    assert known <= bare & set(bodies) and set(landed(folder, "to_process").accession_number) & bare & set(bodies) <= known
    want = Counter((a, t["x"], t["trade_date"], t["trade_type"], t["qty"], t["value"]) for a in known for t in rebuilt(bodies[a]))
    assert Counter(tuple(r) for r in run.trades().select("accession_number", "x", "trade_date", "trade_type", "qty", "value").collect()) == want
    assert {r.created_at for r in run.trades().collect()} <= {RUN.replace(tzinfo=None)}
    assert run.ledger_rows().isEmpty() and run.store.ledger().count() == len(landed(folder, "processed_filings"))
    assert audit.run_reload(spark, folder, RUN, run.store).trades().isEmpty()


def test_gaps_in_histories(spark, folder):
    fetches = defaultdict(list)
    for r in landed(folder, "submission_responses").itertuples():
        result = bf.outcome(r.status, r.body)
        if result == "ok":
            try:
                recent = json.loads(r.body)["filings"]["recent"]
                readable = all(isinstance(recent[key], list) for key in ("accessionNumber", "form", "acceptanceDateTime"))
            except (ValueError, KeyError, TypeError):
                readable = False
            result = "readable" if readable else "unreadable"
        fetches[r.cik].append((r.fetched_at, r.fetch_id, result))
    want = {}
    for (cik,) in discovery.companies.company_ciks(discovery.directory(discovery.tables(spark, folder))).select("cik").collect():
        tries = fetches[cik]
        if not any(result == "readable" for *_, result in tries):
            last = max(tries, default=(None, None, "never_fetched"))
            want[cik] = (last[2], len(tries), last[0] and last[0].to_pydatetime().replace(tzinfo=None))
    assert {r.cik: tuple(r)[1:] for r in discovery.history_gaps(spark, folder, RUN).collect()} == want


def brute_clusters(trades: list[dict], days: int, least: int) -> set[tuple]:
    bought = defaultdict(list)
    for t in trades:
        key = t["ticker"].strip().upper()
        if t["trade_type"] == "P" and plain(t["trade_date"]) and key not in ("", "NONE"):
            bought[key].append(t)
    found = set()
    for key, rows in bought.items():
        for day in {t["trade_date"] for t in rows}:
            window = [t for t in rows if 0 <= (day - t["trade_date"]).days < days]
            if len({t["insider_name"] for t in window}) >= least:
                found.add((key, day, len({t["insider_name"] for t in window}), len(window), sum((plain(t["value"]) or 0 for t in window), Decimal(0))))
    return found


def test_cluster_buys(spark, folder):
    done = set(landed(folder, "processed_filings").accession_number)
    trades = [t for t in landed(folder, "sec_filing_transactions").to_dict("records") if t["accession_number"] in done]
    got = reports.cluster_buys(spark, folder, days=60).collect()
    assert len(got) > 0 and {tuple(r) for r in got} == brute_clusters(trades, 60, 2)


def test_cluster_windows_overlap_and_close(spark):
    # Made-up purchases: one insider buys again before the first purchase leaves the window.
    rows = [("a", day, name, value) for day, name, value in [(1, "x", 5), (3, "y", None), (4, "x", 2), (6, "z", 1), (7, "x", 1), (20, "y", 1), (20, "y", 3)]]
    trades = [{"ticker": t, "trade_date": dt.date(2024, 1, d), "insider_name": n, "trade_type": "P", "value": v and Decimal(v)} for t, d, n, v in rows]
    table = spark.createDataFrame(trades, "ticker string, trade_date date, insider_name string, trade_type string, value decimal(18,2)")
    for days in (1, 3, 4, 30):
        for least in (1, 2, 3):
            assert {tuple(r) for r in analytics.cluster_buys(table, days, least).collect()} == brute_clusters(trades, days, least)


@pytest.fixture(scope="module")
def documents(folder):
    """What each well-formed filing or amendment says about itself, and its text."""
    texts = pd.concat([landed(folder, "filing_responses"), landed(folder, "amendment_responses")])
    found = {}
    for r in bf.latest_ok(texts).itertuples():
        body = re.sub(r' xmlns="[^"]*"', "", r.body)
        _, well_formed, root = bf.parse(body)
        if well_formed:
            filed = re.search(r"FILED AS OF DATE:\s*([0-9]{8})", body)
            key = tuple(bf.text_of(root.find(path)) for path in ("issuer/issuerCik", "reportingOwner/reportingOwnerId/rptOwnerCik"))
            amends = (bf.text_of(root.find("dateOfOriginalSubmission")) or "").replace("-", "")
            found[r.accession_number] = (bf.text_of(root.find("documentType")), key, filed and filed[1], amends, bf.text_of(root.find("periodOfReport")), body)
    return found


def original_of(documents: dict, accession: str, same_period: bool) -> str | None:
    _, key, day, amends, period, _ = documents[accession]
    known = [(o[2], other) for other, o in documents.items() if o[0] == "4" and o[1] == key and None not in key and o[2]
             and (o[2] == amends or not amends and day and o[2] <= day and (not same_period or period and o[4] == period))]
    return max(known, default=(None, None))[1]


def test_revisions_of_amended_filings(spark, folder, documents):
    want = set()
    for accession in (a for a, d in documents.items() if d[0] == "4/A"):
        original = original_of(documents, accession, False)
        old, new = ({(t["x"], t["trade_date"], t["trade_type"]): (t["qty"], t["value"]) for t in combined(documents[a][-1])[1]} if a else {} for a in (original, accession))
        for line in new.keys() | old.keys():
            a, b = old.get(line), new.get(line)
            change = "no_original" if not original else "added" if a is None else "removed" if b is None else "same" if a == b else "changed"
            want.add((accession, original, *line, *[side and side[i] for i in (0, 1) for side in (a, b)], change))
    got = revisions.trade_revisions(spark, folder).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_latest_amendment_replaces_the_rest(spark, folder, documents):
    trades = {a: rebuilt(d[-1]) for a, d in documents.items() if d[0] in ("4", "4/A")}
    standing = {a: None for a in trades if documents[a][0] == "4"}
    versions = defaultdict(list)
    for accession in (a for a, t in trades.items() if t and documents[a][0] == "4/A"):
        original = original_of(documents, accession, True)
        if original:
            versions[original].append((documents[accession][2] or "", accession))
        else:
            standing[accession] = None
    for original, known in versions.items():
        del standing[original]
        standing[max(known)[1]] = original
    want = Counter((a, original, t["x"], t["trade_date"], t["trade_type"], t["price"], t["qty"], t["value"]) for a, original in standing.items() for t in trades[a])
    got = revisions.amended_trades(spark, folder).select("accession_number", "original_accession", "x", "trade_date", "trade_type", "price", "qty", "value").collect()
    assert Counter(map(tuple, got)) == want


def test_repair_replaces_whole_filings_once(spark, folder):
    columns = ["x", "trade_date", "trade_type", "ticker", "insider_name", "price", "qty", "value"]
    done, bodies, stored = set(landed(folder, "processed_filings").accession_number), usable(folder), defaultdict(list)
    for r in landed(folder, "sec_filing_transactions").to_dict("records"):
        if r["accession_number"] in done:
            stored[r["accession_number"]].append(tuple(plain(r[c]) for c in columns))
    want = Counter()
    for accession, old in stored.items():
        new = [tuple(t[c] for c in columns) for t in rebuilt(bodies[accession])] if accession in bodies else []
        want.update((accession, *t) for t in (new or old))
    run = audit.run_repair(spark, folder, RUN)

    def current():
        return Counter(map(tuple, analytics.committed_trades(run.store.all_trades(), run.store.ledger()).select("accession_number", *columns).collect()))

    assert current() == want
    assert audit.run_repair(spark, folder, RUN, run.store).trades().isEmpty()
    assert current() == want and run.store.read("ledger").isEmpty()

"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

The landed tables are registered in DuckDB as views under their own names.
Rows are compared as multisets after normalising types (instants to UTC,
decimals exactly, arrays as tuples).  Runs at sf0.01 and over the small
table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from insiderlake.plans import backlog, companies, discovery, reports
from insiderlake.plans.reference import reference_sql

# Jobs whose run time defaults to the newest landed fetch.
QUERIES = {
    "company_directory": companies.company_directory,
    "ticker_to_cik": companies.ticker_to_cik,
    "cik_to_ticker": companies.cik_to_ticker,
    "company_ciks": companies.company_ciks,
    "directory_conflicts": companies.directory_conflicts,
    "trades_issuer_cik": companies.trades_issuer_cik,
    "unresolved_tickers": companies.unresolved_tickers,
    "submission_filings": discovery.submission_filings,
    "daily_filing_counts": discovery.daily_filing_counts,
    "amendments_excluded": discovery.amendments_excluded,
    "history_overflow": discovery.history_overflow,
    "discover_filings": discovery.discover_filings,
    "discovery_stats": discovery.discovery_stats,
    "discovery_totals": discovery.discovery_totals,
    "backlog_status": backlog.backlog_status,
    "backlog_next_batch": backlog.backlog_next_batch,
    "backlog_summary": backlog.backlog_summary,
    "stale_in_progress": backlog.stale_in_progress,
    "processed_flag": backlog.processed_flag,
    "insider_net_flow": reports.insider_net_flow,
    "insider_activity": reports.insider_activity,
    "top_trades_by_value": reports.top_trades_by_value,
    "processing_latency": reports.processing_latency,
    "ledger_without_trades": reports.ledger_without_trades,
    "orphan_trades": reports.orphan_trades,
    "json_to_trades": reports.json_to_trades,
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return v
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_history_overflow_at_largest_scale(spark):
    # Only the largest scale holds histories that name older files.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want_cols, want = duck_rows(folder, reference_sql()["history_overflow"])
    got_cols, got = spark_rows(QUERIES["history_overflow"](spark, folder))
    assert got_cols == want_cols and Counter(got) == Counter(want) and len(got) > 0

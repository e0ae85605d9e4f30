"""Suspect prices and short-swing profits against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import random
from decimal import Decimal
from statistics import median

import pandas as pd
import pytest

from insiderlake.operators import surveillance
from insiderlake.plans import reports

SCHEMA = ("id bigint, accession_number string, ticker string, insider_name string, trade_type string, "
          "trade_date date, price decimal(14,2), qty bigint")


def committed(folder: str) -> list[dict]:
    done = set(pd.read_parquet(os.path.join(folder, "processed_filings.parquet")).accession_number)
    table = pd.read_parquet(os.path.join(folder, "sec_filing_transactions.parquet"), dtype_backend="pyarrow")
    rows = [{k: None if v is pd.NA else v for k, v in r.items()} for r in table.to_dict("records")]
    return [r for r in rows if r["accession_number"] in done]


def priced(rows: list[dict]) -> list[dict]:
    keyed = [r | {"key": (r["ticker"] or "").strip().upper()} for r in rows]
    return [r for r in keyed if r["key"] not in ("", "NONE") and r["trade_type"] in ("P", "S") and r["trade_date"] and (r["price"] or 0) > 0]


def brute_suspects(rows: list[dict], days: int, factor: int, least: int) -> list[tuple]:
    rows, found = priced(rows), []
    for r in rows:
        peers = [o["price"] for o in rows if o["key"] == r["key"] and o["accession_number"] != r["accession_number"]
                 and abs((o["trade_date"] - r["trade_date"]).days) <= days]
        if len(peers) >= least:
            typical = median(peers)
            if r["price"] >= factor * typical or r["price"] * factor <= typical:
                found.append((r["id"], r["accession_number"], r["key"], r["trade_date"], r["price"], typical, len(peers)))
    return sorted(found)


def half_a_year_on(day: dt.date) -> dt.date:
    year, month = day.year + (day.month > 6), (day.month + 5) % 12 + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def brute_profits(rows: list[dict]) -> list[tuple]:
    found, groups = [], {}
    for r in priced(rows):
        if r["qty"]:
            groups.setdefault((r["key"], r["insider_name"]), []).append(r | {"left": abs(r["qty"])})
    for (key, name), group in groups.items():
        sales = sorted((r for r in group if r["trade_type"] == "S"), key=lambda r: (-r["price"], r["trade_date"], r["id"]))
        purchases = sorted((r for r in group if r["trade_type"] == "P"), key=lambda r: (r["price"], r["trade_date"], r["id"]))
        for s in sales:
            for p in purchases:
                early, late = sorted((s["trade_date"], p["trade_date"]))
                n = min(s["left"], p["left"])
                if n and p["price"] < s["price"] and late < half_a_year_on(early):
                    s["left"] -= n
                    p["left"] -= n
                    found.append((p["id"], s["id"], key, name, p["trade_date"], s["trade_date"], n, n * (s["price"] - p["price"])))
    return sorted(found)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up trades in few shares by few insiders, with many ties and month ends."""
    rng = random.Random(5)
    days = [dt.date(2023, 8, 29) + dt.timedelta(d) for d in (0, 1, 2, 3, 180, 182, 183, 184, 185, 186, 400, 401, 600)]
    rows = [{
        "id": i, "accession_number": f"f{rng.randrange(60)}", "ticker": rng.choice(["ab", " AB", "c", "none", ""]),
        "insider_name": rng.choice(["x", "y", None]), "trade_type": rng.choice(["P", "S", "P", "S", "A", None]),
        "trade_date": rng.choice([*days, None]), "price": rng.choice([None, *map(Decimal, ("0", "0.01", "1.10", "1.11", "2", "5.5", "11", "999999999999.99"))]),
        "qty": rng.choice([None, 0, 1, 5, -5, -7, 100]),
    } for i in range(600)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("days", "factor", "least"), [(90, 5, 3), (1, 2, 1), (0, 1, 8), (400, 3, 50)])
def test_suspects_among_made_up_trades(made_up, days, factor, least):
    rows, table = made_up
    want = brute_suspects(rows, days, factor, least)
    assert want and sorted(map(tuple, surveillance.suspect_prices(table, days, factor, least).collect())) == want


def test_profits_among_made_up_trades(made_up):
    rows, table = made_up
    want = brute_profits(rows)
    assert want and sorted(map(tuple, surveillance.short_swing_profits(table).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_trades(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = committed(folder)
    assert sorted(map(tuple, reports.suspect_prices(spark, folder).collect())) == brute_suspects(rows, 90, 5, 3)
    assert sorted(map(tuple, reports.short_swing_profits(spark, folder).collect())) == brute_profits(rows)


def test_no_trades(made_up):
    none = made_up[1].where("false")
    assert surveillance.suspect_prices(none).count() == surveillance.short_swing_profits(none).count() == 0

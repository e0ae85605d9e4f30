"""Hand-built filings covering the parsing, combining and validation rules.

Every filing below is made up for the test: names, tickers, CIKs and
accession numbers are invented.  Each case builds landed rows, runs the
operators and checks the exact expected values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from filing_text import ACCEPTED, RUN, filing, one, owner, run, txn
from insiderlake.operators import documents, trades


def test_sample_filing_merges_both_tables(spark):
    body = filing(
        lines=[txn(shares="100", price="10.00", price_footnote=True)],
        derivative=[txn(shares="300", price="12.00", nested=False, kind="derivative")],
        owners=[owner(officer="true", director="1", title="See Remarks")],
        remarks="Chief Widget Officer",
    )
    combined, checked, _ = run(spark, {"0000000042-24-000001": body})
    r = one(combined)
    assert (r.x, r.trade_type, r.qty, r.value, r.price) == ("D", "S", -400, Decimal("-4600.00"), Decimal("11.50"))
    assert r.title == "Chief Widget Officer, Director"
    assert r.filing_datetime == dt.datetime(2024, 3, 1, 16, 5, 7)  # envelope read in UTC by default
    assert checked["0000000042-24-000001"].outcome == "loaded"


def test_unparsed_shares_count_zero_with_mean_price(spark):
    body = filing(lines=[txn(shares="100.0", price="10", ad="A", code="P"), txn(shares="10.5", price="20", ad="A", code="P")])
    r = one(run(spark, {"a1": body})[0])
    assert (r.qty, r.value, r.price) == (0, Decimal("0.00"), Decimal("15.00"))


def test_missing_codes(spark):
    body = filing(lines=[txn(code=None, ad=None, shares="5", price="2")])
    combined, _, facts = run(spark, {"a1": body})
    r = one(combined)
    assert (r.x, r.trade_type, r.qty) == ("", "", 5)
    conformed = one(trades.conform_trades(facts, RUN).collect())
    assert conformed.trade_type is None and conformed.x == ""


def test_undated_only_line_gives_empty_filing(spark):
    combined, checked, _ = run(spark, {"a1": filing(lines=[txn(date=None)])})
    assert combined == []
    assert checked["a1"].outcome == "empty"


def test_footnote_only_price_weighs_zero(spark):
    body = filing(lines=[txn(shares="100", price="10", ad="A", code="P"),
                         txn(shares="100", price=None, ad="A", code="P", price_footnote=True)])
    r = one(run(spark, {"a1": body})[0])
    assert (r.qty, r.value, r.price) == (200, Decimal("1000.00"), Decimal("5.00"))


@pytest.mark.parametrize(
    "lines,value,price",
    [
        ([("3", "0.145")], "0.44", "0.15"),
        ([("100000", "1.005"), ("1", "1.00")], "100501.00", "1.00"),
    ],
)
def test_exact_decimal_rounding(spark, lines, value, price):
    body = filing(lines=[txn(shares=s, price=p, ad="A", code="P") for s, p in lines])
    r = one(run(spark, {"a1": body})[0])
    assert (r.value, r.price) == (Decimal(value), Decimal(price))


def test_identical_lines_in_two_filings_stay_two_rows(spark):
    body = filing(lines=[txn()])
    combined, _, _ = run(spark, {"a1": body, "a2": body})
    assert sorted(r.accession_number for r in combined) == ["a1", "a2"]


def test_first_owner_only(spark):
    body = filing(lines=[txn()], owners=[owner(name="First"), owner(name="Second", director="1")])
    combined, _, facts = run(spark, {"a1": body})
    r = one(combined)
    assert (r.insider_name, r.qty, r.title) == ("First", -100, "No Title")
    parsed = facts.drop("ticker", "insider_name", "has_header")
    multi = one(documents.multi_owner_filings(parsed).collect())
    assert (multi.n_owners, multi.first_owner, multi.other_owners) == (2, "First", ["Second"])


@pytest.mark.parametrize(
    "own,remarks,title,flags",
    [
        (owner(officer="1"), None, "See Remarks", (True, False, False)),
        (owner(officer="1", director="true", title=""), None, ", Director", (True, True, False)),
        (owner(officer="0", director="yes", title="CFO"), None, "No Title", (False, False, False)),
        (owner(officer="TRUE", ten="1", title="Chief See Remarks"), "", ", 10% Owner", (True, False, True)),
    ],
)
def test_titles(spark, own, remarks, title, flags):
    body = filing(lines=[txn()], owners=[own], remarks=remarks)
    r = one(run(spark, {"a1": body})[0])
    assert r.title == title
    assert (r.is_officer, r.is_dir, r.is_10_percent_owner) == flags


def test_filing_time_fallbacks(spark):
    bodies = {
        "fd": filing(lines=[txn()], envelope=None, filing_date="2024-03-01"),
        "acc": filing(lines=[txn()], envelope=None),
        "bad": filing(lines=[txn()], envelope="20241301160507"),
    }
    combined, checked, facts = run(spark, bodies)
    times = {r.accession_number: (r.filing_datetime, r.time_valid)
             for r in documents.filing_timestamps(facts).collect()}
    assert times["fd"] == (dt.datetime(2024, 3, 1), True)
    assert times["acc"] == (ACCEPTED.replace(tzinfo=None), True)
    assert times["bad"] == (None, False)
    assert {r.accession_number for r in combined} == {"fd", "acc"}
    assert checked["bad"].outcome == "empty"


def test_envelope_zone_parameter(spark):
    _, _, facts = run(spark, {"a1": filing(lines=[txn()])})
    r = one(documents.filing_timestamps(facts, "America/New_York").collect())
    assert r.filing_datetime == dt.datetime(2024, 3, 1, 21, 5, 7)


def test_headers_ampersands_and_malformed_documents(spark):
    bodies = {
        "noticker": filing(lines=[txn()], ticker=None),
        "amp": filing(lines=[txn()], owners=[owner(name="A&B Fund &amp; Co")]),
        "broken": filing(lines=[txn()]).replace("</issuer>", "</issuerX>"),
        "nodoc": "<SEC-DOCUMENT>nothing here</SEC-DOCUMENT>",
        "empty": "",
    }
    combined, checked, _ = run(spark, bodies)
    assert {r.accession_number: r.insider_name for r in combined} == {"amp": "A&B Fund & Co"}
    assert checked["noticker"].outcome == "empty"
    assert (checked["broken"].outcome, checked["broken"].reasons) == ("rejected", ["malformed_xml"])
    assert checked["nodoc"].outcome == "empty"
    assert checked["empty"].outcome == "empty"


def test_whole_filing_rejections(spark):
    bodies = {
        "lower_d": filing(lines=[txn(), txn(ad="d", code="P")]),
        "long_ticker": filing(lines=[txn()], ticker="ABCDEFGHIJKLMNOPQ"),
        "big": filing(lines=[txn(shares="3000000000", price="1")]),
    }
    _, checked, _ = run(spark, bodies)
    assert (checked["lower_d"].outcome, checked["lower_d"].reasons, checked["lower_d"].n_trades) == (
        "rejected", ["x_code"], 2)
    assert checked["long_ticker"].reasons == ["ticker_length"]
    assert checked["big"].outcome == "loaded"


def test_trade_date_prefix_rule(spark):
    body = filing(lines=[txn(date="2024-03-01-05:00"), txn(date="03/01/2024")])
    r = one(run(spark, {"a1": body})[0])
    assert (r.trade_date, r.qty) == (dt.date(2024, 3, 1), -100)


def test_failed_and_throttled_payloads_stay_unloaded(spark):
    bodies = {"gone": "not found", "slow": "Request Rate Threshold Exceeded"}
    combined, checked, _ = run(spark, bodies, statuses={"gone": 404})
    assert combined == [] and checked == {}


@pytest.mark.parametrize(
    "lines,reasons",
    [
        ([("9" * 20, "1")], {"qty_range", "value_range"}),
        ([("9" * 50, "0")], {"qty_range"}),
        ([("1", "1" + "0" * 18)], {"price_range", "value_range"}),
        ([("5", "2"), ("9" * 20, "1")], {"qty_range", "value_range"}),
    ],
)
def test_amounts_beyond_the_table_reject_the_filing(spark, lines, reasons):
    body = filing(lines=[txn(shares=s, price=p, ad="A", code="P") for s, p in lines])
    checked = run(spark, {"a1": body})[1]["a1"]
    assert checked.outcome == "rejected" and set(checked.reasons) == reasons


def test_repeated_tables_and_tickers(spark):
    body = filing(lines=[txn(shares="1")], derivative=[txn(shares="4", kind="derivative")])
    body = body.replace("<derivativeTable>", f"<nonDerivativeTable>{txn(shares='2')}</nonDerivativeTable><derivativeTable>")
    body = body.replace("</issuerTradingSymbol>", "</issuerTradingSymbol><issuerTradingSymbol>OTHER</issuerTradingSymbol>")
    r = one(run(spark, {"a1": body})[0])
    assert (r.qty, r.ticker) == (-7, "EXA")


def test_of_repeated_single_elements_the_first_counts(spark):
    own = owner(officer="1", title="See Remarks</officerTitle><officerTitle>Later Title").replace("<isOfficer>1", "<isOfficer>1</isOfficer><isOfficer>0")
    body = filing(lines=[txn()], owners=[own], remarks="First</remarks><remarks>Second", envelope=None, filing_date="2024-01-02</filingDate><filingDate>2024-05-06")
    r = one(run(spark, {"a1": body})[0])
    assert (r.title, r.filing_datetime) == ("First", dt.datetime(2024, 1, 2))


def test_ampersands_in_character_data(spark):
    names = {"a1": "<![CDATA[A & B]]> & C &amp; D", "a2": "A & <![CDATA[B]]>", "a3": "<![CDATA[x]]> A & B <![CDATA[&amp;]]>"}
    combined = run(spark, {a: filing(lines=[txn()], owners=[owner(name=name)]) for a, name in names.items()})[0]
    assert {r.accession_number: r.insider_name for r in combined} == {"a1": "A & B & C & D", "a2": "A & B", "a3": "x A & B &amp;"}


def test_prices_with_a_final_dot(spark):
    combined, checked, _ = run(spark, {"a1": filing(lines=[txn(price="5.")]), "a2": filing(lines=[txn(price="10000000000000000000.")])})
    assert {r.accession_number: r.price for r in combined}["a1"] == Decimal("5.00")
    assert (checked["a1"].outcome, checked["a2"].reasons) == ("loaded", ["price_range", "value_range"])

"""Document-level and line-level queries agree with the plain-Python restatement.

Runs over every usable payload of sf0.01 and of the odd table copy.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

import brute_force as bf
from insiderlake.plans import discovery, parsing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    landed = pd.read_parquet(os.path.join(folder, "filing_responses.parquet"))
    parsed = {r.accession_number: bf.parse(r.body) for r in bf.latest_ok(landed).itertuples()}
    return folder, parsed


def headed(parsed):
    for acc, (_, well, root) in parsed.items():
        if well:
            ticker, name = bf.header(root)
            if ticker is not None and name is not None:
                yield acc, root


def test_document_counts(spark, case):
    folder, parsed = case
    got = {
        r.accession_number: (r.has_document, r.well_formed, r.n_owners, r.n_nonderivative, r.n_derivative)
        for r in parsing.filing_documents(spark, folder).collect()
    }
    want = {
        acc: (h, w, *(bf.counts(root) if w else (None, None, None)))
        for acc, (h, w, root) in parsed.items()
    }
    assert got == want


def test_transaction_lines(spark, case):
    folder, parsed = case
    want = Counter()
    for acc, root in headed(parsed):
        raw = {ln["line_no"]: ln for ln in bf.raw_lines(root)}
        for ln in bf.lines(root):
            derivative = raw[ln["line_no"]]["is_derivative"]
            want[(acc, ln["line_no"], derivative, ln["trade_date"], ln["trade_type"], ln["x"], ln["qty"],
                  ln["price"], ln["value"])] += 1
    got = Counter(
        (r.accession_number, r.line_no, r.is_derivative, r.trade_date, r.trade_type, r.x, r.qty, r.price, r.value)
        for r in parsing.transaction_lines(spark, folder).collect()
    )
    assert got == want


def test_undated_and_unparsed_lines(spark, case):
    folder, parsed = case
    undated, unparsed = set(), set()
    for acc, root in headed(parsed):
        dated = {ln["line_no"] for ln in bf.lines(root)}
        for ln in bf.raw_lines(root):
            text = ln["date_text"]
            if text is None or text == "":
                undated.add((acc, ln["line_no"], "no_date", text))
            elif bf.date_of(text) is None:
                undated.add((acc, ln["line_no"], "bad_date", text))
            shares = ln["shares_text"]
            if ln["line_no"] in dated and shares and not bf.re.fullmatch(r"[+-]?[0-9]+", shares):
                unparsed.add((acc, ln["line_no"], shares))
    got_undated = {(r.accession_number, r.line_no, r.reason, r.date_text)
                   for r in parsing.undated_lines(spark, folder).collect()}
    got_unparsed = {(r.accession_number, r.line_no, r.shares_text)
                    for r in parsing.unparsed_quantity_lines(spark, folder).collect()}
    assert got_undated == undated
    assert got_unparsed == unparsed


def test_multi_owner_filings(spark, case):
    folder, parsed = case
    want = {}
    for acc, (_, well, root) in parsed.items():
        if well and len(root.findall("reportingOwner")) >= 2:
            want[acc] = (len(root.findall("reportingOwner")), bf.header(root)[1], bf.other_owner_names(root))
    got = {r.accession_number: (r.n_owners, r.first_owner, list(r.other_owners))
           for r in parsing.multi_owner_filings(spark, folder).collect()}
    assert got == want


def test_feed_filings(spark, case):
    folder, _ = case
    feed = pd.read_parquet(os.path.join(folder, "feed_responses.parquet"))
    want = Counter(bf.feed_refs(feed))
    got = Counter(
        (r.fetch_id, r.entry_pos, r.cik, r.accession_number, r.acceptance_datetime)
        for r in discovery.feed_filings(spark, folder).collect()
    )
    assert sum(want.values()) > 0
    assert got == want

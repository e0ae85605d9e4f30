"""Builders of made-up Form 4 submissions and a helper that loads them.

All names, tickers, CIKs and accession numbers produced here are invented
for tests.
"""

from __future__ import annotations

import datetime as dt

from insiderlake.operators import trades, validation
from insiderlake.operators.backlog import unfinished_backlog
from insiderlake.sources.filings import parsed_filings
from insiderlake.sources.tables import FILING_RESPONSES, PROCESSED_FILINGS, TO_PROCESS, ddl

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
ACCEPTED = dt.datetime(2024, 3, 1, 21, 5, 7, tzinfo=dt.timezone.utc)


def leaf(tag, text, nested=True, footnote=False):
    if text is None:
        inner = ""
    elif nested:
        inner = f"<value>{text}</value>"
    else:
        inner = text
    if footnote:
        inner += '<footnoteId id="F1"/>'
    return f"<{tag}>{inner}</{tag}>"


def txn(date="2024-02-28", code="S", shares="100", price="10.00", ad="D", nested=True, kind="nonDerivative",
        price_footnote=False):
    parts = []
    if date is not None:
        parts.append(leaf("transactionDate", date, nested))
    if code is not None:
        parts.append(f"<transactionCoding><transactionCode>{code}</transactionCode></transactionCoding>")
    amounts = ""
    if shares is not None:
        amounts += leaf("transactionShares", shares, nested)
    amounts += leaf("transactionPricePerShare", price, nested, footnote=price_footnote)
    if ad is not None:
        amounts += leaf("transactionAcquiredDisposedCode", ad, nested)
    parts.append(f"<transactionAmounts>{amounts}</transactionAmounts>")
    return f"<{kind}Transaction>{''.join(parts)}</{kind}Transaction>"


def owner(name="Insider One", officer="0", director="0", ten=None, title=None):
    rel = f"<isOfficer>{officer}</isOfficer><isDirector>{director}</isDirector>"
    if ten is not None:
        rel += f"<isTenPercentOwner>{ten}</isTenPercentOwner>"
    if title is not None:
        rel += f"<officerTitle>{title}</officerTitle>"
    name_el = f"<rptOwnerName>{name}</rptOwnerName>" if name is not None else ""
    return (
        f"<reportingOwner><reportingOwnerId>{name_el}</reportingOwnerId>"
        f"<reportingOwnerRelationship>{rel}</reportingOwnerRelationship></reportingOwner>"
    )


def filing(lines=(), derivative=(), owners=None, ticker="EXA", remarks=None, envelope="20240301160507",
           filing_date=None):
    owners = owners if owners is not None else [owner()]
    issuer = f"<issuer><issuerTradingSymbol>{ticker}</issuerTradingSymbol></issuer>" if ticker is not None else ""
    doc = "<ownershipDocument>"
    if filing_date is not None:
        doc += f"<filingDate>{filing_date}</filingDate>"
    doc += issuer + "".join(owners)
    doc += "<nonDerivativeTable>" + "".join(lines) + "</nonDerivativeTable>"
    doc += "<derivativeTable>" + "".join(derivative) + "</derivativeTable>"
    if remarks is not None:
        doc += f"<remarks>{remarks}</remarks>"
    doc += "</ownershipDocument>"
    env = f"<ACCEPTANCE-DATETIME>{envelope}\n" if envelope is not None else ""
    return f"<SEC-DOCUMENT>x.txt\n{env}<TYPE>4\n<XML>\n<?xml version=\"1.0\"?>\n{doc}\n</XML>\n</SEC-DOCUMENT>"


def run(spark, bodies, statuses=None):
    """Load the given accession -> body map; returns (combined rows, validation by accession, facts)."""
    rows, backlog = [], []
    for i, (acc, body) in enumerate(bodies.items()):
        status = (statuses or {}).get(acc, 200)
        rows.append((i, "0000000042", acc, "u", status, body, ACCEPTED))
        backlog.append(("0000000042", acc, "pending", ACCEPTED, ACCEPTED))
    responses = spark.createDataFrame(rows, ddl(FILING_RESPONSES))
    to_process = spark.createDataFrame(backlog, ddl(TO_PROCESS))
    ledger = spark.createDataFrame([], ddl(PROCESSED_FILINGS))
    parsed = parsed_filings(responses)
    facts = trades.filing_facts(trades.loadable_filings(unfinished_backlog(to_process, ledger), parsed))
    combined = trades.combine_trades(facts).collect()
    checked = {r.accession_number: r for r in validation.validate_filings(facts, RUN).collect()}
    return combined, checked, facts


def one(rows):
    assert len(rows) == 1, rows
    return rows[0]

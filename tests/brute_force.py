"""Plain-Python restatement of the parsing rules, used as an independent check.

Reads landed filing rows with pandas and parses each ownership document with
``xml.etree.ElementTree``; amounts use ``decimal.Decimal``.  Nothing here
touches Spark, so agreement with the Spark jobs is meaningful.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

THROTTLE = "Request Rate Threshold Exceeded"
_BARE_AMP = re.compile(r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)")
_OPEN = re.compile(r"<ownershipDocument[\s/>]")
_ELEMENT = re.compile(r"<ownershipDocument(?:[\s>].*?</ownershipDocument\s*>|\s*/>)", re.S)


def outcome(status: int, body: str | None) -> str:
    if status == 429 or (body is not None and THROTTLE in body):
        return "throttled"
    if 500 <= status <= 599:
        return "server_error"
    if status >= 400:
        return "client_error"
    return "ok"


def latest_ok(filings: pd.DataFrame) -> pd.DataFrame:
    ok = filings[[outcome(s, b) == "ok" and b is not None for s, b in zip(filings.status, filings.body)]]
    ok = ok.sort_values(["accession_number", "fetched_at", "fetch_id"])
    return ok.drop_duplicates("accession_number", keep="first")


def parse(body: str):
    """(has_document, well_formed, root or None)."""
    m = _OPEN.search(body)
    if not m:
        return False, None, None
    whole = _ELEMENT.search(body)
    text = whole.group(0) if whole else body[m.start():]
    text = _BARE_AMP.sub("&amp;", text)
    try:
        return True, True, ET.fromstring(text)
    except ET.ParseError:
        return True, False, None


def text_of(e) -> str | None:
    return None if e is None else (e.text or "")


def leaf(e) -> str | None:
    if e is None:
        return None
    v = e.find("value")
    return (v.text or "") if v is not None else (e.text or "")


def header(root):
    ticker = text_of(root.find("issuer/issuerTradingSymbol"))
    owners = root.findall("reportingOwner")
    name = text_of(owners[0].find("reportingOwnerId/rptOwnerName")) if owners else None
    return ticker, name


def roles(root):
    owners = root.findall("reportingOwner")
    rel = owners[0].find("reportingOwnerRelationship") if owners else None

    def flag(tag):
        e = rel.find(tag) if rel is not None else None
        return e is not None and (e.text or "").lower() in ("true", "1")

    officer, director, ten = flag("isOfficer"), flag("isDirector"), flag("isTenPercentOwner")
    parts = []
    if officer:
        t = rel.find("officerTitle")
        title = (t.text or "") if t is not None else "See Remarks"
        remarks = root.find("remarks")
        if "See Remarks" in title and remarks is not None:
            title = remarks.text or ""
        parts.append(title)
    if director:
        parts.append("Director")
    if ten:
        parts.append("10% Owner")
    return (", ".join(parts) if parts else "No Title"), officer, director, ten


def lines(root):
    out = []
    txs = root.findall("nonDerivativeTable/nonDerivativeTransaction") + root.findall(
        "derivativeTable/derivativeTransaction"
    )
    for no, t in enumerate(txs):
        date_text = leaf(t.find("transactionDate"))
        if date_text is None or date_text == "":
            trade_date = None
        else:
            m = re.match(r"^(\d{4}-\d{2}-\d{2})", date_text)
            try:
                trade_date = pd.Timestamp(m.group(1)).date() if m else None
            except ValueError:
                trade_date = None
            if trade_date is None:
                continue
        code = t.find("transactionCoding/transactionCode")
        trade_type = (code.text or "") if code is not None else ""
        x = leaf(t.find("transactionAmounts/transactionAcquiredDisposedCode")) or ""
        shares_text = leaf(t.find("transactionAmounts/transactionShares"))
        shares = int(shares_text) if shares_text is not None and re.fullmatch(r"[+-]?[0-9]+", shares_text) else 0
        price_text = leaf(t.find("transactionAmounts/transactionPricePerShare"))
        try:
            price = Decimal(price_text.strip()).quantize(Decimal("0.000001"), ROUND_HALF_UP) if price_text else Decimal(0)
        except InvalidOperation:
            price = Decimal(0)
        sign = -1 if x == "D" else 1
        out.append(dict(line_no=no, trade_date=trade_date, trade_type=trade_type, x=x, qty=sign * shares,
                        value=sign * shares * price, price=price))
    return out


def cents(num: Decimal, den: Decimal) -> Decimal:
    return (abs(num) / abs(den)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def combine(filing_lines):
    groups = {}
    for ln in filing_lines:
        if ln["trade_date"] is None:
            continue
        groups.setdefault((ln["x"], ln["trade_date"], ln["trade_type"]), []).append(ln)
    out = []
    for (x, d, tt), ls in groups.items():
        q = sum(ln["qty"] for ln in ls)
        v = sum((ln["value"] for ln in ls), Decimal(0))
        price = cents(v, Decimal(q)) if q != 0 else cents(sum((ln["price"] for ln in ls), Decimal(0)), Decimal(len(ls)))
        out.append(dict(x=x, trade_date=d, trade_type=tt, qty=q,
                        value=v.quantize(Decimal("0.01"), ROUND_HALF_UP), price=price))
    return out


def counts(root):
    return (
        len(root.findall("reportingOwner")),
        len(root.findall("nonDerivativeTable/nonDerivativeTransaction")),
        len(root.findall("derivativeTable/derivativeTransaction")),
    )


def raw_lines(root):
    """Every transaction with its verbatim leaf texts, numbered before drops."""
    txs = [(False, t) for t in root.findall("nonDerivativeTable/nonDerivativeTransaction")]
    txs += [(True, t) for t in root.findall("derivativeTable/derivativeTransaction")]
    out = []
    for no, (derivative, t) in enumerate(txs):
        out.append(dict(
            line_no=no,
            is_derivative=derivative,
            date_text=leaf(t.find("transactionDate")),
            shares_text=leaf(t.find("transactionAmounts/transactionShares")),
        ))
    return out


def date_of(text):
    m = re.match(r"^(\d{4}-\d{2}-\d{2})", text or "")
    if not m:
        return None
    try:
        return pd.Timestamp(m.group(1)).date()
    except ValueError:
        return None


def other_owner_names(root):
    names = []
    for o in root.findall("reportingOwner")[1:]:
        e = o.find("reportingOwnerId/rptOwnerName")
        if e is not None:
            names.append(e.text or "")
    return names


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
ATOM = "{http://www.w3.org/2005/Atom}"


def iso_instant(text):
    if text is None or not ISO.match(text):
        return None
    try:
        ts = pd.Timestamp(text)
    except ValueError:
        return None
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime()


def feed_refs(feed: pd.DataFrame):
    """(fetch_id, entry_pos, cik, accession, acceptance) from ok feed pages."""
    out = []
    for r in feed.itertuples():
        if outcome(r.status, r.body) != "ok" or r.body is None:
            continue
        try:
            root = ET.fromstring(r.body.encode("latin-1", errors="replace"))
        except ET.ParseError:
            continue
        for pos, entry in enumerate(root.findall(f"{ATOM}entry")):
            links = [link for link in entry.findall(f"{ATOM}link") if link.get("rel") == "alternate"]
            updated = entry.find(f"{ATOM}updated")
            if not links or updated is None or links[0].get("href") is None:
                continue
            parts = links[0].get("href").split("/")
            if "data" not in parts:
                continue
            i = parts.index("data")
            if len(parts) < i + 3:
                continue
            cik = parts[i + 1].zfill(10)
            acc = parts[i + 2]
            acc = acc[:10] + "-" + acc[10:12] + "-" + acc[12:]
            when = iso_instant(updated.text or "")
            if when is None:
                continue
            out.append((r.fetch_id, pos, cik, acc, when))
    return out


def envelope(body: str):
    if "<ACCEPTANCE-DATETIME>" not in body:
        return None
    return re.search(r"<ACCEPTANCE-DATETIME>\s*([0-9]*)", body).group(1)


def filing_time(body: str, root, acceptance):
    """(envelope, filing_datetime, time_valid) with envelope times read in UTC."""
    env = envelope(body)
    if env is not None:
        if len(env) != 14:
            return env, None, False
        try:
            return env, dt.datetime.strptime(env, "%Y%m%d%H%M%S"), True
        except ValueError:
            return env, None, False
    fd = root.find("filingDate") if root is not None else None
    if fd is not None:
        text = fd.text or ""
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            try:
                return None, pd.Timestamp(text).to_pydatetime(), True
            except ValueError:
                pass
        return None, None, False
    return None, acceptance, True


def outcome_of(root, well_formed, has_document, trades):
    """Validation outcome and reasons from combined trades (unconformed)."""
    reasons = set()
    if has_document and not well_formed:
        reasons.add("malformed_xml")
    for t in trades:
        if t["x"][:1] not in ("D", "A", ""):
            reasons.add("x_code")
        if t["ticker"] is not None and len(t["ticker"]) > 16:
            reasons.add("ticker_length")
        if abs(t["price"]) >= 10**12:
            reasons.add("price_range")
        if abs(t["value"]) >= 10**16:
            reasons.add("value_range")
        if not -(2**63) <= t["qty"] < 2**63:
            reasons.add("qty_range")
    if reasons:
        return "rejected", sorted(reasons)
    return ("loaded" if trades else "empty"), []

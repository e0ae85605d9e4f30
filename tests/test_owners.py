"""Positions and groups of reporting owners against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

import brute_force as bf
from insiderlake.functions.ownership import position_lines
from insiderlake.operators.owners import least_reachable
from insiderlake.plans import owners


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def documents(folder):
    """(accession, text, root element) of every well-formed filing and amendment."""
    texts = pd.concat([pd.read_parquet(os.path.join(folder, f"{name}_responses.parquet")) for name in ("filing", "amendment")])
    bodies = [(r.accession_number, re.sub(r' xmlns="[^"]*"', "", r.body)) for r in bf.latest_ok(texts).itertuples()]
    return [(accession, body, bf.parse(body)[2]) for accession, body in bodies if bf.parse(body)[1]]


def day(text: str | None) -> dt.date | None:
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def test_latest_positions(spark, folder, documents):
    found = {}
    for accession, body, root in documents:
        issuer, owner = (bf.text_of(root.find(path)) for path in ("issuer/issuerCik", "reportingOwner/reportingOwnerId/rptOwnerCik"))
        filed = re.search(r"FILED AS OF DATE:\s*([0-9]{8})", body)
        as_of = day(bf.text_of(root.find("periodOfReport")))
        lines = [e for table in root.findall("nonDerivativeTable") for e in table if e.tag in ("nonDerivativeTransaction", "nonDerivativeHolding")]
        for i, line in enumerate(lines):
            shares = (bf.leaf(line.find("postTransactionAmounts/sharesOwnedFollowingTransaction")) or "").strip()
            if issuer and owner and re.fullmatch(r"[0-9]+(\.[0-9]+)?", shares):
                leaves = [bf.leaf(line.find(p)) or "" for p in ("securityTitle", "ownershipNature/directOrIndirectOwnership", "ownershipNature/natureOfOwnership")]
                order = (as_of or dt.date.min, filed[1] if filed else "", accession, i)
                row = (Decimal(shares).quantize(Decimal("0.000001"), ROUND_HALF_UP), as_of, accession, bf.text_of(root.find("reportingOwner/reportingOwnerId/rptOwnerName")))
                key = (issuer, owner, *leaves)
                found[key] = max(found.get(key, (order, row)), (order, row), key=lambda r: r[0])
    got = owners.insider_positions(spark, folder).collect()
    assert len(got) == len(found) > 0 and {tuple(r)[:5]: tuple(r)[5:] for r in got} == {key: row for key, (_, row) in found.items()}


def test_lines_keep_their_order(spark):
    # Made-up lines: a holding between two transactions, an empty element, and one after the table's end.
    def line(kind: str, title: str) -> str:
        return f"<nonDerivative{kind} a='1'><securityTitle><value>{title}</value></securityTitle></nonDerivative{kind} >"

    table = line("Transaction", "a") + line("Holding", "b") + "<nonDerivativeHolding/>" + line("Transaction", "c")
    body = f"<XML><ownershipDocument><nonDerivativeTable>{table}</nonDerivativeTable><nonDerivativeTable/><nonDerivativeTable>{line('Holding', 'd')}</nonDerivativeTable></ownershipDocument></XML>"
    rows = spark.createDataFrame([(body,), ("no document",)], "body string").select(position_lines("body").alias("p")).collect()
    assert [p.securityTitle.value for p in rows[0].p] == ["a", "b", "c", "d"] and rows[1].p is None


def groups_of(sets: list[set]) -> dict[str, str]:
    """The least member of each member's group, by merging sets that overlap."""
    merged: list[set] = []
    for new in sets:
        apart = [old for old in merged if not old & new]
        merged = apart + [set(new).union(*[old for old in merged if old & new])]
    return {member: min(group) for group in merged for member in group}


def test_groups_of_filers(spark, folder, documents):
    filings = []
    for _, _, root in documents:
        ciks = {(e.text or "").strip().zfill(10) for e in root.findall("reportingOwner/reportingOwnerId/rptOwnerCik") if (e.text or "").strip()}
        if len(ciks) > 1:
            filings.append(ciks)
    least, joint, size = groups_of(filings), defaultdict(int), defaultdict(int)
    for ciks in filings:
        joint[least[min(ciks)]] += 1
    for group in least.values():
        size[group] += 1
    got = owners.filer_groups(spark, folder).collect()
    assert len(got) == len(least) > 0 and {tuple(r) for r in got} == {(cik, group, size[group], joint[group]) for cik, group in least.items()}


def test_long_chains_make_one_group(spark):
    rng = random.Random(2)
    nodes = [f"{i:03}" for i in rng.sample(range(900), 300)]
    pairs = [set(pair) for chain in (nodes[:100], nodes[100:]) for pair in zip(chain, chain[1:])]
    links = spark.createDataFrame([(max(p), min(p)) for p in pairs], "owner string, least string")
    assert {r.owner_cik: r.group_cik for r in least_reachable(links).collect()} == groups_of(pairs)

"""Physical-plan checks: no Python evaluation, one XML parse, pruned scans."""

from __future__ import annotations

import re

import pytest

from insiderlake.plans import companies, discovery, parsing, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    parsing.combine_trades,
    parsing.transaction_lines,
    parsing.filing_documents,
    discovery.submission_filings,
    discovery.feed_filings,
    companies.ticker_to_cik,
    reports.insider_net_flow,
    reports.trades_to_json,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_one_xml_parse_per_document(spark, sf0001):
    df = parsing.combine_trades(spark, sf0001)
    assert plan_text(df).count("from_xml(") == 1


def test_payload_scan_reads_only_needed_columns(spark, sf0001):
    df = parsing.filing_header(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "url" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_combining_reuses_the_accession_exchange(spark, sf0001):
    # Lines are grouped by accession plus trade key; the exchange that picked
    # one payload per accession already clusters them, so no exchange on the
    # trade key appears.
    text = plan_text(parsing.combine_trades(spark, sf0001))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert any(k.startswith("accession_number#") for k in keys)
    assert not any("trade_type#" in k or "trade_date#" in k for k in keys)


def test_directory_lookups_are_broadcast_after_a_count(spark, sf0001):
    # The directory lookup is counted against a row bound and then broadcast,
    # so the trades side is never shuffled for the ticker join.
    text = plan_text(companies.trades_issuer_cik(spark, sf0001))
    assert "BroadcastHashJoin" in text
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert not any(k.startswith("_ticker_key#") for k in keys)


def shuffled_columns(plan) -> set[str]:
    """Names of all columns that the plan shuffles."""
    found = set()
    if plan.nodeName() == "Exchange":
        found = {plan.output().apply(i).name() for i in range(plan.output().size())}
    return found.union(*(shuffled_columns(plan.children().apply(i)) for i in range(plan.children().size())))


@pytest.mark.parametrize("query", [parsing.combine_trades, parsing.validate_filings], ids=lambda q: q.__name__)
def test_payloads_are_parsed_where_they_are_read(spark, sf0001, query):
    # As with a backlog too large to broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        columns = shuffled_columns(query(spark, sf0001)._jdf.queryExecution().executedPlan())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "accession_number" in columns and "body" not in columns

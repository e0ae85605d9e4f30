"""What load and discovery runs report agrees with a plain-Python restatement."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from filing_text import RUN
from insiderlake.operators import backlog
from insiderlake.plans import companies, discovery, load, parsing
from insiderlake.plans.common import tables


def landed(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def outcomes(spark, sf001) -> dict[str, tuple[str, int]]:
    """Outcome and written trades of every queued filing."""
    done = set(landed(sf001, "processed_filings").accession_number)
    bodies = dict(bf.latest_ok(landed(sf001, "filing_responses"))[["accession_number", "body"]].itertuples(index=False))
    times = {r.accession_number: r.time_valid for r in parsing.filing_timestamps(spark, sf001).collect()}
    found = {}
    for accession in set(landed(sf001, "to_process").accession_number):
        if accession in done:
            found[accession] = ("already_done", 0)
        elif accession not in bodies:
            found[accession] = ("no_payload", 0)
        else:
            has_document, well_formed, root = bf.parse(bodies[accession])
            trades = []
            if well_formed and times[accession] and None not in bf.header(root):
                trades = [dict(t, ticker=bf.header(root)[0]) for t in bf.combine(bf.lines(root))]
            outcome = bf.outcome_of(root, well_formed, has_document, trades)[0]
            found[accession] = (outcome, len(trades) if outcome == "loaded" else 0)
    return found


def test_load_outcomes_and_totals(spark, sf001, outcomes):
    got = {r.accession_number: (r.outcome, r.n_trades) for r in load.load_idempotent(spark, sf001, RUN).collect()}
    assert got == outcomes
    filings, trades = Counter(), Counter()
    for outcome, n in outcomes.values():
        filings[outcome] += 1
        trades[outcome] += n
    assert {r.outcome: (r.filings, r.trades) for r in load.load_stats(spark, sf001, RUN).collect()} == {
        outcome: (filings[outcome], trades[outcome]) for outcome in filings}


def test_ledger_after_a_load(spark, sf001, outcomes):
    added = {accession for accession, (outcome, _) in outcomes.items() if outcome in ("loaded", "empty")}
    ledger = load.load_ledger(spark, sf001, RUN).collect()
    assert sorted(r.accession_number for r in ledger) == sorted(added)
    assert {r.processed_at for r in ledger} == {RUN.replace(tzinfo=None)}
    before = landed(sf001, "processed_filings").groupby("accession_number").processed_at.min()
    want = {a: t.to_pydatetime().replace(tzinfo=None) for a, t in before.items()} | {a: RUN.replace(tzinfo=None) for a in added}
    assert {r.accession_number: r.processed_at for r in load.ledger_upsert(spark, sf001, RUN).collect()} == want


def test_rejections_name_every_reason_of_a_filing(spark, sf001):
    reasons = {(r.accession_number, reason) for r in parsing.validate_filings(spark, sf001).collect() if r.outcome == "rejected" for reason in r.reasons}
    rejected = parsing.filing_rejections(spark, sf001).collect()
    assert sorted((r.accession_number, r.reason) for r in rejected) == sorted(reasons)


def test_discovery_run_stores_its_report(spark, sf001):
    run = discovery.run_discovery(spark, sf001, RUN)
    want = Counter()
    for kind, name in (("directory", "directory_responses"), ("submissions", "submission_responses")):
        for r in landed(sf001, name).drop_duplicates("fetch_id").itertuples():
            want[kind, bf.outcome(r.status, r.body)] += 1
    assert {(r.kind, r.outcome): r.responses for r in run.report("triage").collect()} == want
    totals = run.report("totals").first()
    assert totals.ciks == companies.company_ciks(spark, sf001).count() == run.report("stats").count()
    assert totals.added == run.added == run.rows().count() > 0
    assert totals.found == discovery.discovery_totals(spark, sf001).first().found


def test_failed_directory_shows_in_the_report(spark, sf0001, tmp_path):
    t = tables(spark, sf0001)
    for name in os.listdir(sf0001):
        if name != "directory_responses.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    t.directory_responses.withColumn("status", F.lit(503)).write.parquet(str(tmp_path / "directory_responses.parquet"))
    run = discovery.run_discovery(spark, str(tmp_path), RUN)
    assert run.added == 0
    assert {r.outcome for r in run.report("triage").where("kind = 'directory'").collect()} <= {"server_error", "throttled"}
    assert tuple(run.report("totals").first()) == (0, 0, 0)


@pytest.mark.parametrize("n", [1, 7, 1000])
def test_drain_rounds_take_the_oldest_first(spark, n):
    # Made-up backlog with many equal times over several partitions.
    queued = spark.range(0, 100, numPartitions=5).selectExpr("cast(pmod(id * 37, 101) as string) as accession_number", "id % 3 as created_at")
    ranked = sorted((r.created_at, r.accession_number) for r in queued.collect())
    got = {r.accession_number: r.round for r in backlog.drain_rounds(queued, n).collect()}
    assert got == {accession: i // n for i, (_, accession) in enumerate(ranked)}
    assert backlog.drain_rounds(queued.limit(0), n).isEmpty()

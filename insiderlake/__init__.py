"""insiderlake: Form 4 insider-trade ingestion as Spark DataFrame jobs.

Landed EDGAR responses (company directory, submission histories, the current
feed and full filing texts) are turned into filing references, a backlog of
unfinished filings, parsed transaction lines, combined trades and an
idempotently written trades table with its ledger.

Layout:

* ``functions``  column expressions shared by every job (outcomes, CIK padding,
  timestamp rules, exact cent rounding, ownership-document parsing).
* ``sources``    declared-schema readers for the landed tables and the parsers
  that turn payload text into rows.
* ``operators``  DataFrame -> DataFrame steps: lookups, backlog, parsing,
  combining, validation, analytics and JSON interchange.
* ``plans``      whole jobs over a folder of tables, including the writing
  ones (load, discovery, backfill) and their store layout.
* ``streaming``  Structured Streaming versions of the load and discovery jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside the plan modules computes the same rows as
the query function of that name, straight from the landed tables registered
as views under their names.  Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files("insiderlake.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

"""Expected-result SQL of the queries, one ``<query>.sql`` file each, written for DuckDB.

Each file states in plain SQL what its query returns over the raw ledger
tables (registered as views under their own names); the test suite compares
the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to expected-result SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

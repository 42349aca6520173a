"""Check SQL for the reports whose result plain SQL can state.

Each ``<report>.sql`` file computes the same rows as the report's Spark job,
written the straightforward way (join first, rank over the joined rows, global
windows) over views named like the raw tables. The tests run it in DuckDB and
compare it with the Spark job; it is a check of the Spark plans, not a second
implementation to run at scale.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name to its check SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""Plain SQL statements of what some queries return, kept beside the queries they describe.

Each ``sql/<query>.sql`` file is a DuckDB statement over the query's input
tables (as views named after the tables) that returns the query's rows.  The
test suite compares every query that has one with its statement.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the package."""
    folder = resources.files("keygraph.plans") / "sql"
    found = {}
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            found[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(found.items()))

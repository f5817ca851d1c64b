"""Reference SQL of the queries, as DuckDB SQL over the raw tables.

Each file in ``sql/`` states in plain SQL what one query returns, reading the
raw tables as views under their own names. The tests run the Spark query and
its SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    folder = resources.files("starmart.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out

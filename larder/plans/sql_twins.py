"""SQL twins of the reports, for DuckDB over the same input tables.

Each ``sql/<name>.sql`` file states, in plain SQL over the raw tables, what
the query of that name returns. Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("larder.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }

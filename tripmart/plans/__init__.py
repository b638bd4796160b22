"""Whole jobs (bronze, silver, gold, refresh, backfill) and the named query catalog."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, if the library ships one.

    The SQL runs over the delivered tables registered as views under their
    table names; tests compare each query with it.
    """
    f = resources.files("tripmart.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files("tripmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))

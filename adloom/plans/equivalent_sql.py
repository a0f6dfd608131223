"""Equivalent SQL of the queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file holds DuckDB SQL over the line tables registered
as views under their table names; the tests compare every query with it.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def equivalent_sql(name: str) -> str:
    """The SQL file text for the query ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the queries that have an SQL file."""
    return sorted(n[: -len(".sql")] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))

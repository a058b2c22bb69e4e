"""Reference SQL of the jobs, one file per job, for checking results.

Each ``NAME.sql`` states in plain SQL (DuckDB dialect, raw tables registered
as views under their own names) what the job of the same name returns.  A
``{orders_base}`` or ``{requests_base}`` marker pulls in the shared CTEs of
the file of that name.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.endswith("_base"))


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    for base in ("orders_base", "requests_base", "cells_base", "applied_base", "orders_table_base"):
        marker = "{" + base + "}"
        if marker in text:
            text = text.replace(marker, (_DIR / f"{base}.sql").read_text().strip())
    return text

"""DuckDB reference SQL for the report queries.

Each ``sql/<query>.sql`` states in plain SQL what the query of that name
returns, over the source tables registered as views under their own names.
A file may include another as ``{{name}}``.  The shared row definitions ``basic_rows`` and ``silver_rows`` (the two
cleaning steps) are prepended as common table expressions where a query uses
them.  Used by the test suite to check the Spark plans independently.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_ROWS = ("basic_rows", "silver_rows")


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _expand(body: str, depth: int = 0) -> str:
    """Replace ``{{other}}`` with the text of ``other.sql`` (so a job can count a report's rows)."""
    if depth > 5:
        raise ValueError("reference SQL includes nest too deeply")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _expand(_read(m.group(1)), depth + 1), body)


def reference_sql(name: str) -> str:
    body = _expand(_read(name))
    used = [r for r in SHARED_ROWS if re.search(rf"\b{r}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{r} AS (\n{_read(r)}\n)" for r in used)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_ROWS)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}

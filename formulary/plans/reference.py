"""Reference SQL (DuckDB dialect) stating what selected queries return.

Each ``sql/<name>.sql`` file computes one query's result with direct joins
and correlated subqueries over the input tables registered as views under
their names, so it shares no plan with the Spark jobs it checks.  Shared
fragments live in ``sql/_*.sql`` and are spliced in by name.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = ("catalog_status", "envelopes", "box_match", "envelope_match")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str, reporting_date: dt.date) -> str:
    """The reference SQL of one query with fragments and parameters filled in."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    for fragment in FRAGMENTS:
        token = "{" + fragment + "}"
        if token in text:
            text = text.replace(token, _strip_comments((SQL_DIR / f"_{fragment}.sql").read_text()))
    return text.replace("{reporting_date}", reporting_date.isoformat())

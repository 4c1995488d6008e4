"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes the job's result over the source tables
registered as views under their names. Files starting with ',' continue the
shared ``_financials.sql`` definitions (clean films, financials, film_genres).
The test suite compares every job with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    base = (SQL_DIR / "_financials.sql").read_text()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        body = p.read_text().strip()
        if body.startswith("WITH") or p.stem in ("collection_summary", "discovery_coverage", "review_duplicate_audit"):
            out[p.stem] = body
        else:
            out[p.stem] = base.rstrip() + "\n" + (body if body.startswith(",") else body)
    return out

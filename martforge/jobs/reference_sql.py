"""Reference SQL for the jobs, written independently for DuckDB over the raw tables.

Each ``<job>.sql`` file beside the job modules states in plain SQL what the job of the
same name returns; files marked ``-- uses: cleaned_tables`` continue the common table
expressions of ``cleaned_tables.sql``. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
USES_CLEANED = "-- uses: cleaned_tables"

# Jobs whose result equals another job's reference SQL.
SAME_RESULT_AS = {"rebuild_after_stop": "build_star_schema"}


def reference_sql(name: str) -> str:
    """The full DuckDB statement for a job's result."""
    text = (HERE / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()
    if USES_CLEANED in text:
        text = (HERE / "cleaned_tables.sql").read_text() + "\n" + text
    return text


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "cleaned_tables")
    return sorted(names + list(SAME_RESULT_AS))

"""DuckDB statements that state what some reports return.

Each statement lives in ``sql/<report>.sql`` beside the plans and reads
the landed tables as views named after them. They serve as independent
checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

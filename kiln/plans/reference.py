"""Reference SQL for jobs whose result SQL can state.

Each ``sql/<name>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their own names.  Tests run both the Spark
job and its reference and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

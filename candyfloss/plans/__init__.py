"""Ready-made queries over a storage location.

Each public function takes ``(spark, location)`` (plus keyword parameters with
defaults), loads the tables it needs from ``location`` and returns a lazy
DataFrame.  Where a query's answer can also be stated in plain SQL, a ``.sql``
file of the same name sits next to its module; the tests run it with DuckDB over
the same Parquet files and compare.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a query, as kept beside the plans."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have a plain-SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))

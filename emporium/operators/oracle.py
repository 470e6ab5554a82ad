"""DuckDB statements that state what the models and checks return.

They are written independently of the Spark code and serve as its tests:
each statement runs over the raw tables registered under their own names.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def model_sql(model: str) -> str:
    """SQL returning one model, built on the shared model definitions."""
    return _read("models") + f"\nSELECT * FROM {model}\n"


def query_sql(name: str) -> str:
    """SQL of a query kept in its own file.  A file whose first line is
    ``-- uses models`` continues the shared model definitions (with more
    ``, name AS (...)`` expressions or the final ``SELECT``)."""
    body = _read(name)
    if body.startswith("-- uses models"):
        return _read("models") + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "models")

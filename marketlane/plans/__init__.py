"""Table-level jobs ``(spark, root) -> DataFrame`` over a folder of Parquet tables.

Beside the jobs, ``<job>.sql`` files state what several jobs return as DuckDB
SQL over the same tables (registered as views named after them); the tests
compare the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    if name == "rolling_features":
        from marketlane.plans.features import ROLLING_FEATURES_SQL
        return ROLLING_FEATURES_SQL
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(["rolling_features", *[p.stem for p in _HERE.glob("*.sql")]])

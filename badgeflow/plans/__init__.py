"""Runnable jobs: each reads the office tables from a folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
datasets. Where a job's result can be stated in SQL, a ``<job>.sql`` file beside
its code states it for DuckDB over the same tables; the tests compare both.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = [
    "badgeflow.plans.summary",
    "badgeflow.plans.report",
    "badgeflow.plans.intervals",
    "badgeflow.plans.quality",
    "badgeflow.plans.trends",
    "badgeflow.plans.landing",
    "badgeflow.plans.maintenance",
    "badgeflow.streaming",
]


def duckdb_statement(name: str) -> str | None:
    """The SQL statement of job ``name`` over tables registered under their names, if it has one."""
    for pkg in _SQL_PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    return None


def jobs_with_statements() -> list[str]:
    names = []
    for pkg in _SQL_PACKAGES:
        names += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(names)

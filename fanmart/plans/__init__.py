"""Query plans: ledger metrics, verification history, pricing, marts,
data-quality checks, reports and analytics.  Each `.sql` file beside the
code states the same result in plain SQL over the raw tables; the tests
compare the two."""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The plain-SQL statement of query `name`, written for DuckDB over the raw tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Names of the queries that have a plain-SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""SQL stating what each job returns, written for DuckDB over the stored tables.

Each ``NAME.sql`` states in plain SQL what the job of the same name returns
with its default parameters; the test suite runs it over the Parquet tables
(as views named ``store_orders``, ``stores``, ``products``,
``order_transactions`` and ``brand_rules``) and compares it with the Spark
plan.  Percentages use integer cents so that
rounding half up is exact in both engines.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    """Names of the jobs that have SQL stating their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def job_sql(name: str) -> str:
    """The SQL stating one job's result."""
    return (_HERE / f"{name}.sql").read_text()

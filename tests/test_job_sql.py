"""Each job with SQL stating its result returns exactly what that SQL returns in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from kirana.operators.sql import sql_names, job_sql
from kirana.plans import audit, building, loading, reports
from tests.compare import assert_same_rows

TABLES = ["store_orders", "stores", "products", "order_transactions", "brand_rules"]


def job(name):
    for module in (reports, audit, loading, building):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_job_sql(spark, sf001, duck, name):
    df = job(name)(spark, sf001)
    expected = duck.execute(job_sql(name)).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, rel=1e-9, abs_tol=1e-6)

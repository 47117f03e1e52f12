"""Plan checks: reports stay in the JVM, prune columns, push filters and never form cartesian products."""

from __future__ import annotations

import re

import pytest

from kirana.plans import reports

REPORTS = [
    n
    for n in dir(reports)
    if not n.startswith("_") and callable(getattr(reports, n)) and n not in ("sales_inputs", "unique_products", "valid_orders", "Dataset", "DataFrame", "SparkSession")
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert marker not in text, marker
    for schema in re.findall(r"store_orders\.parquet.*?ReadSchema: (struct<[^>]*>)", text, flags=re.S):
        assert "created_timestamp" not in schema


def test_order_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(reports.monthly_sales(spark, sf001))
    pushed = re.search(r"store_orders\.parquet.*?PushedFilters: \[([^\]]*)\]", text, flags=re.S).group(1)
    for f in ("GreaterThanOrEqual(quantity,1)", "GreaterThan(total_value,0.00)", "LessThanOrEqual(order_date,2025-12-31)"):
        assert f in pushed


def test_dimensions_are_broadcast_at_this_size(spark, sf001):
    text = plan_text(reports.order_value_by_type_category(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_per_type_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = reports.top_products_per_type(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_transaction_audit_scans_each_fact_once(spark, sf001):
    text = plan_text(reports.transaction_audit(spark, sf001))
    assert text.count("order_transactions.parquet") == 1 and text.count("store_orders.parquet") == 1
    assert "Join" not in text.replace("BroadcastHashJoin", "")


def test_the_audit_reads_the_orders_three_times_at_most(spark, sf0001):
    from kirana.operators import quality
    from kirana.sources.tables import Dataset

    d = Dataset(spark, sf0001)
    findings = quality.audit_findings(d.products, d.stores, d.store_orders, d.order_transactions, d.brand_rules)
    plan = findings._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "store_orders.parquet" in line]
    assert 1 <= len(scans) <= 3

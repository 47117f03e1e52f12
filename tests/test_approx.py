"""The sketch-based reports stay within their stated error bounds."""

from __future__ import annotations

from kirana.plans import loading, reports
from kirana.operators.base import valid_orders
from kirana.sources.tables import Dataset


def test_monthly_reach_within_five_percent(spark, sf001):
    approx = {r["month"]: r for r in loading.approx_monthly_reach(spark, sf001).collect()}
    exact = {r["month"]: r for r in reports.monthly_trend(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for m, e in exact.items():
        a = approx[m]
        assert a["orders"] == e["orders"]
        assert abs(a["approx_active_stores"] - e["active_stores"]) <= 0.05 * e["active_stores"]
        assert abs(a["approx_unique_products"] - e["unique_products"]) <= 0.05 * e["unique_products"]


def test_format_percentiles_within_rank_error(spark, sf001):
    d = Dataset(spark, sf001)
    lines = valid_orders(d.store_orders, d.stores).join(d.stores.select("store_id", "store_type", "cycle_days", "avg_sales_multiplier"), "store_id")
    keys = ("store_type", "cycle_days", "avg_sales_multiplier")
    values = {}
    for r in lines.select(*keys, "total_value").collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(r["total_value"])
    rows = loading.approx_format_percentiles(spark, sf001).collect()
    assert rows
    for r in rows:
        vals = sorted(values[tuple(r[k] for k in keys)])
        n = len(vals)
        assert r["total_orders"] == n
        for name, q in (("p25_order_value", 0.25), ("median_order_value", 0.5), ("p75_order_value", 0.75)):
            v = r[name]
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

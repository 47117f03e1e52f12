"""Edge cases of the sales reports on small made-up tables: ties, gaps, NULLs and bounds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kirana.operators import sales
from kirana.operators.base import unique_products, valid_orders
from tests.fixtures import order, orders_df, product, products_df, store, stores_df

D = Decimal


def test_store_type_rows_split_by_multiplier(spark):
    s = stores_df(spark, [store(1, mult="0.39"), store(2, mult="0.41")])
    o = orders_df(spark, [order(1, 1, value="5.00"), order(2, 2, value="7.00")])
    rows = sales.sales_by_store_type(o, s).collect()
    assert len(rows) == 2
    assert all(r["stddev_order_value"] is None for r in rows)
    assert [r["total_orders"] for r in rows] == [1, 1]


def test_format_quartiles_interpolate(spark):
    s = stores_df(spark, [store(1, "Mobile")])
    o = orders_df(spark, [order(i, 1, value=v) for i, v in enumerate(["1.01", "2.02", "4.00"], start=1)])
    r = sales.format_comparison(o, s).collect()[0]
    assert r["p25_order_value"] == pytest.approx(1.515)
    assert r["median_order_value"] == pytest.approx(2.02)
    assert r["p75_order_value"] == pytest.approx(3.01)
    assert r["store_count"] == 1 and r["total_orders"] == 3


def test_market_share_ties_share_a_rank(spark):
    p = products_df(spark, [product(1, brand="A"), product(2, brand="B"), product(3, brand="C")])
    o = orders_df(spark, [order(1, product_id=1, value="40.00"), order(2, product_id=2, value="40.00"), order(3, product_id=3, value="20.00")])
    rows = {r["brand"]: r for r in sales.brand_market_share(o, p).collect()}
    assert [rows[b]["category_market_share_pct"] for b in "ABC"] == [40.0, 40.0, 20.0]
    assert [rows[b]["rank_in_category"] for b in "ABC"] == [1, 1, 3]


def test_top_products_per_type_keeps_ties(spark):
    s = stores_df(spark, [store(1, "Large", 5, "1.00")])
    p = products_df(spark, [product(1, sku="X"), product(2, sku="Y"), product(3, sku="Z")])
    o = orders_df(spark, [order(1, 1, 1, value="40.00"), order(2, 1, 2, value="40.00"), order(3, 1, 3, value="20.00")])
    rows = sales.top_products_per_type(o, s, p, k=1).collect()
    assert sorted(r["sku"] for r in rows) == ["X", "Y"]
    assert {r["revenue_rank"] for r in rows} == {1}


def test_daily_volume_weekday(spark):
    o = orders_df(spark, [order(1, day=dt.date(2023, 6, 4)), order(2, day=dt.date(2023, 6, 7))])
    rows = sales.daily_volume(o).collect()
    assert rows[0]["day_of_week"] == 0 and rows[0]["day_name"] == "Sunday   "
    assert rows[1]["day_name"] == "Wednesday"


def test_price_ladder_units_and_ratio(spark):
    rows = [
        product(1, unit="ML", price="10.00"),
        product(2, unit="G", price="20.00"),
        product(3, unit="G", price="25.00"),
        product(4, unit=None, price="30.00"),
        product(5, unit="G", price="31.00"),
        product(6, psku="Blank", psku_code="B_1", unit=None, weight=None),
    ] + [product(10 + i, psku="Blank", psku_code="B_1", unit=None, weight=None, price="0.00") for i in range(5)]
    p = products_df(spark, rows)
    out = {r["psku_code"]: r for r in sales.family_price_ladder(p, min_variants=5).collect()}
    assert out["ACME_SN_CHIPS_0001"]["units_used"] == "G, ML"
    assert out["ACME_SN_CHIPS_0001"]["price_range_ratio"] == 3.1
    assert out["B_1"]["units_used"] is None
    assert out["B_1"]["price_range_ratio"] is None


def test_store_ranking_percentiles(spark):
    s = stores_df(spark, [store(1, "Large"), store(2, "Large"), store(3, "Large")])
    o = orders_df(spark, [order(1, 1, value="30.00"), order(2, 2, value="20.00"), order(3, 3, value="10.00")])
    rows = sales.store_ranking(o, s, n=2).collect()
    assert [r["store_id"] for r in rows] == [1, 2]
    assert [r["rank_within_type"] for r in rows] == [1, 2]
    assert [r["percentile_within_type"] for r in rows] == [100.0, 50.0]


def test_velocity_mean_gap(spark):
    p = products_df(spark, [product(1)])
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 7)]
    o = orders_df(spark, [order(i, day=d) for i, d in enumerate(days, start=1)])
    r = sales.product_velocity(o, p, min_orders=3).collect()[0]
    assert r["avg_days_between_orders"] == pytest.approx(3.0)


def test_growth_uses_previous_present_month(spark):
    p = products_df(spark, [product(1)])
    o = orders_df(spark, [order(1, day=dt.date(2024, 1, 5), value="100.00"), order(2, day=dt.date(2024, 3, 5), value="150.00")])
    rows = sales.category_growth(o, p).collect()
    assert rows[0]["prev_month_revenue"] is None and rows[0]["mom_growth_pct"] is None
    assert rows[1]["prev_month_revenue"] == D("100.00") and rows[1]["mom_growth_pct"] == 50.0


def test_growth_rounds_negative_halves_away_from_zero(spark):
    p = products_df(spark, [product(1)])
    o = orders_df(spark, [order(1, day=dt.date(2024, 1, 5), value="800.00"), order(2, day=dt.date(2024, 2, 5), value="799.90")])
    rows = sales.category_growth(o, p).collect()
    assert rows[1]["mom_growth_pct"] == -0.01


def test_price_segment_edges(spark):
    o = orders_df(spark, [order(1, value="49.99"), order(2, value="50.00"), order(3, value="2000.00")])
    rows = sales.price_segments(o).collect()
    assert [r["price_segment"] for r in rows] == ["₹0-50", "₹50-100", "₹2000+"]
    assert sum(r["order_pct"] for r in rows) == pytest.approx(100.0, abs=0.02)


def test_affinity_counts_every_basket(spark):
    p = products_df(spark, [product(1, category="A"), product(2, category="B")])
    day = dt.date(2024, 1, 1)
    o = orders_df(
        spark,
        [
            order(1, 1, 1, day),
            order(2, 1, 1, day),
            order(3, 1, 2, day),
            order(4, 2, 1, day),
            order(5, 3, 99, day),
        ],
    )
    rows = sales.category_affinity(o, p).collect()
    assert [(r["category_1"], r["category_2"], r["co_occurrence_count"], r["co_occurrence_pct"]) for r in rows] == [
        ("A", "B", 1, 33.33)
    ]


def test_profile_date_span(spark):
    from tests.fixtures import transactions_df

    o = orders_df(spark, [order(1, day=dt.date(2023, 6, 1)), order(2, day=dt.date(2025, 12, 31))])
    s = stores_df(spark, [store(1)])
    p = products_df(spark, [product(1)])
    t = transactions_df(spark, [])
    rows = {r["table_name"]: r for r in sales.dataset_profile(p, s, o, t).collect()}
    assert rows["orders"]["date_range_days"] == 945
    assert rows["stores"]["min_price"] is None
    assert rows["transactions"]["total_rows"] == 0


def test_valid_orders_rules_and_copies(spark):
    s = stores_df(spark, [store(1)])
    rows = [
        order(1),
        order(1),
        order(2, quantity=0),
        order(3, value="0.00"),
        order(4, day=dt.date(2026, 1, 1)),
        order(5, store_id=9),
        order(6, quantity=None),
        order(7, product_id=12345),
    ]
    kept = sorted(r["order_id"] for r in valid_orders(orders_df(spark, rows), s).collect())
    assert kept == [1, 7]


def test_unique_products_keeps_one_row_per_id(spark):
    p = products_df(spark, [product(1), product(1), product(2)])
    assert unique_products(p).count() == 2


def test_transaction_audit_counts(spark):
    from tests.fixtures import transaction, transactions_df

    o = orders_df(spark, [order(1), order(2), order(3)])
    t = transactions_df(
        spark,
        [transaction(1, 1), transaction(2, 1), transaction(3, 2), transaction(4, 3), transaction(5, 3), transaction(6, 3), transaction(7, 42)],
    )
    r = sales.transaction_audit(o, t).collect()[0]
    assert (r["orders"], r["transactions"], r["orders_short"], r["orders_over"], r["orphan_transactions"]) == (3, 6, 1, 1, 1)
    assert r["ratio"] == 2.0


@pytest.mark.parametrize("small_group", [0, 100_000])
def test_selected_quartiles_equal_sorted_ones(spark, monkeypatch, small_group):
    """Brackets of the sketch and whole small groups both give the exact percentiles."""
    import random

    import numpy as np
    from pyspark.sql import functions as F

    monkeypatch.setattr(sales, "SMALL_GROUP", small_group)
    monkeypatch.setattr(sales, "BRACKET", 0.01)
    rng = random.Random(11)
    rows = [(g, D(str(round(rng.choice([rng.uniform(1, 5000), 7.5]), 2)))) for g, size in (("b", 400), ("c", 9970)) for _ in range(size)]
    rows += [("a", D("3.25"))] * (small_group > 0)
    lines = spark.createDataFrame(rows, "g string, v decimal(12,2)").repartition(7)
    told = lines.join(lines.groupBy("g").agg(F.count("*").alias("_n"), sales.quantile_brackets("v").alias("_brackets")), "g")
    got = {r["g"]: r for r in sales.select_quantiles(told, ["g"], "v", sales.QUARTILES, F.sum("v").alias("whole")).collect()}
    for g in {k for k, _ in rows}:
        values = [v for k, v in rows if k == g]
        assert got[g]["whole"] == sum(values)
        for name, q in sales.QUARTILES:
            assert got[g][name] == pytest.approx(float(np.percentile(np.array(values, float), q * 100)), rel=1e-12)


def test_reports_share_totals_by_product_and_store(spark):
    s = stores_df(spark, [store(1, "Mobile"), store(2, "Large", 5, "1.00"), store(3, "Mobile")])
    alike = {"sku": "X", "sku_code": "X1", "psku": "F", "psku_code": "F1"}
    p = products_df(spark, [product(1, brand=None, **alike), product(2, brand=None, **alike), product(3, brand="B", sku="Y"), product(4, brand="C")])
    sold = [(1, 1), (2, 1), (1, 2), (1, 1), (3, 3), (2, 3), (2, 9)]
    o = orders_df(spark, [order(i, store_id, product_id, value=f"{i}.10") for i, (store_id, product_id) in enumerate(sold, start=1)])
    totals = sales.product_store_totals(o)
    by_brand = {r["brand"]: r for r in sales.brand_category_performance(totals, p).collect()}
    assert {b: (r["psku_count"], r["sku_count"], r["orders"], r["store_reach"]) for b, r in by_brand.items()} == {None: (1, 1, 4, 2), "B": (1, 1, 2, 2)}
    top = {r["sku"]: r for r in sales.top_skus(totals, p).collect()}
    assert {k: (r["revenue"], r["order_count"], r["store_penetration"]) for k, r in top.items()} == {"X": (D("10.40"), 4, 2), "Y": (D("11.20"), 2, 2)}
    for report, dimensions in [
        (sales.top_skus, [p]), (sales.family_performance, [p]), (sales.brand_category_performance, [p]), (sales.store_ranking, [s]),
        (sales.category_penetration, [s, p]), (sales.regional_performance, [s, p]), (sales.top_products_per_type, [s, p]),
    ]:
        assert report(totals, *dimensions).collect() == report(o, *dimensions).collect(), report.__name__

"""Planning reports and repairs on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kirana.operators import assortment, repair
from kirana.plans import building, planning
from kirana.schema import BRAND_RULES
from tests.fixtures import order, orders_df, product, products_df, store, stores_df, transaction, transactions_df

LATE = dt.date(2025, 8, 1)


def test_cube_has_every_subtotal(spark):
    s = stores_df(spark, [store(1, "Large"), store(2, "Mobile", region=None)])
    p = products_df(spark, [product(1), product(2, "Health")])
    o = orders_df(spark, [order(1), order(2, store_id=2, quantity=3), order(3, store_id=2, product_id=2), order(4, product_id=9)])
    cube = {(r.split_by, r.region, r.store_type, r.category): r[5:] for r in assortment.sales_cube(o, s, p).collect()}
    assert len({k[0] for k in cube}) == 16
    assert cube["", None, None, None] == (3, D("30.00"), 5, 2, 2)
    assert cube["region", None, None, None] == (2, D("20.00"), 4, 1, 2)
    assert cube["store_type,category", None, "Mobile", "Health"] == (1, D("10.00"), 1, 1, 1)
    assert assortment.sales_cube(o.limit(0), s, p).count() == 0


def test_gap_at_exactly_half_of_the_format(spark):
    s = stores_df(spark, [store(i, "Large") for i in range(1, 5)])
    sold = [(1, 1), (2, 1), (1, 2), (2, 2), (3, 2), (4, 2), (3, 3)]
    o = orders_df(spark, [order(i, a, b, LATE) for i, (a, b) in enumerate(sold)] + [order(99, 3, 1, dt.date(2025, 6, 30))])
    gaps = assortment.assortment_gaps(o, s, products_df(spark, [product(i) for i in (1, 2, 3)])).collect()
    assert sorted(map(tuple, gaps)) == [(3, 1, "Large", 2, 0.5, 10.0), (4, 1, "Large", 2, 0.5, 10.0)]


def test_product_classes(spark):
    p = products_df(spark, [product(i) for i in (1, 2, 3, 4)] + [product(5, "Health")])
    months = [dt.date(2023 + (m + 5) // 12, (m + 5) % 12 + 1, 3) for m in range(31)]
    o = orders_df(spark, [order(1, value="80"), order(2, product_id=2, value="15"), order(3, product_id=3, value="5")] + [order(10 + i, product_id=5, day=d) for i, d in enumerate(months)])
    got = {r.product_id: (r.revenue_class, r.variation, r.demand_class) for r in assortment.classify_products(o, p).collect()}
    once = round(30**0.5, 6)
    assert got == {1: ("A", once, "Z"), 2: ("B", once, "Z"), 3: ("C", once, "Z"), 4: ("C", None, "Z"), 5: ("A", 0.0, "X")}


def test_forecast_does_not_see_its_month(spark):
    p = products_df(spark, [product(1)])
    past = [order(m, day=dt.date(2025, m, 5), quantity=m % 2 * 2 + 1) for m in range(1, 12)]
    one, two = (assortment.demand_forecast(orders_df(spark, past + [order(50, day=dt.date(2025, 12, 1), quantity=q)]), p).first() for q in (1, 70))
    assert one.forecast_units == two.forecast_units == pytest.approx(2, abs=0.5)
    assert (one.actual_units, two.actual_units, one.last_units) == (1, 70, 3)


def test_catalog_repair(spark):
    rules = spark.createDataFrame([("Crème Valley", ["Snacks"], [], "")], BRAND_RULES)
    rows = [product(1, " snacks", "CrÃ¨me Valley"), product(2, "Snacks", None), product(3, "Toys", None, psku_code="X"), product(4, "Toys", "Other", psku_code="Y")]
    got = repair.repair_catalog(products_df(spark, rows), rules)
    assert {r.product_id: (r.category, r.brand, r.category_repaired, r.brand_repaired) for r in got.collect()} == {
        1: ("Snacks", "Crème Valley", True, True),
        2: ("Snacks", "Crème Valley", False, True),
        3: ("Toys", None, False, False),
        4: ("Toys", "Other", False, False),
    }
    assert repair.repair_catalog(got.drop("category_repaired", "brand_repaired"), rules).where("category_repaired or brand_repaired").count() == 0


def test_transaction_repair(spark):
    o = orders_df(spark, [order(1), order(2), order(3)])
    t = transactions_df(spark, [transaction(i, 1) for i in (5, 4, 3)] + [transaction(6, 2, unit=None), transaction(7, 2, quantity=2), transaction(9, 8)])
    kept = repair.kept_transactions(o, t)
    assert sorted((r.transaction_id, r.action) for r in kept.collect()) == [(3, "kept"), (4, "kept"), (6, "corrected")]
    added = repair.added_transactions(o, kept, 10).collect()
    assert sorted((r.transaction_id, r.order_id) for r in added) == [(10, 2), (11, 3), (12, 3)]
    whole = kept.drop("action").unionByName(spark.createDataFrame(added, kept.schema).drop("action"))
    assert {r.action for r in repair.kept_transactions(o, whole).collect()} == {"kept"}


def test_transactions_reach_their_orders_in_one_shuffle(spark):
    o = orders_df(spark, [order(1), order(2)])
    t = transactions_df(spark, [transaction(1, 1), transaction(1, 1), transaction(2, 1), transaction(3, 1), transaction(2, 2), transaction(4, 8)])
    plan = repair.kept_transactions(o, t)._jdf.queryExecution().executedPlan().toString()
    # One for the transactions and one for the orders.
    assert plan.count("Exchange hashpartitioning") == 2
    judged = repair.judged_transactions(o, t).collect()
    assert sorted((r.transaction_id, r.order_id) for r in judged if r.action) == [(1, 1), (2, 1)]
    assert sorted((r.transaction_id, r.reason[:7]) for r in judged if r.reason) == [(1, "differs"), (2, "differs"), (3, "differs"), (4, "no vali")]


def test_forbidden_brands_stop_a_catalog_build(spark, data_dir, scratch):
    from kirana.sources.tables import Dataset

    d = Dataset(spark, f"{data_dir}/sf0.001")
    with pytest.raises(building.BrandRuleViolation, match=r"^\d+ products"):
        building.build_catalog_table(d.family_templates, d.filler_specs, d.brand_rules.limit(0), f"{scratch}/catalog")


def test_next_month_covers_stores_first_seen_in_the_held_out_one(spark, scratch):
    orders = [order(1, 1, day=dt.date(2025, 11, 3)), order(2, 2, day=dt.date(2025, 12, 4), quantity=6)]
    orders_df(spark, orders).write.parquet(f"{scratch}/store_orders.parquet")
    stores_df(spark, [store(1), store(2)]).write.parquet(f"{scratch}/stores.parquet")
    products_df(spark, [product(1)]).write.parquet(f"{scratch}/products.parquet")
    trial = planning.forecast_store_demand(spark, scratch, target=f"{scratch}/out")
    assert [r.store_id for r in trial.collect()] == [1]
    assert {r.store_id for r in spark.read.parquet(f"{scratch}/out/next_month").collect()} == {1, 2}

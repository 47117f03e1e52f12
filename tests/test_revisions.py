"""Whole days replaced, catalog deliveries merged, small datasets cut out.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana.plans import extract, revisions
from kirana.plans.loading import RejectedRows
from kirana.sources.months import read_months, replace_months
from tests.fixtures import order, orders_df, product, products_df, store, stores_df, transaction, transactions_df

FIRST, LAST = dt.date(2024, 1, 31), dt.date(2024, 2, 1)


def facts(spark, root):
    return [sorted(map(tuple, read_months(spark, root, t).collect())) for t in ("orders", "transactions")]


@pytest.fixture()
def loaded(spark, scratch):
    days = {1: dt.date(2024, 1, 30), 2: FIRST, 3: FIRST, 4: LAST, 5: dt.date(2024, 2, 2), 6: dt.date(2024, 3, 1)}
    orders = orders_df(spark, [order(i, day=day) for i, day in days.items()])
    copies = transactions_df(spark, [transaction(2 * i + k, i, day=day) for i, day in days.items() for k in (0, 1)])
    replace_months(spark, f"{scratch}/facts", {"orders": orders, "transactions": copies})
    return f"{scratch}/facts"


def replaced(spark, root, rows, scratch):
    return revisions.replace_order_days(spark, root, rows, stores_df(spark, [store(1)]), FIRST, LAST, f"{scratch}/quarantine")


def test_days_are_replaced_with_their_transactions(spark, scratch, loaded):
    before = facts(spark, loaded)
    rows = [order(2, day=FIRST), order(2, day=FIRST), order(4, day=LAST, value="5.00"), order(9, day=LAST, quantity=2), order(10, day=LAST, quantity=0)]
    rows += [order(5, day=LAST), order(11, day=dt.date(2024, 2, 2)), order(12, store_id=8, day=FIRST)]
    out = replaced(spark, loaded, orders_df(spark, rows), scratch)
    assert {(r.order_id, r.transactions, r.transaction_value) for r in out.collect()} == {
        (i, 2, Decimal(v)) for i, v in {1: "20.00", 2: "20.00", 4: "10.00", 5: "20.00", 6: "20.00", 9: "20.00"}.items()
    }
    quarantine = {r.order_id: r.reasons for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert quarantine == {5: ["taken_id"], 10: ["quantity"], 11: ["date"], 12: ["store"]}
    after = facts(spark, loaded)
    same = lambda tables: [[r for r in tables[0] if r[0] in (1, 2, 5, 6)], [r for r in tables[1] if r[1] in (1, 2, 5, 6)]]
    assert same(after) == same(before)
    assert Counter(r[1] for r in after[1]) == {i: 2 for i in (1, 2, 4, 5, 6, 9)} and len({r[0] for r in after[1]}) == 12
    replaced(spark, loaded, orders_df(spark, rows), scratch)
    assert facts(spark, loaded) == after


def test_a_failed_replacement_changes_neither_table(spark, scratch, loaded):
    before = facts(spark, loaded)
    with pytest.raises(Exception, match="lost"):
        replaced(spark, loaded, orders_df(spark, [order(2, day=FIRST)]).withColumn("total_value", F.raise_error(F.lit("lost")).cast("decimal(12,2)")), scratch)
    assert facts(spark, loaded) == before


def test_an_empty_delivery_clears_its_days(spark, scratch, loaded):
    assert {r.order_id for r in replaced(spark, loaded, orders_df(spark, []), scratch).collect()} == {1, 5, 6}
    assert {r[1] for r in facts(spark, loaded)[1]} == {1, 5, 6}


def test_catalog_deliveries_keep_ids_and_price_history(spark, scratch):
    revisions.write_catalog(products_df(spark, [product(i, sku_code=c) for i, c in ((1, "A"), (2, "B"), (3, "C"))]), scratch)
    bare = lambda rows: products_df(spark, rows).drop("created_timestamp", "updated_timestamp")
    delivery = bare([product(1, sku_code="Z"), product(2, sku_code="B", price="9.00"), product(3, sku_code="A", brand="New"), product(4, sku_code="É")])
    orders = orders_df(spark, [order(1, product_id=40)])
    merged = revisions.merge_catalog_delivery(spark, scratch, delivery, orders)
    rows = {r.sku_code: (r.product_id, r.change, r.old_price, r.brand, r.updated_timestamp is not None) for r in merged.collect()}
    ten = Decimal("10.00")
    assert rows == {
        "A": (1, "same", ten, "New", False), "B": (2, "repriced", ten, "Acme", True), "C": (3, "discontinued", ten, "Acme", False),
        "Z": (41, "new", None, "Acme", False), "É": (42, "new", None, "Acme", False),
    }
    catalog = revisions.read_catalog(spark, scratch).collect()
    revisions.merge_catalog_delivery(spark, scratch, delivery, orders)
    assert sorted(revisions.read_catalog(spark, scratch).collect()) == sorted(catalog)
    assert [(r.product_id, r.old_price, r.new_price) for r in revisions.price_history(spark, scratch).collect()] == [(2, ten, Decimal("9.00"))]
    with pytest.raises(RejectedRows):
        revisions.merge_catalog_delivery(spark, scratch, bare([product(1, sku_code="A", price="0.00")]), orders)
    assert sorted(revisions.read_catalog(spark, scratch).collect()) == sorted(catalog)


def test_drawn_stores_round_up_exactly(spark):
    stores = stores_df(spark, [store(i) for i in range(140)])
    first = {r.store_id for r in extract.drawn_stores(stores, 0.05, 1).collect()}
    assert len(first) == 7 and first == {r.store_id for r in extract.drawn_stores(stores.repartition(5), 0.05, 1).collect()}
    assert first != {r.store_id for r in extract.drawn_stores(stores, 0.05, 2).collect()}

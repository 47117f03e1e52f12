"""Builders: codes, store counts, calendars, lines, prices, caps, ids and transactions.

The same seed must give the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from kirana.operators import catalog, facts
from kirana.operators.ids import assign_ids
from kirana.schema import CITY_LIST, FAMILY_TEMPLATES, STORE_FORMATS
from tests.fixtures import order, orders_df, product, products_df, store, stores_df

D = Decimal


def formats(spark):
    rows = [
        (1, "Hypermarket", 7, D("2.00"), D("0.1000")),
        (2, "Supermarket", 6, D("1.50"), D("0.1500")),
        (3, "Large", 5, D("1.00"), D("0.2200")),
        (4, "Medium", 5, D("0.80"), D("0.2800")),
        (5, "Small", 5, D("0.60"), D("0.1800")),
        (6, "Mobile", 7, D("0.40"), D("0.0700")),
    ]
    return spark.createDataFrame(rows, STORE_FORMATS)


def cities(spark):
    return spark.createDataFrame([("Pune", "West", "Maharashtra"), ("Agra", "North", "Uttar Pradesh")], CITY_LIST)


def test_family_codes_count_per_prefix(spark):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("brand", "category", "sub_category")] + [T.StructField("position", T.IntegerType())])
    fam = spark.createDataFrame(
        [("Acme Foods", "Snacks", "Rice Cakes", 1), ("Acme Foods", "Snacks", "Rice Cakes", 2), ("Zed", "Other", "Instant Noodles", 3)], schema
    )
    got = [r["psku_code"] for r in catalog.assign_family_codes(fam).orderBy("position").collect()]
    assert got == ["ACME_SN_RICECAK_0001", "ACME_SN_RICECAK_0002", "ZED_XX_INSTNOO_0001"]


def test_sku_codes(spark):
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("size_index", T.IntegerType()),
            T.StructField("psku_code", T.StringType()),
            T.StructField("weight_value", T.DecimalType(12, 3)),
            T.StructField("weight_unit", T.StringType()),
            T.StructField("count_value", T.DecimalType(12, 3)),
            T.StructField("variant", T.StringType()),
        ]
    )
    rows = [
        (1, 1, "X", D("18.5"), "G", None, None),
        (1, 2, "X", None, "PC", D("4"), None),
        (1, 3, "X", D("12"), "G", None, "Cla"),
        (1, 4, "X", D("18.9"), "G", None, None),
    ]
    got = [r["sku_code"] for r in catalog.assign_sku_codes(spark.createDataFrame(rows, schema)).orderBy("size_index").collect()]
    assert got == ["X_VAR_18G__0001", "X_VAR__PC004_0001", "X_VAR_12G__CLA_0001", "X_VAR_18G__0002"]


def test_expand_catalog_one_sku_per_size(spark):
    rows = [
        (1, "Snacks", "Chips", "Acme", None, "Acme Chips", "G", [D("50"), D("50.5")], [D("10.00"), D("11.00")], ["Pouch", "Jar"], 0.1, None),
        (2, "Health", "Plasters", "Acme", "Acme Care", "Acme Strips", "PC", [D("4")], [D("20.00")], None, 0.1, None),
    ]
    out = catalog.expand_catalog(spark.createDataFrame(rows, FAMILY_TEMPLATES)).orderBy("position", "size_index").collect()
    assert [r["sku"] for r in out] == ["Acme Chips 50G Pouch", "Acme Chips 50.5G Jar", "Acme Strips 4PC"]
    assert out[2]["weight_value"] is None and out[2]["count_value"] == D("4.000") and out[2]["weight_unit"] == "PC"
    assert all(r["unit_price"] > 0 for r in out)


def test_build_stores_counts_per_format(spark):
    out = facts.build_stores(formats(spark), cities(spark), total=10, seed=7).collect()
    by_type = {}
    for r in out:
        by_type[r["store_type"]] = by_type.get(r["store_type"], 0) + 1
    assert by_type == {"Hypermarket": 1, "Supermarket": 1, "Large": 2, "Medium": 2, "Small": 1}
    assert sorted(r["store_id"] for r in out) == list(range(1, 8))
    assert all(0 < r["avg_sales_multiplier"] <= D("2.5") and 100000 <= r["pin_code"] <= 999999 for r in out)


def test_calendar_laws(spark):
    s = stores_df(spark, [store(i, cycle=c) for i, c in [(1, 7), (2, 5), (3, 6)]])
    start, end = dt.date(2023, 6, 1), dt.date(2023, 6, 20)
    rows = facts.replenishment_calendar(s, start, end, seed=3).collect()
    for sid, cycle in [(1, 7), (2, 5), (3, 6)]:
        days = sorted(r["order_date"] for r in rows if r["store_id"] == sid)
        assert start <= days[0] < start + dt.timedelta(days=cycle)
        assert all((b - a).days == cycle for a, b in zip(days, days[1:]))
        assert (end - days[-1]).days < cycle


def test_lines_prices_and_partition_invariance(spark):
    s = stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Hypermarket", 7, "2.00")])
    p = products_df(spark, [product(i, price=f"{i}.50") for i in range(1, 6)] + [product(9, price="0.00")])
    cal = facts.replenishment_calendar(s, dt.date(2023, 6, 1), dt.date(2023, 8, 31), seed=5)

    def build():
        lines = facts.order_lines(cal, s, p, per_cycle=50, seed=5)
        return facts.price_orders(lines, p, s, seed=5)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(tuple(r) for r in build().collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(tuple(r) for r in build().collect())
    assert a == b
    per_day = {}
    for r in a:
        per_day[(r[0], r[1])] = per_day.get((r[0], r[1]), 0) + 1
    assert set(per_day.values()) == {50}
    assert {r[3] for r in a} <= {1, 2, 3, 4, 5}
    mean_q = {sid: sum(r[4] for r in a if r[0] == sid) / sum(1 for r in a if r[0] == sid) for sid in (1, 2)}
    assert mean_q[1] == pytest.approx(8.0, rel=0.1) and mean_q[2] == pytest.approx(16.0, rel=0.1)
    prices = {i: D(f"{i}.50") for i in range(1, 6)}
    mult = {1: 1.0, 2: 2.0}
    for sid, day, line, pid, qty, value in a:
        base = qty * float(prices[pid]) * mult[sid]
        assert round(base * 0.85, 2) - 0.01 <= float(value) <= round(base * 1.15, 2) + 0.01


def test_cap_keeps_whole_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    o = orders_df(spark, [order(i * 1000 + j, day=d) for i, d in enumerate(days) for j in range(400)])
    assert facts.cap_by_day(o, 500).count() == 800
    assert facts.cap_by_day(o, 400).count() == 400
    assert facts.cap_by_day(o).count() == 800


def test_ids_are_consecutive_under_any_partitioning(spark):
    o = orders_df(spark, [order(i * 7 % 1000 + 1, store_id=i % 13, day=dt.date(2024, 1, 1 + i % 28)) for i in range(1000)])
    want = sorted(o.collect(), key=lambda r: (r["order_date"], r["store_id"], r["order_id"]))
    for n in (1, 3, 16):
        got = assign_ids(o, ["order_date", "store_id", "order_id"], "nid", start=5, partitions=n).collect()
        by_id = {r["order_id"]: r["nid"] for r in got}
        assert [by_id[r["order_id"]] for r in want] == list(range(5, 1005))


def test_transactions_copies_and_unit_price(spark):
    o = orders_df(spark, [order(1, quantity=2, value="10.05"), order(5, quantity=3, value="10.00")])
    rows = facts.derive_transactions(o).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["order_id"]) for r in rows] == [(1, 1), (2, 1), (3, 5), (4, 5)]
    assert rows[0]["unit_price"] == D("5.03") and rows[2]["unit_price"] == D("3.33")
    arith = facts.arithmetic_transactions(o).orderBy("transaction_id").collect()
    assert [r["transaction_id"] for r in arith] == [1, 2, 9, 10]


def test_pending_transactions(spark):
    from tests.fixtures import transaction, transactions_df

    o = orders_df(spark, [order(1), order(2), order(3), order(4)])
    t = transactions_df(spark, [transaction(1, 1), transaction(2, 1), transaction(3, 2)])
    rows = facts.pending_transactions(o, t).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["order_id"]) for r in rows] == [(4, 3), (5, 3), (6, 4), (7, 4)]
    full = transactions_df(spark, [transaction(i, 1) for i in range(1, 9)])
    assert facts.pending_transactions(o, full).count() == 0
    empty = transactions_df(spark, [])
    assert facts.pending_transactions(o, empty).count() == 8


def test_filler_families(spark):
    from kirana.schema import FILLER_SPECS

    lines = [{"brand": "A", "sub_brand": "A1", "sub_category": "S1"}, {"brand": "B", "sub_brand": "B1", "sub_category": "S2"}]
    specs = spark.createDataFrame([("Snacks", 12, 4, lines, [25, 50, 75, 100], "G", 2, 3, 0.4, 1.0)], FILLER_SPECS)
    existing = products_df(spark, [product(1, category="Snacks"), product(2, category="Snacks"), product(2, category="Snacks")])
    out = catalog.fill_catalog(existing, specs, seed=1).collect()
    fams = sorted({(r["family_no"], r["brand"], r["psku"]) for r in out})
    assert fams == [(1, "A", "A1 Product Variant 1"), (2, "B", "B1 Product Variant 2")]
    for f in (1, 2):
        sizes = [r["weight_value"] for r in out if r["family_no"] == f]
        assert 2 <= len(sizes) <= 3 and len(set(sizes)) == len(sizes)
    assert all(r["unit_price"] > 0 for r in out)

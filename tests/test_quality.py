"""Each audit check finds the defect planted for it, and only that defect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from kirana.operators import quality, rules
from kirana.schema import BRAND_RULES
from tests.fixtures import order, orders_df, product, products_df, store, stores_df, transaction, transactions_df


def rules_df(spark, rows):
    return spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType, True) for f in BRAND_RULES.fields]))


def test_orphans_count_missing_and_null_parents(spark):
    s = stores_df(spark, [store(1)])
    o = orders_df(spark, [order(1), order(2, store_id=7), order(2, store_id=7), order(3, store_id=None)])
    t = transactions_df(spark, [transaction(1, 1), transaction(2, 99), transaction(3, None)])
    rows = {r["relation"]: r for r in quality.orphan_orders(s, o, t).collect()}
    assert rows["store_orders.store_id -> stores"]["orphan_count"] == 2
    assert rows["order_transactions.order_id -> store_orders"]["orphan_count"] == 2
    assert not any(r["passed"] for r in rows.values())


def test_date_coverage_needs_both_ends(spark):
    o = orders_df(spark, [order(1, day=dt.date(2023, 6, 1)), order(2, day=dt.date(2025, 12, 31))])
    assert quality.order_date_coverage(o).first()["passed"]
    o2 = orders_df(spark, [order(1, day=dt.date(2023, 5, 31)), order(2, day=dt.date(2025, 12, 31))])
    assert not quality.order_date_coverage(o2).first()["passed"]
    empty = orders_df(spark, [])
    assert quality.order_date_coverage(empty).first()["passed"] is False


def test_brand_checks_treat_misencoded_brand_as_unmapped(spark):
    # The second brand is made up as UTF-8 text read as Latin-1.
    r = rules_df(spark, [("Nestlé", ["Food & Beverages"], ["Maggi"], "food")])
    p = products_df(
        spark,
        [
            product(1, brand="Nestlé", category="Food & Beverages"),
            product(2, brand="NestlÃ©", category="Food & Beverages"),
            product(3, brand="Nestlé", category="Snacks"),
            product(4, brand="Nestlé", category="food & beverages"),
            product(5, brand=None),
        ],
    )
    pairs = sorted((x["brand"], x["category"]) for x in quality.brand_pair_violations(p, r).collect())
    assert pairs == [("Nestlé", "Snacks"), ("Nestlé", "food & beverages")]
    hits = {x["product_id"]: x["reason"] for x in quality.brand_product_violations(p, r).collect()}
    assert hits == {2: "unmapped", 3: "category", 4: "category", 5: "unmapped"}


def test_segment_ratio_exact_half_passes_and_missing_type_skips(spark):
    s = stores_df(spark, [store(1, "Mobile"), store(2, "Supermarket", 6, "1.50")])
    o = orders_df(spark, [order(1, 1, value="1.00"), order(2, 1, value="2.00"), order(3, 2, value="3.00")])
    r = quality.segment_value_ratio(o, s).first()
    assert r["status"] == "pass" and r["ratio"] == 0.5
    o2 = orders_df(spark, [order(3, 2, value="3.00")])
    r2 = quality.segment_value_ratio(o2, s).first()
    assert r2["status"] == "skipped" and r2["ratio"] is None
    o3 = orders_df(spark, [order(1, 1, value="1.51"), order(3, 2, value="3.00")])
    assert quality.segment_value_ratio(o3, s).first()["status"] == "fail"


def test_family_checks(spark):
    p = products_df(spark, [product(1), product(2), product(3, psku_code="SOLO_0001"), product(3, psku_code="SOLO_0001")])
    stats = quality.family_stats(p, min_families=2).first()
    assert (stats["families"], stats["skus"], stats["passed"]) == (2, 3, True)
    assert stats["avg_skus_per_family"] == 1.5
    thin = [(r["psku_code"], r["sku_count"]) for r in quality.thin_families(p).collect()]
    assert thin == [("SOLO_0001", 1)]


def test_required_nulls_counts_distinct_rows_once(spark):
    bad = product(2, brand=None, price=None)
    p = products_df(spark, [product(1), bad, bad, product(3, sku="")])
    r = quality.required_nulls(p).first()
    assert r["null_rows"] == 1 and r["passed"] is False


def test_invalid_measures_counts_separately(spark):
    o = orders_df(spark, [order(1, quantity=0, value="0.00"), order(1, quantity=0, value="0.00"), order(2, value="-1.00"), order(3, quantity=None)])
    r = quality.invalid_measures(o).first()
    assert (r["bad_quantity"], r["bad_value"], r["passed"]) == (1, 2, False)


def test_row_counts_minimums(spark):
    s = stores_df(spark, [store(1)])
    p = products_df(spark, [product(1), product(1)])
    o = orders_df(spark, [order(1)])
    t = transactions_df(spark, [])
    rows = {r["table_name"]: r for r in quality.row_counts(p, s, o, t, min_products=2, min_orders=5).collect()}
    assert rows["products"]["row_count"] == 2 and rows["products"]["passed"]
    assert rows["orders"]["passed"] is False
    assert rows["stores"]["minimum"] is None and rows["stores"]["passed"]


def test_duplicate_order_rows(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    o = orders_df(spark, [order(1, day=d1), order(1, day=d1), order(1, day=d1), order(2, day=d1), order(3, day=d2)])
    rows = quality.duplicate_order_rows(o).collect()
    assert [(r["order_date"], r["repeated_orders"], r["extra_rows"], r["total_rows"]) for r in rows] == [(d1, 1, 2, 4)]


def test_order_reasons_are_sorted_and_complete(spark):
    s = stores_df(spark, [store(1)])
    o = orders_df(
        spark,
        [order(1), order(2, store_id=5, quantity=0, value="0.00", day=dt.date(2026, 1, 1)), order(3, quantity=None), order(4, product_id=999)],
    )
    got = {r["order_id"]: r["reasons"] for r in rules.order_rule_rejects(o, s).collect()}
    assert got == {2: ["date", "quantity", "store", "value"], 3: ["quantity"]}


def test_product_reasons(spark):
    p = products_df(
        spark,
        [
            product(1),
            product(1),
            product(2, category="Snacks "),
            product(3, price="0.00"),
            product(4, brand=None),
            product(5, sku_code="SHARED"),
            product(6, sku_code="SHARED"),
            product(7, psku="A"),
            product(7, psku="B"),
        ],
    )
    got = {(r["product_id"], r["reasons"][0] if len(r["reasons"]) == 1 else tuple(r["reasons"])) for r in rules.product_rule_rejects(p).collect()}
    assert got == {
        (2, "category"),
        (3, "price"),
        (4, "null"),
        (5, "duplicate_sku"),
        (6, "duplicate_sku"),
        (7, "duplicate_id"),
    }


def test_store_reasons(spark):
    s = stores_df(spark, [store(1), store(2, "Kiosk"), store(3, cycle=4), store(4, mult="2.60"), store(5, mult="0.00"), store(6), store(6, city="X")])
    got = {r["store_id"]: r["reasons"] for r in rules.store_reasons(s).collect() if r["reasons"]}
    assert got == {2: ["store_type"], 3: ["cycle_days"], 4: ["multiplier"], 5: ["multiplier"], 6: ["duplicate_id"]}


def test_audit_reports_every_failure_and_overall(spark):
    s = stores_df(spark, [store(1, "Mobile"), store(2, "Supermarket", 6, "1.50")])
    p = products_df(spark, [product(1, brand="Acme", category="Snacks"), product(2, brand="Acme", category="Snacks")])
    r = rules_df(spark, [("Acme", ["Snacks"], [], "x")])
    o = orders_df(spark, [order(1, 1, day=dt.date(2023, 6, 1)), order(2, 2, day=dt.date(2025, 12, 31), value="100.00")])
    t = transactions_df(spark, [transaction(1, 1), transaction(2, 1)])
    findings = quality.validate(p, s, o, t, r, min_products=1, min_orders=1, min_families=1)
    rows = {(x["check"], x["subject"]): x["passed"] for x in findings.collect()}
    assert rows[("overall", None)] is True
    bad = orders_df(spark, [order(1, 1, day=dt.date(2023, 6, 1), quantity=0)])
    findings = quality.validate(p, s, bad, t, r, min_products=1, min_orders=1, min_families=1)
    rows = {(x["check"], x["subject"]): x["passed"] for x in findings.collect()}
    assert rows[("invalid_measures", None)] is False
    assert rows[("order_date_coverage", None)] is False
    assert rows[("overall", None)] is False


def test_cycle_adherence_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    s = stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Mobile", 7, "0.40"), store(3, "Supermarket", 6, "1.50")])
    rows, oid = [], 0
    base = dt.date(2024, 1, 1)
    for sid, cycle in [(1, 5), (2, 7), (3, 6)]:
        for k in range(12):
            if rng.random() < 0.8:
                for _ in range(rng.randint(1, 3)):
                    oid += 1
                    rows.append(order(oid, sid, day=base + dt.timedelta(days=3 * sid + k * cycle)))
        oid += 1
        rows.append(order(oid, sid, day=base + dt.timedelta(days=3 * sid + 2)))
    got = {r["store_id"]: r for r in quality.store_cycle_adherence(orders_df(spark, rows), s).collect()}
    for sid, cycle in [(1, 5), (2, 7), (3, 6)]:
        days = sorted({r[3] for r in rows if r[1] == sid})
        first, last = days[0], days[-1]
        on = [d for d in days if (d - first).days % cycle == 0]
        expected = (last - first).days // cycle + 1
        r = got[sid]
        assert (r["order_days"], r["expected_days"], r["missed_days"], r["off_cycle_days"]) == (
            len(days), expected, expected - len(on), len(days) - len(on)
        )


def test_audit_command_exit_status(spark, sf0001):
    from kirana.plans import audit

    findings = audit.validate_dataset(spark, sf0001)
    ok = audit.report(findings)
    overall = {r["check"]: r["passed"] for r in findings.collect() if r["subject"] is None}["overall"]
    assert ok is overall
    assert ok is False

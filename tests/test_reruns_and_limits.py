"""Repeated jobs leave the same tables, and no result is cut short."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from kirana.operators import facts, sales
from kirana.plans import audit, loading, nightly
from kirana.sources import csv, layout
from tests.fixtures import order, orders_df, product, products_df, store, stores_df


@pytest.fixture()
def stores(spark):
    return stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Mobile", 7, "0.40")])


def test_loading_again_keeps_load_times_and_drops_stale_months(spark, stores, scratch):
    rows = orders_df(spark, [order(1), order(4, day=dt.date(2024, 2, 2))]).withColumn("created_timestamp", F.lit(None).cast("timestamp_ntz"))
    load = lambda df: sorted(map(tuple, loading.load_orders_table(spark, df, stores, f"{scratch}/load").collect()))
    first = load(rows)
    assert len(first) == 2 and load(rows) == first
    assert load(rows.where("order_id = 4")) == [r for r in first if r[0] == 4]


def test_each_batch_keeps_its_rejects(spark, stores, scratch):
    table, quarantine = f"{scratch}/orders", f"{scratch}/quarantine"
    layout.write_orders_by_month(orders_df(spark, [order(1)]), table)
    for bad in (7, 8, 8):
        nightly.merge_order_batch(spark, table, orders_df(spark, [order(bad, quantity=0)]), stores, quarantine)
    assert sorted(r["order_id"] for r in spark.read.parquet(quarantine).collect()) == [7, 8]


def test_deviation_of_large_nearly_equal_values(spark, stores):
    o = orders_df(spark, [order(1, value="1000000.01"), order(2, value="1000000.02")])
    row = sales.format_comparison(o, stores, ["Large"]).first()
    assert row["stddev_order_value"] == pytest.approx(0.00707107, rel=1e-4)


def test_quantities_follow_large_multipliers(spark):
    """A mean of 96 and one of 720, which plain probabilities would underflow."""
    shops = stores_df(spark, [store(1, mult="12.00"), store(2, mult="90.00")])
    calendar = spark.createDataFrame([(i, dt.date(2024, 1, 1), 7) for i in (1, 2)], "store_id int, order_date date, cycle_days int")
    lines = facts.order_lines(calendar, shops, products_df(spark, [product(1), product(2)]), per_cycle=2000)
    means = {r["store_id"]: r["m"] for r in lines.groupBy("store_id").agg(F.avg("quantity").alias("m")).collect()}
    assert means[1] == pytest.approx(96, rel=0.02) and means[2] == pytest.approx(720, rel=0.02)


def test_one_bad_field_fails_the_import(spark, stores, scratch):
    csv.write_csv(stores.withColumn("pin_code", F.when(F.col("store_id") == 1, "abc").otherwise("411001")), f"{scratch}/csv")
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        csv.import_csv(spark, f"{scratch}/csv", "stores", f"{scratch}/table").select("store_id").collect()


def test_every_failed_check_is_logged(spark, caplog):
    rows = [("thin_families", f"F{i}", "1", ">= 2", False) for i in range(300)] + [("row_counts", "orders", "0", "> 0", False), ("overall", None, None, None, False)]
    findings = spark.createDataFrame(rows, "check string, subject string, observed string, expected string, passed boolean")
    with caplog.at_level(logging.ERROR):
        assert audit.report(findings) is False
    assert [("300 findings" in m, "1 findings" in m) for m in caplog.messages] == [(False, True), (True, False)]

"""Readers and writers: CSV round trips, month layout pruning, JDBC ranges, rules, tables, feeds."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana.schema import PRODUCTS, STORES
from kirana.sources import brand_rules, csv, layout, star_tables
from tests.compare import assert_same_rows
from tests.fixtures import order, orders_df, product, products_df, store

D = Decimal


def test_csv_round_trip_is_lossless(spark, scratch):
    tricky = product(1, psku='Crème "Brûlée", deluxe', sku="line one\nline two", brand="  padded  ", sub_brand="")
    rows = [tricky, product(2, weight=None, unit="PC", count="3.0"), product(2, weight=None, unit="PC", count="3.0")]
    rows[0] = rows[0][:13] + (dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None)
    df = products_df(spark, rows)
    csv.write_csv(df, f"{scratch}/p")
    back = csv.read_csv_with_schema(spark, f"{scratch}/p", PRODUCTS)
    assert_same_rows(back.collect(), df.collect())
    got = {r["product_id"]: r for r in back.collect()}
    assert got[1]["sub_brand"] == "" and got[2]["sub_brand"] == "Acme Gold"
    assert got[2]["weight_value"] is None and got[2]["count_value"] == D("3.000")
    csv.write_csv(df.limit(1), f"{scratch}/p")
    assert csv.read_csv_with_schema(spark, f"{scratch}/p", PRODUCTS).count() == 1


def test_csv_binds_by_position_and_fails_whole_load(spark, scratch):
    good = f"{scratch}/good"
    os.makedirs(good)
    with open(f"{good}/a.csv", "w") as fh:
        fh.write("id,type,c,m,city,region,state,pin,area,opened\n")
        fh.write("1,Mobile,7,0.4,Pune,West,Maharashtra,411001,Urban,2015-01-01\n")
        fh.write("2,Large,5,1.5,,,,,,\n")
    rows = csv.read_csv(spark, good, "stores").orderBy("store_id").collect()
    assert rows[0]["avg_sales_multiplier"] == D("0.40") and rows[1]["city"] is None
    for bad_line in ["3,Small,5,0.6,Pune,West,Maharashtra,abc,Urban,2015-01-01\n", "3,Small,5\n"]:
        bad = f"{scratch}/bad{uuid.uuid4().hex[:6]}"
        os.makedirs(bad)
        with open(f"{bad}/a.csv", "w") as fh:
            fh.write("h1,h2,h3,h4,h5,h6,h7,h8,h9,h10\n1,Mobile,7,0.4,Pune,West,Maharashtra,411001,Urban,2015-01-01\n" + bad_line)
        with pytest.raises(Exception):
            csv.read_csv(spark, bad, "stores").collect()


def test_month_layout_prunes_and_overwrites_only_written_months(spark, scratch):
    rows = [order(i, store_id=1 + i % 4, day=dt.date(2024, 1 + i % 6, 1 + i % 27)) for i in range(1, 600)]
    o = orders_df(spark, rows)
    path = f"{scratch}/orders"
    layout.write_orders_by_month(o, path)
    months = sorted(os.listdir(path))
    assert [m for m in months if m.startswith("order_month=")][:2] == ["order_month=2024-01-01", "order_month=2024-02-01"]
    got = layout.read_order_range(spark, path, dt.date(2024, 2, 1), dt.date(2024, 3, 31), [1, 2])
    want = [r for r in rows if dt.date(2024, 2, 1) <= r[3] <= dt.date(2024, 3, 31) and r[1] in (1, 2)]
    assert sorted(r["order_id"] for r in got.collect()) == sorted(r[0] for r in want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    assert layout.read_order_range(spark, path, dt.date(2030, 1, 1), dt.date(2030, 2, 1)).count() == 0
    jan = orders_df(spark, [order(10_000, day=dt.date(2024, 1, 9))])
    layout.write_orders_by_month(jan, path)
    back = layout.read_orders_by_month(spark, path)
    assert back.where(F.col("order_month") == dt.date(2024, 1, 1)).count() == 1
    assert back.count() == 1 + sum(1 for r in rows if r[3].month != 1)


def test_brand_rules_flatten_from_document(spark, scratch):
    # A small made-up rules document in the two-map layout.
    doc = {
        "brand_category_mappings": {"Acme": ["Snacks", "Health", "Snacks"], "Empty": []},
        "brand_details": {"Acme": {"sub_brands": ["Acme Gold", "Acme Lite"], "focus": "value"}},
    }
    with open(f"{scratch}/rules.json", "w") as fh:
        json.dump(doc, fh, indent=2)
    r = brand_rules.read_rules_document(spark, f"{scratch}/rules.json")
    cats = sorted(tuple(x) for x in brand_rules.allowed_categories(r).collect())
    assert cats == [("Acme", "Health"), ("Acme", "Snacks")]
    subs = sorted(tuple(x) for x in brand_rules.sub_brands(r).collect())
    assert subs == [("Acme", "Acme Gold", "value"), ("Acme", "Acme Lite", "value")]


def test_star_tables_created_typed_and_described(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    star_tables.create_star_tables(spark, db, location=f"{scratch}/{db}")
    desc = {(r["table_name"], r["column_name"]): r for r in star_tables.describe_star_tables(spark, db).collect()}
    assert len(desc) == 15 + 10 + 7 + 8
    assert desc[("products", "unit_price")]["data_type"] == "decimal(10,2)"
    assert desc[("products", "sub_brand")]["nullable"] and not desc[("products", "sku_code")]["nullable"]
    assert not desc[("orders", "product_id")]["nullable"] and desc[("orders", "created_timestamp")]["nullable"]
    assert desc[("transactions", "unit_price")]["nullable"] and desc[("stores", "store_id")]["position"] == 1
    spark.createDataFrame([store(1)], STORES).write.insertInto(f"{db}.stores")
    star_tables.create_star_tables(spark, db, location=f"{scratch}/{db}")
    assert spark.table(f"{db}.stores").count() == 1
    star_tables.create_star_tables(spark, db, location=f"{scratch}/{db}", replace=True)
    assert spark.table(f"{db}.stores").count() == 0


def test_conform_casts_rounds_and_defaults(spark):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("cycle_days", T.StringType()),
            T.StructField("avg_sales_multiplier", T.DoubleType()),
            T.StructField("store_type", T.StringType()),
        ]
    )
    raw = spark.createDataFrame([(1, "7", 1.005, "Mobile"), (2, "5", 0.994, "Large")], schema)
    out = star_tables.conform(raw, "stores")
    assert out.columns == [f.name for f in STORES.fields]
    rows = {r["store_id"]: r for r in out.collect()}
    assert rows[1]["cycle_days"] == 7 and rows[1]["avg_sales_multiplier"] == D("1.01")
    assert rows[2]["avg_sales_multiplier"] == D("0.99") and rows[2]["city"] is None
    o = star_tables.conform(orders_df(spark, [order(1)]), "orders").first()
    assert o["created_timestamp"] is not None

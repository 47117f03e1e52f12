"""Small hand-made star tables for edge-case tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.schema import ORDERS, PRODUCTS, STORES, TRANSACTIONS

D = Decimal


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every column nullable, so tests can plant NULLs."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def store(store_id, store_type="Mobile", cycle=7, mult="0.40", city="Pune", region="West", state="Maharashtra"):
    return (store_id, store_type, cycle, D(mult), city, region, state, 411001, "Urban", dt.date(2015, 1, 1))


def stores_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, nullable(STORES))


def product(
    product_id,
    category="Snacks",
    brand="Acme",
    psku="Acme Chips",
    psku_code="ACME_SN_CHIPS_0001",
    sku=None,
    sku_code=None,
    price="10.00",
    sub_category="Potato Chips",
    sub_brand="Acme Gold",
    weight="50.000",
    unit="G",
    count=None,
):
    return (
        product_id,
        category,
        sub_category,
        brand,
        sub_brand,
        psku,
        psku_code,
        sku if sku is not None else f"{psku} {product_id}",
        sku_code if sku_code is not None else f"{psku_code}_VAR_{product_id}",
        D(weight) if weight is not None else None,
        unit,
        D(count) if count is not None else None,
        D(price) if price is not None else None,
        dt.datetime(2023, 1, 1, 0, 0, 0),
        None,
    )


def products_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, nullable(PRODUCTS))


def order(order_id, store_id=1, product_id=1, day=dt.date(2024, 1, 1), quantity=1, value="10.00", created=None):
    return (order_id, store_id, product_id, day, quantity, D(value) if value is not None else None, created)


def orders_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, nullable(ORDERS))


def transaction(tid, order_id, store_id=1, product_id=1, day=dt.date(2024, 1, 1), quantity=1, value="10.00", unit="10.00"):
    return (tid, order_id, store_id, product_id, day, quantity, D(value), D(unit) if unit is not None else None)


def transactions_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, nullable(TRANSACTIONS))

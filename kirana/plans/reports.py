"""Sales reports as jobs over a dataset folder.

Each function takes a session and the folder holding the star tables, reads
the raw ``store_orders``, keeps the valid lines once per ``order_id``, and
runs one report from :mod:`kirana.operators.sales` with its default
parameters.  Parameters can be passed through as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import assortment, reconciliation, sales
from kirana.operators.base import unique_products, valid_orders
from kirana.sources.tables import Dataset


def sales_inputs(spark: SparkSession, folder: str, *store_columns: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid orders, stores, de-duplicated products) of a dataset folder.

    ``store_columns`` are attached to the orders by the same join that checks
    the store reference.
    """
    d = Dataset(spark, folder)
    stores = d.stores
    return valid_orders(d.store_orders, stores, store_columns=store_columns), stores, unique_products(d.products)


def sales_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    o, s, _ = sales_inputs(spark, folder, *sales.FORMAT_KEYS)
    return sales.sales_by_store_type(o, s)


def top_skus(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.top_skus(o, p, n)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.monthly_trend(o)


def order_value_by_type_category(spark: SparkSession, folder: str) -> DataFrame:
    o, s, p = sales_inputs(spark, folder, "store_type")
    return sales.order_value_by_type_category(o, s, p)


def family_performance(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.family_performance(o, p, n)


def brand_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.brand_category_performance(o, p)


def format_comparison(spark: SparkSession, folder: str, types=sales.DEFAULT_FORMATS) -> DataFrame:
    o, s, _ = sales_inputs(spark, folder, *sales.FORMAT_KEYS)
    return sales.format_comparison(o, s, types)


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.quarterly_sales(o)


def category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    o, s, p = sales_inputs(spark, folder, "store_type")
    return sales.category_penetration(o, s, p)


def brand_market_share(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.brand_market_share(o, p)


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.daily_volume(o)


def family_price_ladder(spark: SparkSession, folder: str, min_variants: int = 5, n: int = 200) -> DataFrame:
    return sales.family_price_ladder(unique_products(Dataset(spark, folder).products), min_variants, n)


def store_ranking(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    o, s, _ = sales_inputs(spark, folder)
    return sales.store_ranking(o, s, n)


def product_velocity(spark: SparkSession, folder: str, min_orders: int = 10, n: int = 500) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.product_velocity(o, p, min_orders, n)


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    o, s, p = sales_inputs(spark, folder, "region", "state")
    return sales.regional_performance(o, s, p)


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.category_growth(o, p)


def price_segments(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.price_segments(o)


def category_affinity(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.category_affinity(o, p, n)


def top_products_per_type(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    o, s, p = sales_inputs(spark, folder, "store_type")
    return sales.top_products_per_type(o, s, p, k)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return sales.dataset_profile(d.products, d.stores, d.store_orders, d.order_transactions)


def top_brands(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.top_brands(o, p, n)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.monthly_sales(o)


def store_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    o, s, _ = sales_inputs(spark, folder, "store_type")
    return sales.store_type_revenue(o, s)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return sales.category_share(o, p)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.sales_overview(o)


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    o, s, _ = sales_inputs(spark, folder, "state", "city")
    return sales.city_revenue(o, s)


def period_change(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.period_change(o, grain)


def transaction_audit(spark: SparkSession, folder: str, copies: int = 2) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return sales.transaction_audit(o, Dataset(spark, folder).order_transactions, copies)


def product_hierarchy_sales(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return assortment.product_hierarchy_sales(o, p)


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return reconciliation.reconcile_revenue(d.store_orders, d.stores, unique_products(d.products))


def monthly_sales_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    o, _, _ = sales_inputs(spark, folder)
    return reconciliation.monthly_sales_as_reported(o)

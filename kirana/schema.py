"""Schemas, domains and default parameters of the retail star schema.

Four tables make up the star: the ``products`` and ``stores`` dimensions and
the ``orders`` and ``transactions`` facts.  Order lines have no header: one
row is one product line that a store orders on one of its cycle days, and
all lines of one store and date form a basket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The six product categories a catalog row may carry (exact text).
CATEGORIES = (
    "Food & Beverages",
    "Personal Care",
    "Home Care",
    "Snacks",
    "Baby & Childcare",
    "Health",
)

# The six store formats a store may have (exact text).
STORE_TYPES = ("Hypermarket", "Supermarket", "Large", "Medium", "Small", "Mobile")

# Allowed replenishment cycles, in days.
CYCLE_DAYS = (5, 6, 7)

# Upper bound of a store's sales multiplier; the lower bound is exclusive 0.
MAX_MULTIPLIER = 2.5

# The order date window: 2023-06-01 to 2025-12-31 inclusive (945 days).
WINDOW_START = dt.date(2023, 6, 1)
WINDOW_END = dt.date(2025, 12, 31)

# Number of identical transaction rows written per order.
COPIES = 2

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("sub_category", T.StringType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("sub_brand", T.StringType(), True),
        T.StructField("psku", T.StringType(), False),
        T.StructField("psku_code", T.StringType(), False),
        T.StructField("sku", T.StringType(), False),
        T.StructField("sku_code", T.StringType(), False),
        T.StructField("weight_value", T.DecimalType(12, 3), True),
        T.StructField("weight_unit", T.StringType(), True),
        T.StructField("count_value", T.DecimalType(12, 3), True),
        T.StructField("unit_price", T.DecimalType(10, 2), False),
        T.StructField("created_timestamp", T.TimestampNTZType(), True),
        T.StructField("updated_timestamp", T.TimestampNTZType(), True),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.IntegerType(), False),
        T.StructField("store_type", T.StringType(), False),
        T.StructField("cycle_days", T.IntegerType(), False),
        T.StructField("avg_sales_multiplier", T.DecimalType(4, 2), False),
        T.StructField("city", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("pin_code", T.IntegerType(), True),
        T.StructField("area_type", T.StringType(), True),
        T.StructField("established_date", T.DateType(), True),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("store_id", T.IntegerType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("order_date", T.DateType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("total_value", T.DecimalType(12, 2), False),
        T.StructField("created_timestamp", T.TimestampNTZType(), True),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("store_id", T.IntegerType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("value", T.DecimalType(12, 2), False),
        T.StructField("unit_price", T.DecimalType(10, 2), True),
    ]
)

BRAND_RULES = T.StructType(
    [
        T.StructField("brand", T.StringType(), False),
        T.StructField("categories", T.ArrayType(T.StringType()), True),
        T.StructField("sub_brands", T.ArrayType(T.StringType()), True),
        T.StructField("focus", T.StringType(), True),
    ]
)

STORE_FORMATS = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("store_type", T.StringType(), False),
        T.StructField("cycle_days", T.IntegerType(), False),
        T.StructField("multiplier", T.DecimalType(4, 2), False),
        T.StructField("share", T.DecimalType(5, 4), False),
    ]
)

CITY_LIST = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
    ]
)

FAMILY_TEMPLATES = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("sub_category", T.StringType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("sub_brand", T.StringType(), True),
        T.StructField("name", T.StringType(), False),
        T.StructField("unit", T.StringType(), False),
        T.StructField("sizes", T.ArrayType(T.DecimalType(12, 3)), False),
        T.StructField("base_prices", T.ArrayType(T.DecimalType(10, 2)), False),
        T.StructField("labels", T.ArrayType(T.StringType()), True),
        T.StructField("sigma", T.DoubleType(), False),
        T.StructField("variant", T.StringType(), True),
    ]
)

FILLER_LINE = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("sub_brand", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

FILLER_SPECS = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("target", T.IntegerType(), False),
        T.StructField("divisor", T.IntegerType(), False),
        T.StructField("lines", T.ArrayType(FILLER_LINE), False),
        T.StructField("sizes", T.ArrayType(T.IntegerType()), False),
        T.StructField("unit", T.StringType(), False),
        T.StructField("k_min", T.IntegerType(), False),
        T.StructField("k_max", T.IntegerType(), False),
        T.StructField("rate_min", T.DoubleType(), False),
        T.StructField("rate_max", T.DoubleType(), False),
    ]
)

# Table name -> declared schema.  ``store_orders`` and ``order_transactions``
# are the stored names of the two fact tables.
SCHEMAS = {
    "products": PRODUCTS,
    "stores": STORES,
    "store_orders": ORDERS,
    "orders": ORDERS,
    "order_transactions": TRANSACTIONS,
    "transactions": TRANSACTIONS,
    "brand_rules": BRAND_RULES,
    "store_formats": STORE_FORMATS,
    "city_list": CITY_LIST,
    "family_templates": FAMILY_TEMPLATES,
    "filler_specs": FILLER_SPECS,
}

# Columns of the CSV form of each table, bound by position.  The product CSV
# leaves out the two audit timestamps.
CSV_COLUMNS = {
    "products": [f.name for f in PRODUCTS.fields[:13]],
    "stores": [f.name for f in STORES.fields],
    "transactions": [f.name for f in TRANSACTIONS.fields],
    "orders": [f.name for f in ORDERS.fields],
}


def csv_schema(table: str) -> T.StructType:
    """The positional CSV schema of a star table."""
    full = SCHEMAS[table]
    names = CSV_COLUMNS[table]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in full.fields if f.name in names])

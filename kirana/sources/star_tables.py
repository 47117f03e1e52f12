"""The four typed star-schema tables in a catalog database.

Parquet catalog tables keep column types and comments but not NOT NULL, so
each table also records its required columns in a table property; the
column description reads names, positions and types from the catalog and
nullability from that property.  Rows are checked against the rules on
load (see :mod:`kirana.operators.rules`), not by the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.schema import ORDERS, PRODUCTS, STORES, TRANSACTIONS

STAR_TABLES = {
    "products": (PRODUCTS, "Product catalog: one row per SKU (pack size) of a product family", "product_id"),
    "stores": (STORES, "Store network: one row per store", "store_id"),
    "orders": (ORDERS, "Replenishment order lines: one product line per store and cycle day", "order_id"),
    "transactions": (TRANSACTIONS, "Transactions derived from orders, copies per order", "transaction_id"),
}

_KEY_COMMENTS = {
    "product_id": "primary key",
    "sku_code": "unique SKU code",
    "store_id": "primary key of stores; referenced by orders",
    "order_id": "primary key of orders; referenced by transactions",
    "transaction_id": "primary key",
}

_REQUIRED_PROPERTY = "kirana.required_columns"


def _ddl(name: str, schema: T.StructType, key: str) -> str:
    cols = []
    for f in schema.fields:
        comment = _KEY_COMMENTS.get(f.name) if f.name == key or (name == "products" and f.name == "sku_code") else None
        if name in ("orders", "transactions") and f.name in ("store_id", "order_id") and f.name != key:
            comment = "references " + ("stores" if f.name == "store_id" else "orders")
        c = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            c += f" COMMENT '{comment}'"
        cols.append(c)
    return ", ".join(cols)


def create_star_tables(spark: SparkSession, database: str, location: str | None = None, replace: bool = False) -> None:
    """Create the database if absent and the four empty typed tables.

    With ``replace`` existing tables are dropped first; otherwise existing
    tables are left unchanged.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    for name, (schema, comment, key) in STAR_TABLES.items():
        full = f"{database}.{name}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        required = ",".join(f.name for f in schema.fields if not f.nullable)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(name, schema, key)}) USING parquet "
            f"COMMENT '{comment}' TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = '{required}')"
        )


def describe_star_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table and column: table_name, column_name, position, data_type, nullable."""
    rows = []
    for name in STAR_TABLES:
        full = f"{database}.{name}"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
        required = set(filter(None, props.get(_REQUIRED_PROPERTY, "").split(",")))
        for i, f in enumerate(spark.table(full).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), f.name not in required))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema).orderBy("table_name", "position").select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type", "nullable"
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast incoming rows to a star table's declared columns, in table order.

    Columns bind by name; decimals are rounded half up to the column's scale
    (a value too large for the column fails the load), absent columns are
    NULL, and a NULL ``created_timestamp`` becomes the load time.
    """
    schema = STAR_TABLES[table][0]
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name == "created_timestamp":
            c = F.coalesce(c, F.localtimestamp())
        cols.append(c.alias(f.name))
    return df.select(cols)

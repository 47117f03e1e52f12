"""Constraint-checked loading, transaction derivation and table exports.

Every loader reads its input with the declared schema, splits it into
accepted rows and rejects with every reason that applies, writes the
accepted rows as the table and the rejects to a quarantine beside it, and
returns the table as read back.  Output goes under ``target``; by default a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import approx, facts, quality, rules, sales
from kirana.operators.base import unique_products, valid_orders
from kirana.operators.ids import stored
from kirana.schema import PRODUCTS, TRANSACTIONS
from kirana.session import ensure_checkpoint_dir, run_folder
from kirana.sources import brand_rules as rules_io
from kirana.sources import csv as csv_io
from kirana.sources import feeds as feeds_io
from kirana.sources import jdbc as jdbc_io
from kirana.sources import layout
from kirana.sources import star_tables
from kirana.sources.tables import Dataset, is_missing


class RejectedRows(Exception):
    """Raised by an all-or-nothing load when any input row breaks a rule."""


def _stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("created_timestamp", F.coalesce(F.col("created_timestamp"), F.localtimestamp()))


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or run_folder(spark, name)


def load_products_table(
    spark: SparkSession, products: DataFrame, target: str, all_or_nothing: bool = False
) -> DataFrame:
    """Enforce the catalog rules on ``products`` and write accepted rows and rejects."""
    flagged = rules.product_reasons(products)
    ok, bad = rules.split_accepted(flagged)
    if all_or_nothing:
        n_bad = bad.limit(1).count()
        if n_bad:
            raise RejectedRows("the product feed has rows that break the catalog rules")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    _stamp(ok).select(*PRODUCTS.fieldNames()).write.mode("overwrite").parquet(f"{target}/table")
    return spark.read.schema(PRODUCTS).parquet(f"{target}/table")


def load_products(spark: SparkSession, folder: str, target: str | None = None, all_or_nothing: bool = False) -> DataFrame:
    """Load the raw product feed into the catalog table, setting rule breakers aside."""
    return load_products_table(spark, Dataset(spark, folder).products, _target(spark, target, "products"), all_or_nothing)


def load_stores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the store network, setting rows that break the store rules aside."""
    out = _target(spark, target, "stores")
    stores = Dataset(spark, folder).stores
    ok, bad = rules.split_accepted(rules.store_reasons(stores))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    ok.write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.schema(stores.schema).parquet(f"{out}/table")


def _with_earlier_stamps(orders: DataFrame, table: str) -> DataFrame:
    """Give orders without a load time the one they got when ``table`` was last loaded.

    Only those orders' stamps are kept aside, since the table is then replaced.
    """
    spark = orders.sparkSession
    try:
        earlier = layout.read_orders_by_month(spark, table).select("order_id", F.col("created_timestamp").alias("_earlier"))
    except AnalysisException as error:
        if is_missing(error):
            return orders
        raise
    ensure_checkpoint_dir(spark)
    unstamped = orders.where("created_timestamp IS NULL").select("order_id")
    stamps = earlier.join(unstamped, "order_id", "left_semi").checkpoint()
    stamped = orders.join(stamps, "order_id", "left")
    return stamped.withColumn("created_timestamp", F.coalesce("created_timestamp", "_earlier")).select(orders.columns)


def load_orders_table(spark: SparkSession, orders: DataFrame, stores: DataFrame, target: str) -> DataFrame:
    """Load raw order lines: drop replayed copies, quarantine rule breakers, write by month.

    The table at ``target`` is replaced as a whole.  Loading the same input
    again leaves the same rows, load times included.
    """
    flagged = rules.order_reasons(orders.dropDuplicates(["order_id"]), stores)
    ok, bad = rules.split_accepted(flagged)
    bad.select("order_id", "reasons").write.mode("overwrite").parquet(f"{target}/quarantine")
    layout.write_orders_by_month(_stamp(_with_earlier_stamps(ok, f"{target}/table")), f"{target}/table", whole=True)
    return layout.read_orders_by_month(spark, f"{target}/table").drop("order_month")


def load_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    d = Dataset(spark, folder)
    return load_orders_table(spark, d.store_orders, d.stores, _target(spark, target, "orders"))


def load_transactions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load transactions whose order is a valid order and whose row rules hold."""
    out = _target(spark, target, "transactions")
    d = Dataset(spark, folder)
    valid = valid_orders(d.store_orders, d.stores).select("order_id")
    ok, bad = rules.split_accepted(stored(rules.transaction_reasons(d.order_transactions, valid)))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    ok.write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.schema(TRANSACTIONS).parquet(f"{out}/table")


def derive_transactions(spark: SparkSession, folder: str, target: str | None = None, copies: int = 2) -> DataFrame:
    """Derive and write the transaction table from the valid orders."""
    out = _target(spark, target, "derived_transactions")
    d = Dataset(spark, folder)
    facts.derive_transactions(valid_orders(d.store_orders, d.stores), copies).write.mode("overwrite").parquet(out)
    return spark.read.schema(TRANSACTIONS).parquet(out)


def append_pending(
    spark: SparkSession, valid: DataFrame, transactions_path: str, copies: int = 2, staging: str | None = None
) -> DataFrame:
    """Append transactions of orders above the table's highest order; return the new rows.

    The new rows are staged first and then appended from the staged copy, so
    the returned rows stay those of this run after the append.
    """
    staging = staging or f"{transactions_path}_staging/{uuid.uuid4().hex[:12]}"
    existing = spark.read.schema(TRANSACTIONS).parquet(transactions_path)
    facts.pending_transactions(valid, existing, copies).write.mode("overwrite").parquet(staging)
    new_rows = spark.read.schema(TRANSACTIONS).parquet(staging)
    new_rows.write.mode("append").parquet(transactions_path)
    return new_rows


def append_pending_transactions(spark: SparkSession, folder: str, target: str | None = None, copies: int = 2) -> DataFrame:
    """Resume transaction derivation into a copy of the dataset's transaction table."""
    out = _target(spark, target, "pending_transactions")
    d = Dataset(spark, folder)
    d.order_transactions.write.mode("overwrite").parquet(f"{out}/table")
    return append_pending(spark, valid_orders(d.store_orders, d.stores), f"{out}/table", copies, f"{out}/staging")


def write_orders_by_month(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the valid orders laid out by month and return them as read back."""
    out = _target(spark, target, "orders_by_month")
    d = Dataset(spark, folder)
    layout.write_orders_by_month(valid_orders(d.store_orders, d.stores), out)
    return layout.read_orders_by_month(spark, out)


def read_order_range(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 3, 31),
    stores: Iterable[int] = (1, 2, 3),
    source: str | None = None,
) -> DataFrame:
    """Orders of a date range and stores from a month-laid-out folder.

    Without ``source`` the dataset's valid orders are first written laid out
    by month into a fresh folder.
    """
    if source is None:
        source = run_folder(spark, "orders_by_month")
        d = Dataset(spark, folder)
        layout.write_orders_by_month(valid_orders(d.store_orders, d.stores), source)
    return layout.read_order_range(spark, source, start, end, stores)


def export_table_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the catalog as header CSV and return what reading it back gives."""
    out = _target(spark, target, "products_csv")
    csv_io.write_csv(Dataset(spark, folder).products, out)
    return csv_io.read_csv_with_schema(spark, out, PRODUCTS)


def read_brand_rules(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Flatten the brand rules; also write the (brand, sub_brand, focus) side table."""
    out = _target(spark, target, "brand_rules")
    r = Dataset(spark, folder).brand_rules
    rules_io.write_rules(r, f"{out}/categories", f"{out}/sub_brands")
    return spark.read.parquet(f"{out}/categories")


def create_star_tables(spark: SparkSession, folder: str, database: str | None = None, replace: bool = True) -> DataFrame:
    """Create the typed star tables in a fresh catalog database and describe them."""
    db = database or f"kirana_{uuid.uuid4().hex[:8]}"
    star_tables.create_star_tables(spark, db, location=run_folder(spark, db), replace=replace)
    return star_tables.describe_star_tables(spark, db)


def copy_orders_to_database(
    spark: SparkSession, folder: str, url: str | None = None, table: str = "ORDERS", batch_size: int = 10_000
) -> DataFrame:
    """Append the valid orders to a database table in batches and read it back.

    Without ``url`` an in-memory database private to this process is used.
    """
    url = url or f"jdbc:derby:memory:kirana_{uuid.uuid4().hex[:8]};create=true"
    d = Dataset(spark, folder)
    jdbc_io.write_jdbc(valid_orders(d.store_orders, d.stores), url, table, batch_size)
    back = spark.read.option("preferTimestampNTZ", True).jdbc(url, table)
    return back.select([F.col(c).alias(c.lower()) for c in back.columns])


def duplicate_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_rows(Dataset(spark, folder).store_orders)


def cap_by_day(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Valid orders capped at whole days; the default limit is half the valid orders."""
    d = Dataset(spark, folder)
    return facts.cap_by_day(valid_orders(d.store_orders, d.stores), limit)


def assign_order_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    d = Dataset(spark, folder)
    return facts.assign_order_ids(valid_orders(d.store_orders, d.stores), start)


def _publish(spark: SparkSession, feeds: dict, root: str | None, name: str, inputs: list[DataFrame]) -> DataFrame:
    root = root or run_folder(spark, name)
    for df in inputs:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = feeds_io.publish_feeds(feeds, root)
        rows = counts.collect()
    finally:
        for df in inputs:
            df.unpersist()
    return spark.createDataFrame(rows, counts.schema)


def store_performance_feeds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the store performance feeds together and return their row counts."""
    d = Dataset(spark, folder)
    o = valid_orders(d.store_orders, d.stores)
    s = d.stores
    feeds = {
        "store_type_revenue": sales.store_type_revenue(o, s),
        "sales_by_store_type": sales.sales_by_store_type(o, s),
        "store_ranking": sales.store_ranking(o, s),
    }
    return _publish(spark, feeds, root, "store_feeds", [o])


def brand_category_feeds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the brand and category feeds together and return their row counts."""
    d = Dataset(spark, folder)
    o = valid_orders(d.store_orders, d.stores)
    p = unique_products(d.products)
    feeds = {
        "top_brands": sales.top_brands(o, p),
        "category_share": sales.category_share(o, p),
        "top_skus": sales.top_skus(o, p),
        "family_performance": sales.family_performance(o, p),
    }
    return _publish(spark, feeds, root, "brand_feeds", [o, p])


def approx_format_percentiles(spark: SparkSession, folder: str, types=sales.DEFAULT_FORMATS, accuracy: int = 10_000) -> DataFrame:
    d = Dataset(spark, folder)
    return approx.approx_format_percentiles(valid_orders(d.store_orders, d.stores), d.stores, types, accuracy)


def approx_monthly_reach(spark: SparkSession, folder: str, rsd: float = 0.015) -> DataFrame:
    d = Dataset(spark, folder)
    return approx.approx_monthly_reach(valid_orders(d.store_orders, d.stores), rsd)


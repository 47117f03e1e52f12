"""Corrections of loaded tables by a new delivery: whole days of orders, and the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import repair, rules
from kirana.operators.ids import assign_ids
from kirana.plans.loading import RejectedRows
from kirana.schema import COPIES, PRODUCTS, TRANSACTIONS, WINDOW_END, WINDOW_START
from kirana.sources import feeds
from kirana.sources.months import read_months, replace_months


def replace_order_days(spark: SparkSession, root: str, delivery: DataFrame, stores: DataFrame, first: dt.date, last: dt.date, quarantine: str) -> DataFrame:
    """Make the orders dated ``first`` to ``last`` those of ``delivery``, and their transactions fit.

    Delivered rows that break an order rule, lie outside the days or carry the
    id of an order of another day go to ``quarantine`` with their reasons.
    Transactions that still equal their order keep their ids; missing ones are
    numbered on from the highest id.  Only the months of these days are written,
    both tables at once.  Returns every order with its transactions' number and
    value.
    """
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    replaced = lambda date: F.col(date).between(F.lit(first), F.lit(last))
    elsewhere = read_months(spark, root, "orders").where(~replaced("order_date")).select("order_id", F.lit(True).alias("_taken"))
    judged = rules.order_reasons(delivery.dropDuplicates(["order_id"]), stores, max(first, WINDOW_START), min(last, WINDOW_END)).join(elsewhere, "order_id", "left")
    judged = judged.withColumn("reasons", F.when(F.col("_taken"), F.array_append("reasons", F.lit("taken_id"))).otherwise(F.col("reasons"))).drop("_taken")
    accepted, broken = rules.split_accepted(judged)
    broken.write.mode("overwrite").parquet(quarantine)

    transactions = read_months(spark, root, "transactions")
    recent = read_months(spark, root, "transactions", months)
    kept = repair.kept_transactions(accepted, recent.where(replaced("date")), COPIES)
    highest = transactions.agg(F.max("transaction_id")).first()[0] or 0
    added = repair.added_transactions(accepted, kept, highest + 1, COPIES)
    replace_months(
        spark,
        root,
        {
            "orders": read_months(spark, root, "orders", months).where(~replaced("order_date")).unionByName(accepted),
            "transactions": recent.where(~replaced("date")).unionByName(kept.unionByName(added).select(TRANSACTIONS.names)),
        },
        months,
    )
    return orders_with_transactions(read_months(spark, root, "orders"), read_months(spark, root, "transactions"))


def orders_with_transactions(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each order with the number and the summed value of its transactions."""
    per_order = transactions.groupBy("order_id").agg(F.count(F.lit(1)).alias("transactions"), F.sum("value").cast("decimal(22,2)").alias("transaction_value"))
    return orders.drop("created_timestamp").join(per_order, "order_id", "left").fillna(0, ["transactions"])


def merge_catalog_delivery(spark: SparkSession, root: str, delivery: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge a ``delivery`` that numbers products anew into the catalog under ``root``.

    Products match by ``sku_code`` and keep their ``product_id``.  New ones are
    numbered on from the highest id that the catalog or any order uses; those no
    longer delivered stay, since orders refer to them.  A delivery with a row
    that breaks the catalog rules is refused as a whole, as its product would
    look discontinued.  Returns the catalog with ``old_price`` and ``change``.
    """
    if not rules.product_reasons(delivery).where(F.size("reasons") > 0).isEmpty():
        raise RejectedRows("the catalog delivery has rows that break the catalog rules")
    current = read_catalog(spark, root)
    both = current.alias("c").join(delivery.distinct().alias("d"), "sku_code", "full")
    stays, comes = F.col("c.product_id").isNotNull(), F.col("d.product_id").isNotNull()
    repriced = stays & comes & (F.col("c.unit_price") != F.col("d.unit_price"))
    change = F.when(~stays, "new").when(~comes, "discontinued").when(repriced, "repriced").otherwise("same")
    given = [c for c in PRODUCTS.names if c not in ("product_id", "sku_code", "created_timestamp", "updated_timestamp")]
    merged = both.select(
        F.col("c.product_id").alias("product_id"),
        "sku_code",
        *[F.when(comes, F.col(f"d.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in given],
        F.when(stays, F.col("c.created_timestamp")).otherwise(F.localtimestamp()).alias("created_timestamp"),
        F.when(repriced, F.localtimestamp()).otherwise(F.col("c.updated_timestamp")).alias("updated_timestamp"),
        F.col("c.unit_price").alias("old_price"),
        change.alias("change"),
    )
    used = current.select("product_id").unionByName(orders.select("product_id")).agg(F.max("product_id")).first()[0] or 0
    new = assign_ids(merged.where("change = 'new'").drop("product_id"), ["sku_code"], "product_id", used + 1)

    version = feeds.new_version()
    path = f"{root}/versions/{version}"
    columns = [*PRODUCTS.names, "old_price", "change"]
    merged.where("change <> 'new'").select(columns).unionByName(new.select(columns)).write.parquet(f"{path}/products")
    catalog = spark.read.parquet(f"{path}/products")
    changes = catalog.where("change = 'repriced'").select("product_id", "sku_code", "old_price", F.col("unit_price").alias("new_price"), F.col("updated_timestamp").alias("changed_at"))
    changes.write.parquet(f"{path}/price_changes")
    feeds.commit_version(spark, root, [(version, "products", catalog.count()), (version, "price_changes", changes.count())])
    return catalog


def write_catalog(catalog: DataFrame, root: str) -> None:
    """Start a catalog under ``root`` that deliveries are merged into."""
    feeds.publish_feeds({"products": catalog}, root)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as last merged."""
    return feeds.read_feed(spark, root, "products").select(PRODUCTS.names)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of all merges so far."""
    merges = spark.read.schema(feeds.MANIFEST).parquet(f"{root}/manifests").where("feed = 'price_changes'").select("version").collect()
    return spark.read.parquet(*[f"{root}/versions/{m.version}/price_changes" for m in merges])

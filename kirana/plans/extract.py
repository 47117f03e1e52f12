"""A small but complete star schema cut out of a full one, for development."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators import rules
from kirana.operators.base import valid_orders
from kirana.operators.ids import stored
from kirana.session import run_folder
from kirana.sources import csv as csv_io
from kirana.sources.tables import Dataset, table_path


def drawn_stores(stores: DataFrame, share: float, seed: int) -> DataFrame:
    """``share`` of the stores of each format, rounded up, drawn by a hash of seed and store."""
    kind = Window.partitionBy("store_type")
    place = F.row_number().over(kind.orderBy(F.xxhash64(F.lit(seed), "store_id"), "store_id"))
    wanted = F.ceil(F.count(F.lit(1)).over(kind) * F.lit(Decimal(str(share))))
    return stores.withColumns({"_place": place, "_wanted": wanted}).where("_place <= _wanted").drop("_place", "_wanted")


def extract_dev_dataset(spark: SparkSession, folder: str, share: float = 0.05, seed: int = 42, target: str | None = None) -> DataFrame:
    """Write some stores of every format with all their orders, transactions and products.

    ``target`` becomes a dataset folder like ``folder``, with products, stores
    and transactions also as header CSV under ``csv``.  Rows that the loaders
    would refuse are left out.  Returns the figures of each drawn store.
    """
    d, out = Dataset(spark, folder), target or run_folder(spark, "dev_dataset")

    def written(rows: DataFrame, table: str) -> DataFrame:
        rows.write.parquet(table_path(out, table))
        return getattr(Dataset(spark, out), table)

    accepted = lambda judged: rules.split_accepted(judged)[0]
    stores = written(drawn_stores(accepted(rules.store_reasons(d.stores)), share, seed), "stores")
    orders = written(valid_orders(d.store_orders, stores), "store_orders")
    products = written(accepted(rules.product_reasons(d.products)).join(orders, "product_id", "left_semi"), "products")
    # An id used twice is refused, also if its other row belongs to another store.
    mine = d.order_transactions.join(orders, "order_id", "left_semi").select("transaction_id")
    sharing_ids = d.order_transactions.join(mine, "transaction_id", "left_semi")
    transactions = written(accepted(rules.transaction_reasons(stored(sharing_ids), orders)), "order_transactions")
    for name, rows in {"products": products.drop("created_timestamp", "updated_timestamp"), "stores": stores, "transactions": transactions}.items():
        csv_io.write_csv(rows, f"{out}/csv/{name}")

    catalog = products.select("product_id", F.col("product_id").alias("_listed"))
    sold = orders.join(catalog, "product_id", "left").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("revenue"), F.count_distinct("_listed").alias("products")
    )
    copies = transactions.select("order_id").join(orders.select("order_id", "store_id"), "order_id").groupBy("store_id").agg(F.count(F.lit(1)).alias("transactions"))
    figures = stores.select("store_id", "store_type").join(sold, "store_id", "left").join(copies, "store_id", "left")
    none = lambda c, kind="long": F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return figures.select("store_id", "store_type", none("orders"), none("revenue", "decimal(22,2)"), none("transactions"), none("products"))

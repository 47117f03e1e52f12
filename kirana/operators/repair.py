"""Repairs of stored tables: the catalog's texts and the transactions of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.ids import assign_ids, differing_keys, stored
from kirana.schema import CATEGORIES


def repair_catalog(p: DataFrame, rules: DataFrame) -> DataFrame:
    """The catalog with known categories spelt right and garbled or missing brands restored.

    A brand is garbled if it is what a known brand's UTF-8 bytes give when
    read as Latin-1.  A missing brand is that of its family's other products,
    if they agree on one.
    """
    spelt = F.coalesce(*[F.when(F.lower(F.trim("category")) == c.lower(), F.lit(c)) for c in CATEGORIES], F.col("category"))
    known = rules.select("brand").distinct()
    garbled = known.select(F.decode(F.encode("brand", "UTF-8"), "ISO-8859-1").alias("read_as"), F.col("brand").alias("meant"))
    garbled = garbled.join(known, F.col("read_as") == known["brand"], "left_anti")
    first = p.join(garbled, F.col("brand") == F.col("read_as"), "left").withColumn("named", F.coalesce("meant", "brand"))
    family = first.groupBy(F.col("psku_code").alias("family")).agg(F.min("named").alias("only"), F.max("named").alias("other")).where("only = other").drop("other")
    brand = F.coalesce("named", "only")
    values = {"category": spelt, "brand": brand}
    return first.join(family, F.col("named").isNull() & (F.col("psku_code") == F.col("family")), "left").select(
        *[values.get(c, F.col(c)).alias(c) for c in p.columns],
        (~spelt.eqNullSafe(F.col("category"))).alias("category_repaired"),
        (~brand.eqNullSafe(F.col("brand"))).alias("brand_repaired"),
    )


def judged_transactions(o: DataFrame, t: DataFrame, copies: int = 2) -> DataFrame:
    """Transactions with an ``action`` if they stay, or else the ``reason`` for their removal.

    The first ``copies`` transactions of each order that equal it stay, with
    the right unit price.  Transactions are shuffled once, to their orders.
    """
    facts = o.select("order_id", *[F.col(c).alias(f"_{c}") for c in ("store_id", "product_id", "order_date", "quantity", "total_value")])
    same = (F.col("store_id") == F.col("_store_id")) & (F.col("product_id") == F.col("_product_id")) & (F.col("date") == F.col("_order_date"))
    same &= (F.col("quantity") == F.col("_quantity")) & (F.col("value") == F.col("_total_value"))
    # An id that several orders' transactions carry stays with one of them.
    shared = t.join(differing_keys(t, "transaction_id"), "transaction_id", "left_semi").join(facts, "order_id").where(same)
    owners = stored(shared.groupBy("transaction_id").agg(F.min("order_id").alias("_owner")))
    fits = F.coalesce(same & (F.col("order_id") == F.coalesce("_owner", "order_id")), F.lit(False))
    joined = t.join(owners, "transaction_id", "left").join(facts, "order_id", "left").withColumn("_fits", fits)
    inside = Window.partitionBy("order_id", "_fits").orderBy("transaction_id")
    placed = joined.withColumns({"_n": F.dense_rank().over(inside), "_last": F.lag("transaction_id").over(inside)})
    stays = F.col("_fits") & (F.col("_n") <= copies) & F.coalesce(F.col("_last") != F.col("transaction_id"), F.lit(True))
    price = F.round(F.col("value") / F.col("quantity"), 2).cast("decimal(10,2)")
    action = F.when(stays, F.when(F.col("unit_price").eqNullSafe(price), "kept").otherwise("corrected"))
    reason = F.when(F.col("_store_id").isNull(), "no valid order").otherwise("differs from its order or is a surplus copy")
    values = {"unit_price": F.when(stays, price).otherwise(F.col("unit_price"))}
    return placed.select(*[values.get(c, F.col(c)).alias(c) for c in t.columns], action.alias("action"), F.when(~stays, reason).alias("reason"))


def kept_transactions(o: DataFrame, t: DataFrame, copies: int = 2) -> DataFrame:
    """The first ``copies`` transactions of each order that equal it, with the right unit price."""
    return judged_transactions(o, t, copies).where("action IS NOT NULL").drop("reason")


def added_transactions(o: DataFrame, kept: DataFrame, first_id: int, copies: int = 2) -> DataFrame:
    """Transactions that orders lack, numbered from ``first_id`` in order of ``order_id``."""
    have = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_have"))
    short = o.join(have, "order_id", "left").where(F.coalesce("_have", F.lit(0)) < copies)
    missing = short.withColumn("_copy", F.explode(F.sequence(F.coalesce("_have", F.lit(0)) + 1, F.lit(copies).cast("long"))))
    return assign_ids(missing, ["order_id", "_copy"], "transaction_id", first_id).select(
        "transaction_id",
        "order_id",
        "store_id",
        "product_id",
        F.col("order_date").alias("date"),
        "quantity",
        F.col("total_value").alias("value"),
        F.round(F.col("total_value") / F.col("quantity"), 2).cast("decimal(10,2)").alias("unit_price"),
        F.lit("added").alias("action"),
    )

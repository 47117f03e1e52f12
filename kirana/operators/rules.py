"""Table constraints as row rules: every reason a row would be refused.

The star tables carry NOT NULL, CHECK, primary-key, unique and foreign-key
rules.  File reads do not enforce them, so each loader splits its input into
accepted rows and rejects, and every reject carries the sorted list of all
the rules it breaks.  Key rules are checked with an aggregate per key joined
back to the rows, never by collecting a key's rows into one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.ids import differing_keys
from kirana.schema import CATEGORIES, CYCLE_DAYS, MAX_MULTIPLIER, STORE_TYPES, WINDOW_END, WINDOW_START

PRODUCT_REQUIRED = [
    "product_id",
    "category",
    "sub_category",
    "brand",
    "psku",
    "psku_code",
    "sku",
    "sku_code",
    "unit_price",
]

STORE_REQUIRED = ["store_id", "store_type", "cycle_days", "avg_sales_multiplier"]


def _reasons(*pairs: tuple[str, Column]) -> Column:
    """Sorted array of the names whose condition is true (NULL counts as false)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def _any_null(columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def _outside(col: str, start: dt.date, end: dt.date) -> Column:
    return F.coalesce(~F.col(col).between(F.lit(start), F.lit(end)), F.lit(True))


def order_reasons(orders: DataFrame, stores: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Order lines with a ``reasons`` column: date, quantity, store, value.

    A NULL in a checked column breaks that rule.  Unknown products are not a
    reason: the order table has no reference to the catalog.
    """
    known = stores.select("store_id", F.lit(True).alias("_known_store")).dropDuplicates(["store_id"])
    flagged = orders.join(known, "store_id", "left")
    reasons = _reasons(
        ("date", _outside("order_date", start, end)),
        ("quantity", F.coalesce(F.col("quantity") < 1, F.lit(True))),
        ("store", F.col("_known_store").isNull()),
        ("value", F.coalesce(F.col("total_value") <= 0, F.lit(True))),
    )
    return flagged.select(*orders.columns, reasons.alias("reasons"))


def order_rule_rejects(orders: DataFrame, stores: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per distinct rejected ``order_id`` with every rule it breaks."""
    flagged = order_reasons(orders, stores, start, end)
    return (
        flagged.where(F.size("reasons") > 0)
        .dropDuplicates(["order_id"])
        .select("order_id", "reasons")
    )


def product_reasons(products: DataFrame) -> DataFrame:
    """Distinct catalog rows with a ``reasons`` column.

    Reasons are ``null`` (a required attribute is missing), ``category`` (not
    one of the six names, exactly), ``price`` (``unit_price <= 0``),
    ``duplicate_id`` (another distinct row has the same ``product_id``) and
    ``duplicate_sku`` (a row of another ``product_id`` has the same
    ``sku_code``).
    """
    rows = products.distinct()
    per_id = (
        rows.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_id_rows"))
    )
    per_sku = (
        rows.where(F.col("sku_code").isNotNull())
        .groupBy("sku_code")
        .agg(F.count_distinct("product_id").alias("_sku_ids"))
    )
    flagged = rows.join(per_id, "product_id", "left").join(per_sku, "sku_code", "left")
    reasons = _reasons(
        ("category", ~F.col("category").isin(list(CATEGORIES))),
        ("duplicate_id", F.col("_id_rows") > 1),
        ("duplicate_sku", F.col("_sku_ids") > 1),
        ("null", _any_null(PRODUCT_REQUIRED)),
        ("price", F.col("unit_price") <= 0),
    )
    return flagged.select(*products.columns, reasons.alias("reasons"))


def product_rule_rejects(products: DataFrame) -> DataFrame:
    """One row per distinct rejected catalog row: product_id, sku_code, reasons."""
    return product_reasons(products).where(F.size("reasons") > 0).select("product_id", "sku_code", "reasons")


def store_reasons(stores: DataFrame) -> DataFrame:
    """Distinct store rows with a ``reasons`` column.

    Reasons are ``null``, ``store_type``, ``cycle_days``, ``multiplier``
    (outside (0, 2.5]) and ``duplicate_id`` (another distinct row has the
    same ``store_id``).
    """
    rows = stores.distinct()
    per_id = (
        rows.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    )
    flagged = rows.join(per_id, "store_id", "left")
    m = F.col("avg_sales_multiplier")
    reasons = _reasons(
        ("cycle_days", ~F.col("cycle_days").isin(list(CYCLE_DAYS))),
        ("duplicate_id", F.col("_id_rows") > 1),
        ("multiplier", ~((m > 0) & (m <= F.lit(MAX_MULTIPLIER)))),
        ("null", _any_null(STORE_REQUIRED)),
        ("store_type", ~F.col("store_type").isin(list(STORE_TYPES))),
    )
    return flagged.select(*stores.columns, reasons.alias("reasons"))


def transaction_reasons(
    transactions: DataFrame, valid: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Distinct transaction rows with a ``reasons`` column.

    Reasons are ``date``, ``duplicate_id`` (the ``transaction_id`` is on
    another distinct row), ``order`` (not a valid order's id), ``quantity``
    and ``value``.  A NULL ``unit_price`` is allowed.

    Whole rows are shuffled once, by ``order_id``: that brings equal rows
    together as well as a row and its order.
    """
    rows = transactions.repartition("order_id").distinct()
    shared = differing_keys(transactions, "transaction_id").withColumn("_shared", F.lit(True))
    owners = valid.select("order_id", F.lit(True).alias("_owned"))
    flagged = rows.join(owners, "order_id", "left").join(shared, "transaction_id", "left")
    reasons = _reasons(
        ("date", _outside("date", start, end)),
        ("duplicate_id", F.col("_shared").isNotNull() | F.col("transaction_id").isNull()),
        ("order", F.col("_owned").isNull()),
        ("quantity", F.coalesce(F.col("quantity") < 1, F.lit(True))),
        ("value", F.coalesce(F.col("value") <= 0, F.lit(True))),
    )
    return flagged.select(*transactions.columns, reasons.alias("reasons"))


def split_accepted(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reasons``, rejected rows with them)."""
    ok = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.where(F.size("reasons") > 0)
    return ok, bad

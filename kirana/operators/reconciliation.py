"""Why figures of the same month differ between reports, and between one day and a later one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.measures import month_start, percent
from kirana.operators.base import order_rules


def _money(value: Column, condition: Column | None = None) -> Column:
    counted = value if condition is None else F.when(condition, value)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("decimal(22,2)")


def reconcile_revenue(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's delivered value, split into repeats, rejected orders and revenue, and what parts of the revenue some reports miss.

    ``orders`` are the lines as delivered and ``products`` has one row per
    product.  Copies of an order are brought together once; everything else is
    one aggregate.
    """
    columns = ("store_id", "product_id", "order_date", "quantity", "total_value")
    once = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in columns])
    known = once.join(stores.select("store_id", "region", F.lit(True).alias("_store")), "store_id", "left").join(
        products.select("product_id", "brand", F.lit(True).alias("_product")), "product_id", "left"
    )
    valid = F.coalesce(order_rules() & F.col("_store"), F.lit(False))
    value, product = F.col("total_value"), F.col("_product").isNotNull()
    return known.groupBy(month_start("order_date").alias("month")).agg(
        _money(value * F.col("_rows")).alias("delivered"),
        _money(value * (F.col("_rows") - 1)).alias("repeated"),
        _money(value, ~valid).alias("rejected"),
        _money(value, valid).alias("revenue"),
        F.count_if(valid).alias("orders"),
        _money(value, valid & ~product).alias("unknown_product"),
        _money(value, valid & product & F.col("brand").isNull()).alias("no_brand"),
        _money(value, valid & F.col("region").isNull()).alias("no_region"),
    )


def monthly_sales_as_reported(o: DataFrame) -> DataFrame:
    """What the sales of each month looked like at the end of every later month in which orders were still loaded.

    An order without a load time, or loaded before its month, counts from its
    own month on.
    """
    month = month_start("order_date")
    loaded = F.greatest(month, month_start(F.col("created_timestamp").cast("date")))
    added = o.groupBy(month.alias("month"), loaded.alias("load_month")).agg(
        F.count(F.lit(1)).alias("added_orders"), F.sum("total_value").cast("decimal(22,2)").alias("added_revenue")
    )
    whole = Window.partitionBy("month")
    so_far = whole.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.sum("added_revenue").over(so_far).cast("decimal(22,2)")
    return added.select(
        "*",
        F.sum("added_orders").over(so_far).alias("reported_orders"),
        revenue.alias("reported_revenue"),
        percent(revenue, F.sum("added_revenue").over(whole)).alias("reported_pct"),
    )

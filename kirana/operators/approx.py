"""Approximate distribution and reach measures for very large fact tables.

Exact quartiles keep every distinct value of a group, and exact distinct
counts shuffle every distinct key.  These versions keep fixed-size sketches
per group instead: ``percentile_approx`` (a quantile summary with a stated
rank error of about ``1 / accuracy`` of the group) and
``approx_count_distinct`` (HyperLogLog++ with relative standard deviation
``rsd``).  Both merge map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.measures import month_start
from kirana.operators.base import ordered, with_stores

FORMAT_KEYS = ["store_type", "cycle_days", "avg_sales_multiplier"]


def approx_format_percentiles(
    o: DataFrame, s: DataFrame, types: Sequence[str] = ("Mobile", "Supermarket", "Hypermarket"), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of order value per format and multiplier; counts exact."""
    lines = with_stores(o, s, *FORMAT_KEYS).where(F.col("store_type").isin(list(types)))
    q = F.percentile_approx("total_value", [0.25, 0.5, 0.75], accuracy)
    g = lines.groupBy(*FORMAT_KEYS).agg(F.count(F.lit(1)).alias("total_orders"), q.alias("_q"))
    return g.select(
        *FORMAT_KEYS,
        "total_orders",
        F.col("_q")[0].cast("decimal(12,2)").alias("p25_order_value"),
        F.col("_q")[1].cast("decimal(12,2)").alias("median_order_value"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p75_order_value"),
    ).transform(ordered(*FORMAT_KEYS))


def approx_monthly_reach(o: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Monthly orders (exact) with estimated active stores and distinct products.

    The default relative standard deviation of 1.5 % (2^13 registers) keeps a
    5 % error bound more than four standard deviations away, at a fraction of
    the cost of 1 %.
    """
    g = o.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("store_id", rsd).alias("_stores"),
        F.approx_count_distinct("product_id", rsd).alias("_products"),
    )
    return g.select(
        "month",
        "orders",
        F.greatest(F.col("_stores"), F.lit(1)).cast("bigint").alias("approx_active_stores"),
        F.greatest(F.col("_products"), F.lit(1)).cast("bigint").alias("approx_unique_products"),
    ).transform(ordered("month"))

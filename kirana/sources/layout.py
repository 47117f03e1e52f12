"""Fact tables laid out by month so date and store lookups skip data.

Orders are written partitioned by ``order_month`` and, inside each month,
range-partitioned and sorted by (store_id, order_date).  A large month is
spread over several writer tasks instead of one, and the sort makes the
Parquet min/max statistics of ``store_id`` and ``order_date`` tight, so a
reader that filters on a date range and a few stores prunes whole month
folders and skips row groups inside the rest.  Writes use dynamic partition
overwrite: only the months present in the written rows are replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.measures import month_start
from kirana.schema import ORDERS

ORDERS_BY_MONTH = T.StructType(ORDERS.fields + [T.StructField("order_month", T.DateType(), True)])


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month``, the first day of the order date's month."""
    return orders.withColumn("order_month", month_start("order_date"))


def write_orders_by_month(orders: DataFrame, path: str, partitions: int | None = None, mode: str = "overwrite", whole: bool = False) -> None:
    """Write orders under ``path/order_month=YYYY-MM-01/``.

    ``overwrite`` replaces only the months present in ``orders``, or the
    ``whole`` table; ``append`` adds files beside the existing ones.
    """
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (
        with_order_month(orders)
        .repartitionByRange(n, "order_month", "store_id", "order_date")
        .sortWithinPartitions("order_month", "store_id", "order_date")
    )
    (
        laid.write.mode(mode)
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("order_month")
        .parquet(path)
    )


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-laid-out order folder, with ``order_month`` as a date column."""
    return spark.read.schema(ORDERS_BY_MONTH).parquet(path)


def read_order_range(
    spark: SparkSession, path: str, start: dt.date, end: dt.date, stores: Iterable[int] = ()
) -> DataFrame:
    """Orders dated in [start, end] (inclusive) of the given stores (all if empty).

    The filter on ``order_month`` prunes month folders outside the range; the
    date and store filters are pushed into the Parquet scan.
    """
    df = read_orders_by_month(spark, path)
    first_month = dt.date(start.year, start.month, 1)
    cond = F.col("order_month").between(F.lit(first_month), F.lit(end)) & F.col("order_date").between(
        F.lit(start), F.lit(end)
    )
    ids = [int(s) for s in stores]
    if ids:
        cond = cond & F.col("store_id").isin(ids)
    return df.where(cond).drop("order_month")

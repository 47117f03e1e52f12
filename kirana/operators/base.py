"""Row rules and the cleaned fact and dimension inputs every report starts from.

An order line is *valid* when ``quantity >= 1``, ``total_value > 0``, its
``order_date`` lies in the window and its ``store_id`` is a known store.
Rows that repeat an ``order_id`` are identical copies (a committed day that
was loaded again), so each ``order_id`` counts once.

The de-duplication is a hash shuffle on ``order_id``; nothing else about the
copies is assumed.  Filters are applied before it so that Parquet row groups
are skipped and the shuffle only carries valid rows.  Reports over a table
written by ``load_orders`` can pass ``deduplicate=False``: that table already
holds one row per ``order_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.schema import WINDOW_END, WINDOW_START


def order_rules(start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> Column:
    """The row-level order rules (everything but the store reference).

    A plain conjunction of comparisons, so Spark pushes it into the Parquet
    scan as row-group filters.  Used as a filter, a NULL in a checked column
    drops the row, which is the rule: NULL never passes.
    """
    return (
        (F.col("quantity") >= 1)
        & (F.col("total_value") > 0)
        & (F.col("order_date") >= F.lit(start))
        & (F.col("order_date") <= F.lit(end))
    )


def valid_orders(
    orders: DataFrame,
    stores: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    deduplicate: bool = True,
    store_columns: Sequence[str] = (),
) -> DataFrame:
    """Valid order lines, one row per ``order_id``.

    The store reference is checked with a join to ``stores``: a left semi
    join, or an inner join that also attaches ``store_columns`` when a
    report needs store attributes anyway (one join instead of two).  Spark
    broadcasts the store table while its estimated size is under the
    broadcast threshold and sort-merges otherwise.  The join comes after the
    de-duplication, which is equivalent because copies are identical.
    """
    kept = orders.where(order_rules(start, end))
    if deduplicate:
        kept = kept.dropDuplicates(["order_id"])
    if store_columns:
        joined = kept.join(stores.select("store_id", *store_columns), "store_id")
        return joined.select(*orders.columns, *store_columns)
    return kept.join(stores.select("store_id"), "store_id", "left_semi").select(*orders.columns)


def unique_products(products: DataFrame) -> DataFrame:
    """The catalog with one row per ``product_id`` (its repeats are identical)."""
    return products.dropDuplicates(["product_id"])


def with_stores(orders: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    """Attach store attributes to order lines by ``store_id`` (inner join).

    Columns the lines already carry (see ``valid_orders(store_columns=...)``)
    are not joined again.
    """
    missing = [c for c in columns if c not in orders.columns]
    if not missing:
        return orders
    return orders.join(stores.select("store_id", *missing), "store_id")


def with_products(orders: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Attach product attributes by ``product_id``; unknown products drop out."""
    return orders.join(products.select("product_id", *columns), "product_id")


def ordered(*cols):
    """Sort a small final result on one partition: ``df.transform(ordered(...))``.

    Report results are aggregates bounded by the dimensions (days, months,
    formats, brands), so moving them to a single partition is cheap, and it
    spares the sampling job of a range-partitioned global sort.  The
    aggregation before it keeps all of its parallelism.
    """
    return lambda df: df.repartition(1).orderBy(*cols)

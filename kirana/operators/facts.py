"""Building the store network, replenishment orders and transactions.

Each step is a table-to-table plan: formats and places become stores; stores
become a replenishment calendar; calendar days become order lines with
keyed random products and quantities; lines are priced, numbered and
optionally capped at whole days; valid orders become transactions.  Every
draw is keyed on the row's natural key and the seed, so output does not
depend on partitioning and a retried task reproduces its rows exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.draws import normal, poisson_cdf, poisson_terms, uniform, uniform_between, uniform_int, with_poisson_draw
from kirana.operators.base import unique_products
from kirana.operators.ids import assign_ids, number_by_key, number_rows
from kirana.schema import MAX_MULTIPLIER, WINDOW_END, WINDOW_START

# Opening dates are 2010-01-01 plus 0..4700 days.
FIRST_OPENING = dt.date(2010, 1, 1)
OPENING_SPAN_DAYS = 4700


def build_stores(formats: DataFrame, cities: DataFrame, total: int = 2000, seed: int = 42) -> DataFrame:
    """``int(total x share)`` stores per format, ids from 1 in format position order.

    Ids come from ``spark.range`` and are matched to the formats' id ranges
    (a six-row table), so generation is spread over all tasks.
    """
    spark = formats.sparkSession
    counts = formats.select(
        "position",
        "store_type",
        "cycle_days",
        "multiplier",
        F.floor(F.lit(total) * F.col("share")).cast("long").alias("_n"),
    )
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    bounds = counts.select("*", F.sum("_n").over(w).alias("_last")).select(
        "*", (F.col("_last") - F.col("_n") + 1).alias("_first")
    )
    ids = spark.range(1, total + 1).withColumnRenamed("id", "store_id")
    stores = ids.join(
        F.broadcast(bounds.where(F.col("_n") > 0)),
        (F.col("store_id") >= F.col("_first")) & (F.col("store_id") <= F.col("_last")),
    )
    places = cities.select(
        "city", "region", "state", (F.row_number().over(Window.orderBy("city", "region", "state")) - 1).alias("_place")
    )
    n_places = places.agg(F.count(F.lit(1)).alias("_places"))
    stores = stores.crossJoin(F.broadcast(n_places)).withColumn(
        "_place", F.floor(uniform(seed, "store_city", "store_id") * F.col("_places")).cast("int")
    )
    stores = stores.join(places, "_place", "left")
    m = F.col("multiplier").cast("double") * (F.lit(1.0) + F.lit(0.05) * normal(seed, "store_multiplier", "store_id"))
    m = F.least(F.greatest(F.round(m, 2), F.lit(0.01)), F.lit(MAX_MULTIPLIER))
    urban = uniform(seed, "store_area", "store_id") < 0.85
    opened = F.date_add(F.lit(FIRST_OPENING), uniform_int(0, OPENING_SPAN_DAYS, seed, "store_opened", "store_id").cast("int"))
    return stores.select(
        F.col("store_id").cast("int").alias("store_id"),
        "store_type",
        F.col("cycle_days").cast("int").alias("cycle_days"),
        m.cast("decimal(4,2)").alias("avg_sales_multiplier"),
        "city",
        "region",
        "state",
        uniform_int(100000, 999999, seed, "store_pin", "store_id").cast("int").alias("pin_code"),
        F.when(urban, F.lit("Urban")).otherwise(F.lit("Semi-Urban")).alias("area_type"),
        opened.alias("established_date"),
    )


def store_offset(seed: int) -> Column:
    """A store's phase: uniform in 0..cycle_days - 1, keyed on the store."""
    return uniform_int(0, F.col("cycle_days") - 1, seed, "store_offset", "store_id").cast("int")


def replenishment_calendar(
    stores: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, seed: int = 42
) -> DataFrame:
    """One row per store and replenishment day in [start, end].

    Days are ``start + offset + k x cycle_days``; a store whose first day
    falls after ``end`` has none.
    """
    first = F.date_add(F.lit(start), store_offset(seed))
    step = F.make_interval(days=F.col("cycle_days"))
    cal = stores.select("store_id", "cycle_days", first.alias("_first")).where(F.col("_first") <= F.lit(end))
    return cal.select(
        "store_id",
        "cycle_days",
        F.explode(F.sequence(F.col("_first"), F.lit(end), step)).alias("order_date"),
    )


def poisson_table(stores: DataFrame, terms: int, rate: float = 8.0) -> DataFrame:
    """Cumulative Poisson(rate x multiplier) arrays of ``terms`` entries, one row per distinct multiplier.

    A decimal(4,2) multiplier has fewer than 10,000 values, and a valid one,
    in (0, 2.5], at most 250, so this table's size is bounded whatever the
    data, and broadcasting it is safe.
    """
    return (
        stores.select("avg_sales_multiplier")
        .distinct()
        .select("avg_sales_multiplier", poisson_cdf(F.lit(rate) * F.col("avg_sales_multiplier").cast("double"), terms).alias("_cdf"))
    )


def numbered_products(products: DataFrame) -> DataFrame:
    """Priced products with a dense 0-based ``_ordinal`` in product_id order."""
    priced = unique_products(products).where(F.col("unit_price") > 0).select("product_id", "unit_price")
    return assign_ids(priced, ["product_id"], id_col="_ordinal", start=0)


def order_lines(
    calendar: DataFrame, stores: DataFrame, products: DataFrame, per_cycle: int = 200, seed: int = 42
) -> DataFrame:
    """``per_cycle`` lines per store-day, each with a uniform product and a Poisson quantity.

    ``quantity = max(1, Poisson(8 x multiplier))`` with the store's stored
    multiplier.  Products are drawn with replacement through a dense ordinal,
    so the draw needs only an equi-join, not a scan of the catalog per line.
    Other calendar columns (such as a day rank) are carried through.
    """
    extra = [c for c in calendar.columns if c not in ("store_id", "order_date", "cycle_days")]
    numbered = numbered_products(products)
    n_products = numbered.agg(F.count(F.lit(1)).alias("_products"))
    # The calendar is 1/per_cycle the size of the lines; spreading it over the
    # shuffle partitions first makes the line expansion run on every task
    # even when the store table is a single file.
    spread = calendar.repartition(int(calendar.sparkSession.conf.get("spark.sql.shuffle.partitions")), "store_id", "order_date")
    largest = stores.agg(F.max("avg_sales_multiplier").cast("double")).first()[0] or 0.0
    terms = poisson_terms(8.0 * largest)
    days = spread.join(stores.select("store_id", "avg_sales_multiplier"), "store_id").join(
        F.broadcast(poisson_table(stores, terms)), "avg_sales_multiplier"
    )
    lines = days.select(
        "store_id", "order_date", *extra, "_cdf", F.explode(F.sequence(F.lit(1), F.lit(per_cycle))).alias("line")
    ).crossJoin(F.broadcast(n_products))
    keys = ("store_id", "order_date", "line")
    lines = lines.select(
        "store_id",
        "order_date",
        F.col("line").cast("int").alias("line"),
        *extra,
        "_cdf",
        F.floor(uniform(seed, "line_product", *keys) * F.col("_products")).cast("long").alias("_ordinal"),
        uniform(seed, "line_quantity", *keys).alias("_u"),
    )
    lines = with_poisson_draw(lines, "_cdf", "_u", "_draw", terms)
    return lines.join(numbered.select("_ordinal", "product_id"), "_ordinal").select(
        "store_id",
        "order_date",
        "line",
        "product_id",
        F.greatest(F.lit(1), F.col("_draw")).cast("int").alias("quantity"),
        *extra,
    )


def price_orders(lines: DataFrame, products: DataFrame, stores: DataFrame, seed: int = 42) -> DataFrame:
    """``total_value = round(quantity x unit_price x U(0.85, 1.15) x multiplier, 2)``.

    Lines whose product has no price drop out; other line columns are kept.
    """
    extra = [c for c in lines.columns if c not in ("store_id", "order_date", "line", "product_id", "quantity")]
    p = unique_products(products).where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    priced = lines.join(p, "product_id").join(stores.select("store_id", "avg_sales_multiplier"), "store_id")
    u = uniform_between(0.85, 1.15, seed, "line_discount", "store_id", "order_date", "line")
    value = (
        F.col("quantity").cast("double")
        * F.col("unit_price").cast("double")
        * u
        * F.col("avg_sales_multiplier").cast("double")
    )
    total = F.greatest(F.round(value, 2), F.lit(0.01)).cast("decimal(12,2)")
    return priced.select("store_id", "order_date", "line", "product_id", "quantity", total.alias("total_value"), *extra)


def cap_by_day(orders: DataFrame, limit: int | None = None, already: int = 0, weight: str | None = None) -> DataFrame:
    """Keep whole days while the count of orders on earlier days is below ``limit``.

    Without ``limit``, that is half the number of orders, rounded down, which
    the counts per day add up to.  ``already`` counts orders kept before the
    first day of ``orders``; ``weight`` names a column holding how many orders
    each row stands for (for capping a calendar of store-days before lines
    exist).  Only per-day counts (one row per date) are windowed.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    per_day = orders.groupBy("order_date").agg(n.alias("_n"))
    before = F.sum("_n").over(Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1))
    most = F.floor(F.sum("_n").over(Window.partitionBy()) / 2) if limit is None else F.lit(int(limit))
    days = per_day.select("order_date", (F.coalesce(before, F.lit(0)) + F.lit(already)).alias("_before"), most.alias("_most"))
    kept = days.where(F.col("_before") < F.col("_most")).select("order_date")
    return orders.join(kept, "order_date", "left_semi").select(*orders.columns)


def assign_order_ids(orders: DataFrame, start: int = 1) -> DataFrame:
    """(new_order_id, order_id), consecutive in (order_date, store_id, order_id) order."""
    keys = orders.select("order_date", "store_id", "order_id")
    numbered = number_rows(keys, F.col("order_date"), F.col("store_id"), "order_id", "new_order_id", start)
    return numbered.select("new_order_id", "order_id")


def order_table(numbered: DataFrame) -> DataFrame:
    """The seven order columns, stamped with the load time."""
    return numbered.select(
        "order_id",
        F.col("store_id").cast("int").alias("store_id"),
        F.col("product_id").cast("long").alias("product_id"),
        "order_date",
        F.col("quantity").cast("int").alias("quantity"),
        "total_value",
        F.localtimestamp().alias("created_timestamp"),
    )


TRANSACTION_COLUMNS = ["transaction_id", "order_id", "store_id", "product_id", "date", "quantity", "value", "unit_price"]


def _transaction_rows(orders: DataFrame, copies: int, first_id: Column) -> DataFrame:
    rows = orders.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy"))
    return rows.select(
        (first_id + F.col("_k") * F.lit(copies) + F.col("_copy") - 1).cast("long").alias("transaction_id"),
        "order_id",
        "store_id",
        "product_id",
        F.col("order_date").alias("date"),
        "quantity",
        F.col("total_value").alias("value"),
        F.round(F.col("total_value") / F.col("quantity"), 2).cast("decimal(10,2)").alias("unit_price"),
    )


def derive_transactions(valid: DataFrame, copies: int = 2) -> DataFrame:
    """``copies`` identical rows per valid order; ids run from 1 in (order_id, copy) order."""
    k = number_by_key(valid, "order_id", "_k")
    return _transaction_rows(k, copies, F.lit(1))


def arithmetic_transactions(orders: DataFrame, copies: int = 2) -> DataFrame:
    """Transactions with ``transaction_id = (order_id - 1) x copies + copy``.

    Needs no ordering across rows, so it works on any batch of orders, for
    example in a stream.
    """
    k = orders.withColumn("_k", F.col("order_id") - 1)
    return _transaction_rows(k, copies, F.lit(1))


def pending_transactions(valid: DataFrame, transactions: DataFrame, copies: int = 2) -> DataFrame:
    """Transactions for valid orders above the highest order already transacted.

    With m the highest ``order_id`` in ``transactions`` (0 if empty) and c
    its row count, orders with ``order_id > m`` get ids from c + 1 in
    (order_id, copy) order; nothing is returned once c >= copies x valid
    orders.  The scalars come from one-row aggregates joined in, never
    collected to the driver.
    """
    seen = transactions.agg(
        F.coalesce(F.max("order_id"), F.lit(0)).alias("_m"), F.count(F.lit(1)).alias("_c")
    )
    n_valid = valid.agg(F.count(F.lit(1)).alias("_v"))
    gate = seen.crossJoin(n_valid).where(F.col("_c") < F.lit(copies) * F.col("_v")).select("_m", "_c")
    todo = valid.crossJoin(F.broadcast(gate)).where(F.col("order_id") > F.col("_m"))
    k = number_by_key(todo, "order_id", "_k")
    return _transaction_rows(k, copies, F.col("_c") + 1)

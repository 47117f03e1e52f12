"""Sales reports over the order fact table.

Every function takes *valid* order lines (see :func:`kirana.operators.base.valid_orders`),
the store dimension and the de-duplicated catalog, and returns a lazy
DataFrame.  Joins are inner equi-joins of the fact to a dimension, which
Spark broadcasts while the dimension is under the broadcast threshold.
Aggregations are partial-then-final, so hot stores or products are
combined map-side before any shuffle; windows only ever run over the small
aggregated result, never over fact rows.

Revenue is ``sum(total_value)`` as decimal(22,2), order counts are row
counts, and means are ``revenue / orders`` as a double.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.measures import (
    change_percent,
    mean,
    month_start,
    percent,
    ratio_round,
    weekday_name,
    weekday_number,
)
from kirana.operators.base import ordered, with_products, with_stores
from kirana.session import ensure_checkpoint_dir


def _orders_revenue_units(orders: str = "orders", revenue: str = "revenue", units: str = "units") -> list:
    return [
        F.count(F.lit(1)).alias(orders),
        F.sum("total_value").alias(revenue),
        F.sum("quantity").cast("bigint").alias(units),
    ]


def _totals(o: DataFrame, *keys: str) -> DataFrame:
    """Revenue, units and order count per ``keys``, from order lines or from totals by finer keys."""
    revenue, units, orders = ("_rev", "_qty", F.sum("_cnt")) if "_cnt" in o.columns else ("total_value", "quantity", F.count(F.lit(1)))
    return o.groupBy(*keys).agg(F.sum(revenue).alias("_rev"), F.sum(units).alias("_qty"), orders.alias("_cnt"))


def product_store_totals(o: DataFrame) -> DataFrame:
    """Revenue, units and order count per (product_id, store_id).

    Reports with distinct counts over product attributes aggregate this
    first: the grouping runs on narrow keys, the product join then touches
    one row per pair instead of one per order line, and distinct counts of
    stores and products stay exact.  Totals are returned as they are, so
    that several reports can share one stored copy of them.
    """
    return o if "_cnt" in o.columns else _totals(o, "product_id", "store_id")


def _alike(*keys: str) -> Column:
    """The least ``product_id`` of the catalog rows that are alike in ``keys``.

    Facts are grouped and counted by this number, and the texts that it stands
    for are attached to the few groups, not shuffled with every fact.
    """
    return F.min("product_id").over(Window.partitionBy(*keys))


def _alike_unless_null(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), _alike(key))


def _with_texts(g: DataFrame, p: DataFrame, *keys: str) -> DataFrame:
    """Attach the texts that the ``_group`` number of ``_alike`` stands for."""
    return g.join(p.select(F.col("product_id").alias("_group"), *keys), "_group")


def _pair_sums(revenue: str, units: str, orders: str) -> list:
    return [
        F.sum("_rev").cast("decimal(22,2)").alias(revenue),
        F.sum("_qty").cast("bigint").alias(units),
        F.sum("_cnt").cast("bigint").alias(orders),
    ]


def sales_by_store_type(o: DataFrame, s: DataFrame) -> DataFrame:
    """Measures per (store_type, cycle_days, avg_sales_multiplier).

    The multiplier varies by store, so one format can have several rows.
    """
    keys = ["store_type", "cycle_days", "avg_sales_multiplier"]
    g = (
        with_stores(o, s, *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_value").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.min("total_value").alias("min_order_value"),
            F.max("total_value").alias("max_order_value"),
            F.stddev_samp("total_value").alias("stddev_order_value"),
        )
    )
    return g.select(
        *keys,
        "total_orders",
        "total_revenue",
        mean("total_revenue", "total_orders").alias("avg_order_value"),
        "total_units",
        "min_order_value",
        "max_order_value",
        "stddev_order_value",
    ).transform(ordered(F.desc("total_revenue"), *keys))


SKU_KEYS = ["sku", "sku_code", "brand", "sub_brand", "category", "sub_category", "psku", "unit_price"]


def top_skus(o: DataFrame, p: DataFrame, n: int = 100) -> DataFrame:
    """The n SKUs with the highest revenue, grouped by their descriptive attributes."""
    skus = p.select("product_id", _alike(*SKU_KEYS).alias("_group"))
    g = (
        with_products(product_store_totals(o), skus, "_group")
        .groupBy("_group")
        .agg(*_pair_sums("revenue", "units_sold", "order_count"), F.count_distinct("store_id").alias("store_penetration"))
    )
    return (
        _with_texts(g, p, *SKU_KEYS).select(
            *SKU_KEYS,
            "revenue",
            "units_sold",
            "order_count",
            mean("revenue", "order_count").alias("avg_order_value"),
            "store_penetration",
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("sku_code"), F.asc_nulls_last("sku"), *SKU_KEYS)
        .limit(n)
    )


def monthly_trend(o: DataFrame) -> DataFrame:
    """Orders, revenue, units, active stores and distinct products per month."""
    g = o.groupBy(month_start("order_date").alias("month")).agg(
        *_orders_revenue_units(),
        F.count_distinct("store_id").alias("active_stores"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return g.select(
        "month",
        "orders",
        "revenue",
        mean("revenue", "orders").alias("avg_order_value"),
        "units",
        "active_stores",
        "unique_products",
    ).transform(ordered("month"))


def order_value_by_type_category(o: DataFrame, s: DataFrame, p: DataFrame) -> DataFrame:
    """Order count, mean and spread of order value per store format and category."""
    g = (
        with_products(with_stores(o, s, "store_type"), p, "category")
        .groupBy("store_type", "category")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_value").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.stddev_samp("total_value").alias("stddev_order_value"),
        )
    )
    return g.select(
        "store_type",
        "category",
        "order_count",
        mean("total_revenue", "order_count").alias("avg_order_value"),
        "total_revenue",
        "total_units",
        "stddev_order_value",
    ).transform(ordered(F.asc_nulls_last("store_type"), F.desc("avg_order_value"), F.asc_nulls_last("category")))


FAMILY_KEYS = ["psku", "psku_code", "category", "brand", "sub_brand"]


def family_performance(o: DataFrame, p: DataFrame, n: int = 200) -> DataFrame:
    """Product families ranked by revenue; only SKUs that sold count."""
    families = p.select(
        "product_id", "unit_price", _alike(*FAMILY_KEYS).alias("_group"), _alike_unless_null("sku_code").alias("_sku")
    )
    g = (
        with_products(product_store_totals(o), families, "_group", "_sku", "unit_price")
        .groupBy("_group")
        .agg(
            F.count_distinct("_sku").alias("sku_count"),
            *_pair_sums("total_revenue", "total_quantity", "order_count"),
            F.count_distinct("store_id").alias("store_penetration"),
            F.min("unit_price").alias("min_sku_price"),
            F.max("unit_price").alias("max_sku_price"),
        )
    )
    return (
        _with_texts(g, p, *FAMILY_KEYS).select(
            *FAMILY_KEYS,
            "sku_count",
            "total_quantity",
            "total_revenue",
            mean("total_revenue", "order_count").alias("avg_order_value"),
            "order_count",
            "store_penetration",
            "min_sku_price",
            "max_sku_price",
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("psku_code"), F.asc_nulls_last("psku"), *FAMILY_KEYS)
        .limit(n)
    )


def brand_category_performance(o: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue, units, orders, sold families and SKUs and store reach per brand and category."""
    brands = p.select(
        "product_id",
        _alike("brand", "category").alias("_group"),
        _alike_unless_null("psku_code").alias("_psku"),
        _alike_unless_null("sku_code").alias("_sku"),
    )
    g = (
        with_products(product_store_totals(o), brands, "_group", "_psku", "_sku")
        .groupBy("_group")
        .agg(
            F.count_distinct("_psku").alias("psku_count"),
            F.count_distinct("_sku").alias("sku_count"),
            *_pair_sums("revenue", "units", "orders"),
            F.count_distinct("store_id").alias("store_reach"),
        )
    )
    return _with_texts(g, p, "brand", "category").select(
        "brand",
        "category",
        "psku_count",
        "sku_count",
        "revenue",
        "units",
        "orders",
        mean("revenue", "orders").alias("avg_order_value"),
        "store_reach",
    ).transform(ordered(F.desc("revenue"), F.asc_nulls_last("brand"), F.asc_nulls_last("category")))


DEFAULT_FORMATS = ("Mobile", "Supermarket", "Hypermarket")
FORMAT_KEYS = ["store_type", "cycle_days", "avg_sales_multiplier"]


QUARTILES = (("p25_order_value", 0.25), ("median_order_value", 0.5), ("p75_order_value", 0.75))


# Percentile sketches err by one row in SKETCH_ROWS at most; brackets are some times as wide.
SKETCH_ROWS, BRACKET = 10_000, 5 / 10_000
# Groups below this size are ranked whole.
SMALL_GROUP = 100_000


def quantile_brackets(value: str, quantiles=QUARTILES) -> Column:
    """Aggregate: for each quantile, a (low, high) pair of values that its exact one lies between."""
    ends = [end for _, q in quantiles for end in (max(0.0, q - BRACKET), min(1.0, q + BRACKET))]
    found = F.percentile_approx(value, ends, SKETCH_ROWS)
    pairs = F.array(*[F.struct(found[2 * i].alias("low"), found[2 * i + 1].alias("high")) for i in range(len(quantiles))])
    whole = F.array(F.struct(F.min(value).alias("low"), F.max(value).alias("high")))
    return F.when(F.count(value) < SMALL_GROUP, whole).otherwise(pairs)


def select_quantiles(lines: DataFrame, keys: Sequence[str], value: str, quantiles=QUARTILES, *sums: Column) -> DataFrame:
    """Exact continuous percentiles per group, and other ``sums``, from one pass over bracketed ``lines``.

    Each line carries its group's ``_brackets`` and size ``_n``.  Lines outside
    all brackets are only counted, under the end of the bracket below them;
    those inside are counted per value.  Running counts over these few values
    give the values at ranks ``q x (n - 1)``, between which a percentile is
    interpolated.
    """
    # A small group has one bracket, so the others are NULL there.
    brackets = [F.get("_brackets", F.lit(i)) for i in range(len(quantiles))]
    among = reduce(or_, [F.col(value).between(b["low"], b["high"]) for b in brackets])
    inside = F.when(F.col(value).isNotNull(), F.coalesce(among, F.lit(False)))
    below = F.array_max(F.array(*[F.when(b["high"] < F.col(value), b["high"]) for b in brackets]))
    cells = lines.groupBy(*keys, "_n", F.when(inside, F.col(value)).otherwise(below).alias("_value"), (~inside).alias("_between")).agg(
        F.count(F.lit(1)).alias("_c"), *sums
    )
    in_order = Window.partitionBy(*keys).orderBy("_value", "_between").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cells.withColumn("_last", F.sum("_c").over(in_order) - 1)
    exact = F.when(F.col("_between"), F.raise_error(F.lit("a percentile lies outside its bracket")).cast("double")).otherwise(F.col("_value").cast("double"))
    found, out = [], []
    for name, q in quantiles:
        at = F.lit(q) * (F.col("_n") - 1).cast("double")
        for end, rank in (("low", F.floor(at)), ("high", F.ceil(at))):
            covers = (F.col("_last") - F.col("_c") < rank) & (rank <= F.col("_last"))
            found.append(F.max(F.when(covers, exact)).alias(f"_{name}_{end}"))
        found.append(F.max(at - F.floor(at)).alias(f"_{name}_part"))
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        out.append((low + F.col(f"_{name}_part") * (high - low)).alias(name))
    names = [c for c in cells.columns if c not in (*keys, "_n", "_value", "_between", "_c")]
    return ranked.groupBy(*keys).agg(*found, *[F.sum(c).alias(c) for c in names]).select(*keys, *out, *names)


def format_comparison(o: DataFrame, s: DataFrame, types: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Stores, orders, revenue, spread and exact quartiles for chosen formats.

    A first pass sums each group and brackets its quartiles with a sketch.  A
    second one selects the exact quartiles and adds up squared distances to the
    mean, which sums of squares of nearly equal values would lose.  No group
    is gathered in one task, and only one row a group is stored in between.
    """
    ensure_checkpoint_dir(o.sparkSession)
    lines = with_stores(o, s, *FORMAT_KEYS).where(F.col("store_type").isin(list(types)))
    g = lines.groupBy(*[F.col(k).alias(f"_{k}") for k in FORMAT_KEYS]).agg(
        # A set of a format's stores, not of its orders.
        F.size(F.collect_set("store_id")).cast("bigint").alias("store_count"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_value").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.min("total_value").alias("min_order"),
        F.max("total_value").alias("max_order"),
        quantile_brackets("total_value").alias("_brackets"),
    ).checkpoint()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in FORMAT_KEYS])
    # One row per format and decimal(4,2) multiplier, so a few hundred at most.
    told = lines.join(F.broadcast(g), same).select(*FORMAT_KEYS, "total_value", "_n", "_brackets", mean("total_revenue", "_n").alias("_mean"))
    away = F.col("total_value").cast("double") - F.col("_mean")
    quartiles = select_quantiles(told, FORMAT_KEYS, "total_value", QUARTILES, F.sum(away * away).alias("_squares"))
    return g.join(quartiles, same).select(
        *FORMAT_KEYS,
        "store_count",
        F.col("_n").alias("total_orders"),
        mean("total_revenue", "_n").alias("avg_order_value"),
        F.when(F.col("_n") > 1, F.sqrt(F.col("_squares") / (F.col("_n") - 1))).alias("stddev_order_value"),
        "total_revenue",
        "total_units",
        "min_order",
        "max_order",
        *[name for name, _ in QUARTILES],
    ).transform(ordered(F.desc("total_revenue"), *FORMAT_KEYS))


def quarterly_sales(o: DataFrame) -> DataFrame:
    """Calendar-quarter orders, revenue, units, active stores and products sold."""
    g = o.groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(
        *_orders_revenue_units(),
        F.count_distinct("store_id").alias("active_stores"),
        F.count_distinct("product_id").alias("products_sold"),
    )
    return g.select(
        "year",
        "quarter",
        "orders",
        "revenue",
        mean("revenue", "orders").alias("avg_order_value"),
        "units",
        "active_stores",
        "products_sold",
    ).transform(ordered("year", "quarter"))


def category_penetration(o: DataFrame, s: DataFrame, p: DataFrame) -> DataFrame:
    """Per format and category: reach, units, revenue and share of the format's revenue."""
    sold = _totals(with_stores(o, s, "store_type"), "store_type", "product_id")
    g = (
        with_products(sold, p, "category", "psku_code")
        .groupBy("store_type", "category")
        .agg(
            F.count_distinct("product_id").alias("unique_products"),
            F.count_distinct("psku_code").alias("unique_pskus"),
            *_pair_sums("revenue", "units_sold", "orders"),
        )
    )
    type_total = F.sum("revenue").over(Window.partitionBy("store_type"))
    return g.select(
        "store_type",
        "category",
        "unique_products",
        "unique_pskus",
        "units_sold",
        "revenue",
        "orders",
        mean("revenue", "orders").alias("avg_order_value"),
        percent(F.col("revenue"), type_total).alias("category_share_pct"),
    ).transform(ordered(F.asc_nulls_last("store_type"), F.desc("revenue"), F.asc_nulls_last("category")))


def brand_market_share(o: DataFrame, p: DataFrame) -> DataFrame:
    """Each brand's share of its category's revenue and its rank there (gaps after ties)."""
    g = (
        with_products(o, p, "category", "brand")
        .groupBy("category", "brand")
        .agg(
            F.sum("total_value").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    by_cat = Window.partitionBy("category")
    return g.select(
        "category",
        "brand",
        "revenue",
        "orders",
        "units",
        percent(F.col("revenue"), F.sum("revenue").over(by_cat)).alias("category_market_share_pct"),
        F.rank().over(by_cat.orderBy(F.desc("revenue"))).cast("int").alias("rank_in_category"),
    ).transform(ordered(F.asc_nulls_last("category"), F.desc("revenue"), F.asc_nulls_last("brand")))


def daily_volume(o: DataFrame) -> DataFrame:
    """Day-by-day orders, revenue, ordering stores and products, with weekday."""
    g = o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("daily_orders"),
        F.sum("total_value").alias("daily_revenue"),
        F.count_distinct("store_id").alias("stores_ordering"),
        F.count_distinct("product_id").alias("products_ordered"),
    )
    return daily_volume_rows(g).transform(ordered("order_date"))


def daily_volume_rows(g: DataFrame) -> DataFrame:
    """Final columns of the daily volume report from per-day aggregates."""
    return g.select(
        "order_date",
        weekday_number("order_date").alias("day_of_week"),
        weekday_name("order_date").alias("day_name"),
        "daily_orders",
        "daily_revenue",
        mean("daily_revenue", "daily_orders").alias("avg_order_value"),
        "stores_ordering",
        "products_ordered",
    )


def family_price_ladder(p: DataFrame, min_variants: int = 5, n: int = 200) -> DataFrame:
    """Families with many pack sizes, from the catalog alone."""
    units = F.array_sort(F.collect_set("weight_unit"))
    g = p.groupBy(*FAMILY_KEYS).agg(
        F.count_distinct("sku_code").alias("sku_variants"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.min("weight_value").alias("min_weight"),
        F.max("weight_value").alias("max_weight"),
        units.alias("_units"),
    )
    return (
        g.where(F.col("sku_variants") >= min_variants)
        .select(
            *FAMILY_KEYS,
            "sku_variants",
            "min_price",
            "max_price",
            mean("_price_sum", "_price_n").alias("avg_price"),
            ratio_round(F.col("max_price"), F.col("min_price"), 2).alias("price_range_ratio"),
            "min_weight",
            "max_weight",
            F.when(F.size("_units") > 0, F.array_join("_units", ", ")).alias("units_used"),
        )
        .orderBy(F.desc("sku_variants"), F.asc_nulls_last("psku_code"), F.asc_nulls_last("psku"), *FAMILY_KEYS)
        .limit(n)
    )


STORE_ATTRS = ["store_type", "city", "region", "state", "avg_sales_multiplier"]


def store_ranking(o: DataFrame, s: DataFrame, n: int = 500) -> DataFrame:
    """Stores by revenue with their rank and percentile within their format.

    The fact is aggregated per ``store_id`` before the store attributes are
    joined, so the join touches one row per store.  Ranks are computed over
    all stores before the top n are kept.
    """
    per_store = product_store_totals(o).groupBy("store_id").agg(
        *_pair_sums("total_revenue", "total_units", "total_orders"), F.count("product_id").alias("unique_products_ordered")
    )
    g = per_store.join(s.select("store_id", *STORE_ATTRS), "store_id")
    by_type = Window.partitionBy("store_type")
    ranked = g.select(
        "*",
        F.rank().over(by_type.orderBy(F.desc("total_revenue"))).alias("_rank_desc"),
        F.rank().over(by_type.orderBy(F.asc("total_revenue"))).alias("_rank_asc"),
        F.count(F.lit(1)).over(by_type).alias("_m"),
    )
    pct = F.when(F.col("_m") == 1, F.lit(0.0)).otherwise(
        ratio_round(F.col("_rank_asc") - 1, F.col("_m") - 1, 2, scale=100, integral=True)
    )
    return (
        ranked.select(
            "store_id",
            *STORE_ATTRS,
            "total_orders",
            "total_revenue",
            mean("total_revenue", "total_orders").alias("avg_order_value"),
            "total_units",
            "unique_products_ordered",
            F.col("_rank_desc").cast("int").alias("rank_within_type"),
            pct.alias("percentile_within_type"),
        )
        .orderBy(F.desc("total_revenue"), "store_id")
        .limit(n)
    )


def product_velocity(o: DataFrame, p: DataFrame, min_orders: int = 10, n: int = 500) -> DataFrame:
    """How often each product is ordered, and the mean gap in days between its orders.

    Consecutive gaps telescope to ``last - first``, so the mean gap is
    ``(last - first) / (orders - 1)`` and no window over the fact is needed.
    """
    per_product = o.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_frequency"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("total_value").alias("total_revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    g = per_product.where(F.col("order_frequency") >= min_orders).join(
        p.select("product_id", "category", "brand", "psku", "sku"), "product_id"
    )
    return (
        g.select(
            "product_id",
            "category",
            "brand",
            "psku",
            "sku",
            "order_frequency",
            "total_units",
            "total_revenue",
            mean("total_units", "order_frequency").alias("avg_units_per_order"),
            mean(F.datediff("last_order", "first_order"), F.col("order_frequency") - 1).alias(
                "avg_days_between_orders"
            ),
            "first_order",
            "last_order",
        )
        .orderBy(F.desc("order_frequency"), "product_id")
        .limit(n)
    )


def regional_performance(o: DataFrame, s: DataFrame, p: DataFrame) -> DataFrame:
    """Sales by region and state, with ordering stores and revenue per store."""
    brands = p.select("product_id", _alike_unless_null("brand").alias("_brand"))
    g = (
        with_products(with_stores(product_store_totals(o), s, "region", "state"), brands, "_brand")
        .groupBy("region", "state")
        .agg(
            F.count_distinct("store_id").alias("store_count"),
            *_pair_sums("total_revenue", "total_units", "total_orders"),
            F.count_distinct("product_id").alias("unique_products"),
            F.count_distinct("_brand").alias("unique_brands"),
        )
    )
    return g.select(
        "region",
        "state",
        "store_count",
        "total_orders",
        "total_revenue",
        mean("total_revenue", "total_orders").alias("avg_order_value"),
        "total_units",
        "unique_products",
        "unique_brands",
        ratio_round(F.col("total_revenue"), F.col("store_count").cast("decimal(20,0)"), 2).alias(
            "revenue_per_store"
        ),
    ).transform(ordered(F.desc("total_revenue"), F.asc_nulls_last("region"), F.asc_nulls_last("state")))


def category_growth(o: DataFrame, p: DataFrame) -> DataFrame:
    """Monthly revenue per category with the previous present month and growth."""
    g = (
        with_products(o, p, "category")
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(*_orders_revenue_units())
    )
    prev = F.lag("revenue").over(Window.partitionBy("category").orderBy("month"))
    return (
        g.select("*", prev.alias("prev_month_revenue"))
        .select(
            "month",
            "category",
            "orders",
            "revenue",
            mean("revenue", "orders").alias("avg_order_value"),
            "units",
            "prev_month_revenue",
            change_percent("revenue", "prev_month_revenue").alias("mom_growth_pct"),
        )
        .transform(ordered("month", F.desc("revenue"), F.asc_nulls_last("category")))
    )


# Order-value bands: (label, lowest value); each band ends below the next.
PRICE_BANDS = [
    ("₹0-50", 0),
    ("₹50-100", 50),
    ("₹100-200", 100),
    ("₹200-500", 200),
    ("₹500-1000", 500),
    ("₹1000-2000", 1000),
    ("₹2000+", 2000),
]


def price_segments(o: DataFrame, bands: Sequence[tuple[str, int]] = PRICE_BANDS) -> DataFrame:
    """Orders bucketed into order-value bands with each band's share."""
    low = F.lit(bands[0][1])
    label = F.lit(bands[0][0])
    for name, edge in bands[1:]:
        hit = F.col("total_value") >= edge
        label = F.when(hit, F.lit(name)).otherwise(label)
        low = F.when(hit, F.lit(edge)).otherwise(low)
    g = (
        o.select(label.alias("price_segment"), low.alias("_low"), "total_value", "quantity")
        .groupBy("price_segment", "_low")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_value").alias("total_revenue"),
            F.sum("quantity").alias("_qty"),
        )
    )
    everything = Window.partitionBy()
    return g.select(
        "price_segment",
        "order_count",
        "total_revenue",
        mean("total_revenue", "order_count").alias("avg_order_value"),
        mean("_qty", "order_count").alias("avg_quantity"),
        percent(F.col("order_count"), F.sum("order_count").over(everything), integral=True).alias("order_pct"),
        percent(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias("revenue_pct"),
        "_low",
    ).transform(ordered("_low")).drop("_low")


def category_affinity(o: DataFrame, p: DataFrame, n: int = 50) -> DataFrame:
    """Category pairs bought in the same store-day basket, and their share of baskets.

    Each basket is reduced to its sorted set of categories, and baskets are
    then counted per distinct set.  Pairs are expanded only from those few
    distinct sets, never per basket, and the denominator (a window total over
    the distinct sets) counts every basket, including ones whose products are
    all unknown.
    """
    lines = o.select("store_id", "order_date", "product_id").join(
        p.select("product_id", "category"), "product_id", "left"
    )
    baskets = lines.groupBy("store_id", "order_date").agg(F.array_sort(F.collect_set("category")).alias("cats"))
    sets = baskets.groupBy("cats").agg(F.count(F.lit(1)).alias("baskets"))
    sets = sets.select("cats", "baskets", F.sum("baskets").over(Window.partitionBy()).alias("_all"))
    pairs = (
        sets.select("baskets", "_all", F.posexplode("cats").alias("i", "category_1"), "cats")
        .select("baskets", "_all", "i", "category_1", F.posexplode("cats").alias("j", "category_2"))
        .where(F.col("i") < F.col("j"))
        .groupBy("category_1", "category_2")
        .agg(F.sum("baskets").alias("co_occurrence_count"), F.first("_all").alias("_all"))
    )
    return (
        pairs.select(
            "category_1",
            "category_2",
            "co_occurrence_count",
            percent(F.col("co_occurrence_count"), F.col("_all"), integral=True).alias("co_occurrence_pct"),
        )
        .orderBy(F.desc("co_occurrence_count"), "category_1", "category_2")
        .limit(n)
    )


def top_products_per_type(o: DataFrame, s: DataFrame, p: DataFrame, k: int = 20) -> DataFrame:
    """Per store format, the products by name with the highest revenue, ties kept.

    ``rank() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so only each task's top rows per format are exchanged.
    """
    keys = ["store_type", "brand", "psku", "sku"]
    sold = _totals(with_stores(o, s, "store_type"), "store_type", "product_id")
    g = with_products(sold, p, "brand", "psku", "sku").groupBy(*keys).agg(*_pair_sums("revenue", "units_sold", "order_count"))
    rank = F.rank().over(Window.partitionBy("store_type").orderBy(F.desc("revenue")))
    return (
        g.select("*", rank.cast("int").alias("revenue_rank"))
        .where(F.col("revenue_rank") <= k)
        .transform(ordered(F.asc_nulls_last("store_type"), "revenue_rank", *[F.asc_nulls_last(c) for c in keys[1:]]))
    )


def _profile_row(df: DataFrame, name: str, price: str | None, date: str | None, families: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    if families:
        aggs += [F.count_distinct("psku_code").alias("unique_pskus"), F.count_distinct("sku_code").alias("unique_skus")]
    else:
        aggs += [F.lit(None).cast("bigint").alias("unique_pskus"), F.lit(None).cast("bigint").alias("unique_skus")]
    if price:
        aggs += [
            F.min(price).cast("decimal(12,2)").alias("min_price"),
            F.max(price).cast("decimal(12,2)").alias("max_price"),
            mean(F.sum(price), F.count(price)).alias("avg_price"),
        ]
    else:
        aggs += [
            F.lit(None).cast("decimal(12,2)").alias("min_price"),
            F.lit(None).cast("decimal(12,2)").alias("max_price"),
            F.lit(None).cast("double").alias("avg_price"),
        ]
    if date:
        aggs += [
            (F.datediff(F.max(date), F.min(date)) + 1).cast("int").alias("date_range_days"),
            F.min(date).alias("min_date"),
            F.max(date).alias("max_date"),
        ]
    else:
        aggs += [
            F.lit(None).cast("int").alias("date_range_days"),
            F.lit(None).cast("date").alias("min_date"),
            F.lit(None).cast("date").alias("max_date"),
        ]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), "*")


def dataset_profile(products: DataFrame, stores: DataFrame, orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """One profile row per stored star table, every stored row counted."""
    return (
        _profile_row(products, "products", "unit_price", None, True)
        .unionByName(_profile_row(stores, "stores", None, None, False))
        .unionByName(_profile_row(orders, "orders", "total_value", "order_date", False))
        .unionByName(_profile_row(transactions, "transactions", "value", "date", False))
    )


def top_brands(o: DataFrame, p: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the highest revenue (exact text; NULL is a brand)."""
    g = with_products(o, p, "brand").groupBy("brand").agg(F.sum("total_value").alias("revenue"))
    return g.orderBy(F.desc("revenue"), F.asc_nulls_last("brand")).limit(n)


def monthly_sales(o: DataFrame) -> DataFrame:
    """Order count and revenue per calendar month."""
    return (
        o.groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_value").alias("total_revenue"))
        .transform(ordered("month"))
    )


def store_type_revenue(o: DataFrame, s: DataFrame) -> DataFrame:
    """Orders and revenue per store format, one row per format."""
    return (
        with_stores(o, s, "store_type")
        .groupBy("store_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("revenue"))
        .transform(ordered(F.desc("revenue"), "store_type"))
    )


def category_share(o: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue per category and its share of all joined revenue."""
    g = with_products(o, p, "category").groupBy("category").agg(F.sum("total_value").alias("revenue"))
    return g.select(
        "category", "revenue", percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("pct")
    ).transform(ordered(F.desc("revenue"), F.asc_nulls_last("category")))


def sales_overview(o: DataFrame) -> DataFrame:
    """Headline totals: one row of orders, revenue and units."""
    return o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_value").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_units"),
    )


def city_revenue(o: DataFrame, s: DataFrame) -> DataFrame:
    """Revenue, orders and ordering stores by state and city, as stored."""
    return (
        with_stores(o, s, "state", "city")
        .groupBy("state", "city")
        .agg(
            F.sum("total_value").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("store_id").alias("stores"),
        )
        .transform(ordered(F.desc("revenue"), F.asc_nulls_last("state"), F.asc_nulls_last("city")))
    )


def period_change(o: DataFrame, grain: str = "day") -> DataFrame:
    """Day-over-day or month-over-month change in orders and revenue."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    period = F.col("order_date") if grain == "day" else month_start("order_date")
    g = o.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("revenue")
    )
    w = Window.orderBy("period")
    return (
        g.select("*", F.lag("orders").over(w).alias("prev_orders"), F.lag("revenue").over(w).alias("prev_revenue"))
        .select(
            "period",
            "orders",
            "revenue",
            "prev_orders",
            "prev_revenue",
            change_percent("orders", "prev_orders", integral=True).alias("orders_change_pct"),
            change_percent("revenue", "prev_revenue").alias("revenue_change_pct"),
        )
        .transform(ordered("period"))
    )


def transaction_audit(o: DataFrame, t: DataFrame, copies: int = 2) -> DataFrame:
    """Per month: transactions per order, orders with too few or too many, and orphans.

    One pass over each fact: transactions are counted per (order_id, month)
    on each task before the shuffle, which bounds a hot or NULL ``order_id``
    to one row per month and task; the valid orders are already
    partitioned by ``order_id`` after de-duplication.  The two are unioned,
    and a window over each ``order_id`` (one order row plus a few count rows,
    no further shuffle) tells every row whether its order exists and how many
    transactions it has.  One monthly aggregate then counts both.
    """
    per_key = (
        t.select("order_id", month_start("date").alias("_tm"))
        .groupBy("order_id", "_tm")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    orders = o.select(
        "order_id",
        month_start("order_date").alias("month"),
        F.lit(True).alias("_valid"),
        F.lit(None).cast("date").alias("_tm"),
        F.lit(None).cast("long").alias("_n"),
    )
    keyed = per_key.select(
        "order_id",
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("boolean").alias("_valid"),
        "_tm",
        F.col("_n").cast("long").alias("_n"),
    )
    per_id = Window.partitionBy("order_id")
    both = orders.unionByName(keyed).select(
        "*",
        F.max("_valid").over(per_id).alias("_has_order"),
        F.coalesce(F.sum("_n").over(per_id), F.lit(0)).alias("_all"),
    )
    is_order = F.col("_valid").isNotNull()
    is_orphan = F.col("_has_order").isNull()
    n = F.col("_all")
    rows = both.where(is_order | is_orphan).select(
        F.when(is_order, F.col("month")).otherwise(F.col("_tm")).alias("month"),
        F.when(is_order, F.lit(1)).otherwise(F.lit(0)).alias("orders"),
        F.when(is_order, n).otherwise(F.lit(0)).alias("transactions"),
        (is_order & (n < copies)).cast("int").alias("orders_short"),
        (is_order & (n > copies)).cast("int").alias("orders_over"),
        F.when(is_orphan, F.col("_n")).otherwise(F.lit(0)).alias("orphan_transactions"),
    )
    monthly = rows.groupBy("month").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("orders", "transactions", "orders_short", "orders_over", "orphan_transactions")]
    )
    return monthly.select(
        "month",
        "orders",
        "transactions",
        mean("transactions", "orders").alias("ratio"),
        "orders_short",
        "orders_over",
        "orphan_transactions",
    ).transform(ordered("month"))

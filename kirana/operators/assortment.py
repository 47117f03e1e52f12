"""Planning reports: sales cube, assortment gaps, product classes and demand forecasts.

All take valid order lines (``o``), stores (``s``) and the catalog with one
row per product (``p``).
"""

from __future__ import annotations

import datetime as dt
import logging
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.measures import month_start, percent
from kirana.operators.base import with_products, with_stores
from kirana.schema import WINDOW_END, WINDOW_START
from kirana.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

CUBE = ("month", "region", "store_type", "category")
WINDOW_MONTHS = (WINDOW_END.year - WINDOW_START.year) * 12 + WINDOW_END.month - WINDOW_START.month + 1
# How many past months a forecast may average, and how many it is tried on.
AVERAGED, TRIED = (1, 2, 3, 6, 12), 3


def _subsets(cells: DataFrame, measures: dict[str, Column], kept: tuple[str, ...] = ()) -> DataFrame:
    """``measures`` of ``cells`` for each of the sixteen subsets of CUBE, always split by ``kept`` as well."""
    subsets = [chosen for size in range(len(CUBE) + 1) for chosen in combinations(CUBE, size)]
    split_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    grouped = cells.groupingSets([[*map(F.col, (*chosen, *kept))] for chosen in subsets], *CUBE, *kept)
    return grouped.agg(split_by.alias("split_by"), *[m.alias(name) for name, m in measures.items()])


def _distinct_ids(cells: DataFrame, key: str, name: str) -> DataFrame:
    """Exact distinct counts for each subset, from bitmaps that are merged instead of lines."""
    merged = _subsets(cells, {name: F.bitmap_count(F.bitmap_or_agg(f"{key}_bits"))}, (f"{key}_bucket",))
    return merged.groupBy("split_by", *CUBE).agg(F.sum(name).alias(name))


def sales_cube(o: DataFrame, s: DataFrame, p: DataFrame) -> DataFrame:
    """Sales for every combination of month, region, format and category, subtotals included.

    Lines are read once and reduced to one row per full combination, with
    bitmaps of the stores and products in it.  A bitmap holds 32,768
    neighbouring ids in 4 kB; ids of different bitmaps add up.  The subsets are
    made from these few rows, which are checkpointed.
    """
    ensure_checkpoint_dir(o.sparkSession)
    lines = with_products(with_stores(o, s, "region", "store_type"), p, "category").withColumn("month", month_start("order_date"))
    keys = ("store_id", "product_id")
    lines = lines.withColumns({f"{k}_bucket": F.bitmap_bucket_number(k) for k in keys})
    cells = lines.groupBy(*CUBE, *[f"{k}_bucket" for k in keys]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_value").alias("value"),
        F.sum("quantity").alias("pieces"),
        *[F.bitmap_construct_agg(F.bitmap_bit_position(k)).alias(f"{k}_bits") for k in keys],
    ).checkpoint()
    totals = _subsets(cells, {"orders": F.sum("n"), "revenue": F.sum("value").cast("decimal(22,2)"), "units": F.sum("pieces")})
    both = totals.unionByName(_distinct_ids(cells, "store_id", "stores"), True).unionByName(_distinct_ids(cells, "product_id", "products"), True)
    measures = ("orders", "revenue", "units", "stores", "products")
    return both.groupBy("split_by", *CUBE).agg(*[F.max(m).alias(m) for m in measures])


HIERARCHY = ("category", "brand", "psku_code", "product_id")


def product_hierarchy_sales(o: DataFrame, p: DataFrame) -> DataFrame:
    """Sales of every category, brand, family and SKU, sold or not, each with its share of the level above.

    Orders are summed per product and store before the levels are made.  A
    NULL brand is a brand of its own.
    """
    pairs = o.groupBy("product_id", "store_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_value").alias("value"), F.sum("quantity").alias("pieces"))
    sold = pairs.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in ("n", "value", "pieces")])
    levels = [[F.col(c) for c in HIERARCHY[: i + 1]] for i in range(len(HIERARCHY))]
    level = (len(HIERARCHY) - sum(F.grouping(c).cast("int") for c in HIERARCHY[1:])).alias("level")
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    nodes = p.select(*HIERARCHY).join(sold, "product_id", "left").groupingSets(levels, *HIERARCHY).agg(
        level, F.count(F.lit(1)).alias("skus"), total("n", "orders"), total("value", "revenue"), total("pieces", "units")
    )
    reach = p.select(*HIERARCHY).join(pairs.select("product_id", "store_id"), "product_id").groupingSets(levels, *HIERARCHY).agg(level, F.count_distinct("store_id").alias("stores"))
    measures = {"skus": "bigint", "orders": "bigint", "revenue": "decimal(22,2)", "units": "bigint", "stores": "bigint"}
    both = nodes.unionByName(reach, allowMissingColumns=True).groupBy("level", *HIERARCHY)
    told = both.agg(*[F.coalesce(F.max(m), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()])
    # A node's children are those of its level whose higher levels are the same.
    above = [F.when(F.col("level") > i + 1, F.col(c)) for i, c in enumerate(HIERARCHY[:-1])]
    return told.withColumn("parent_share", percent("revenue", F.sum("revenue").over(Window.partitionBy("level", *above))))


def assortment_gaps(o: DataFrame, s: DataFrame, p: DataFrame, since: dt.date = dt.date(2025, 7, 1), min_share: float = 0.5) -> DataFrame:
    """Products that a store lacks although ``min_share`` of its format's active stores order them.

    Only such products are paired with stores, so there are at most
    ``1 / min_share`` times as many pairs as stores and products that sell.
    """
    recent = o.where(F.col("order_date") >= F.lit(since)).join(p.select("product_id"), "product_id", "left_semi")
    sold = with_stores(recent, s, "store_type").groupBy("store_type", "store_id", "product_id").agg(F.sum("total_value").alias("value"))
    active = sold.select("store_type", "store_id").distinct()
    formats = active.groupBy("store_type").agg(F.count(F.lit(1)).alias("active"))
    peers = sold.groupBy("store_type", "product_id").agg(F.count(F.lit(1)).alias("peer_stores"), F.sum("value").alias("value"))
    share = F.col("peer_stores") / F.col("active")
    usual = peers.join(formats, "store_type").where((share >= min_share) & (F.col("peer_stores") < F.col("active")))
    return active.join(usual, "store_type").join(sold.select("store_id", "product_id"), ["store_id", "product_id"], "left_anti").select(
        "store_id",
        "product_id",
        "store_type",
        "peer_stores",
        share.alias("peer_share"),
        (F.col("value").cast("double") / F.col("peer_stores")).alias("avg_peer_revenue"),
    )


def classify_products(o: DataFrame, p: DataFrame) -> DataFrame:
    """Revenue class (A, B, C) within the category and demand class (X, Y, Z) of every product.

    The revenue ranked before a product is summed in two steps, over bands of
    like revenue and inside a band, so that no task ranks a whole category.
    """
    monthly = o.groupBy("product_id", month_start("order_date").alias("month")).agg(F.sum("total_value").alias("value"), F.sum("quantity").cast("decimal(18,0)").alias("units"))
    sold = monthly.groupBy("product_id").agg(
        F.sum("value").cast("decimal(22,2)").alias("revenue"), F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares")
    )
    banded = p.select("product_id", "category").join(sold, "product_id").withColumn("band", F.floor(F.log2("revenue") * 16))
    bands = banded.groupBy("category", "band").agg(F.sum("revenue").alias("in_band"))
    whole = Window.partitionBy("category")
    higher = whole.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(F.col("category").alias("c"), F.col("band").alias("b"), F.sum("in_band").over(higher).alias("above"), F.sum("in_band").over(whole).alias("total"))
    inside = Window.partitionBy("category", "band").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = banded.withColumn("ahead", F.sum("revenue").over(inside)).join(bands, F.col("category").eqNullSafe(F.col("c")) & (F.col("band") == F.col("b")))
    before = F.coalesce("above", F.lit(0)) + F.coalesce("ahead", F.lit(0))
    # The population deviation over all months of the window, from exact sums.
    spread = F.sqrt((F.col("squares") * WINDOW_MONTHS - F.col("units") * F.col("units")).cast("double")) / F.col("units").cast("double")
    classes = ranked.select(
        "product_id",
        "revenue",
        F.when(before * 100 < F.col("total") * 80, "A").when(before * 100 < F.col("total") * 95, "B").otherwise("C").alias("revenue_class"),
        F.round(spread, 6).alias("variation"),
    )
    return p.select("product_id", "category").join(classes, "product_id", "left").select(
        "product_id",
        "category",
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("revenue_class", F.lit("C")).alias("revenue_class"),
        "variation",
        F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1.0, "Y").otherwise("Z").alias("demand_class"),
    )


def _average(age: int, months: int) -> Column:
    """Mean units of the ``months`` months from ``age`` months before the forecast one."""
    return F.aggregate(F.slice("series", age + 1, months), F.lit(0).cast("long"), lambda a, x: a + x) / months


def demand_forecast(o: DataFrame, p: DataFrame, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Units of ``month`` per store and category, forecast from earlier orders, and the month after.

    The forecast is an average of past months.  How many is chosen by the total
    error on the last months before ``month``, which itself stays unseen;
    ``next_units`` is the same average one month on.  Stores and categories
    without orders before ``month`` are not ``known_before``.
    """
    age = F.months_between(F.lit(month), month_start("order_date")).cast("int")
    lines = with_products(o, p, "category").withColumn("age", age).where("age >= 0")
    monthly = lines.groupBy("store_id", "category", "age").agg(F.sum("quantity").alias("units"))
    # At most one entry a month.
    by_age = monthly.groupBy("store_id", "category").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("m"), F.max("age").alias("oldest"))
    series = F.transform(F.sequence(F.lit(0), F.lit(TRIED + max(AVERAGED))), lambda a: F.coalesce(F.element_at("m", a), F.lit(0).cast("long")))
    keyed = by_age.select("store_id", "category", (F.col("oldest") >= 1).alias("known_before"), series.alias("series"))
    errors = [F.sum(sum(F.abs(F.get("series", F.lit(a)) - _average(a + 1, k)) for a in range(1, TRIED + 1))).alias(str(k)) for k in AVERAGED]
    tried = keyed.agg(*errors).first()
    best = min(AVERAGED, key=lambda k: tried[str(k)] or 0)
    return keyed.select(
        "store_id",
        "category",
        "known_before",
        _average(1, best).alias("forecast_units"),
        F.get("series", F.lit(0)).alias("actual_units"),
        F.get("series", F.lit(1)).alias("last_units"),
        _average(0, best).alias("next_units"),
    )

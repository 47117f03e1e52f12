"""Jobs that write planning tables, dashboard feeds and repaired tables.

Each takes ``(spark, folder)``, writes under ``target`` (a new run folder by
default) and returns what it wrote or a summary of it.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import assortment, repair, sales
from kirana.operators.base import unique_products, valid_orders
from kirana.operators.ids import stored
from kirana.plans import building, loading
from kirana.plans.reports import sales_inputs
from kirana.session import run_folder
from kirana.sources import feeds
from kirana.sources.tables import Dataset

log = logging.getLogger(__name__)

REVENUE = ("revenue", "total_revenue", "daily_revenue")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _summary(name: str, written: DataFrame) -> DataFrame:
    """(name, row_count, revenue) of a written report; NULL revenue if it has no such column."""
    column = next((c for c in REVENUE if c in written.columns), None)
    revenue = F.sum(column) if column else F.lit(None)
    return written.agg(F.count(F.lit(1)).alias("row_count"), revenue.cast("decimal(22,2)").alias("revenue")).select(F.lit(name).alias("name"), "row_count", "revenue")


def sales_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the sales cube that dashboards filter."""
    return _written(assortment.sales_cube(*sales_inputs(spark, folder, "region", "store_type")), f"{target or run_folder(spark, 'cube')}/table")


def assortment_gaps(spark: SparkSession, folder: str, since: dt.date = dt.date(2025, 7, 1), min_share: float = 0.5) -> DataFrame:
    return assortment.assortment_gaps(*sales_inputs(spark, folder, "store_type"), since, min_share)


def classify_products(spark: SparkSession, folder: str) -> DataFrame:
    o, _, p = sales_inputs(spark, folder)
    return assortment.classify_products(o, p)


def forecast_store_demand(spark: SparkSession, folder: str, month: dt.date = dt.date(2025, 12, 1), target: str | None = None) -> DataFrame:
    """Forecast ``month``, log its error, and write the forecast of the month after it."""
    o, _, p = sales_inputs(spark, folder)
    out = target or run_folder(spark, "forecast")
    table = _written(assortment.demand_forecast(o, p, month), f"{out}/trial")
    trial = table.where("known_before")
    error = trial.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("own"), F.sum(F.abs(F.col("last_units") - F.col("actual_units"))).alias("repeat")).first()
    log.info("total error %s units; repeating the last month gives %s", error["own"], error["repeat"])
    table.select("store_id", "category", F.col("next_units").alias("forecast_units")).write.mode("overwrite").parquet(f"{out}/next_month")
    return trial.select("store_id", "category", "forecast_units", "actual_units")


def festival_format_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Store formats compared over the festival orders."""
    d = Dataset(spark, folder)
    return sales.format_comparison(valid_orders(d.festival_orders, d.stores), d.stores)


def repair_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the repaired catalog and log how many values of each kind changed."""
    d = Dataset(spark, folder)
    table = _written(repair.repair_catalog(unique_products(d.products), d.brand_rules), f"{target or run_folder(spark, 'repaired_catalog')}/table")
    n = table.agg(F.count_if("category_repaired").alias("c"), F.count_if("brand_repaired").alias("b")).first()
    log.info("repaired %d categories and %d brands", n["c"], n["b"])
    return table


def repair_transactions(spark: SparkSession, folder: str, copies: int = 2, target: str | None = None) -> DataFrame:
    """Write a transaction table with ``copies`` right rows per valid order, and the removed rows aside."""
    d = Dataset(spark, folder)
    out = target or run_folder(spark, "repaired_transactions")
    o, t = valid_orders(d.store_orders, d.stores), d.order_transactions
    judged = stored(repair.judged_transactions(o, t, copies))
    kept = judged.where("action IS NOT NULL").drop("reason")
    last = t.agg(F.max("transaction_id")).first()[0] or 0
    table = _written(kept.unionByName(repair.added_transactions(o, kept, last + 1, copies)), f"{out}/table")
    judged.where("action IS NULL").drop("action").write.mode("overwrite").parquet(f"{out}/removed")
    return table


def load_orders_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the orders once, write every sales report over the loaded table, and sum them up.

    Reports by product and store share one stored copy of the loaded table's
    totals.  Some reports are written at a time, so that one's last tasks and
    small final steps leave no cores idle.
    """
    out = target or run_folder(spark, "loaded_reports")
    d = Dataset(spark, folder)
    s, p = d.stores, stored(unique_products(d.products))
    o = loading.load_orders_table(spark, d.store_orders, s, f"{out}/orders")
    totals = stored(sales.product_store_totals(o))
    reports = {
        "sales_by_store_type": sales.sales_by_store_type(o, s),
        "top_skus": sales.top_skus(totals, p),
        "monthly_trend": sales.monthly_trend(o),
        "order_value_by_type_category": sales.order_value_by_type_category(o, s, p),
        "family_performance": sales.family_performance(totals, p),
        "brand_category_performance": sales.brand_category_performance(totals, p),
        "format_comparison": sales.format_comparison(o, s),
        "quarterly_sales": sales.quarterly_sales(o),
        "category_penetration": sales.category_penetration(totals, s, p),
        "brand_market_share": sales.brand_market_share(o, p),
        "daily_volume": sales.daily_volume(o),
        "store_ranking": sales.store_ranking(totals, s),
        "product_velocity": sales.product_velocity(o, p),
        "regional_performance": sales.regional_performance(totals, s, p),
        "category_growth": sales.category_growth(o, p),
        "price_segments": sales.price_segments(o),
        "category_affinity": sales.category_affinity(o, p),
        "top_products_per_type": sales.top_products_per_type(totals, s, p),
    }
    with ThreadPoolExecutor(4) as together:
        written = together.map(lambda name: _written(reports[name], f"{out}/reports/{name}"), reports)
        rows = [_summary(name, df) for name, df in zip(reports, written)]
    return reduce(DataFrame.unionByName, rows).withColumnRenamed("name", "report")


def refresh_dashboards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the feeds of all dashboards as one version, from one copy of the valid orders."""
    root = root or run_folder(spark, "dashboards")
    d = Dataset(spark, folder)
    s, p = d.stores, unique_products(d.products)
    o = _written(valid_orders(d.store_orders, s), f"{run_folder(spark, 'dashboard_orders')}/table")
    boards = {
        "sales_overview": {"sales_overview": sales.sales_overview(o), "monthly_sales": sales.monthly_sales(o)},
        "store_performance": {"store_type_revenue": sales.store_type_revenue(o, s), "sales_by_store_type": sales.sales_by_store_type(o, s), "store_ranking": sales.store_ranking(o, s)},
        "regional_analysis": {"city_revenue": sales.city_revenue(o, s), "regional_performance": sales.regional_performance(o, s, p)},
        "brand_category": {"top_brands": sales.top_brands(o, p), "category_share": sales.category_share(o, p), "top_skus": sales.top_skus(o, p), "family_performance": sales.family_performance(o, p)},
        "time_series": {"period_change_day": sales.period_change(o, "day"), "period_change_month": sales.period_change(o, "month")},
        "transaction_audit": {"transaction_audit": sales.transaction_audit(o, d.order_transactions)},
    }
    version = feeds.new_version()
    feeds.publish_feeds({name: df for board in boards.values() for name, df in board.items()}, root, version)
    rows = [_summary(name, spark.read.parquet(f"{root}/versions/{version}/{name}")).withColumn("dashboard", F.lit(board)) for board, its in boards.items() for name in its]
    return reduce(DataFrame.unionByName, rows).select("dashboard", F.col("name").alias("feed"), "row_count", "revenue")


def catalog_rebuild_differences(spark: SparkSession, folder: str, seed: int = 42, target: str | None = None) -> DataFrame:
    """Build the catalog twice with one seed and once with another, and count unequal rows per category.

    The second build gets its templates in other partitions.  Rows that differ
    between the first two are written under ``target``.
    """
    out = target or run_folder(spark, "catalog_rebuild")
    d = Dataset(spark, folder)
    plans = [(d.family_templates, seed), (d.family_templates.repartition(13), seed), (d.family_templates, seed + 1)]
    builds = [building.build_catalog_table(t, d.filler_specs, d.brand_rules, f"{out}/{i}", n) for i, (t, n) in enumerate(plans)]
    columns = [c for c in builds[0].columns if not c.endswith("_timestamp")]
    rows = reduce(DataFrame.unionByName, [b.select(*columns, F.lit(i).alias("build")) for i, b in enumerate(builds)])
    same = rows.groupBy(*columns).agg(*[F.count_if(F.col("build") == i).alias(f"n{i}") for i in range(3)])
    same.where("n0 <> n1").write.mode("overwrite").parquet(f"{out}/differing")
    return same.groupBy("category").agg(F.sum("n0").alias("skus"), F.sum(F.abs(F.col("n0") - F.col("n1"))).alias("differing_rows"), F.sum(F.abs(F.col("n0") - F.col("n2"))).alias("other_seed_rows"))

"""Building a synthetic star dataset from specification tables.

``build_stores`` turns store formats and places into a store network;
``build_catalog`` turns family templates and filler specifications into a
coded, brand-checked catalog; ``build_orders`` generates replenishment order
lines for every store on its cycle days; ``resume_orders`` continues an
interrupted order build; ``full_rebuild`` runs them all and audits the
result.  The same seed and inputs give the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.operators import catalog, facts, quality
from kirana.operators.base import valid_orders
from kirana.operators.ids import assign_ids
from kirana.schema import PRODUCTS, STORES, WINDOW_END, WINDOW_START
from kirana.session import run_folder
from kirana.sources import csv as csv_io
from kirana.sources import layout
from kirana.sources.tables import Dataset

log = logging.getLogger("kirana.build")


class BrandRuleViolation(Exception):
    """Raised when a built catalog holds products that the brand rules forbid."""


# ---------------------------------------------------------------- stores


def build_stores_table(
    formats: DataFrame, cities: DataFrame, target: str, total: int = 2000, seed: int = 42
) -> DataFrame:
    """Build the stores, write them as a table and as header CSV, return the table."""
    spark = formats.sparkSession
    facts.build_stores(formats, cities, total, seed).write.mode("overwrite").parquet(f"{target}/table")
    stores = spark.read.schema(STORES).parquet(f"{target}/table")
    csv_io.write_csv(stores, f"{target}/csv")
    return stores


def build_stores(spark: SparkSession, folder: str, total: int = 2000, seed: int = 42, target: str | None = None) -> DataFrame:
    d = Dataset(spark, folder)
    return build_stores_table(d.store_formats, d.city_list, target or run_folder(spark, "stores"), total, seed)


# ---------------------------------------------------------------- catalog


def catalog_rows(templates: DataFrame, specs: DataFrame, seed: int = 42) -> DataFrame:
    """The coded catalog before ids: template SKUs first, then filler SKUs.

    Families are coded in one sequence per code prefix: templates in position
    order, then fillers by category order and family number.  SKUs are coded
    and numbered in that family order, then by pack size.
    """
    skus_t = catalog.expand_catalog(templates, seed)
    fill = catalog.fill_catalog(skus_t, specs, seed)
    fam_t = templates.select(
        F.lit(0).alias("_src"),
        F.lit(0).alias("_cat"),
        F.col("position").cast("int").alias("_fam"),
        "category",
        "sub_category",
        "brand",
    )
    fam_f = fill.select(
        F.lit(1).alias("_src"),
        catalog.category_rank().alias("_cat"),
        F.col("family_no").alias("_fam"),
        "category",
        "sub_category",
        "brand",
    ).distinct()
    codes = catalog.assign_family_codes(fam_t.unionByName(fam_f), order_by=["_src", "_cat", "_fam"])
    codes = codes.select("_src", "_cat", "_fam", "category", "psku_code")
    t_rows = skus_t.select(
        F.lit(0).alias("_src"),
        F.lit(0).alias("_cat"),
        F.col("position").alias("_fam"),
        F.col("size_index").alias("_size"),
        "category",
        "sub_category",
        "brand",
        "sub_brand",
        "psku",
        "sku",
        "weight_value",
        "weight_unit",
        "count_value",
        "unit_price",
        "variant",
    )
    f_rows = fill.select(
        F.lit(1).alias("_src"),
        catalog.category_rank().alias("_cat"),
        F.col("family_no").alias("_fam"),
        F.row_number().over(Window.partitionBy("category", "family_no").orderBy("weight_value")).alias("_size"),
        "category",
        "sub_category",
        "brand",
        "sub_brand",
        "psku",
        F.concat_ws(" ", F.col("psku"), F.concat(catalog.size_text(F.col("weight_value")), F.col("weight_unit"))).alias("sku"),
        "weight_value",
        "weight_unit",
        F.lit(None).cast("decimal(12,3)").alias("count_value"),
        "unit_price",
        F.lit(None).cast("string").alias("variant"),
    )
    rows = t_rows.unionByName(f_rows).join(codes, ["_src", "_cat", "_fam", "category"])
    coded = catalog.assign_sku_codes(rows, order_by=["_src", "_cat", "_fam", "_size"])
    return assign_ids(coded, ["_src", "_cat", "_fam", "_size"], id_col="product_id", start=1)


def build_catalog_table(
    templates: DataFrame, specs: DataFrame, rules: DataFrame, target: str, seed: int = 42, gate: bool = True
) -> DataFrame:
    """Build, brand-check and write the catalog; return it as read back.

    Any product whose brand has no rule, or whose category its brand may not
    use, stops the build before anything is written (when ``gate`` is set).
    """
    spark = templates.sparkSession
    rows = catalog_rows(templates, specs, seed).select(
        "product_id",
        "category",
        "sub_category",
        "brand",
        "sub_brand",
        "psku",
        "psku_code",
        "sku",
        "sku_code",
        "weight_value",
        "weight_unit",
        "count_value",
        "unit_price",
        F.localtimestamp().alias("created_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("updated_timestamp"),
    )
    staged = f"{target}/staging"
    rows.write.mode("overwrite").parquet(staged)
    built = spark.read.schema(PRODUCTS).parquet(staged)
    if gate:
        bad = quality.brand_product_violations(built, rules)
        # Bounded by the brands, categories and reasons, not by the products.
        hits = bad.groupBy("brand", "category", "reason").count().collect()
        if hits:
            for h in hits:
                log.error("brand rule violation: %d products of %s in %s (%s)", h["count"], h["brand"], h["category"], h["reason"])
            raise BrandRuleViolation(f"{sum(h['count'] for h in hits)} products break the brand rules; catalog not written")
    built.write.mode("overwrite").parquet(f"{target}/table")
    catalog_table = spark.read.schema(PRODUCTS).parquet(f"{target}/table")
    csv_io.write_csv(catalog_table, f"{target}/csv")
    return catalog_table


def build_catalog(spark: SparkSession, folder: str, seed: int = 42, target: str | None = None, gate: bool = True) -> DataFrame:
    d = Dataset(spark, folder)
    return build_catalog_table(
        d.family_templates, d.filler_specs, d.brand_rules, target or run_folder(spark, "catalog"), seed, gate
    )


def expand_catalog(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return catalog.expand_catalog(Dataset(spark, folder).family_templates, seed).drop("variant")


def fill_catalog(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    d = Dataset(spark, folder)
    return catalog.fill_catalog(d.products, d.filler_specs, seed)


def assign_family_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Dataset(spark, folder).family_templates
    return catalog.assign_family_codes(t).select(F.col("position").cast("int"), "psku_code")


def assign_sku_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Dataset(spark, folder).family_templates
    fam = catalog.assign_family_codes(t).select("position", "psku_code")
    skus = catalog.expand_catalog(t).join(fam, "position")
    return catalog.assign_sku_codes(skus).select("position", "size_index", "sku_code")


# ---------------------------------------------------------------- orders


def generated_orders(
    stores: DataFrame,
    products: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    per_cycle: int = 200,
    limit: int | None = None,
    seed: int = 42,
    first_id: int = 1,
    from_date: dt.date | None = None,
    kept_before: int = 0,
) -> DataFrame:
    """The order table of a build, optionally only the days from ``from_date`` on.

    Every store-day has exactly ``per_cycle`` lines, so ids are numbered on
    the small calendar of store-days, not on the lines: a line's id is
    ``first_id + per_cycle x (store-days before its own) + line - 1``.  The
    day cap is applied to the calendar the same way.  ``first_id`` and
    ``kept_before`` continue the id sequence and the cap of the rows before
    ``from_date``, so a partial rebuild equals the same days of a whole build.
    """
    cal = facts.replenishment_calendar(stores, start, end, seed)
    if from_date is not None:
        cal = cal.where(F.col("order_date") >= F.lit(from_date))
    if limit is not None:
        weighted = cal.withColumn("_lines", F.lit(per_cycle))
        cal = facts.cap_by_day(weighted, limit, already=kept_before, weight="_lines").drop("_lines")
    ranked = assign_ids(cal, ["order_date", "store_id"], id_col="_day_rank", start=0)
    lines = facts.order_lines(ranked, stores, products, per_cycle, seed)
    priced = facts.price_orders(lines, products, stores, seed)
    numbered = priced.withColumn(
        "order_id", (F.lit(first_id) + F.col("_day_rank") * F.lit(per_cycle) + F.col("line") - 1).cast("long")
    )
    return facts.order_table(numbered)


def order_report(orders: DataFrame, stores: DataFrame) -> list:
    """Log and return the order count, date range and mean order value per store type."""
    rows = quality.order_summary(orders, stores).collect()
    for r in rows:
        log.info("%s: %d orders %s..%s, mean %.2f", r["store_type"], r["orders"], r["first_date"], r["last_date"], r["avg_order_value"] or 0)
    return rows


def build_orders_table(
    stores: DataFrame,
    products: DataFrame,
    target: str,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    per_cycle: int = 200,
    limit: int | None = None,
    seed: int = 42,
    report: bool = True,
) -> DataFrame:
    """Generate the orders, write them laid out by month, and return the table."""
    spark = stores.sparkSession
    layout.write_orders_by_month(generated_orders(stores, products, start, end, per_cycle, limit, seed), target, whole=True)
    orders = layout.read_orders_by_month(spark, target).drop("order_month")
    if report:
        order_report(orders, stores)
    return orders


def build_orders(
    spark: SparkSession,
    folder: str,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    per_cycle: int = 200,
    limit: int | None = None,
    seed: int = 42,
    target: str | None = None,
) -> DataFrame:
    d = Dataset(spark, folder)
    return build_orders_table(
        d.stores, d.products, target or run_folder(spark, "orders"), start, end, per_cycle, limit, seed
    )


def resume_orders(
    spark: SparkSession,
    target: str,
    stores: DataFrame,
    products: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    per_cycle: int = 200,
    limit: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Continue an interrupted order build in ``target`` and return the finished table.

    The high-water mark is the newest order date in the written table.  Its
    whole month is regenerated from the deterministic build (so a partial or
    repeated last day is replaced), continuing the id sequence and the day
    cap from the complete months before it, and only the months from there
    on are rewritten.  When the table already holds the whole build nothing
    is written.
    """
    written = layout.read_orders_by_month(spark, target)
    stats = written.agg(F.max("order_date").alias("hw"), F.count(F.lit(1)).alias("n")).first()
    if stats["hw"] is not None:
        hw = stats["hw"]
        resume_month = dt.date(hw.year, hw.month, 1)
        exp_n, exp_last = _expected_size(stores, products, start, end, per_cycle, limit, seed)
        if exp_n == stats["n"] and exp_last == hw and _ids_complete(written, stats["n"]):
            return written.drop("order_month")
        kept_before = written.where(F.col("order_month") < F.lit(resume_month)).count()
        rest = generated_orders(
            stores, products, start, end, per_cycle, limit, seed, kept_before + 1, resume_month, kept_before
        )
        layout.write_orders_by_month(rest, target)
    else:
        layout.write_orders_by_month(generated_orders(stores, products, start, end, per_cycle, limit, seed), target)
    return layout.read_orders_by_month(spark, target).drop("order_month")


def _expected_size(stores, products, start, end, per_cycle, limit, seed) -> tuple[int, dt.date | None]:
    """Row count and last date of a whole build, from the calendar when uncapped."""
    if limit is None:
        cal = facts.replenishment_calendar(stores, start, end, seed)
        row = cal.agg(F.count(F.lit(1)).alias("n"), F.max("order_date").alias("last")).first()
        return row["n"] * per_cycle, row["last"]
    cal = facts.replenishment_calendar(stores, start, end, seed).withColumn("_lines", F.lit(per_cycle))
    capped = facts.cap_by_day(cal, limit, weight="_lines")
    row = capped.agg(F.sum("_lines").alias("n"), F.max("order_date").alias("last")).first()
    return row["n"] or 0, row["last"]


def _ids_complete(written: DataFrame, n: int) -> bool:
    row = written.agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"), F.count_distinct("order_id").alias("k")).first()
    return row["lo"] == 1 and row["hi"] == n and row["k"] == n


# ---------------------------------------------------------------- all


def full_rebuild(
    spark: SparkSession,
    folder: str,
    stores_total: int = 2000,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    per_cycle: int = 200,
    seed: int = 42,
    copies: int = 2,
    target: str | None = None,
) -> DataFrame:
    """Rebuild stores, catalog, orders and transactions from specifications, then audit.

    Built orders are numbered without gaps, so a transaction's id follows from
    its order's.  Returns the audit findings; the tables are under ``target``.
    """
    from kirana.plans.audit import audit_tables

    out = target or run_folder(spark, "rebuild")
    d = Dataset(spark, folder)
    stores = build_stores_table(d.store_formats, d.city_list, f"{out}/stores", stores_total, seed)
    products = build_catalog_table(d.family_templates, d.filler_specs, d.brand_rules, f"{out}/products", seed)
    orders = build_orders_table(stores, products, f"{out}/orders", start, end, per_cycle, None, seed)
    tx = facts.arithmetic_transactions(valid_orders(orders, stores, start, end, deduplicate=False), copies)
    tx.write.mode("overwrite").parquet(f"{out}/transactions")
    transactions = spark.read.parquet(f"{out}/transactions")
    return audit_tables(products, stores, orders, transactions, d.brand_rules, start=start, end=end)



def replenishment_calendar(
    spark: SparkSession, folder: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END, seed: int = 42
) -> DataFrame:
    return facts.replenishment_calendar(Dataset(spark, folder).stores, start, end, seed)


def order_lines(spark: SparkSession, folder: str, per_cycle: int = 200, seed: int = 42) -> DataFrame:
    d = Dataset(spark, folder)
    cal = facts.replenishment_calendar(d.stores, seed=seed)
    return facts.order_lines(cal, d.stores, d.products, per_cycle, seed)


def price_orders(spark: SparkSession, folder: str, per_cycle: int = 200, seed: int = 42) -> DataFrame:
    d = Dataset(spark, folder)
    cal = facts.replenishment_calendar(d.stores, seed=seed)
    lines = facts.order_lines(cal, d.stores, d.products, per_cycle, seed)
    return facts.price_orders(lines, d.products, d.stores, seed)

"""Data-quality checks over the star tables.

Each check returns a small DataFrame: a single verdict row, or one row per
finding.  :func:`validate` runs the whole audit without stopping at the first
failure and returns one findings table with an ``overall`` row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.measures import mean
from kirana.operators.base import order_rules, ordered, unique_products
from kirana.schema import WINDOW_END, WINDOW_START

MIN_PRODUCTS = 100_000
MIN_ORDERS = 900_000_000


def table_rows(df: DataFrame, name: str, minimum: int | None) -> DataFrame:
    """A table's stored row count against its minimum size, if it has one."""
    m = F.lit(minimum).cast("bigint")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        m.alias("minimum"),
        F.coalesce(F.col("row_count") >= m, F.lit(True)).alias("passed"),
    )


def row_counts(
    products: DataFrame,
    stores: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    min_products: int | None = MIN_PRODUCTS,
    min_orders: int | None = MIN_ORDERS,
) -> DataFrame:
    """Stored row counts of the four tables, with minimum sizes for products and orders."""
    return (
        table_rows(products, "products", min_products)
        .unionByName(table_rows(stores, "stores", None))
        .unionByName(table_rows(orders, "orders", min_orders))
        .unionByName(table_rows(transactions, "transactions", None))
    )


def lost_transactions(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """How many transactions name an order that isn't stored."""
    lost = transactions.select("order_id").join(orders.select("order_id"), "order_id", "left_anti")
    return lost.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit("order_transactions.order_id -> store_orders").alias("relation"), "orphan_count")


def orphan_orders(stores: DataFrame, orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Orders whose store is missing and transactions whose order is missing.

    Left anti joins keep rows with a NULL key, so a NULL reference counts as
    an orphan.  The transaction check is a fact-to-fact anti join; Spark
    sort-merges it when neither side fits the broadcast threshold.
    """
    no_store = (
        orders.select("order_id", "store_id")
        .join(stores.select("store_id"), "store_id", "left_anti")
        .agg(F.count_distinct("order_id").alias("orphan_count"))
        .select(F.lit("store_orders.store_id -> stores").alias("relation"), "orphan_count")
    )
    return no_store.unionByName(lost_transactions(orders, transactions)).withColumn("passed", F.col("orphan_count") == 0)


def order_date_coverage(orders: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """First and last order dates against the expected window's ends."""
    return orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")).select(
        "min_date",
        "max_date",
        F.lit(start).alias("expected_start"),
        F.lit(end).alias("expected_end"),
        F.coalesce((F.col("min_date") == F.lit(start)) & (F.col("max_date") == F.lit(end)), F.lit(False)).alias(
            "passed"
        ),
    )


def transaction_count_match(valid: DataFrame, transactions: DataFrame, copies: int = 2) -> DataFrame:
    """Whether the transaction table holds exactly ``copies`` rows per valid order."""
    n_orders = valid.agg(F.count(F.lit(1)).alias("orders"))
    n_tx = transactions.agg(F.count(F.lit(1)).alias("transactions"))
    return n_orders.crossJoin(n_tx).select(
        "orders",
        "transactions",
        (F.col("orders") * copies).cast("bigint").alias("expected"),
        (F.col("transactions") == F.col("orders") * copies).alias("passed"),
    )


def brand_categories(rules: DataFrame) -> DataFrame:
    """(brand, category) rows allowed by the brand rules."""
    return rules.select("brand", F.explode(F.array_distinct("categories")).alias("category"))


def brand_pair_violations(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (brand, category) pairs the rules forbid, for brands that have rules."""
    pairs = products.select("brand", "category").where(F.col("brand").isNotNull()).distinct()
    mapped = pairs.join(rules.select("brand"), "brand", "left_semi")
    return mapped.join(brand_categories(rules), ["brand", "category"], "left_anti").select("brand", "category")


def brand_product_violations(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Every product whose brand has no rule ('unmapped') or may not use its category ('category')."""
    p = unique_products(products).select("product_id", "sku_code", "brand", "category")
    mapped = rules.select("brand", F.lit(True).alias("_mapped"))
    allowed = brand_categories(rules).withColumn("_allowed", F.lit(True))
    flagged = p.join(mapped, "brand", "left").join(allowed, ["brand", "category"], "left")
    reason = (
        F.when(F.col("_mapped").isNull(), F.lit("unmapped"))
        .when(F.col("_allowed").isNull(), F.lit("category"))
    )
    return (
        flagged.select("product_id", "sku_code", "brand", "category", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def brand_audit(products: DataFrame, rules: DataFrame) -> DataFrame:
    """How each brand of the catalog or the rules keeps to the rules.

    ``forbidden_products`` are products in a category that the brand's rule
    doesn't list, or all of them if it has none.  Products of an unlisted
    sub-brand are counted but don't fail the brand.
    """
    told = rules.select("brand", "categories", "sub_brands")
    p = unique_products(products).select(F.col("brand").alias("_brand"), "category", "sub_brand")
    judged = p.join(told, F.col("_brand") == F.col("brand"), "left")
    allowed = F.coalesce(F.array_contains("categories", F.col("category")), F.lit(False))
    listed = F.coalesce(F.array_contains("sub_brands", F.col("sub_brand")), F.lit(False))
    counts = judged.groupBy("_brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(~allowed).alias("forbidden_products"),
        F.count_if(F.col("sub_brand").isNotNull() & ~listed).alias("unknown_sub_brands"),
    )
    both = told.select("brand", F.col("categories").isNotNull().alias("in_document")).join(counts, F.col("brand") == F.col("_brand"), "full")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("products", "forbidden_products", "unknown_sub_brands")]
    shown = both.select(F.coalesce("brand", "_brand").alias("brand"), F.coalesce("in_document", F.lit(False)).alias("in_document"), *numbers)
    return shown.withColumn("passed", F.col("forbidden_products") == 0)


def segment_value_ratio(
    valid: DataFrame,
    stores: DataFrame,
    low: str = "Mobile",
    high: str = "Supermarket",
    max_ratio: float = 0.5,
) -> DataFrame:
    """Mean order value of the ``low`` format against that of the ``high`` format.

    The pass test compares exact decimal sums, so a ratio of exactly
    ``max_ratio`` passes.
    """
    lines = valid.join(stores.select("store_id", "store_type"), "store_id").where(
        F.col("store_type").isin(low, high)
    )
    is_low = F.col("store_type") == low
    is_high = F.col("store_type") == high
    g = lines.agg(
        F.sum(F.when(is_low, F.col("total_value"))).alias("_sl"),
        F.count_if(is_low).alias("_nl"),
        F.sum(F.when(is_high, F.col("total_value"))).alias("_sh"),
        F.count_if(is_high).alias("_nh"),
    )
    return format_ratio(g, low, high, max_ratio).drop("_sl", "_nl", "_sh", "_nh")


def format_ratio(g: DataFrame, low: str, high: str, max_ratio: float) -> DataFrame:
    """Add the mean order values of two formats, their ratio and its status to their sums and counts."""
    skipped = (F.col("_nl") == 0) | (F.col("_nh") == 0)
    limit = F.lit(Decimal(str(max_ratio)))
    ok = F.col("_sl") * F.col("_nh").cast("decimal(20,0)") <= limit * F.col("_sh") * F.col("_nl").cast("decimal(20,0)")
    low_aov = F.when(~skipped, mean("_sl", "_nl"))
    high_aov = F.when(~skipped, mean("_sh", "_nh"))
    return g.select(
        "*",
        F.lit(low).alias("low_type"),
        F.lit(high).alias("high_type"),
        low_aov.alias("low_aov"),
        high_aov.alias("high_aov"),
        F.when(~skipped, low_aov / high_aov).alias("ratio"),
        F.when(skipped, F.lit("skipped")).when(ok, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def family_stats(products: DataFrame, min_families: int = 5000) -> DataFrame:
    """Distinct families against a minimum, with mean SKUs per family."""
    p = unique_products(products)
    return p.agg(
        F.count_distinct("psku_code").alias("families"), F.count(F.lit(1)).alias("skus")
    ).select(
        "families",
        "skus",
        mean("skus", "families").alias("avg_skus_per_family"),
        F.lit(min_families).cast("bigint").alias("min_families"),
        (F.col("families") >= min_families).alias("passed"),
    )


def thin_families(products: DataFrame, min_skus: int = 2) -> DataFrame:
    """Families with fewer than ``min_skus`` products."""
    return (
        unique_products(products)
        .groupBy("psku_code")
        .agg(F.count(F.lit(1)).alias("sku_count"))
        .where(F.col("sku_count") < min_skus)
    )


REQUIRED = ["product_id", "category", "brand", "psku", "sku", "unit_price"]


def required_nulls(products: DataFrame, columns: list[str] = REQUIRED) -> DataFrame:
    """Distinct catalog rows missing any required attribute."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | F.col(c).isNull()
    return products.distinct().agg(F.count_if(missing).alias("null_rows")).select(
        "null_rows", (F.col("null_rows") == 0).alias("passed")
    )


def invalid_measures(orders: DataFrame) -> DataFrame:
    """Orders with quantity < 1 and with total_value <= 0, counted separately."""
    o = orders.select("order_id", "quantity", "total_value").dropDuplicates(["order_id"])
    return o.agg(
        F.count_if(F.col("quantity") < 1).alias("bad_quantity"),
        F.count_if(F.col("total_value") <= 0).alias("bad_value"),
    ).select("bad_quantity", "bad_value", ((F.col("bad_quantity") == 0) & (F.col("bad_value") == 0)).alias("passed"))


def order_summary(valid: DataFrame, stores: DataFrame) -> DataFrame:
    """Order count, date range and mean order value per store format."""
    g = (
        valid.join(stores.select("store_id", "store_type"), "store_id")
        .groupBy("store_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("total_value").alias("_rev"),
        )
    )
    return g.select(
        "store_type", "orders", "first_date", "last_date", mean("_rev", "orders").alias("avg_order_value")
    ).transform(ordered(F.desc("avg_order_value"), "store_type"))


def catalog_summary(products: DataFrame) -> DataFrame:
    """SKUs, families and SKUs per family per category, largest first."""
    g = (
        unique_products(products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("skus"), F.count_distinct("psku_code").alias("families"))
    )
    return g.select("category", "skus", "families", mean("skus", "families").alias("skus_per_family")).transform(ordered(
        F.desc("skus"), "category"
    ))


def _finding(df: DataFrame, check: str, subject, observed, expected, passed) -> DataFrame:
    def col(v):
        if v is None:
            return F.lit(None).cast("string")
        return v.cast("string") if not isinstance(v, str) else F.lit(v)

    return df.select(
        F.lit(check).alias("check"),
        col(subject).alias("subject"),
        col(observed).alias("observed"),
        col(expected).alias("expected"),
        passed.alias("passed"),
    )


def order_findings(orders: DataFrame, stores: DataFrame, start: dt.date, end: dt.date, min_orders: int) -> DataFrame:
    """Findings of all checks on the order table, from one scan of it.

    Copies of an order are brought together once, and one aggregate over the
    orders gives every figure that the checks compare.
    """
    once = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in ("store_id", "order_date", "quantity", "total_value")])
    known = once.join(stores.select("store_id", "store_type", F.lit(True).alias("_known")), "store_id", "left")
    valid = order_rules(start, end) & F.col("_known")
    sold = [F.coalesce(valid & (F.col("store_type") == t), F.lit(False)) for t in ("Mobile", "Supermarket")]
    figures = known.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_known").isNull()).alias("orphans"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.count_if(F.col("quantity") < 1).alias("bad_quantity"),
        F.count_if(F.col("total_value") <= 0).alias("bad_value"),
        *[F.sum(F.when(c, F.col("total_value"))).alias(f"_s{k}") for k, c in zip("lh", sold)],
        *[F.count_if(c).alias(f"_n{k}") for k, c in zip("lh", sold)],
    )
    ratio = format_ratio(figures, "Mobile", "Supermarket", 0.5)
    text = lambda c: F.col(c).cast("string")
    none_bad = (F.col("bad_quantity") == 0) & (F.col("bad_value") == 0)
    covered = F.coalesce((F.col("first") == F.lit(start)) & (F.col("last") == F.lit(end)), F.lit(False))
    rows = [
        ("row_counts", F.lit("orders"), text("rows"), F.lit(f">= {min_orders}"), F.col("rows") >= min_orders),
        ("orphan_orders", F.lit("store_orders.store_id -> stores"), text("orphans"), F.lit("0"), F.col("orphans") == 0),
        ("order_date_coverage", F.lit(None), F.concat_ws("..", text("first"), text("last")), F.lit(f"{start}..{end}"), covered),
        ("segment_value_ratio", F.lit("Mobile / Supermarket"), F.coalesce(text("ratio"), "status"), F.lit("<= 0.5"), F.col("status") != "fail"),
        ("invalid_measures", F.lit(None), F.format_string("quantity %d, value %d", "bad_quantity", "bad_value"), F.lit("quantity 0, value 0"), none_bad),
    ]
    names = ("subject", "observed", "expected")
    told = [F.struct(F.lit(check).alias("check"), *[c.cast("string").alias(n) for n, c in zip(names, texts)], passed.alias("passed")) for check, *texts, passed in rows]
    return ratio.select(F.inline(F.array(*told)))


def audit_findings(
    products: DataFrame,
    stores: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    rules: DataFrame,
    start: dt.date = WINDOW_START,
    end: dt.date = WINDOW_END,
    min_products: int = MIN_PRODUCTS,
    min_orders: int = MIN_ORDERS,
    min_families: int = 5000,
    min_skus: int = 2,
) -> DataFrame:
    """Every audit check as one findings table: (check, subject, observed, expected, passed).

    Checks that list findings (forbidden brand pairs, thin families) give a
    summary row with a NULL subject plus one failing row per finding.  A
    skipped ratio check passes.  The order table is read twice: once for its
    own checks and once for the orders that transactions refer to.
    """
    minimum = F.when(F.col("minimum").isNotNull(), F.concat(F.lit(">= "), F.col("minimum").cast("string")))
    counts = table_rows(products, "products", min_products).unionByName(table_rows(stores, "stores", None)).unionByName(table_rows(transactions, "transactions", None))
    lost = lost_transactions(orders, transactions).withColumn("passed", F.col("orphan_count") == 0)
    bp, tf = brand_pair_violations(products, rules), thin_families(products, min_skus)
    fs, rn = family_stats(products, min_families), required_nulls(products)
    number = F.count(F.lit(1)).alias("n")
    parts = [
        _finding(counts, "row_counts", F.col("table_name"), F.col("row_count"), minimum, F.col("passed")),
        _finding(lost, "orphan_orders", F.col("relation"), F.col("orphan_count"), "0", F.col("passed")),
        _finding(bp.agg(number), "brand_pair_violations", None, F.col("n"), "0", F.col("n") == 0),
        _finding(bp, "brand_pair_violations", F.concat_ws(" / ", "brand", "category"), "forbidden", "allowed", F.lit(False)),
        _finding(fs, "family_stats", None, F.col("families"), F.concat(F.lit(">= "), F.col("min_families").cast("string")), F.col("passed")),
        _finding(tf.agg(number), "thin_families", None, F.col("n"), "0", F.col("n") == 0),
        _finding(tf, "thin_families", F.col("psku_code"), F.col("sku_count"), f">= {min_skus}", F.lit(False)),
        _finding(rn, "required_nulls", None, F.col("null_rows"), "0", F.col("passed")),
    ]
    findings = order_findings(orders, stores, start, end, min_orders)
    for part in parts:
        findings = findings.unionByName(part)
    return findings


def with_overall(findings: DataFrame) -> DataFrame:
    """Append the ``overall`` row, which passes only if every finding passed.

    Materialise ``findings`` first (for example with ``checkpoint()``) so the
    audit's scans are not run a second time for this row.
    """
    overall = findings.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("check"),
        F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("string").alias("observed"),
        F.lit(None).cast("string").alias("expected"),
        F.coalesce(F.col("passed"), F.lit(True)).alias("passed"),
    )
    return findings.unionByName(overall)


def validate(*args, **kwargs) -> DataFrame:
    """The whole audit with its ``overall`` row (see :func:`audit_findings`)."""
    return with_overall(audit_findings(*args, **kwargs))


def order_model(o: DataFrame, stores: DataFrame, products: DataFrame, rate: float = 8.0, spread: str = "0.15") -> DataFrame:
    """Per store, whether order quantities and values follow the rules that orders are generated by.

    A quantity is ``max(1, Poisson(rate x multiplier))``, and a value lies within
    ``spread`` of quantity x unit price x multiplier, both compared as exact
    decimals.  The mean quantity may be five standard errors off.
    """
    m = stores.where("avg_sales_multiplier > 0").select("store_id", F.col("avg_sales_multiplier").alias("_m"))
    prices = products.where("unit_price > 0").select("product_id", "unit_price")
    lines = o.join(m, "store_id").join(prices, "product_id", "left")
    list_value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * F.col("_m")
    part, cent = F.lit(Decimal(spread)), F.lit(Decimal("0.005"))
    lines = lines.withColumn("_list", list_value).withColumn("_away", F.abs(F.col("total_value") - F.col("_list")) > part * F.col("_list") + cent)
    sums = lines.groupBy("store_id", "_m").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("quantity").alias("mean_quantity"),
        F.count_if(F.col("_list").isNull()).alias("unpriced"),
        mean(F.sum(F.when(F.col("_list").isNotNull(), F.col("total_value"))), F.sum("_list")).alias("price_factor"),
        F.count_if("_away").alias("out_of_range"),
    )
    mu = F.col("_m").cast("double") * rate
    near = F.abs(F.col("mean_quantity") - F.col("expected_quantity")) <= 5 * F.sqrt(mu / F.col("orders"))
    told = sums.withColumn("expected_quantity", mu + F.exp(-mu)).withColumn("passed", (F.col("out_of_range") == 0) & near)
    return told.select("store_id", "orders", "mean_quantity", "expected_quantity", "unpriced", "price_factor", "out_of_range", "passed")


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Per order date: order_ids stored more than once, their extra rows, and all rows.

    Rows are counted per (order_date, order_id) with a partial aggregate, so
    a hot date is combined map-side before the shuffle.
    """
    per_id = orders.groupBy("order_date", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_id.groupBy("order_date").agg(
        F.count_if(F.col("_n") > 1).alias("repeated_orders"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)).cast("bigint").alias("extra_rows"),
        F.sum("_n").cast("bigint").alias("total_rows"),
    )
    return per_day.where(F.col("repeated_orders") > 0).transform(ordered("order_date"))


def store_cycle_adherence(valid: DataFrame, stores: DataFrame) -> DataFrame:
    """How closely each store's order days follow its replenishment cycle.

    Order days are reduced to distinct (store, date) pairs first, so a store
    holding many lines is combined map-side.  Counting from a store's first
    order day, every ``cycle_days``-th day up to its last order day is
    expected; ``missed_days`` are expected days without orders and
    ``off_cycle_days`` are order days between cycle days.
    """
    days = valid.select("store_id", "order_date").distinct()
    first = days.groupBy("store_id").agg(F.min("order_date").alias("first_order_date"))
    s = stores.select("store_id", "store_type", "cycle_days")
    marked = days.join(first, "store_id").join(s, "store_id").withColumn(
        "_on", F.pmod(F.datediff("order_date", "first_order_date"), F.col("cycle_days")) == 0
    )
    g = marked.groupBy("store_id", "store_type", "cycle_days", "first_order_date").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_days"),
        F.count_if("_on").alias("_on_days"),
    )
    expected = (F.floor(F.datediff("last_order_date", "first_order_date") / F.col("cycle_days")) + 1).cast("bigint")
    return g.select(
        "store_id",
        "store_type",
        "cycle_days",
        "first_order_date",
        "last_order_date",
        "order_days",
        expected.alias("expected_days"),
        (expected - F.col("_on_days")).cast("bigint").alias("missed_days"),
        (F.col("order_days") - F.col("_on_days")).cast("bigint").alias("off_cycle_days"),
    ).transform(ordered(F.desc("missed_days"), "store_id"))

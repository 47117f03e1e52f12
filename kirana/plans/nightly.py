"""Incremental order loading and the nightly refresh.

``merge_order_batch`` inserts the valid, not yet loaded orders of an
arriving batch into the month-laid-out order table and quarantines the
broken ones; merging the same batch again changes nothing.
``nightly_refresh`` merges the night's batch, appends the pending
transactions, records the audit findings and republishes the monthly sales
feed; running the same night again is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.measures import month_start
from kirana.operators import rules, sales
from kirana.operators.base import valid_orders
from kirana.plans.audit import audit_tables
from kirana.plans.loading import append_pending
from kirana.schema import TRANSACTIONS
from kirana.sources import feeds as feeds_io
from kirana.sources import layout


def batch_key(batch: DataFrame) -> str:
    """A name for a batch from its rows alone, so that a repeated batch replaces its own output only."""
    row = batch.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(batch.columns)).cast("decimal(38,0)"))).first()
    return f"{row[0]}_{abs(int(row[1] or 0))}"


def merge_order_batch(
    spark: SparkSession, order_table: str, batch: DataFrame, stores: DataFrame, quarantine: str
) -> DataFrame:
    """Insert the batch's valid orders whose ``order_id`` is absent; return the merged table.

    Broken rows go to the batch's own partition of ``quarantine``; earlier
    batches' rows stay.  Copies of an order share its date, so the anti join against the table
    only reads the months the batch touches.
    """
    flagged = rules.order_reasons(batch.dropDuplicates(["order_id"]), stores)
    flagged.where(F.size("reasons") > 0).select("order_id", "reasons").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_key(batch)}")
    incoming = valid_orders(batch, stores)
    # Bounded by the months of the date window.
    months = [r["m"] for r in incoming.select(month_start("order_date").alias("m")).distinct().collect()]
    if months:
        existing = layout.read_orders_by_month(spark, order_table).where(F.col("order_month").isin(months))
        fresh = incoming.join(existing.select("order_id"), "order_id", "left_anti")
        layout.write_orders_by_month(fresh, order_table, mode="append")
    return layout.read_orders_by_month(spark, order_table).drop("order_month")


def nightly_refresh(
    spark: SparkSession,
    order_table: str,
    batch: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    brand_rules: DataFrame,
    transactions_table: str,
    work: str,
    copies: int = 2,
) -> DataFrame:
    """Merge, derive pending transactions, audit, and republish the monthly sales feed."""
    orders = merge_order_batch(spark, order_table, batch, stores, f"{work}/quarantine")
    valid = valid_orders(orders, stores, deduplicate=False)
    append_pending(spark, valid, transactions_table, copies, f"{work}/pending")
    transactions = spark.read.schema(TRANSACTIONS).parquet(transactions_table)
    findings = audit_tables(products, stores, orders, transactions, brand_rules)
    findings.write.mode("overwrite").parquet(f"{work}/findings/batch={batch_key(batch)}")
    feeds_io.publish_feeds({"monthly_sales": sales.monthly_sales(valid)}, f"{work}/feeds")
    return feeds_io.read_feed(spark, f"{work}/feeds", "monthly_sales").orderBy("month")

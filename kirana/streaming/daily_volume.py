"""Keep the daily order volume table current from order files arriving as a stream.

Late lines and replayed copies change days that were already reported.  Each
micro-batch therefore:

1. keeps its valid lines once per ``order_id`` and writes the ones that no
   earlier batch had under ``orders/batch=N``, laid out by blocks of order ids,
   so that only the blocks a batch touches are looked up;
2. adds these lines to the figures of their days: counts and sums, and bitmaps
   of the stores and products, from which distinct counts stay exact without
   reading earlier lines again (``figures/batch=N``); and
3. writes a new version of the daily table under ``daily/batch=N``.

Readers take the newest version.  A batch reads only what earlier batches wrote
and replaces its own output, so one that is replayed after a failure gives the
same rows, and the checkpoint lets a restarted query resume where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.operators.base import order_rules
from kirana.operators.sales import daily_volume_rows
from kirana.schema import ORDERS
from kirana.sources.tables import is_missing
from kirana.streaming.transactions import id_block, order_stream, touched_blocks

SEEN = "order_id long, batch long, block long"


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if is_missing(error):
            return False
        raise


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version under ``path`` (below batch ``before`` if given)."""
    if not _path_exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.agg(F.max("batch").alias("b")).first()["b"]
    if newest is None:
        return None
    return versions.where(F.col("batch") == newest).drop("batch")


def day_figures(orders: DataFrame) -> DataFrame:
    """Figures of unique valid orders that can be added up: a row per day, kind of id and range of ids.

    ``bits`` marks the ids of 32,768 neighbouring ones that occur.
    """
    ids = [F.struct(F.lit(key).alias("key"), F.col(key).cast("long").alias("id")) for key in ("store_id", "product_id")]
    each = orders.select("order_date", "total_value", F.inline(F.array(*ids)))
    return each.groupBy("order_date", "key", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_value").alias("value"),
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"),
    )


def added_up(figures: DataFrame) -> DataFrame:
    """One row for each day, kind and range of ids from the figures of several batches."""
    return figures.groupBy("order_date", "key", "bucket").agg(
        F.sum("lines").alias("lines"), F.sum("value").cast("decimal(22,2)").alias("value"), F.bitmap_or_agg("bits").alias("bits")
    )


def daily_rows(figures: DataFrame) -> DataFrame:
    """The daily volume report's rows from added-up figures."""
    of = lambda key, column: F.sum(F.when(F.col("key") == key, column))
    days = figures.groupBy("order_date").agg(
        of("store_id", F.col("lines")).alias("daily_orders"),
        of("store_id", F.col("value")).cast("decimal(22,2)").alias("daily_revenue"),
        of("store_id", F.bitmap_count("bits")).alias("stores_ordering"),
        of("product_id", F.bitmap_count("bits")).alias("products_ordered"),
    )
    return daily_volume_rows(days)


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of valid order lines into the daily table under ``root``."""
    spark = batch.sparkSession
    blocks = touched_blocks(batch)
    if not blocks:
        return
    lines, path = batch.dropDuplicates(["order_id"]).withColumn("block", id_block()), f"{root}/orders"
    if _path_exists(spark, path):
        seen = spark.read.schema(SEEN).parquet(path).where((F.col("batch") < batch_id) & F.col("block").isin(blocks))
        lines = lines.join(seen.select("order_id"), "order_id", "left_anti")
    own = f"{path}/batch={batch_id}"
    lines.hint("rebalance", "block").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("block").parquet(own)
    figures, earlier = day_figures(spark.read.schema(ORDERS).parquet(own)), _latest(spark, f"{root}/figures", batch_id)
    if earlier is not None:
        figures = added_up(earlier.unionByName(figures))
    figures.write.mode("overwrite").parquet(f"{root}/figures/batch={batch_id}")
    current = spark.read.schema(figures.schema).parquet(f"{root}/figures/batch={batch_id}")
    daily_rows(current).coalesce(1).write.mode("overwrite").parquet(f"{root}/daily/batch={batch_id}")


def start_daily_volume_stream(
    spark: SparkSession,
    source: str,
    stores: DataFrame,
    root: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes the files present, then stops."""
    orders = order_stream(spark, source, max_files)
    valid = orders.where(order_rules()).join(stores.select("store_id"), "store_id", "left_semi")
    writer = valid.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """The current daily volume table, ordered by date."""
    current = _latest(spark, f"{root}/daily")
    if current is None:
        raise FileNotFoundError(f"no daily volume under {root}")
    return current.orderBy("order_date")

"""Keep a transaction folder current from order files arriving as a stream.

Each batch adds ``copies`` transaction rows for every valid order that the
folder doesn't hold yet, with the arithmetic id ``(order_id - 1) x copies +
copy``, which needs no ordering across batches.  The folder is laid out by
blocks of neighbouring order ids.  Only the blocks that a batch touches are
looked up, so a batch of orders numbered one after another costs the same
however many orders came before, and the stream keeps no state of its own.

A restart resumes after the last finished batch.  A batch that runs again finds
the orders it had already added, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kirana.operators.base import order_rules, valid_orders
from kirana.operators.facts import arithmetic_transactions
from kirana.schema import ORDERS, TRANSACTIONS
from kirana.sources.tables import is_missing

ADDED = T.StructType([*TRANSACTIONS.fields, T.StructField("batch", T.LongType()), T.StructField("block", T.LongType())])


def id_block(order_id: str = "order_id") -> Column:
    """The block of 2^18 neighbouring ids that an order belongs to."""
    return F.shiftright(F.col(order_id).cast("long"), 18)


def touched_blocks(orders: DataFrame) -> list[int]:
    """The id blocks of some orders: one for each quarter million ids at most."""
    return [r.block for r in orders.select(id_block().alias("block")).distinct().collect()]


def order_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Order files under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(ORDERS).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def add_transactions(orders: DataFrame, batch: int, stores: DataFrame, sink: str, copies: int = 2) -> None:
    """Append the transactions of the valid orders that ``sink`` doesn't hold yet."""
    spark = orders.sparkSession
    valid = valid_orders(orders, stores).withColumn("block", id_block())
    blocks = touched_blocks(orders.where(order_rules()))
    if not blocks:
        return
    try:
        known = spark.read.schema(ADDED).parquet(sink).where(F.col("block").isin(blocks)).select("order_id")
        valid = valid.join(known, "order_id", "left_anti")
    except AnalysisException as error:
        if not is_missing(error):
            raise
    rows = arithmetic_transactions(valid, copies).withColumns({"batch": F.lit(batch).cast("long"), "block": id_block()})
    # All copies of an order go to one file, so a file that was committed holds whole orders.
    rows.hint("rebalance", "block").write.mode("append").partitionBy("block").parquet(sink)


def start_transaction_stream(
    spark: SparkSession,
    source: str,
    stores: DataFrame,
    sink: str,
    checkpoint: str,
    copies: int = 2,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream into a Parquet folder; ``available_now`` processes what exists, then stops."""

    def add(orders: DataFrame, batch: int) -> None:
        add_transactions(orders, batch, stores, sink, copies)

    writer = order_stream(spark, source, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def added_transactions(spark: SparkSession, sink: str) -> DataFrame:
    """The transactions, each with the ``batch`` that added it."""
    return spark.read.schema(ADDED).parquet(sink).drop("block")


def read_transactions(spark: SparkSession, sink: str) -> DataFrame:
    """The transactions that the stream has added to its folder."""
    return added_transactions(spark, sink).drop("batch")


def repeated_additions(added: DataFrame) -> DataFrame:
    """Transactions of orders that more than one batch added; a sound stream has none."""
    twice = added.groupBy("order_id").agg(F.min("batch").alias("first"), F.max("batch").alias("last")).where("first < last")
    return added.join(twice, "order_id").where("batch > first").select(added.columns)

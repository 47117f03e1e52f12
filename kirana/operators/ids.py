"""Consecutive surrogate keys in a stated order, computed in parallel.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` leaves gaps between partitions.  Instead the
rows are range-partitioned by the ordering columns and sorted inside each
range; each range's row count (one small row per range) gives the offset of
its first id, and a row's id is that offset plus its position in the range.
The ordering columns must identify rows uniquely.

Range bounds are sampled each time an exchange runs, so the ranges are
checkpointed (a reliable checkpoint in the session's checkpoint folder)
before they are counted: the counts and the positions then come from the
same materialised ranges, and a lost executor cannot change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir, run_folder

# Position inside a partition is the low 33 bits of monotonically_increasing_id.
_LOW_BITS = (1 << 33) - 1


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + number of rows before the row in ``order_by`` order.

    ``partitions`` is the number of ranges; it defaults to the session's
    shuffle partition count.  The offsets table has one row per range, so
    its broadcast is bounded by that number, not by the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order_by]
    ensure_checkpoint_dir(spark)
    ranges = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    ranged = ranges.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    out = ranged.join(F.broadcast(offsets), "_part")
    return out.withColumn(id_col, (F.lit(start) + F.col("_before") + F.col("_pos")).cast("long")).drop(
        "_part", "_pos", "_before"
    )


def number_rows(df: DataFrame, bucket: Column, part: Column, order_by: str, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + number of rows before the row in (``bucket``, ``part``, ``order_by``) order.

    Nothing is sampled or stored: rows are counted per fixed ``part`` of a
    ``bucket``, the counts before each part are added up inside its bucket and
    over the few buckets, and a row's place inside its part completes its id.
    A part should hold thousands of rows, and there should be at most some
    thousands of buckets.
    """
    keyed = df.withColumns({"_bucket": bucket, "_part": part})
    parts = keyed.groupBy("_bucket", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    buckets = parts.groupBy("_bucket").agg(F.sum("_rows").alias("_rows"))
    before = lambda w: F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = buckets.select("_bucket", before(Window.orderBy("_bucket")).alias("_earlier"))
    inside = parts.select("_bucket", "_part", before(Window.partitionBy("_bucket").orderBy("_part")).alias("_inside"))
    offsets = inside.join(earlier, "_bucket").select("_bucket", "_part", (F.col("_earlier") + F.col("_inside")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_bucket", "_part").orderBy(order_by))
    numbered = keyed.withColumn("_place", place).join(offsets, ["_bucket", "_part"])
    return numbered.withColumn(id_col, (F.lit(start - 1) + F.col("_before") + F.col("_place")).cast("long")).select(*df.columns, id_col)


def number_by_key(df: DataFrame, key: str, id_col: str, start: int = 0) -> DataFrame:
    """``number_rows`` in the order of a unique whole-number ``key``, in parts of 2^14 keys."""
    return number_rows(df, F.shiftright(key, 28), F.shiftright(key, 14), key, id_col, start)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new run folder and read back, so that Spark knows its size when it plans a join."""
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def differing_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand on rows that differ.

    Only keys are shuffled, and whole rows just of keys found twice.  The result
    is stored: it is usually small, and a join with it then moves no row of ``df``.
    """
    several = lambda rows: rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    twice = stored(several(df.where(F.col(key).isNotNull())))
    return stored(several(df.join(twice, key, "left_semi").distinct()))

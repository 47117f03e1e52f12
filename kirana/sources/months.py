"""Fact tables kept by month, of which some months of several tables change together.

A change writes the months it touches into a new version folder.  One appended
manifest then names, for every table and month, the folder that holds it now.
Readers see a change in all tables or in none, and untouched months are never
written again.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kirana.functions.measures import month_start
from kirana.schema import SCHEMAS
from kirana.sources.feeds import new_version
from kirana.sources.tables import is_missing

DATES = {"orders": "order_date", "transactions": "date"}
PLACES = "version string, table_name string, month date, path string"


def _places(spark: SparkSession, root: str) -> list[Row]:
    """Where each table's months lie now: a row for each month of the date window."""
    try:
        places = spark.read.schema(PLACES).parquet(f"{root}/months")
        newest = places.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if is_missing(error):
            return []
        raise
    return places.where(F.col("version") == newest).collect()


def read_months(spark: SparkSession, root: str, table: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """The ``orders`` or ``transactions`` under ``root``, or some months of them."""
    wanted = None if months is None else set(months)
    paths = [p.path for p in _places(spark, root) if p.table_name == table and (wanted is None or p.month in wanted)]
    return spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[table])


def replace_months(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], months: Iterable[dt.date] | None = None) -> None:
    """Put ``tables`` in the place of the given months, or of everything under ``root``."""
    version, touched = new_version(), None if months is None else set(months)
    places = [] if touched is None else [(version, p.table_name, p.month, p.path) for p in _places(spark, root) if p.table_name not in tables or p.month not in touched]
    for table, rows in tables.items():
        path = f"{root}/versions/{version}/{table}"
        laid = rows.withColumn("month", month_start(DATES[table])).repartitionByRange("month", "store_id", DATES[table])
        laid.sortWithinPartitions("month", "store_id").write.partitionBy("month").parquet(path)
        written = spark.read.schema(f"{DATES[table]} date, month date").parquet(path).select("month").distinct().collect()
        places += [(version, table, r.month, f"{path}/month={r.month}") for r in written]
    spark.createDataFrame(places, PLACES).coalesce(1).write.mode("append").parquet(f"{root}/months")

"""Read the star tables and their specification tables from a folder.

Each table is one Parquet dataset named ``{folder}/{name}.parquet``.  Reads
bind the declared schema, so Spark prunes columns and pushes filters into
the Parquet scan instead of inferring anything from the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kirana.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Dataset:
    """The tables of one dataset folder, read lazily by name.

    ``Dataset(spark, folder).store_orders`` is the raw order table, and so on
    for every table in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

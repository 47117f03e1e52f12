"""Header CSV import and export of the star tables.

Columns bind by position with the declared schema, whatever the header
says, and one malformed line (a field that does not parse, or a wrong field
count) fails the whole load.  Export writes NULL as an empty unquoted field
and an empty string as ``""``, keeps leading and trailing spaces, line
breaks and non-ASCII text, and writes timestamps with microseconds, so that
reading the files back returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.schema import csv_schema

_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Written NULLs are empty unquoted fields.  On read, an unquoted empty field
# is mapped to this marker and then to NULL, while a quoted empty field stays
# an empty string.
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TIMESTAMP,
    "timestampFormat": _TIMESTAMP,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 header CSV, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_COMMON).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with an explicit positional schema; fail on any malformed line.

    Only text can hold line breaks, so a table without text columns is read in
    parallel pieces of its files, and others one task a file.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", any(isinstance(f.dataType, T.StringType) for f in schema))
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )


def import_csv(spark: SparkSession, path: str, table: str, target: str) -> DataFrame:
    """Read a star table's CSV into a Parquet table at ``target`` and return that.

    Every field of every row is parsed before any row is returned, so one
    malformed field fails the import whatever columns are used later.
    """
    imported = read_csv(spark, path, table)
    imported.write.mode("overwrite").parquet(target)
    return spark.read.schema(imported.schema).parquet(target)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV form of a star table (products, stores, orders or transactions)."""
    return read_csv_with_schema(spark, path, csv_schema(table))

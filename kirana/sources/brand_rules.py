"""Brand rules: which categories a brand may sell in, and its sub-brands.

Rules arrive either as a table (one row per brand with ``categories``,
``sub_brands`` and ``focus``) or as one multi-line JSON document with two
maps, ``brand_category_mappings`` (brand -> categories) and
``brand_details`` (brand -> {sub_brands, focus}).  Both flatten to a
(brand, category) table and a (brand, sub_brand, focus) side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES_DOCUMENT = T.StructType(
    [
        T.StructField("brand_category_mappings", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField(
            "brand_details",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [T.StructField("sub_brands", T.ArrayType(T.StringType())), T.StructField("focus", T.StringType())]
                ),
            ),
        ),
    ]
)


def allowed_categories(rules: DataFrame) -> DataFrame:
    """One row per brand and distinct allowed category; empty or NULL lists give none."""
    return rules.select("brand", F.explode(F.array_distinct("categories")).alias("category"))


def sub_brands(rules: DataFrame) -> DataFrame:
    """One row per brand and distinct sub-brand, with the brand's focus."""
    return rules.select("brand", F.explode(F.array_distinct("sub_brands")).alias("sub_brand"), "focus")


class InvalidRules(ValueError):
    """Raised when a rules document lacks one of its parts."""


def read_rules_document(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON rules document into the rules table shape.

    Text that isn't JSON fails the read.  So does a document without both of
    its parts, or more than one document.
    """
    doc = spark.read.schema(RULES_DOCUMENT).options(multiLine=True, mode="FAILFAST").json(path)
    parts = RULES_DOCUMENT.fieldNames()
    present = doc.select(*[F.col(name).isNotNull().alias(name) for name in parts]).take(2)
    if len(present) != 1 or not all(present[0]):
        raise InvalidRules(f"a rules document is one JSON object with {' and '.join(parts)}: {path}")
    cats = doc.select(F.explode("brand_category_mappings").alias("brand", "categories"))
    details = doc.select(F.explode("brand_details").alias("brand", "d")).select(
        "brand", F.col("d.sub_brands").alias("sub_brands"), F.col("d.focus").alias("focus")
    )
    return cats.join(details, "brand", "full")


def write_rules_document(rules: DataFrame, path: str) -> None:
    """Write a rules table as one JSON document.

    Its size is bounded by the number of brands, not by sales.
    """
    maps = {
        "brand_category_mappings": F.map_from_entries(F.collect_list(F.struct("brand", "categories"))),
        "brand_details": F.map_from_entries(F.collect_list(F.struct("brand", F.struct("sub_brands", "focus")))),
    }
    rules.agg(*[column.alias(name) for name, column in maps.items()]).write.mode("overwrite").json(path)


def write_rules(rules: DataFrame, categories_path: str, sub_brands_path: str) -> None:
    """Write the flattened (brand, category) and (brand, sub_brand, focus) tables."""
    allowed_categories(rules).write.mode("overwrite").parquet(categories_path)
    sub_brands(rules).write.mode("overwrite").parquet(sub_brands_path)

"""Catalog building: SKUs from family templates, filler families, and readable codes.

A family template lists one product family (a PSKU) with parallel arrays of
pack sizes and base prices.  Filler specifications top each category up
toward an SKU target with generated families.  Family codes are
``{BRAND}_{CAT}_{SUBCAT}_{seq}`` and SKU codes extend them with the size,
count and variant.  All randomness is keyed (see :mod:`kirana.functions.draws`),
so the same seed gives the same catalog under any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.draws import normal, uniform_between, uniform_int
from kirana.operators.base import unique_products
from kirana.operators.ids import assign_ids
from kirana.schema import CATEGORIES

# Two-letter codes of the six categories, in category order.
CATEGORY_CODES = {
    "Food & Beverages": "FB",
    "Personal Care": "PC",
    "Home Care": "HC",
    "Snacks": "SN",
    "Baby & Childcare": "BC",
    "Health": "HE",
}

# Default sub-category abbreviations; other sub-categories use their first
# eight characters, upper-cased, with spaces removed.
SUBCATEGORY_CODES = {
    "Instant Noodles": "INSTNOO",
    "Shampoo": "SHAMP",
    "Toothpaste": "TOOTH",
    "Face Cream": "FACECR",
    "Potato Chips": "CHIPS",
}

# Default brand abbreviations (none); other brands use their first four
# characters, upper-cased.
BRAND_CODES: dict[str, str] = {}


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def size_text(size: Column) -> Column:
    """A pack size without trailing zeros: 50.000 -> '50', 50.500 -> '50.5'."""
    s = size.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)


def expand_catalog(templates: DataFrame, seed: int = 42) -> DataFrame:
    """One SKU per family template and pack size.

    ``unit_price = round(base_price x N, 2)`` with N a Normal(1, sigma) draw
    keyed on (seed, position, size_index), kept above zero.
    """
    sized = templates.select(
        "*", F.posexplode(F.arrays_zip("sizes", "base_prices")).alias("_i", "_z")
    ).withColumn("size_index", (F.col("_i") + 1).cast("int"))
    size = F.col("_z.sizes")
    base = F.col("_z.base_prices")
    is_count = F.col("unit") == "PC"
    label = F.when(F.col("labels").isNotNull(), F.element_at("labels", F.col("size_index")))
    sku = F.concat_ws(" ", F.col("name"), F.concat(size_text(size), F.col("unit")), label)
    n = F.lit(1.0) + F.col("sigma") * normal(seed, "template_price", "position", "size_index")
    price = F.greatest(F.round(base.cast("double") * F.greatest(n, F.lit(0.05)), 2), F.lit(0.01))
    return sized.select(
        F.col("position").cast("int").alias("position"),
        "size_index",
        "category",
        "sub_category",
        "brand",
        "sub_brand",
        F.col("name").alias("psku"),
        sku.alias("sku"),
        F.when(~is_count, size).cast("decimal(12,3)").alias("weight_value"),
        F.when(is_count, F.lit("PC")).otherwise(F.col("unit")).alias("weight_unit"),
        F.when(is_count, size).cast("decimal(12,3)").alias("count_value"),
        price.cast("decimal(10,2)").alias("unit_price"),
        "variant",
    )


def fill_catalog(products: DataFrame, specs: DataFrame, seed: int = 42) -> DataFrame:
    """Filler SKUs that top each category up toward its target.

    A category gets ``max(0, (target - existing SKUs) // divisor)`` families;
    family i takes its brand line from ``lines[(i - 1) mod len]`` and k
    distinct sizes (k uniform in k_min..k_max), chosen by sorting the sizes
    on a keyed hash.  Price = round(size x Uniform(rate_min, rate_max) x
    Normal(1, 0.10), 2), kept above zero.
    """
    catalog = unique_products(products) if "product_id" in products.columns else products
    existing = catalog.groupBy("category").agg(F.count(F.lit(1)).alias("_existing"))
    s = specs.join(existing, "category", "left").fillna(0, ["_existing"])
    families = F.greatest(F.lit(0), F.floor((F.col("target") - F.col("_existing")) / F.col("divisor")).cast("int"))
    fam = s.where(families > 0).select("*", F.explode(F.sequence(F.lit(1), families)).alias("family_no"))
    line = F.element_at("lines", (F.pmod(F.col("family_no") - 1, F.size("lines")) + 1).cast("int"))
    fam = fam.select(
        "*",
        line["brand"].alias("brand"),
        line["sub_brand"].alias("sub_brand"),
        line["sub_category"].alias("sub_category"),
        uniform_int(F.col("k_min"), F.col("k_max"), seed, "filler_k", "category", "family_no").alias("_k"),
    )
    ranked = F.transform(
        "sizes",
        lambda z: F.struct(
            F.xxhash64(F.lit(seed), F.lit("filler_size"), F.col("category"), F.col("family_no"), z).alias("h"),
            z.alias("size"),
        ),
    )
    chosen = F.slice(F.array_sort(ranked), 1, F.col("_k").cast("int"))
    rows = fam.select("*", F.explode(chosen).alias("_c")).withColumn("_size", F.col("_c.size"))
    rate = uniform_between(F.col("rate_min"), F.col("rate_max"), seed, "filler_rate", "category", "family_no", "_size")
    n = F.lit(1.0) + F.lit(0.10) * normal(seed, "filler_price", "category", "family_no", "_size")
    price = F.greatest(F.round(F.col("_size").cast("double") * rate * F.greatest(n, F.lit(0.05)), 2), F.lit(0.01))
    return rows.select(
        "category",
        F.col("family_no").cast("int").alias("family_no"),
        "brand",
        "sub_brand",
        "sub_category",
        F.concat_ws(" ", F.col("sub_brand"), F.lit("Product Variant"), F.col("family_no").cast("string")).alias("psku"),
        F.col("_size").cast("decimal(12,3)").alias("weight_value"),
        F.col("unit").alias("weight_unit"),
        price.cast("decimal(10,2)").alias("unit_price"),
    )


def family_prefix(
    brand: Column,
    category: Column,
    sub_category: Column,
    brand_codes: Mapping[str, str] = BRAND_CODES,
    subcategory_codes: Mapping[str, str] = SUBCATEGORY_CODES,
) -> Column:
    """``{BRAND}_{CAT}_{SUBCAT}``, the part of a family code before its sequence."""
    b = F.coalesce(_lookup(brand_codes, brand), F.upper(F.substring(brand, 1, 4)))
    c = F.coalesce(_lookup(CATEGORY_CODES, category), F.lit("XX"))
    s = F.coalesce(
        _lookup(subcategory_codes, sub_category),
        F.regexp_replace(F.upper(F.substring(sub_category, 1, 8)), " ", ""),
    )
    return F.concat_ws("_", b, c, s)


def sequence_within(df: DataFrame, prefix: str, order_by: Sequence[str], col: str) -> DataFrame:
    """Add ``col`` = 1, 2, ... within each ``prefix`` value, in ``order_by`` order.

    Rows get consecutive ids in (prefix, order) order from range partitions
    (see :func:`kirana.operators.ids.assign_ids`), and each prefix's first id
    (one small row per prefix) is subtracted, so a prefix holding a large
    share of the rows is still numbered by many tasks, not one window task.
    ``order_by`` must make rows unique within a prefix.
    """
    ids = assign_ids(df, [prefix, *order_by], id_col="_gid", start=0)
    first = ids.groupBy(prefix).agg(F.min("_gid").alias("_first"))
    return ids.join(first, prefix).withColumn(col, (F.col("_gid") - F.col("_first") + 1).cast("long")).drop(
        "_gid", "_first"
    )


def assign_family_codes(
    families: DataFrame,
    order_by: Sequence[str] = ("position",),
    brand_codes: Mapping[str, str] = BRAND_CODES,
    subcategory_codes: Mapping[str, str] = SUBCATEGORY_CODES,
) -> DataFrame:
    """Add ``psku_code`` to each family row (brand, category, sub_category columns)."""
    with_prefix = families.withColumn(
        "_prefix",
        family_prefix(F.col("brand"), F.col("category"), F.col("sub_category"), brand_codes, subcategory_codes),
    )
    numbered = sequence_within(with_prefix, "_prefix", list(order_by), "_seq")
    return numbered.withColumn(
        "psku_code", F.concat_ws("_", F.col("_prefix"), F.format_string("%04d", F.col("_seq")))
    ).drop("_prefix", "_seq")


def sku_prefix(psku_code: Column, weight: Column, unit: Column, count: Column, variant: Column) -> Column:
    """``{psku_code}_VAR_{W}_{P}{V}``: whole weight and unit, count pack, variant."""
    w = F.when(weight.isNotNull() & (weight != 0), F.concat(weight.cast("bigint").cast("string"), unit)).otherwise(
        F.lit("")
    )
    p = F.when(count.isNotNull() & (count != 0), F.format_string("PC%03d", count.cast("int"))).otherwise(F.lit(""))
    v = F.when(variant.isNotNull() & (variant != ""), F.concat(F.lit("_"), F.upper(F.substring(variant, 1, 3)))).otherwise(
        F.lit("")
    )
    return F.concat(psku_code, F.lit("_VAR_"), w, F.lit("_"), p, v)


def assign_sku_codes(skus: DataFrame, order_by: Sequence[str] = ("position", "size_index")) -> DataFrame:
    """Add ``sku_code`` to SKU rows carrying psku_code, weight, unit, count and variant."""
    variant = F.col("variant") if "variant" in skus.columns else F.lit(None).cast("string")
    with_prefix = skus.withColumn(
        "_prefix",
        sku_prefix(F.col("psku_code"), F.col("weight_value"), F.col("weight_unit"), F.col("count_value"), variant),
    )
    numbered = sequence_within(with_prefix, "_prefix", list(order_by), "_seq")
    return numbered.withColumn(
        "sku_code", F.concat_ws("_", F.col("_prefix"), F.format_string("%04d", F.col("_seq")))
    ).drop("_prefix", "_seq")


def category_rank() -> Column:
    """Position of a category in the standard order (unknown ones last)."""
    expr = F.lit(len(CATEGORIES))
    for i, c in reversed(list(enumerate(CATEGORIES))):
        expr = F.when(F.col("category") == c, F.lit(i)).otherwise(expr)
    return expr


"""Data-quality checks and the end-to-end audit as jobs over a dataset folder.

``python -m kirana.plans.audit FOLDER`` runs the whole audit, logs every
failed check and exits with status 0 only when the audit passes.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import quality, rules
from kirana.operators.base import unique_products, valid_orders
from kirana.session import ensure_checkpoint_dir
from kirana.sources.brand_rules import read_rules_document
from kirana.sources.tables import Dataset

log = logging.getLogger("kirana.audit")


def row_counts(spark: SparkSession, folder: str, **kw) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.row_counts(d.products, d.stores, d.store_orders, d.order_transactions, **kw)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.orphan_orders(d.stores, d.store_orders, d.order_transactions)


def order_date_coverage(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.order_date_coverage(Dataset(spark, folder).store_orders, **kw)


def transaction_count_match(spark: SparkSession, folder: str, copies: int = 2) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.transaction_count_match(valid_orders(d.store_orders, d.stores), d.order_transactions, copies)


def brand_pair_violations(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.brand_pair_violations(d.products, d.brand_rules)


def brand_product_violations(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.brand_product_violations(d.products, d.brand_rules)


def segment_value_ratio(spark: SparkSession, folder: str, **kw) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.segment_value_ratio(valid_orders(d.store_orders, d.stores), d.stores, **kw)


def family_stats(spark: SparkSession, folder: str, min_families: int = 5000) -> DataFrame:
    return quality.family_stats(Dataset(spark, folder).products, min_families)


def thin_families(spark: SparkSession, folder: str, min_skus: int = 2) -> DataFrame:
    return quality.thin_families(Dataset(spark, folder).products, min_skus)


def required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.required_nulls(Dataset(spark, folder).products)


def invalid_measures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_measures(Dataset(spark, folder).store_orders)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.order_summary(valid_orders(d.store_orders, d.stores), d.stores)


def store_cycle_adherence(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return quality.store_cycle_adherence(valid_orders(d.store_orders, d.stores), d.stores)


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalog_summary(Dataset(spark, folder).products)


def order_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    d = Dataset(spark, folder)
    return rules.order_rule_rejects(d.store_orders, d.stores)


def product_rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rules.product_rule_rejects(Dataset(spark, folder).products)


def audit_tables(
    products: DataFrame,
    stores: DataFrame,
    orders: DataFrame,
    transactions: DataFrame,
    brand_rules: DataFrame,
    **kw,
) -> DataFrame:
    """Run every check and return the findings with their ``overall`` row.

    The findings are checkpointed into the shared checkpoint folder before
    the overall verdict is computed, so each source table is scanned once.
    """
    ensure_checkpoint_dir(stores.sparkSession)
    findings = quality.audit_findings(products, stores, orders, transactions, brand_rules, **kw).checkpoint()
    return quality.with_overall(findings)


def validate_dataset(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The end-to-end audit of a dataset folder."""
    d = Dataset(spark, folder)
    return audit_tables(d.products, d.stores, d.store_orders, d.order_transactions, d.brand_rules, **kw)


def audit_rules_document(spark: SparkSession, folder: str, document: str) -> DataFrame:
    """The catalog against the brand rules of a JSON document, brand by brand."""
    return quality.brand_audit(Dataset(spark, folder).products, read_rules_document(spark, document))


def audit_order_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each store's orders follow the rules that orders are generated by."""
    d = Dataset(spark, folder)
    return quality.order_model(valid_orders(d.store_orders, d.stores), d.stores, unique_products(d.products))


def all_passed(judged: DataFrame) -> bool:
    """Log how many rows did not pass, with the first of them; return whether all did."""
    failed = judged.where("NOT passed").agg(F.count(F.lit(1)).alias("n"), F.min(judged.columns[0]).alias("first")).first()
    if failed["n"]:
        log.error("%d of the %s values break the rules, such as %s", failed["n"], judged.columns[0], failed["first"])
    return not failed["n"]


def report(findings: DataFrame) -> bool:
    """Log each failed check with its number of findings and an example; return the overall verdict."""
    failed = findings.where("NOT passed AND check <> 'overall'").groupBy("check")
    example = F.min(F.struct("subject", "observed", "expected")).alias("first")
    for r in failed.agg(F.count(F.lit(1)).alias("n"), example).orderBy("check").collect():
        log.error("check %s failed with %d findings, such as %s: observed %s, expected %s", r["check"], r["n"], *r["first"])
    overall = findings.where("check = 'overall'").select("passed").first()
    return bool(overall and overall["passed"])


def main(argv: list[str] | None = None) -> int:
    """Command-line audit: exit status 0 when every check passes, else 1.

    A second argument asks for another audit: ``order-model``, or the path of a
    rules document to judge the catalog by.
    """
    args = sys.argv[1:] if argv is None else argv
    if not args:
        print("usage: python -m kirana.plans.audit DATASET_FOLDER [order-model | RULES_DOCUMENT]", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("kirana-audit").getOrCreate()
    if len(args) == 1:
        ok = report(validate_dataset(spark, args[0]))
    elif args[1] == "order-model":
        ok = all_passed(audit_order_model(spark, args[0]))
    else:
        ok = all_passed(audit_rules_document(spark, *args[:2]))
    log.info("audit %s", "passed" if ok else "failed")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())

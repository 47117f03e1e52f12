"""The four star tables loaded, copied and moved as one.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from kirana.plans import audit
from kirana.sources import brand_rules
from tests.fixtures import order, orders_df, product, products_df, store, stores_df, transaction, transactions_df

STAMP = dt.datetime(2024, 1, 2)


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def delivery(spark, **changed):
    """Store 2 breaks a rule, so its order 3 falls, and with that transaction 5."""
    tables = {
        "products": products_df(spark, [product(1, brand="Crème"), product(1, brand="Crème"), product(2, price="0.00")]),
        "stores": stores_df(spark, [store(1), store(2, cycle=4)]),
        "orders": orders_df(spark, [order(1, created=STAMP), order(2, created=STAMP), order(2, created=STAMP), order(3, store_id=2)]),
        "transactions": transactions_df(spark, [transaction(1, 1), transaction(2, 1, unit=None), transaction(3, 2), transaction(4, 2), transaction(5, 3)]),
    }
    return tables | changed


def test_audit_against_the_rules_document(spark, scratch):
    rules = {"brand_category_mappings": {"Acme": ["Snacks"], "Idle": []}, "brand_details": {"Acme": {"sub_brands": ["Acme Gold"], "focus": "x"}}}
    rows = [product(1), product(1), product(2, category="Health"), product(3, sub_brand="New"), product(4, brand=None), product(5, brand="acme", sub_brand=None)]
    products_df(spark, rows).write.parquet(f"{scratch}/products.parquet")
    with open(f"{scratch}/rules.json", "w") as f:
        json.dump(rules, f, indent=1)
    found = audit.audit_rules_document(spark, scratch, f"{scratch}/rules.json")
    assert {tuple(r) for r in found.collect()} == {
        ("Acme", True, 3, 1, 1, False), ("Idle", True, 0, 0, 0, True), (None, False, 1, 1, 1, False), ("acme", False, 1, 1, 0, False)
    }
    assert not audit.all_passed(found) and audit.all_passed(found.where("passed"))
    for broken in ("{", json.dumps({"brand_details": {}}), "[]"):
        with open(f"{scratch}/broken{len(broken)}.json", "w") as f:
            f.write(broken)
        with pytest.raises(Exception, match="(?i)malformed|rules document"):
            brand_rules.read_rules_document(spark, f"{scratch}/broken{len(broken)}.json")

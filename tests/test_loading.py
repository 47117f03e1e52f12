"""Loads, merges, resumes and streams: reruns add nothing and partial runs finish whole."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kirana.operators import rules, sales
from kirana.operators.base import valid_orders
from kirana.plans import building, loading, nightly
from kirana.schema import TRANSACTIONS
from kirana.sources import layout
from kirana.streaming import daily_volume as daily_stream
from kirana.streaming import transactions as tx_stream
from tests.compare import assert_same_rows
from tests.fixtures import order, orders_df, product, products_df, store, stores_df, transaction, transactions_df


def _stores(spark):
    return stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Mobile", 7, "0.40")])


def test_load_orders_quarantines_and_reloads_idempotently(spark, scratch):
    s = _stores(spark)
    rows = [order(1), order(1), order(2, quantity=0), order(3, store_id=9), order(4, day=dt.date(2024, 2, 2))]
    o = orders_df(spark, rows)
    out = f"{scratch}/load"
    first = sorted(r["order_id"] for r in loading.load_orders_table(spark, o, s, out).collect())
    again = loading.load_orders_table(spark, o, s, out)
    assert first == [1, 4] and sorted(r["order_id"] for r in again.collect()) == first
    assert again.where(F.col("created_timestamp").isNull()).count() == 0
    q = {r["order_id"]: r["reasons"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert q == {2: ["quantity"], 3: ["store"]}


def test_merge_inserts_only_absent_valid_orders(spark, scratch):
    s = _stores(spark)
    table = f"{scratch}/orders"
    base = orders_df(spark, [order(1, day=dt.date(2024, 12, 30)), order(2, day=dt.date(2024, 11, 3))])
    layout.write_orders_by_month(base, table)
    batch = orders_df(
        spark,
        [order(1, day=dt.date(2024, 12, 30)), order(5, day=dt.date(2025, 1, 2)), order(5, day=dt.date(2025, 1, 2)), order(6, quantity=0)],
    )
    merged = nightly.merge_order_batch(spark, table, batch, s, f"{scratch}/q")
    assert sorted(r["order_id"] for r in merged.collect()) == [1, 2, 5]
    again = nightly.merge_order_batch(spark, table, batch, s, f"{scratch}/q")
    assert sorted(r["order_id"] for r in again.collect()) == [1, 2, 5]
    assert [r["order_id"] for r in spark.read.parquet(f"{scratch}/q").collect()] == [6]


def test_append_pending_rerun_adds_nothing(spark, scratch):
    o = orders_df(spark, [order(i) for i in range(1, 6)])
    path = f"{scratch}/tx"
    transactions_df(spark, [transaction(1, 1), transaction(2, 1), transaction(3, 2)]).write.parquet(path)
    new = loading.append_pending(spark, o, path)
    assert sorted(r["transaction_id"] for r in new.collect()) == [4, 5, 6, 7, 8, 9]
    assert loading.append_pending(spark, o, path).count() == 0
    assert spark.read.schema(TRANSACTIONS).parquet(path).count() == 9


def test_resume_equals_uninterrupted_build(spark, scratch):
    s = stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Hypermarket", 7, "2.00"), store(3, "Mobile", 7, "0.40")])
    p = products_df(spark, [product(i, price=f"{i}.00") for i in range(1, 8)])
    args = dict(start=dt.date(2023, 6, 1), end=dt.date(2023, 9, 30), per_cycle=20, seed=11)
    whole = f"{scratch}/whole"
    layout.write_orders_by_month(building.generated_orders(s, p, **args), whole)
    expect = layout.read_orders_by_month(spark, whole).drop("order_month", "created_timestamp").collect()
    part = f"{scratch}/part"
    full = building.generated_orders(s, p, **args)
    cut = dt.date(2023, 8, 14)
    partial = full.where(F.col("order_date") < cut).unionByName(full.where(F.col("order_date") == cut).limit(5))
    layout.write_orders_by_month(partial, part)
    done = building.resume_orders(spark, part, s, p, **args)
    assert_same_rows(done.drop("created_timestamp").collect(), expect)
    n_files = sum(len(f) for _, _, f in os.walk(part))
    again = building.resume_orders(spark, part, s, p, **args)
    assert again.count() == len(expect) and sum(len(f) for _, _, f in os.walk(part)) == n_files


def test_capped_resume_matches_capped_build(spark, scratch):
    s = stores_df(spark, [store(1, "Large", 5, "1.00"), store(2, "Mobile", 7, "0.40")])
    p = products_df(spark, [product(i) for i in range(1, 4)])
    args = dict(start=dt.date(2023, 6, 1), end=dt.date(2023, 9, 30), per_cycle=10, seed=3, limit=250)
    full = building.generated_orders(s, p, **args)
    expect = full.drop("created_timestamp").collect()
    part = f"{scratch}/part"
    layout.write_orders_by_month(full.where(F.col("order_date") < dt.date(2023, 7, 10)), part)
    done = building.resume_orders(spark, part, s, p, **args)
    assert_same_rows(done.drop("created_timestamp").collect(), expect)


def _land(df, source):
    df.coalesce(1).write.mode("append").parquet(source)


def test_transaction_stream_restarts_without_loss_or_repeat(spark, scratch):
    s = _stores(spark)
    a = orders_df(spark, [order(1), order(2), order(2), order(3, quantity=0)])
    b = orders_df(spark, [order(2), order(4, day=dt.date(2024, 3, 1)), order(5, store_id=99)])
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(a, src)
    tx_stream.start_transaction_stream(spark, src, s, sink, ck).awaitTermination()
    _land(b, src)
    tx_stream.start_transaction_stream(spark, src, s, sink, ck).awaitTermination()
    tx_stream.start_transaction_stream(spark, src, s, sink, ck).awaitTermination()
    got = sorted((r["transaction_id"], r["order_id"]) for r in tx_stream.read_transactions(spark, sink).collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 2), (7, 4), (8, 4)]


def test_daily_volume_stream_restates_days(spark, scratch):
    s = _stores(spark)
    day = dt.date(2024, 1, 1)
    a = orders_df(spark, [order(1, 1, 1, day, value="5.00"), order(2, 2, 2, day, value="7.00")])
    late = orders_df(spark, [order(2, 2, 2, day, value="7.00"), order(3, 1, 3, day, value="1.00"), order(4, 1, 1, dt.date(2024, 1, 2))])
    src, root, ck = f"{scratch}/src", f"{scratch}/daily", f"{scratch}/ck"
    _land(a, src)
    daily_stream.start_daily_volume_stream(spark, src, s, root, ck, max_files=1).awaitTermination()
    _land(late, src)
    daily_stream.start_daily_volume_stream(spark, src, s, root, ck, max_files=1).awaitTermination()
    got = daily_stream.read_daily_volume(spark, root).collect()
    want = sales.daily_volume(valid_orders(a.unionByName(late), s)).collect()
    assert_same_rows(got, want, ordered=True)


def test_nightly_refresh_second_run_is_noop(spark, scratch):
    s = _stores(spark)
    p = products_df(spark, [product(1), product(2)])
    from tests.test_quality import rules_df

    r = rules_df(spark, [("Acme", ["Snacks"], [], "x")])
    table, work = f"{scratch}/orders", f"{scratch}/work"
    layout.write_orders_by_month(orders_df(spark, [order(1, day=dt.date(2025, 11, 2))]), table)
    tx = f"{scratch}/tx"
    transactions_df(spark, [transaction(1, 1), transaction(2, 1)]).write.parquet(tx)
    batch = orders_df(spark, [order(2, day=dt.date(2025, 12, 1)), order(2, day=dt.date(2025, 12, 1)), order(3, value="0.00", day=dt.date(2025, 12, 2))])
    first = nightly.nightly_refresh(spark, table, batch, s, p, r, tx, work).collect()
    assert [(r_["month"], r_["order_count"]) for r_ in first] == [(dt.date(2025, 11, 1), 1), (dt.date(2025, 12, 1), 1)]
    n_tx = spark.read.parquet(tx).count()
    second = nightly.nightly_refresh(spark, table, batch, s, p, r, tx, work).collect()
    assert [tuple(x) for x in second] == [tuple(x) for x in first]
    assert spark.read.parquet(tx).count() == n_tx == 4


def test_transactions_are_shuffled_once_to_be_judged(spark):
    rows = [transaction(1, 1), transaction(1, 1), transaction(2, 1), transaction(2, 2), transaction(3, 9), transaction(None, 1), transaction(None, 1)]
    judged = rules.transaction_reasons(transactions_df(spark, rows), orders_df(spark, [order(1), order(2)]))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    # One for the transactions and one for the ids of the orders.
    assert plan.count("Exchange hashpartitioning") == 2
    got = sorted((r.transaction_id or 0, r.order_id, r.reasons) for r in judged.collect())
    assert got == [(0, 1, ["duplicate_id"]), (1, 1, []), (2, 1, ["duplicate_id"]), (2, 2, ["duplicate_id"]), (3, 9, ["order"])]


def _spoil(folder):
    """Put an unreadable file, made up for the test, beside the folder's Parquet files."""
    holding = [at for at, _, files in os.walk(folder) if any(f.endswith(".parquet") for f in files)]
    assert len(holding) == 1
    with open(f"{holding[0]}/part-99999.parquet", "w") as f:
        f.write("not a Parquet file")


def test_transaction_stream_reads_only_neighbouring_orders(spark, scratch):
    s, sink = _stores(spark), f"{scratch}/sink"
    tx_stream.add_transactions(orders_df(spark, [order(1)]), 0, s, sink)
    _spoil(sink)
    tx_stream.add_transactions(orders_df(spark, [order(10_000_000)]), 1, s, sink)
    added = spark.read.parquet(*[at for at, _, files in os.walk(sink) if "part-99999.parquet" not in files and at != sink])
    assert sorted(r.transaction_id for r in added.collect()) == [19_999_999, 20_000_000]


def test_daily_volume_stream_reads_only_neighbouring_orders(spark, scratch):
    root = f"{scratch}/daily"
    daily_stream.apply_batch(orders_df(spark, [order(1, 1, 1)]), 0, root)
    _spoil(f"{root}/orders")
    late = orders_df(spark, [order(10_000_000, 1, 2), order(10_000_000, 1, 2)])
    for _ in range(2):
        daily_stream.apply_batch(late, 1, root)
        day = daily_stream.read_daily_volume(spark, root).first()
        assert (day.daily_orders, day.stores_ordering, day.products_ordered) == (2, 1, 2)

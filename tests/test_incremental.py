"""Batch-by-batch merges: final state, re-application and resumption after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dimforge.operators.merge import SnapshotTable, apply_batches
from dimforge.plans import incremental
from dimforge.plans.graph import Warehouse


def test_customer_upsert_equals_dimension_and_ignores_reapplication(spark, sf001, scratch):
    w = Warehouse.from_folder(spark, sf001)
    table = SnapshotTable(spark, os.path.join(scratch, "customers"))
    applied = incremental.upsert_customers(table, w.table("customers"))
    assert applied == sorted(applied) and len(applied) >= 2
    final = sorted(incremental.stored_customers(table).collect())
    assert final == sorted(w.dim_customers.collect())
    # Applying the whole extract again changes nothing and adds no version.
    versions = table.current_version()
    assert incremental.upsert_customers(table, w.table("customers")) == []
    assert table.current_version() == versions
    assert sorted(incremental.stored_customers(table).collect()) == final


def test_merge_resumes_at_first_unapplied_batch(spark, sf001, scratch):
    w = Warehouse.from_folder(spark, sf001)
    rows = incremental.customer_rows(w.table("customers"))
    order = incremental.customer_merge_order()
    table = SnapshotTable(spark, os.path.join(scratch, "resume"))
    # Stop after the first batch ...
    assert apply_batches(table, rows, ["customer_id"], order, batches=[1]) == [1]
    # ... and a stop between writing a snapshot and logging it: the orphan snapshot is redone.
    orphan = table.read().limit(3)
    orphan.write.mode("overwrite").parquet(f"{table.root}/snapshots/v000002")
    resumed = apply_batches(table, rows, ["customer_id"], order)
    assert resumed[0] == 2
    assert sorted(incremental.stored_customers(table).collect()) == sorted(w.dim_customers.collect())


def test_sales_merge_keeps_corrected_amount_and_collapses_repeats(spark, scratch):
    schema = (
        "transaction_id bigint, customer_id bigint, flavour_id bigint, quantity_liters bigint, transaction_date date, "
        "transaction_country string, transaction_town string, postal_code string, amount_dollar double, "
        "generation_date string, batch_number int"
    )
    base = (1, 3, 7, 10, None, " france", "Paris", "00123")
    # Made-up sales lines: an exact repeat, a corrected re-send in batch 2, and a line only in batch 2.
    rows = [
        (*base, 100.0, "06/30/2024", 1),
        (*base, 100.0, "06/30/2024", 1),
        (*base, 90.0, "1/16/25", 2),
        (2, 3, 7, 5, None, "France ", None, None, 50.0, "06/30/2024", 1),
        (3, 4, 8, 0, None, "FRANCE ", "Lyon", "01000", 0.0, "1/16/25", 2),
    ]
    sales = spark.createDataFrame(rows, schema)
    table = SnapshotTable(spark, os.path.join(scratch, "sales"))
    assert incremental.upsert_sales(table, sales) == [1, 2]
    got = {r.transaction_id: (r.amount_dollars, r.transaction_country) for r in incremental.stored_sales(table).collect()}
    assert got == {1: (90.0, "FRANCE"), 2: (50.0, "FRANCE"), 3: (0.0, "FRANCE")}
    assert incremental.upsert_sales(table, sales.where(F.col("batch_number") == 2)) == []


def test_merge_with_null_keys_and_untouched_rows(spark):
    from dimforge.operators.merge import merge_latest

    schema = "k bigint, v bigint"
    stored = spark.createDataFrame([(1, 10), (2, 20), (None, 5)], schema)
    incoming = spark.createDataFrame([(2, 25), (None, 7), (3, 30)], schema)
    merged = merge_latest(stored, incoming, ["k"], [F.col("v").desc()])
    assert sorted(merged.collect(), key=lambda r: (r.k is None, r.k or 0)) == [(1, 10), (2, 25), (3, 30), (None, 7)]


def test_late_rows_of_a_batch_compete_and_untouched_buckets_keep_their_files(spark, sf001, scratch):
    w = Warehouse.from_folder(spark, sf001)
    customers = w.table("customers")
    table = SnapshotTable(spark, os.path.join(scratch, "halves"), buckets=16)
    first = F.col("customer_id") % 2 == 0
    incremental.upsert_customers(table, customers.where(first))
    assert incremental.upsert_customers(table, customers.where(~first)) == [1, 2, 3]
    assert sorted(incremental.stored_customers(table).collect()) == sorted(w.dim_customers.collect())
    before, version = table.live_versions(), table.current_version()
    assert len(before) == 16
    # A made-up newest record of one customer changes the bucket of that customer alone.
    late = customers.limit(1).withColumn("batch_number", F.lit(9)).withColumn("location_city", F.lit("Lyon"))
    assert incremental.upsert_customers(table, late) == [9]
    after = table.live_versions()
    assert sorted(after) == sorted(before) and [b for b in after if after[b] != before[b]] == [b for b in after if after[b] == version + 1]
    assert sum(after[b] != before[b] for b in after) == 1
    assert incremental.upsert_customers(table, late) == []

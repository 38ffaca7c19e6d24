"""Warehouse operators on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimforge.operators.asof import as_of_join
from dimforge.operators.dedup import latest_per_key, newest_first
from dimforge.operators.lookup import component_shares, enrich, row_total
from dimforge.operators.scd2 import history_versions, snapshot_diff, two_snapshot_versions
from dimforge.plans.intermediate import int_customers

D = dt.date
CUST = "customer_id bigint, customer_name string, customer_city string, customer_country string, generation_date date, batch_number int"


def test_latest_per_key_rules(spark):
    rows = [
        (1, "a", "old", "X", D(2024, 6, 1), 1),
        (1, "a", "new", "X", D(2024, 4, 30), 2),  # higher batch wins even with an older date
        (2, "b", "dated", "X", D(2024, 6, 1), 2),
        (2, "b", "undated", "X", None, 2),  # a NULL date loses
        (3, "c", "Zurich", "X", D(2024, 6, 1), 2),
        (3, "c", "Bern", "X", D(2024, 6, 1), 2),  # full tie on batch and date: smallest city wins
        (4, "d", None, "X", D(2024, 6, 1), 2),
        (4, "d", "Basel", "X", D(2024, 6, 1), 2),  # NULL text sorts after any text
    ]
    df = spark.createDataFrame(rows, CUST)
    expected = {(1, "new"), (2, "dated"), (3, "Bern"), (4, "Basel")}
    for parts in (1, 3, 8):
        got = {(r.customer_id, r.customer_city) for r in int_customers(df.repartition(parts)).collect()}
        assert got == expected


def test_latest_per_key_is_idempotent(spark):
    rows = [(i % 5, f"n{i}", f"c{i % 3}", "X", D(2024, 1, 1 + i % 9), i % 3) for i in range(60)]
    df = spark.createDataFrame(rows, CUST)
    order = newest_first("batch_number", "generation_date", ["customer_name", "customer_city", "customer_country"])
    once = latest_per_key(df, ["customer_id"], order)
    twice = latest_per_key(once, ["customer_id"], order)
    assert sorted(once.collect()) == sorted(twice.collect())
    shuffled = latest_per_key(df.orderBy(F.rand(7)), ["customer_id"], order)
    assert sorted(once.collect()) == sorted(shuffled.collect())


FLAV = "flavour_id bigint, flavour_name string, flavour_description string, generation_date date, batch_number int"


def _versions(spark, rows):
    df = spark.createDataFrame(rows, FLAV)
    return two_snapshot_versions(
        df.where("batch_number = 1"),
        df.where("batch_number = 2"),
        "flavour_id",
        "flavour_description",
        "generation_date",
        ["flavour_name"],
    )


def test_two_snapshot_scd2_cases(spark):
    d1, d2 = D(2024, 5, 5), D(2024, 9, 1)
    rows = [
        (1, "n", "old", d1, 1), (1, "n", "new", d2, 2),  # changed
        (2, "n", "same", d1, 1), (2, "n", "same", d2, 2),  # unchanged
        (3, "n", "kept", d1, 1), (3, "n", None, d2, 2),  # NULL counts as unchanged
        (4, "first", "d", d1, 1), (4, "second", "d", d2, 2),  # only the name changed
        (5, "n", "lonely", d1, 1),  # one batch only: no row
        (6, "n", "a", d1, 1), (6, "n", "b", d1, 1), (6, "n", "a", d2, 2),  # repeated key multiplies
        (7, "n", "x", d2, 1), (7, "n", "y", d2, 2),  # changed on the same date
        (8, "n", "z", d1, 1), (8, "n", "z", d2, 2), (8, "n", "z", D(2025, 1, 16), 3),  # batch 3 ignored
    ]
    got = sorted(
        (r.flavour_id, r.flavour_name, r.flavour_description, r.valid_from, r.valid_to, r.is_current, r.source_batch_number)
        for r in _versions(spark, rows).collect()
    )
    assert got == sorted(
        [
            (1, "n", "old", d1, d2, False, 1),
            (1, "n", "new", d2, None, True, 2),
            (2, "n", "same", d1, None, True, 1),
            (3, "n", "kept", d1, None, True, 1),
            (4, "first", "d", d1, None, True, 1),
            (6, "n", "a", d1, None, True, 1),
            (6, "n", "b", d1, d2, False, 1),
            (6, "n", "a", d2, None, True, 2),
            (7, "n", "x", d2, d2, False, 1),
            (7, "n", "y", d2, None, True, 2),
            (8, "n", "z", d1, None, True, 1),
        ]
    )


def test_history_over_all_batches(spark):
    rows = [
        (1, "n1", "a", D(2024, 1, 1), 1),
        (1, "n2", "a", D(2024, 2, 1), 2),  # unchanged: no new version
        (1, "n3", None, D(2024, 3, 1), 3),  # change to NULL opens a version
        (1, "n4", "b", D(2024, 4, 1), 4),  # change from NULL opens a version
        (2, "solo", "x", D(2024, 1, 1), 2),  # one batch only: kept
        (3, "p", "late", D(2024, 1, 5), 1),
        (3, "p", "early", D(2024, 1, 2), 1),  # per batch the latest date stands
    ]
    df = spark.createDataFrame(rows, FLAV)
    got = sorted(
        tuple(r)
        for r in history_versions(
            df, "flavour_id", "batch_number", ["flavour_description"], "generation_date", ["flavour_name"],
            pick_order=[F.col("generation_date").desc_nulls_last(), F.col("flavour_description").asc_nulls_last()],
        ).collect()
    )
    assert got == [
        (1, "n1", "a", D(2024, 1, 1), D(2024, 3, 1), False, 1),
        (1, "n3", None, D(2024, 3, 1), D(2024, 4, 1), False, 3),
        (1, "n4", "b", D(2024, 4, 1), None, True, 4),
        (2, "solo", "x", D(2024, 1, 1), None, True, 2),
        (3, "p", "late", D(2024, 1, 5), None, True, 1),
    ]


def test_snapshot_diff_flags(spark):
    schema = "k bigint, a string, b string"
    old = spark.createDataFrame([(1, "x", "UK"), (2, "y", None), (3, "z", "DE")], schema)
    new = spark.createDataFrame([(1, "x", "United Kingdom"), (2, "y2", "FR"), (4, "q", "IT")], schema)
    got = {r.k: (r.a_changed, r.b_changed, r.any_changed) for r in snapshot_diff(old, new, "k", ["a", "b"]).collect()}
    assert got == {1: (False, True, True), 2: (True, False, True)}


def test_as_of_join_boundaries(spark):
    sales = spark.createDataFrame(
        [(1, 7, D(2024, 5, 5)), (2, 7, D(2024, 9, 1)), (3, 7, D(2024, 1, 1)), (4, 7, None), (5, None, D(2024, 6, 1)), (6, 8, D(2024, 6, 1))],
        "transaction_id bigint, flavour_id bigint, transaction_date date",
    )
    versions = spark.createDataFrame(
        [(7, D(2024, 5, 5), D(2024, 9, 1), "v1"), (7, D(2024, 9, 1), None, "v2"), (8, D(2024, 1, 1), None, "a"), (8, D(2024, 1, 1), None, "b")],
        "flavour_id bigint, valid_from date, valid_to date, label string",
    )
    got = sorted(
        (r.transaction_id, r.label)
        for r in as_of_join(sales, versions, "flavour_id", "transaction_date", ["label"]).collect()
    )
    assert got == [(1, "v1"), (2, "v2"), (3, None), (4, None), (5, None), (6, "a"), (6, "b")]


def test_component_shares_and_lookup(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (0.0, 0.0, 0.0), (None, 1.0, 1.0)], "a double, b double, c double")
    out = component_shares(df.withColumn("t", row_total(["a", "b", "c"])), ["a", "b", "c"], "t", ["pa", "pb", "pc"])
    assert [(r.pa, r.pb, r.pc) for r in out.collect()] == [(0.25, 0.25, 0.5), (None, None, None), (None, None, None)]
    facts = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, fk int")
    dim = spark.createDataFrame([(10, "ten")], "k int, name string")
    got = sorted(tuple(r) for r in enrich(facts, dim, "fk", {"name": "fk_name"}, dim_key="k").collect())
    assert got == [(1, 10, "ten"), (2, None, None), (3, 99, None)]


def test_two_snapshot_opt_in_flags(spark):
    d1, d2 = D(2024, 5, 5), D(2024, 9, 1)
    rows = [
        (1, "n", "kept", d1, 1), (1, "n", None, d2, 2),  # change to NULL
        (5, "old only", "x", d1, 1),
        (9, "new only", "y", d2, 2),
    ]
    df = spark.createDataFrame(rows, FLAV)
    out = two_snapshot_versions(
        df.where("batch_number = 1"), df.where("batch_number = 2"), "flavour_id", "flavour_description",
        "generation_date", ["flavour_name"], null_safe=True, keep_unmatched=True,
    )
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: (r[0], r[6]))
    assert got == [
        (1, "n", "kept", d1, d2, False, 1),
        (1, "n", None, d2, None, True, 2),
        (5, "old only", "x", d1, None, True, 1),
        (9, "new only", "y", d2, None, True, 2),
    ]


def test_strict_cast_rejects_text_ids(spark):
    import pytest

    from dimforge.operators.standardize import copy, standardize

    df = spark.createDataFrame([("12",), ("x",)], "customer_id string")
    with pytest.raises(Exception):
        standardize(df, [copy("customer_id", dtype="bigint")]).collect()


def test_as_of_join_salts_hot_keys_without_changing_the_result(spark):
    sales = spark.range(3000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).cast("bigint").alias("flavour_id"),
        F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") % 300).cast("int")).alias("transaction_date"),
    )
    versions = spark.createDataFrame(
        [(7, D(2024, 1, 1), D(2024, 6, 1), "a"), (7, D(2024, 6, 1), None, "b"), (8, D(2024, 3, 1), None, "c")],
        "flavour_id bigint, valid_from date, valid_to date, label string",
    )
    plain = as_of_join(sales, versions, "flavour_id", "transaction_date", ["label"], salted=False)
    salted = as_of_join(sales, versions, "flavour_id", "transaction_date", ["label"], hot_share=0.1)
    assert salted.columns == plain.columns
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.count() == 3000

"""Each quality check must be seen to fail on a bad input, and pass on a good one."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dimforge.operators.quality import ForeignKey, evaluate_rules, foreign_key_report, key_rule, primary_key_report, range_rule
from dimforge.plans.graph import Warehouse
from dimforge.plans.quality import continuity_check, keyed_mart, one_current_check, ratio_sum_rule, validity_rules
from dimforge.sources.layers import write_table

D = dt.date
DIM = "flavour_id bigint, flavour_description string, valid_from date, valid_to date, is_current boolean"


def _report(df):
    return {r.check_name: (r.observed, r.passed) for r in df.collect()}


def test_primary_key_fails_on_empty_null_and_repeated(spark):
    cases = {
        "empty": ([], (0, 0, 0, False)),
        "null": ([(1,), (None,)], (2, 1, 1, False)),
        "repeat": ([(1,), (1,), (2,)], (3, 0, 1, False)),
        "good": ([(1,), (2,)], (2, 0, 0, True)),
    }
    for name, (rows, expected) in cases.items():
        df = spark.createDataFrame(rows, "k bigint")
        r = primary_key_report(df, name, "k").collect()[0]
        assert (r.row_count, r.null_keys, r.duplicate_keys, r.passed) == expected, name
        fused = evaluate_rules(df, [key_rule("pk", name, "k")]).collect()[0]
        assert (fused.observed, fused.passed) == (expected[2], expected[3]), name


def test_surrogate_keys_are_stored_and_checked_at_half_their_length(spark, sf001, scratch):
    w = Warehouse.from_folder(spark, sf001)
    keys = keyed_mart(w, "dim_recipes").select("recipe_key")
    assert keys.agg(F.min(F.octet_length("recipe_key")), F.max(F.octet_length("recipe_key"))).first() == (16, 16)
    assert keys.distinct().count() == w.dim_recipes.select("recipe_key").distinct().count()
    rows = write_table(w.dim_recipes.select("recipe_key"), f"{scratch}/keys")
    assert sum(f.stat().st_size for f in os.scandir(f"{scratch}/keys")) < 24 * rows


def test_orphans_count_null_keys_and_filtered_parents(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (3,), (3,)], "fk bigint")
    parent = spark.createDataFrame([(1, True), (2, True), (3, False)], "pk bigint, is_current boolean")
    r = foreign_key_report(child, "child", [ForeignKey("fk", "fk", parent, "pk")]).collect()[0]
    assert (r.observed, r.passed) == (1, False)
    r = foreign_key_report(child, "child", [ForeignKey("fk_current", "fk", parent.where("is_current"), "pk")]).collect()[0]
    assert (r.observed, r.passed) == (3, False)


def test_one_current_fails_on_two_current_rows_and_lists_offenders(spark):
    rows = [(i, "d", D(2024, 1, 1), None, True) for i in (9, 3, 5, 1, 7, 2)] * 2 + [(4, "d", D(2024, 1, 1), None, True)]
    r = one_current_check(spark.createDataFrame(rows, DIM)).collect()[0]
    assert (r.observed, r.passed, r.first_offenders) == (6, False, [1, 2, 3, 5, 7])
    r = one_current_check(spark.createDataFrame([(1, "d", D(2024, 1, 1), None, True)], DIM)).collect()[0]
    assert (r.observed, r.passed, r.first_offenders) == (0, True, [])
    # A flavour with no current row is not seen (default mode).
    r = one_current_check(spark.createDataFrame([(1, "d", D(2024, 1, 1), D(2024, 2, 1), False)], DIM)).collect()[0]
    assert r.passed


def test_validity_flags(spark):
    rows = [(1, "a", D(2024, 1, 1), None, False), (2, "b", D(2024, 1, 1), D(2024, 2, 1), True), (3, "c", D(2024, 1, 1), None, None)]
    got = _report(evaluate_rules(spark.createDataFrame(rows, DIM), validity_rules()))
    assert got == {"closed_has_valid_to": (1, False), "current_open": (1, False)}


def test_continuity_gap_overlap_and_dangling(spark):
    def observed(rows):
        return continuity_check(spark.createDataFrame(rows, DIM)).collect()[0].observed

    good = [(1, "a", D(2024, 1, 1), D(2024, 2, 1), False), (1, "b", D(2024, 2, 1), None, True)]
    gap = [(1, "a", D(2024, 1, 1), D(2024, 1, 20), False), (1, "b", D(2024, 2, 1), None, True)]
    overlap = [(1, "a", D(2024, 1, 1), D(2024, 3, 1), False), (1, "b", D(2024, 2, 1), None, True)]
    dangling = [(1, "a", D(2024, 1, 1), D(2024, 2, 1), False)]
    assert (observed(good), observed(gap), observed(overlap), observed(dangling)) == (0, 1, 1, 0)


def test_ratio_total_bounds(spark):
    df = spark.createDataFrame([(0.99,), (1.01,), (1.02,), (None,), (0.98,)], "total_ratio double")
    assert _report(evaluate_rules(df, [ratio_sum_rule()])) == {"ratio_sum": (2, False)}


def test_range_rule_counts_a_row_once_and_ignores_null(spark):
    df = spark.createDataFrame([(-1.0, 2.0), (0.5, None), (None, None), (1.0, 0.0)], "a double, b double")
    rule = range_rule("r", "t", ["a", "b"], 0, 1)
    assert _report(evaluate_rules(df, [rule])) == {"r": (1, False)}
    strict = range_rule("s", "t", ["b"], 0, None, strict=True)
    assert _report(evaluate_rules(df, [strict])) == {"s": (1, False)}
    dates = spark.createDataFrame([(D(2022, 12, 31),), (D(2023, 1, 1),), (None,)], "d date")
    assert _report(evaluate_rules(dates, [range_rule("c", "t", ["d"], D(2023, 1, 1), D(2025, 12, 31))])) == {"c": (1, False)}


def test_zero_amount_counts_negative_zero(spark):
    from dimforge.plans.quality import anomaly_rules

    df = spark.createDataFrame([(0.0, 0), (-0.0, 1), (None, None), (1.0, 0)], "amount_dollars double, quantity_liters bigint")
    got = _report(evaluate_rules(df, anomaly_rules(2, F.lit(2))))
    assert got == {"zero_amount": (2, True), "zero_quantity": (2, True)}


def test_strict_modes_see_missing_current_rows_and_dangling_versions(spark):
    no_current = [(1, "a", D(2024, 1, 1), D(2024, 2, 1), False), (2, "b", D(2024, 1, 1), None, True)]
    df = spark.createDataFrame(no_current, DIM)
    assert one_current_check(df).collect()[0].passed
    strict = one_current_check(df, strict=True).collect()[0]
    assert (strict.observed, strict.passed, strict.first_offenders) == (1, False, [1])
    dangling = spark.createDataFrame([(1, "a", D(2024, 1, 1), D(2024, 2, 1), False)], DIM)
    assert continuity_check(dangling).collect()[0].observed == 0
    assert continuity_check(dangling, strict=True).collect()[0].observed == 1
    good = spark.createDataFrame(
        [(1, "a", D(2024, 1, 1), D(2024, 2, 1), False), (1, "b", D(2024, 2, 1), None, True)], DIM
    )
    assert continuity_check(good, strict=True).collect()[0].observed == 0


def test_count_rules_fail_on_wrong_figures_and_read_only_their_sources(spark, sf001, scratch):
    from dimforge import jobs
    from dimforge.plans.quality import Expectations

    def alone(*names: str) -> str:
        """A folder that holds only the named sources."""
        folder = os.path.join(scratch, "-".join(names))
        os.makedirs(folder)
        for name in names:
            os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
        return folder

    sales, flavours, links = alone("sales_transactions"), alone("flavours"), alone("ingredients", "providers", "recipes")
    counts = alone("customers", "providers", "raw_materials", "ingredients", "sales_transactions")
    wrong = Expectations({"dim_customers": 1}, 1, 1, 1, (10**9, 10**9), (10**9, 10**9 + 1))
    for job, folder in ((jobs.dq_known_anomaly, sales), (jobs.dq_distinct_count, flavours), (jobs.dq_known_orphans, links), (jobs.dq_row_count, counts)):
        assert any(r.passed for r in job(spark, folder).collect()), job.__name__
        assert not all(r.passed for r in job(spark, folder, wrong).collect()), job.__name__

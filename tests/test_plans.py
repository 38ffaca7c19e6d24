"""Plan shape: no Python evaluation and no cartesian product in any model or report."""

from __future__ import annotations

import pytest

from dimforge import jobs
from dimforge.plans.graph import LAYERS, Warehouse
from dimforge.plans.quality import ROW_COUNT_MARTS, Expectations, suite

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

READ_ONLY_JOBS = [
    "top_customers",
    "inventory_by_country",
    "sales_by_quarter",
    "top_flavours",
    "recipe_flavour_usage",
    "sales_flavour_as_of",
    "recipe_orphan_ingredients",
    "ingredients_without_provider",
    "dq_duplicate_transactions",
    "dq_exact_duplicates",
    "late_sales_by_batch",
    "flavour_scd2_all_batches",
    "customer_scd2_history",
    "approx_key_profile",
    "sales_amount_quantiles",
    "provider_batch_diff",
    "scd2_change_stats",
    "sales_restatement_by_batch",
    "provider_supply_risk",
    "flavour_demand_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [t for layer in ("staging", "intermediate", "marts") for t in LAYERS[layer]] + READ_ONLY_JOBS)
def test_no_python_or_cartesian_nodes(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_quality_suite_plan(spark, sf001):
    plan = _plan(suite(Warehouse.from_folder(spark, sf001)))
    for node in FORBIDDEN:
        assert node not in plan


def test_quality_suite_reads_each_fact_twice(spark, sf001):
    w = Warehouse.from_folder(spark, sf001)
    given = Expectations({t: 1 for t in ROW_COUNT_MARTS}, 1, 1, 1, (0, 1), (0, 1))
    plan = _plan(suite(w, given))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("sales_transactions.parquet" in line for line in scans) == 2
    assert sum("recipes.parquet" in line for line in scans) == 3  # dim_recipes has a key of its own


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.top_customers(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,amount_dollar:double>" in plan or "struct<customer_id:bigint,amount_dollar:double>" in plan


def test_latest_per_key_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.int_customers(spark, sf001))
    assert "WindowGroupLimit" in plan

"""Planning reports, quarantined facts and the lasting warehouse, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.operators.dedup import latest_per_key
from dimforge.operators.ranking import running_totals
from dimforge.plans import incremental, planning, quarantine
from dimforge.plans.graph import LAYERS, Warehouse
from dimforge.plans.refresh import LivingWarehouse, apply_deliveries, bag_changes
from dimforge.sources.layers import LayerStore

SALES = (
    "transaction_id bigint, customer_id bigint, flavour_id bigint, quantity_liters bigint, transaction_date date, "
    "transaction_country string, transaction_town string, postal_code string, amount_dollar double, "
    "generation_date string, batch_number int"
)


def _sale(number, flavour, liters, day, amount, batch=1):
    return (number, 1, flavour, liters, day and dt.date.fromisoformat(day), "FRANCE", "Paris", "75001", amount, "6/30/2024", batch)


def test_restatement_follows_corrections_and_moved_dates(spark):
    rows = [
        _sale(1, 7, 1, "2024-01-05", 10.0),
        _sale(1, 7, 1, "2024-01-05", 10.0),
        _sale(2, 7, 1, "2024-02-05", 20.0),
        _sale(3, 7, 1, None, None),
        _sale(2, 7, 1, "2024-05-05", 20.0, 2),  # moved to the next quarter
        _sale(1, 7, 1, "2024-01-05", 11.0, 3),  # amount corrected
        _sale(4, 7, 1, "2024-01-09", 5.0, 3),
    ]
    got = planning.revenue_restatements(incremental.sales_rows(spark.createDataFrame(rows, SALES)), [1, 2, 3])
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "2024-Q1", 2, 30.0, 30.0, 2, 0),
        (1, None, 1, 0.0, 0.0, 1, 0),
        (2, "2024-Q1", 1, 10.0, -20.0, 0, 0),
        (2, "2024-Q2", 1, 20.0, 20.0, 0, 0),
        (2, None, 1, 0.0, 0.0, 0, 0),
        (3, "2024-Q1", 2, 16.0, 6.0, 1, 1),
        (3, "2024-Q2", 1, 20.0, 0.0, 0, 0),
        (3, None, 1, 0.0, 0.0, 0, 0),
    ]


@pytest.mark.parametrize("amounts, classes", [([80.0, 15.0, 5.0], "ABCC"), ([79.0, 16.0, 5.0], "AACC"), ([0.0, 0.0, 0.0], "CCCC")])
def test_stock_classes_at_their_limits(spark, scratch, amounts, classes):
    sales = spark.createDataFrame([(i + 1, a) for i, a in enumerate(amounts)], "flavour_id bigint, amount_dollars double")
    listed = spark.createDataFrame([(1,), (4,), (4,), (None,)], "flavour_id bigint")
    rows = planning.stock_classes(listed, sales, f"{scratch}/ranked").orderBy("sales_rank").collect()
    assert [r["flavour_id"] for r in rows] == [1, 2, 3, 4] and [r["sales_rank"] for r in rows] == [1, 2, 3, 4]
    assert "".join(r["abc_class"] for r in rows) == classes
    assert (rows[-1]["cumulative_share"] is None) == (sum(amounts) == 0)


def test_running_totals_cross_range_boundaries(spark, scratch):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("v"))
    got = running_totals(rows, [F.desc("v"), F.asc("id")], "v", f"{scratch}/totals").orderBy("position").collect()
    total = 0
    for i, r in enumerate(got):
        assert (r["position"], r["before"]) == (i + 1, total)
        total += r["v"]


def test_lines_count_for_each_provider_and_untraced_lines_for_none(spark):
    recipes = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (None, None)], "ingredient_id bigint, flavour_id bigint")
    ingredients = spark.createDataFrame([(1, 10), (1, 11), (1, 10), (2, 99), (3, 11)], "ingredient_id bigint, provider_id bigint")
    providers = spark.createDataFrame([(10, "Ten"), (11, "Eleven"), (12, "Idle")], "provider_id bigint, provider_name string")
    sales = spark.createDataFrame([(7, 30, 3.0), (8, None, 1.0), (None, 5, 5.0)], "flavour_id bigint, quantity_liters bigint, amount_dollars double")
    got = {r[0]: tuple(r)[1:] for r in planning.provider_dependence(recipes, ingredients, providers, sales).collect()}
    assert got[10] == ("Ten", 2, 1, pytest.approx(20.0), pytest.approx(2.0))
    assert got[11] == ("Eleven", 3, 2, pytest.approx(20.0), pytest.approx(3.0))
    assert got[12] == ("Idle", 0, 0, 0.0, 0.0)
    assert got[None] == (None, 2, 1, pytest.approx(10.0), pytest.approx(1.0))


def test_forecast_beats_plain_ones_and_ignores_later_sales(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/sales_transactions.parquet")
    rows = planning.demand_forecast(incremental.sales_rows(sales)).collect()
    doubled = F.when(F.col("transaction_date") >= "2024-10-01", F.col("quantity_liters") * 2).otherwise(F.col("quantity_liters"))
    other = planning.demand_forecast(incremental.sales_rows(sales.withColumn("quantity_liters", doubled))).collect()
    pick = lambda rs: {(r["flavour_id"], r["month"]): r["forecast_liters"] for r in rs}
    assert pick(rows) == pick(other) and min(pick(rows).values()) >= 0 and len(pick(rows)) == len(rows)
    lines = latest_per_key(incremental.sales_rows(sales), ["transaction_id"], incremental.sales_merge_order())
    september = lines.where("transaction_date >= '2024-09-01' and transaction_date < '2024-10-01'")
    last = {r[0]: r[1] or 0 for r in september.groupBy("flavour_id").agg(F.sum("quantity_liters")).collect()}
    error = lambda guess: sum((r["actual_liters"] - guess(r)) ** 2 for r in rows)
    assert error(lambda r: r["forecast_liters"]) < min(error(lambda r: last.get(r["flavour_id"], 0)), error(lambda r: 0))


def test_published_and_quarantined_rows_are_all_fact_rows(spark, odd, scratch):
    for _ in range(2):  # a rerun replaces the tables
        listed = jobs.facts_quarantine_load(spark, odd, scratch)
        held = listed.groupBy("table_name").count().collect()
    for name, n in held:
        fact = getattr(jobs, name)(spark, odd)
        published = spark.read.parquet(f"{scratch}/published/{name}")
        quarantined = spark.read.parquet(f"{scratch}/quarantine/{name}")
        assert published.columns == fact.columns and quarantined.count() == n
        both = published.unionByName(quarantined.select(*fact.columns))
        assert bag_changes(both, fact).select("rows_added", "rows_removed").first() == (0, 0)


def test_facts_are_judged_without_moving_their_rows(spark, sf001, scratch):
    w = Warehouse.from_folder(spark, sf001)
    facts = {"sales": quarantine.sales_fact(w), "recipes": quarantine.recipe_fact(w)}
    for name, rows in quarantine.judged_rows(facts, LayerStore(spark, scratch)).items():
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "Window" not in plan
        assert rows.count() == facts[name].rows.count() > 10 * spark.read.parquet(f"{scratch}/repeated/{name}").count() > 0


def test_lasting_warehouse_equals_a_full_build_and_resumes(spark, data_root, scratch):
    w = Warehouse.from_folder(spark, f"{data_root}/sf0.001")
    target = LivingWarehouse(spark, scratch)
    first = {n: w.table(n).where("batch_number = 1") for n in LAYERS["raw"]}
    assert target.deliver(1, first) and not target.deliver(1, first)
    assert 1 not in apply_deliveries(target, w) and apply_deliveries(target, w) == []
    for name in LAYERS["marts"]:
        assert bag_changes(target.mart(name), w.table(name)).select("rows_added", "rows_removed").first() == (0, 0)


def _adds_up(target: LivingWarehouse) -> None:
    """Every state follows from the one before it, and equals its mart."""
    for name in LAYERS["marts"]:
        before = 0
        for r in target.changes().where(F.col("table_name") == name).orderBy("batch_number").collect():
            before += r["rows_added"] - r["rows_removed"]
            assert r["row_count"] == before, (name, r)
        assert target.mart(name).count() == before


def test_log_adds_up_after_changed_and_late_deliveries(spark, odd, scratch):
    w = Warehouse.from_folder(spark, odd)
    rows = {b: {n: w.table(n).where(F.col("batch_number") == b) for n in LAYERS["raw"]} for b in (1, 2, 3)}
    target = LivingWarehouse(spark, scratch)
    for b in (1, 3):
        assert target.deliver(b, rows[b])
    facts = {r["batch_number"]: r for r in target._standing().where("table_name = 'fct_recipe_composition'").collect()}
    assert facts[3]["folders"][0] == facts[1]["folders"][0]  # earlier rows are shared, not written again
    assert target.deliver(2, rows[2])  # late: takes its place between the others
    _adds_up(target)
    fewer = rows[1] | {"customers": rows[1]["customers"].limit(3), "recipes": rows[1]["recipes"].limit(0)}
    assert target.deliver(1, fewer) and not target.deliver(1, fewer)
    _adds_up(target)
    delivered = {n: fewer[n].union(rows[2][n]).union(rows[3][n]) for n in LAYERS["raw"]}
    whole = Warehouse(spark, delivered)
    for name in LAYERS["marts"]:
        assert bag_changes(target.mart(name), whole.table(name)).select("rows_added", "rows_removed").first() == (0, 0), name
    calendar = target.changes().where("table_name = 'dim_date'").orderBy("batch_number").collect()
    assert [(r["rows_added"], r["row_count"]) for r in calendar] == [(1096, 1096), (0, 1096), (0, 1096)]

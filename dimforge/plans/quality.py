"""The warehouse's data-quality rules and the quality gate.

Every rule yields a row ``(check_name, table_name, observed, passed)``.
The suite evaluates all rules of one mart in a single aggregation pass,
runs the orphan checks as anti-joins of distinct keys, and unions the rows
into one report; only that report is collected to decide the gate.

Expected counts are parameters (:class:`Expectations`). Left unset, they are
reconciled against the raw sources: for example the customer dimension must
hold one row per distinct customer id sent, and the sales fact one row per
sales line sent. They are computed as scalar subqueries, so the whole report
is still one lazily planned DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.keys import key_bytes
from dimforge.operators.quality import (
    ForeignKey,
    Rule,
    count_where,
    distinct_count_rule,
    equals,
    evaluate_rules,
    foreign_key_report,
    key_rule,
    primary_key_report,
    range_rule,
    row_count_rule,
    union_reports,
    within,
)
from dimforge.operators.scd2 import current_rows
from dimforge.plans.graph import Warehouse
from dimforge.plans.marts import CALENDAR_END, CALENDAR_START

# Key column of each mart, in report order.
MART_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_customers", "customer_id"),
    ("dim_providers", "provider_id"),
    ("dim_raw_materials", "raw_material_id"),
    ("dim_ingredients", "ingredient_id"),
    ("dim_flavours", "flavour_scd_key"),
    ("dim_date", "date_key"),
    ("dim_recipes", "recipe_key"),
    ("fct_sales_transactions", "transaction_id"),
    ("fct_provider_inventory", "ingredient_id"),
    ("fct_recipe_composition", "recipe_key"),
)

# Those of them that hold surrogate keys.
HASHED_KEYS = ("flavour_scd_key", "recipe_key")

# Marts that several rules look at; a run over the sources stores them first.
SHARED_MARTS = ("dim_customers", "dim_providers", "dim_raw_materials", "dim_ingredients", "dim_flavours", "fct_provider_inventory")

ROW_COUNT_MARTS: tuple[str, ...] = (
    "dim_customers",
    "dim_providers",
    "dim_raw_materials",
    "dim_ingredients",
    "fct_sales_transactions",
    "fct_provider_inventory",
)

@dataclass(frozen=True)
class Expectations:
    """Expected figures of the count rules; each may be a number or a scalar Column."""

    row_counts: dict = field(default_factory=dict)
    n_flavours: object = None
    n_zero_amount: object = None
    n_zero_quantity: object = None
    ingredient_orphans: tuple | None = None  # closed band [lo, hi]
    recipe_orphans: tuple | None = None  # open band (lo, hi)
    recipe_orphan_share: float = 0.36  # upper end of that band as a share of recipe lines, where no band is given


def _scalar(df: DataFrame, agg: Column) -> Column:
    return df.agg(agg.cast("bigint")).scalar()


def _row_count_in_source(w: Warehouse, mart: str) -> Column:
    if mart in ("dim_customers", "dim_providers"):
        name = mart.removeprefix("dim_")
        return _scalar(w.table(name), F.count_distinct(f"{name.removesuffix('s')}_id"))
    source = {"dim_raw_materials": "raw_materials", "fct_sales_transactions": "sales_transactions"}.get(mart, "ingredients")
    return _scalar(w.table(source), F.count(F.lit(1)))


def _flavours_in_both_batches(w: Warehouse) -> Column:
    flavours = w.table("flavours")
    first, second = (flavours.where(F.col("batch_number") == b).select("flavour_id") for b in (1, 2))
    return _scalar(first.join(second, "flavour_id", "left_semi"), F.count_distinct("flavour_id"))


def _ingredients_without_provider(w: Warehouse) -> tuple[Column, Column]:
    ingredients, providers = w.table("ingredients"), w.table("providers").select(F.col("provider_id").alias("__p"))
    n = _scalar(ingredients.join(providers, ingredients["provider_id"] == providers["__p"], "left_anti"), F.count(F.lit(1)))
    return n, n


def _zeros(w: Warehouse, column: str) -> Column:
    return _scalar(w.table("sales_transactions"), F.count_if(F.col(column) == 0))


def _resolve(w: Warehouse, expect: Expectations | None, *needed: str) -> Expectations:
    """The caller's figures; those of ``needed`` that are not given are counted in the sources they describe."""
    e = expect or Expectations()
    counted = {
        "row_counts": lambda: {t: _row_count_in_source(w, t) for t in ROW_COUNT_MARTS if t not in e.row_counts} | e.row_counts,
        "n_flavours": lambda: _flavours_in_both_batches(w),
        "n_zero_amount": lambda: _zeros(w, "amount_dollar"),
        "n_zero_quantity": lambda: _zeros(w, "quantity_liters"),
        "ingredient_orphans": lambda: _ingredients_without_provider(w),
        "recipe_orphans": lambda: (0, _scalar(w.table("recipes"), F.count(F.lit(1))) * F.lit(e.recipe_orphan_share)),
    }
    names = needed or tuple(counted)
    return replace(e, **{n: counted[n]() for n in names if n == "row_counts" or getattr(e, n) is None})


# ---------------------------------------------------------------- rule sets


def range_rules(
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> dict[str, list[Rule]]:
    start, end = calendar
    return {
        "fct_recipe_composition": [
            range_rule(
                "ratios_0_1",
                "fct_recipe_composition",
                ["raw_material_ratio", "flavour_ratio", "ingredient_ratio"],
                0,
                1,
            ),
            range_rule("yield_0_100", "fct_recipe_composition", ["yield_percentage"], 0, 100),
        ],
        "fct_sales_transactions": [
            range_rule("amount_not_negative", "fct_sales_transactions", ["amount_dollars"], 0, None),
            range_rule("quantity_not_negative", "fct_sales_transactions", ["quantity_liters"], 0, None),
            range_rule("sales_date_in_calendar", "fct_sales_transactions", ["transaction_date"], start, end),
        ],
        "fct_provider_inventory": [
            range_rule(
                "inventory_value_positive", "fct_provider_inventory", ["total_ingredient_value"], 0, None, strict=True
            )
        ],
        "dim_ingredients": [range_rule("weight_positive", "dim_ingredients", ["weight_in_grams"], 0, None, strict=True)],
    }


def ratio_sum_rule(low: float = 0.99, high: float = 1.01) -> Rule:
    t = F.col("total_ratio")
    return count_where("ratio_sum", "fct_recipe_composition", (t < F.lit(low)) | (t > F.lit(high)))


def validity_rules() -> list[Rule]:
    current, valid_to = F.col("is_current"), F.col("valid_to")
    return [
        count_where("closed_has_valid_to", "dim_flavours", (current == F.lit(False)) & valid_to.isNull()),
        count_where("current_open", "dim_flavours", (current == F.lit(True)) & valid_to.isNotNull()),
    ]


def anomaly_rules(n_zero_amount, n_zero_quantity) -> list[Rule]:
    return [
        count_where(
            "zero_amount", "fct_sales_transactions", F.col("amount_dollars") == F.lit(0.0), equals(n_zero_amount)
        ),
        count_where(
            "zero_quantity", "fct_sales_transactions", F.col("quantity_liters") == F.lit(0), equals(n_zero_quantity)
        ),
    ]


def row_count_rules(expected: dict) -> dict[str, list[Rule]]:
    return {t: [row_count_rule(f"row_count_{t}", t, expected[t])] for t in ROW_COUNT_MARTS}


def distinct_flavours_rule(n_flavours) -> Rule:
    return distinct_count_rule("distinct_flavours", "dim_flavours", "flavour_id", n_flavours)


def keyed_mart(w: Warehouse, mart: str) -> DataFrame:
    """A mart for its key check, which moves every key once: a surrogate key is given as its bytes."""
    key, rows = dict(MART_KEYS)[mart], w.table(mart)
    return rows.withColumn(key, key_bytes(key)) if key in HASHED_KEYS else rows


# ------------------------------------------------------- multi-table checks


def foreign_key_checks(w: Warehouse) -> dict[str, list[ForeignKey]]:
    return {
        "fct_sales_transactions": [
            ForeignKey("sales_customer", "customer_id", w.dim_customers, "customer_id"),
            ForeignKey("sales_date", "transaction_date", w.dim_date, "date_key"),
        ],
        "fct_recipe_composition": [ForeignKey("recipe_raw_material", "raw_material_id", w.dim_raw_materials, "raw_material_id")],
    }


def current_flavour_checks(w: Warehouse) -> dict[str, list[ForeignKey]]:
    current = current_rows(w.dim_flavours)
    return {
        "fct_sales_transactions": [ForeignKey("sales_current_flavour", "flavour_id", current, "flavour_id")],
        "fct_recipe_composition": [ForeignKey("recipe_current_flavour", "flavour_id", current, "flavour_id")],
    }


def known_orphan_checks(w: Warehouse, ingredient_band: tuple, recipe_band: tuple) -> dict[str, list[ForeignKey]]:
    in_band = within(*ingredient_band, closed=True)
    return {
        "dim_ingredients": [ForeignKey("ingredient_without_provider", "provider_id", w.dim_providers, "provider_id", in_band)],
        "fct_recipe_composition": [
            ForeignKey("recipe_without_ingredient", "ingredient_id", w.dim_ingredients, "ingredient_id", within(*recipe_band, closed=False))
        ],
    }


def foreign_key_reports(w: Warehouse, *checks: dict[str, list[ForeignKey]]) -> DataFrame:
    """All given checks, with one pass over each table."""
    tables = dict.fromkeys(t for group in checks for t in group)
    return union_reports([foreign_key_report(w.table(t), t, [k for group in checks for k in group.get(t, [])]) for t in tables])


def one_current_check(dim_flavours: DataFrame, max_listed: int = 5, *, strict: bool = False) -> DataFrame:
    """Flavours with more than one current version, and the smallest offending ids.

    By default only current rows are grouped, so a flavour with no current
    version is not seen; ``strict`` groups every row and also counts flavours
    without a current version. The offender count and the first ids (a top-k
    of at most ``max_listed``) are combined by one final aggregation over at
    most ``max_listed + 1`` rows.
    """
    if strict:
        offenders = (
            dim_flavours.groupBy("flavour_id")
            .agg(F.count_if(F.col("is_current") == F.lit(True)).alias("n"))
            .where(F.col("n") != 1)
            .select("flavour_id")
        )
    else:
        offenders = (
            current_rows(dim_flavours)
            .groupBy("flavour_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select("flavour_id")
        )
    first = offenders.orderBy("flavour_id").limit(max_listed).select("flavour_id", F.lit(None).cast("bigint").alias("__n"))
    total = offenders.agg(F.count(F.lit(1)).alias("__n")).select(F.lit(None).cast("bigint").alias("flavour_id"), "__n")
    combined = first.unionByName(total).agg(
        F.max("__n").cast("bigint").alias("observed"),
        F.sort_array(F.collect_list("flavour_id")).alias("first_offenders"),
    )
    return combined.select(
        F.lit("one_current").alias("check_name"),
        F.lit("dim_flavours").alias("table_name"),
        "observed",
        (F.col("observed") == 0).alias("passed"),
        F.col("first_offenders").cast("array<bigint>"),
    )


def continuity_check(dim_flavours: DataFrame, *, strict: bool = False) -> DataFrame:
    """Closed versions whose valid_to differs from the next version's valid_from.

    Versions are ordered per flavour by valid_from (NULL last), closed before
    current, then by description. By default a closed last version and any
    comparison with NULL are not counted; ``strict`` counts a closed version
    without a successor and compares NULL as a value.
    """
    w = Window.partitionBy("flavour_id").orderBy(
        F.col("valid_from").asc_nulls_last(),
        F.col("is_current").asc_nulls_last(),
        F.col("flavour_description").asc_nulls_last(),
    )
    nxt = dim_flavours.select(
        "is_current",
        "valid_to",
        F.lead("valid_from").over(w).alias("__next_from"),
        F.lead(F.lit(1)).over(w).isNotNull().alias("__has_next"),
    )
    closed = F.col("is_current") == F.lit(False)
    if strict:
        gap = ~F.col("__has_next") | ~F.col("valid_to").eqNullSafe(F.col("__next_from"))
    else:
        gap = F.col("valid_to") != F.col("__next_from")
    return evaluate_rules(nxt, [count_where("continuity", "dim_flavours", closed & gap)])


# ------------------------------------------------------------ the reports


def primary_keys(w: Warehouse) -> DataFrame:
    return union_reports([primary_key_report(keyed_mart(w, t), t, k) for t, k in MART_KEYS])


def foreign_keys(w: Warehouse) -> DataFrame:
    return foreign_key_reports(w, foreign_key_checks(w))


def foreign_keys_current(w: Warehouse) -> DataFrame:
    return foreign_key_reports(w, current_flavour_checks(w))


def known_orphans(w: Warehouse, expect: Expectations | None = None) -> DataFrame:
    e = _resolve(w, expect, "ingredient_orphans", "recipe_orphans")
    return foreign_key_reports(w, known_orphan_checks(w, e.ingredient_orphans, e.recipe_orphans))


def one_current(w: Warehouse) -> DataFrame:
    return one_current_check(w.dim_flavours)


def validity(w: Warehouse) -> DataFrame:
    return evaluate_rules(w.dim_flavours, validity_rules())


def continuity(w: Warehouse) -> DataFrame:
    return continuity_check(w.dim_flavours)


def ratio_sum(w: Warehouse) -> DataFrame:
    return evaluate_rules(w.fct_recipe_composition, [ratio_sum_rule()])


RANGE_ORDER = (
    "fct_recipe_composition",
    "fct_sales_transactions",
    "fct_provider_inventory",
    "dim_ingredients",
)


def ranges(w: Warehouse) -> DataFrame:
    rules = range_rules(w.calendar)
    return union_reports([evaluate_rules(w.table(t), rules[t]) for t in RANGE_ORDER])


def known_anomalies(w: Warehouse, expect: Expectations | None = None) -> DataFrame:
    e = _resolve(w, expect, "n_zero_amount", "n_zero_quantity")
    return evaluate_rules(w.fct_sales_transactions, anomaly_rules(e.n_zero_amount, e.n_zero_quantity))


def row_count_checks(w: Warehouse, expect: Expectations | None = None) -> DataFrame:
    e = _resolve(w, expect, "row_counts")
    rules = row_count_rules(e.row_counts)
    return union_reports([evaluate_rules(w.table(t), rules[t]) for t in ROW_COUNT_MARTS])


def distinct_count(w: Warehouse, expect: Expectations | None = None) -> DataFrame:
    e = _resolve(w, expect, "n_flavours")
    return evaluate_rules(w.dim_flavours, [distinct_flavours_rule(e.n_flavours)])


def suite(w: Warehouse, expect: Expectations | None = None) -> DataFrame:
    """All 38 rules in one report, with ``gate_passed`` true on every row when all passed.

    Rules on the same mart share one aggregation: the key check, ranges,
    anomalies, row counts and distinct counts of a table are computed in
    a single pass over it, and a second one checks all of its foreign keys.
    """
    e = _resolve(w, expect)
    per_table: dict[str, list[Rule]] = {t: [key_rule(f"primary_key_{t}", t, k)] for t, k in MART_KEYS}
    for t, rules in range_rules(w.calendar).items():
        per_table[t] += rules
    per_table["fct_recipe_composition"].append(ratio_sum_rule())
    per_table["dim_flavours"] += validity_rules()
    per_table["fct_sales_transactions"] += anomaly_rules(e.n_zero_amount, e.n_zero_quantity)
    for t, rules in row_count_rules(e.row_counts).items():
        per_table[t] += rules
    per_table["dim_flavours"].append(distinct_flavours_rule(e.n_flavours))

    reports = [evaluate_rules(keyed_mart(w, t), rules) for t, rules in per_table.items()]
    orphans = known_orphan_checks(w, e.ingredient_orphans, e.recipe_orphans)
    reports.append(foreign_key_reports(w, foreign_key_checks(w), current_flavour_checks(w), orphans))
    reports.append(one_current_check(w.dim_flavours).drop("first_offenders"))
    reports.append(continuity_check(w.dim_flavours))
    report = union_reports(reports)
    gate = Window.partitionBy(F.lit(1))
    return report.withColumn("gate_passed", F.min(F.col("passed").cast("int")).over(gate) == 1)


def failed_rules(report_rows: Sequence) -> list[str]:
    """Names of the failed rules in collected report rows."""
    return sorted(r["check_name"] for r in report_rows if not r["passed"])

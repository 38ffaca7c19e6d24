"""Publish the facts without the rows that break a quality rule, and keep those with their reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.lookup import enrich
from dimforge.operators.quality import outside
from dimforge.operators.scd2 import current_rows
from dimforge.plans.graph import Warehouse
from dimforge.plans.incremental import SALES_FACT_COLUMNS, sales_merge_order, sales_rows
from dimforge.plans.intermediate import RATIOS
from dimforge.plans.marts import RECIPE_FACT_COLUMNS, recipe_rows
from dimforge.sources.layers import LayerStore

PUBLISHED, QUARANTINE = "published", "quarantine"

# Lists of exceptions up to this length are sent to every executor, so that the facts needn't move.
SENT_ROWS = 1_000_000


class Fact(NamedTuple):
    """A fact's rows and the rules they must keep.

    ``rows`` holds the fact's own ``columns``, and those that ``order`` ranks on: of rows with
    one ``key`` all but the first under ``order`` break the rule ``primary_key``.
    ``parents`` maps a rule to (column, table, its key): a value that the table lacks, or
    NULL, breaks it. ``rules`` maps a rule to the condition that breaks it; NULL doesn't.
    """

    rows: DataFrame
    columns: Sequence[str]
    key: str
    order: Sequence[Column]
    parents: Mapping[str, tuple[str, DataFrame, str]]
    rules: Mapping[str, Column]

    def unknown_values(self, rule: str) -> DataFrame:
        """The distinct values that break a rule of ``parents``, without NULL."""
        column, table, parent_key = self.parents[rule]
        held = self.rows.select(F.col(column).alias("value")).where("value is not null").distinct()
        return held.join(table.select(F.col(parent_key).alias("value")), "value", "left_anti")

    def repeated_hashes(self) -> DataFrame:
        """Hashes of all keys that come more than once; other keys may share them."""
        hashes = self.rows.groupBy(F.xxhash64(self.key).alias("__hash")).agg(F.count(F.lit(1)).alias("__rows"))
        return hashes.where("__rows > 1").select("__hash")

    def with_reasons(self, rows: DataFrame, unknown: Mapping[str, DataFrame], *, repeated: bool) -> DataFrame:
        """Append ``reasons``, the sorted names of all rules that a row breaks, to some of the fact's rows.

        ``unknown`` has the :meth:`unknown_values` of each rule. Rows whose key may be
        ``repeated`` must all be given together.
        """
        columns, broken = rows.columns, dict(self.rules)
        if repeated:
            rows = rows.withColumn("__place", F.row_number().over(Window.partitionBy(self.key).orderBy(*self.order)))
            broken["primary_key"] = F.col("__place") > 1
        for rule, values in unknown.items():
            column = self.parents[rule][0]
            rows = enrich(rows, values.withColumn("__unknown", F.lit(True)), column, {"__unknown": f"__{rule}"}, dim_key="value")
            broken[rule] = F.col(column).isNull() | F.col(f"__{rule}").isNotNull()
        reasons = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in sorted(broken)]))
        return rows.select(*columns, reasons.alias("reasons"))


def sales_fact(w: Warehouse) -> Fact:
    """Sales fact rows with extract date and batch, and their rules."""
    return Fact(
        sales_rows(w.table("sales_transactions")),
        SALES_FACT_COLUMNS,
        "transaction_id",
        sales_merge_order(),
        {
            "sales_customer": ("customer_id", w.dim_customers, "customer_id"),
            "sales_date": ("transaction_date", w.dim_date, "date_key"),
            "sales_current_flavour": ("flavour_id", current_rows(w.dim_flavours), "flavour_id"),
        },
        {"amount_not_negative": outside("amount_dollars", 0, None), "quantity_not_negative": outside("quantity_liters", 0, None)},
    )


def recipe_fact(w: Warehouse) -> Fact:
    """Recipe fact rows with extract date, and their rules."""
    total = F.col("total_ratio")
    ratios = reduce(or_, (outside(c, 0, 1) for c in RATIOS))
    return Fact(
        recipe_rows(w.int_recipes),
        RECIPE_FACT_COLUMNS,
        "recipe_key",
        [F.col("generation_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in RECIPE_FACT_COLUMNS]],
        {
            "recipe_raw_material": ("raw_material_id", w.dim_raw_materials, "raw_material_id"),
            "recipe_current_flavour": ("flavour_id", current_rows(w.dim_flavours), "flavour_id"),
        },
        {"ratio_sum": (total < 0.99) | (total > 1.01), "ratios_0_1": ratios, "yield_0_100": outside("yield_percentage", 0, 100)},
    )


def judged_rows(facts: Mapping[str, Fact], store: LayerStore) -> dict[str, DataFrame]:
    """All rows of each fact with their reasons.

    What breaks a rule between rows or tables is listed first: values without a parent, and
    repeated keys. These lists are short next to the facts, whose rows are then judged where
    they are read; only rows with a repeated key are brought together, and stored.
    """
    lists = {f"{name}-{rule}": fact.unknown_values(rule) for name, fact in facts.items() for rule in fact.parents}
    lists |= {f"{name}-repeated": fact.repeated_hashes() for name, fact in facts.items()}
    lengths = store.write_all("exceptions", lists)

    def listed(name: str) -> DataFrame:
        rows = store.read("exceptions", name)
        return F.broadcast(rows) if lengths[name] <= SENT_ROWS else rows

    single, repeated = {}, {}
    for name, fact in facts.items():
        unknown = {rule: listed(f"{name}-{rule}") for rule in fact.parents}
        hashed = fact.rows.withColumn("__hash", F.xxhash64(fact.key))
        of = lambda kind: hashed.join(listed(f"{name}-repeated"), "__hash", kind).drop("__hash")
        single[name] = fact.with_reasons(of("left_anti"), unknown, repeated=False)
        repeated[name] = fact.with_reasons(of("left_semi"), unknown, repeated=True)
    store.write_all("repeated", repeated)
    return {name: rows.unionByName(store.read("repeated", name)) for name, rows in single.items()}


def load_facts(w: Warehouse, store: LayerStore) -> DataFrame:
    """Store both facts without offending rows, and the offending rows with their reasons.

    Published and quarantined rows together are all rows of the fact. A rerun replaces
    all tables. Returns (table_name, row_key, batch_number, reasons) of every quarantined row.
    """
    facts = {"fct_sales_transactions": sales_fact(w), "fct_recipe_composition": recipe_fact(w)}
    judged = judged_rows(facts, store)
    store.write_all(PUBLISHED, {name: rows.where(F.size("reasons") == 0).select(*facts[name].columns) for name, rows in judged.items()})
    store.write_all(QUARANTINE, {name: rows.where(F.size("reasons") > 0) for name, rows in judged.items()})
    listed = [
        store.read(QUARANTINE, name).select(
            F.lit(name).alias("table_name"), F.col(fact.key).cast("string").alias("row_key"), "batch_number", "reasons"
        )
        for name, fact in facts.items()
    ]
    return reduce(DataFrame.unionByName, listed)

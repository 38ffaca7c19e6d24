"""Data-quality checks as Spark aggregations.

A check reports one row ``(check_name, table_name, observed, passed)``.
Checks on the same table are evaluated together: :func:`evaluate_rules` folds
any number of rules into a single aggregation pass over the table, and only
the small report reaches the driver. Checks that need a second table
(orphans) pre-aggregate the child key before the anti-join, so the join sees
each distinct key once, however skewed the child column is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("check_name", "table_name", "observed", "passed")


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def equals(expected) -> Callable[[Column], Column]:
    """Observed equals ``expected`` (a number or a scalar Column)."""
    return lambda observed: observed == _value(expected)


def is_zero(observed: Column) -> Column:
    return observed == F.lit(0)


def within(lo, hi, *, closed: bool = True) -> Callable[[Column], Column]:
    """Band test: ``lo <= x <= hi`` when closed, ``lo < x < hi`` when open."""
    if closed:
        return lambda observed: (observed >= _value(lo)) & (observed <= _value(hi))
    return lambda observed: (observed > _value(lo)) & (observed < _value(hi))


@dataclass(frozen=True)
class Rule:
    """A check computed by one aggregate expression over a table."""

    check_name: str
    table_name: str
    observed: Column
    passes: Callable[[Column], Column] = field(default=is_zero)
    # An aggregate condition that replaces ``passes`` when the outcome needs
    # more than the observed figure (a key check also needs the row count).
    passed: Column | None = None


def count_where(check_name: str, table_name: str, predicate: Column, passes=is_zero) -> Rule:
    """Rows for which ``predicate`` is true; a NULL predicate does not count."""
    return Rule(check_name, table_name, F.count_if(predicate), passes)


def outside(col: str, lo, hi, *, strict: bool = False) -> Column:
    """``col`` below ``lo`` or above ``hi`` (bounds included unless ``strict``); NULL never offends."""
    c = F.col(col)
    parts = []
    if lo is not None:
        parts.append(c <= F.lit(lo) if strict else c < F.lit(lo))
    if hi is not None:
        parts.append(c >= F.lit(hi) if strict else c > F.lit(hi))
    pred = parts[0]
    for p in parts[1:]:
        pred = pred | p
    return pred


def range_rule(
    check_name: str, table_name: str, cols: Sequence[str], lo, hi, *, strict: bool = False
) -> Rule:
    """Rows with any of ``cols`` outside the range; a row counts once."""
    pred = outside(cols[0], lo, hi, strict=strict)
    for c in cols[1:]:
        pred = pred | outside(c, lo, hi, strict=strict)
    return count_where(check_name, table_name, pred)


def row_count_rule(check_name: str, table_name: str, expected) -> Rule:
    return Rule(check_name, table_name, F.count(F.lit(1)), equals(expected))


def distinct_count_rule(check_name: str, table_name: str, col: str, expected) -> Rule:
    return Rule(check_name, table_name, F.count_distinct(F.col(col)), equals(expected))


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rules over ``df`` in one aggregation, unpivoted into one report row per rule."""
    aggs = [r.observed.cast("bigint").alias(f"__obs{i}") for i, r in enumerate(rules)]
    aggs += [r.passed.alias(f"__pass{i}") for i, r in enumerate(rules) if r.passed is not None]
    aggregated = df.agg(*aggs)

    def outcome(i: int, r: Rule) -> Column:
        if r.passed is not None:
            return F.col(f"__pass{i}")
        return r.passes(F.col(f"__obs{i}"))

    rows = F.array(
        *[
            F.struct(
                F.lit(r.check_name).alias("check_name"),
                F.lit(r.table_name).alias("table_name"),
                F.col(f"__obs{i}").alias("observed"),
                F.coalesce(outcome(i, r), F.lit(False)).alias("passed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return aggregated.select(F.inline(rows))


@dataclass(frozen=True)
class ForeignKey:
    """A check that every value of ``column`` is a ``key`` of ``parent``."""

    check_name: str
    column: str
    parent: DataFrame
    key: str
    passes: Callable[[Column], Column] = field(default=is_zero)


def foreign_key_report(child: DataFrame, table_name: str, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """A report row per foreign key with the number of rows whose value the parent lacks.

    A NULL value is always an orphan. All keys are checked in one pass over the table:
    it is first reduced to one row per check and distinct value with its row count,
    so a single anti-join moves distinct values rather than rows.
    """
    values = F.array(
        *[F.struct(F.lit(k.check_name).alias("check"), F.col(k.column).cast("string").alias("value")) for k in foreign_keys]
    )
    held = child.select(F.inline(values)).groupBy("check", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = union_reports(
        [k.parent.select(F.lit(k.check_name).alias("check"), F.col(k.key).cast("string").alias("value")) for k in foreign_keys]
    )
    orphans = held.join(known, ["check", "value"], "left_anti")
    rows_of = lambda k: F.coalesce(F.sum(F.when(F.col("check") == k.check_name, F.col("rows"))), F.lit(0))
    return evaluate_rules(orphans, [Rule(k.check_name, table_name, rows_of(k), k.passes) for k in foreign_keys])


def key_rule(check_name: str, table_name: str, key: str) -> Rule:
    """Duplicate keys (row count minus distinct non-NULL keys); passes when the
    table is non-empty and its key is non-NULL and unique."""
    k = F.col(key)
    rows = F.count(F.lit(1))
    distinct = F.count_distinct(k)
    return Rule(
        check_name,
        table_name,
        rows - distinct,
        passed=(rows > 0) & (F.count_if(k.isNull()) == 0) & (rows == distinct),
    )


def primary_key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Row count, NULL keys and duplicate keys of one table, in one aggregation.

    duplicate_keys is the row count minus the number of distinct non-NULL
    keys, so NULL keys count there too. The table passes when it is non-empty
    and both counts are zero.
    """
    k = F.col(key)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_distinct(k).alias("__distinct"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("row_count").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        (F.col("row_count") - F.col("__distinct")).cast("bigint").alias("duplicate_keys"),
        (
            (F.col("row_count") > 0)
            & (F.col("null_keys") == 0)
            & (F.col("row_count") == F.col("__distinct"))
        ).alias("passed"),
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

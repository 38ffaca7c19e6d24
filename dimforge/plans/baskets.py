"""Flavours that the same customers buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.sources.workspace import work_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bought_by_enough(held: DataFrame, customers: int) -> DataFrame:
    """Sets of flavours (ids) that enough customers hold, with their number."""
    return held.groupBy("ids").agg(F.count("*").alias("customers")).where(F.col("customers") >= customers)


def _pairs(items: DataFrame, customers: int) -> DataFrame:
    """customer_id and ids of every pair of flavours that enough customers hold.

    A distributor's basket alone has a pair for most of the catalogue. The few largest baskets are
    therefore set aside: a pair that enough customers hold is held by enough others too,
    and only such pairs are looked up in the baskets set aside.
    """
    aside = customers // 2
    largest = [r[0] for r in items.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(aside).collect()]
    is_large = F.col("customer_id").isin(largest)
    first, second = (items.select("customer_id", F.col("flavour_id").alias(c)) for c in ("a", "b"))
    usual = first.where(~is_large).join(second.where(~is_large), "customer_id").where("a < b")
    likely = _stored(usual.groupBy("a", "b").agg(F.count("*").alias("others")).where(F.col("others") >= customers - aside), "likely-pairs")
    found = usual.join(likely, ["a", "b"], "left_semi").select("customer_id", "a", "b")
    found = found.union(likely.join(first.where(is_large), "a").join(second.where(is_large), ["customer_id", "b"]).select("customer_id", "a", "b"))
    return _stored(found.select("customer_id", F.array("a", "b").alias("ids")), "pairs")


def bought_together(sales: DataFrame, customers: int = 10) -> DataFrame:
    """Every set of two or more flavours that at least so many customers bought, with its lift.

    Sets grow by one flavour a round: a customer's set is extended only by a flavour that
    makes a frequent pair with its last one. Rounds end when no set is left. Lift compares
    a set's customers with those expected if flavours were bought independently. Lines
    without customer or flavour are left out, and repeated lines count once.
    """
    lines = _stored(sales.where("customer_id is not null and flavour_id is not null").select("customer_id", "flavour_id").distinct(), "baskets")
    flavours = lines.groupBy("flavour_id").agg(F.count("*").alias("buyers"))
    baskets = max(1, lines.select("customer_id").distinct().count())
    items = lines.join(flavours.where(F.col("buyers") >= customers).select("flavour_id"), "flavour_id", "left_semi")
    held = _pairs(items, customers)
    frequent = _stored(_bought_by_enough(held, customers), "frequent-sets")
    held = pairs = held.join(frequent, "ids", "left_semi")
    sets, steps = [frequent], pairs.select("customer_id", F.col("ids")[0].alias("last"), F.col("ids")[1].alias("next"))
    while not sets[-1].isEmpty():
        longer = held.withColumn("last", F.element_at("ids", -1)).join(steps, ["customer_id", "last"])
        longer = _stored(longer.select("customer_id", F.array_append("ids", F.col("next")).alias("ids")), "longer-sets")
        sets.append(_stored(_bought_by_enough(longer, customers), "frequent-sets"))
        held = longer.join(sets[-1], "ids", "left_semi")
    found = reduce(DataFrame.union, sets)
    shares = found.select("ids", F.explode("ids").alias("flavour_id")).join(flavours, "flavour_id")
    chance = shares.groupBy("ids").agg(F.product(F.col("buyers") / F.lit(baskets)).alias("chance"))
    lift = F.col("customers") / F.lit(baskets) / F.col("chance")
    return found.join(chance, "ids").select(F.col("ids").alias("flavour_ids"), "customers", lift.alias("lift"))

"""Distinct customers over any span of days, from one stored sketch for each day of sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.workspace import work_dir

#: Registers of a sketch as a power of two: a standard error of 0.8%, and up to 16 kB a day.
PRECISION = 14


def store_daily_sketches(sales: DataFrame, path: str) -> None:
    """Write the sketch of each sales day in ``sales``, one folder a day.

    Given all sales of some days, it replaces only those days' sketches.
    """
    days = sales.where("transaction_date is not null and customer_id is not null").groupBy(F.col("transaction_date").alias("day"))
    sketches = days.agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("customers binary, day date").parquet(path)


def customers_by_span(sketches: DataFrame, days: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Distinct customers in the span_days days up to and including each calendar day.

    Sketches of 1, 2, 4, ... days are each merged from two of the step before. As customers
    in both parts of a union count once, any span is the union of two such
    sketches that may overlap: a year takes nine small joins, not 365 merges a day.
    Days before the calendar count wherever a span reaches them.
    """
    spark, dates = days.sparkSession, days.select(F.col("date_key").alias("day"))
    low, high = dates.agg(F.min("day"), F.max("day")).first()
    every = spark.range(1).select(F.explode(F.sequence(F.date_sub(F.lit(low), max(spans) - 1), F.lit(high))).alias("day"))
    level, size, answers = every.join(sketches, "day", "left").select("day", "customers"), 1, []

    def joined(step: DataFrame, back: int) -> DataFrame:
        """Each day's sketch together with that of the day ``back`` days earlier."""
        earlier = step.select(F.date_add("day", back).alias("day"), F.col("customers").alias("earlier"))
        both = F.coalesce(F.hll_union("customers", "earlier"), "customers", "earlier").alias("customers")
        return step.join(earlier, "day", "left").select("day", both)

    while size <= max(spans):
        path = work_dir(spark, f"customers-of-{size}-days")
        level.write.parquet(path)
        level = spark.read.schema(level.schema).parquet(path)
        for span in spans:
            if size <= span < 2 * size:
                count = F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("bigint").alias("customers")
                answers.append(dates.join(joined(level, span - size), "day").select("day", F.lit(span).alias("span_days"), count))
        level, size = joined(level, size), 2 * size
    return reduce(DataFrame.union, answers)

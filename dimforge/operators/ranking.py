"""Positions and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: Sequence[Column], value: str, path: str) -> DataFrame:
    """Append ``position`` (1, 2, ...) and ``before``, the sum of ``value`` over all earlier rows.

    ``order`` must be a total order. The rows are dealt into consecutive ranges
    and stored at ``path``, so that a recomputed task can't shift a boundary;
    each range then only needs the count and sum of the ranges before it.
    """
    spark = df.sparkSession
    df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__sum"))
    starts = ranges.select(
        "__range",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
    )
    within = Window.partitionBy("__range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumns({"__row": F.row_number().over(within), "__within": F.coalesce(F.sum(value).over(so_far), F.lit(0))})
    return placed.join(F.broadcast(starts), "__range").select(
        *df.columns, (F.col("__first") + F.col("__row")).alias("position"), (F.col("__start") + F.col("__within")).alias("before")
    )

"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.sources.workspace import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    Later jobs start from the files, so a lost executor recomputes nothing that
    came before them, and Spark knows the table's size when it plans joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_order(df: DataFrame, order: list[Column], name: str, column: str) -> DataFrame:
    """Store a table in one order over all tasks, whatever keys repeat, with its files' order as a number.

    The new column holds the task's number in its upper 31 bits and the row's place within
    the task, from 0, in the lower 33.
    """
    dealt = df.withColumn(column, F.monotonically_increasing_id())  # spreads repeated rows over several ranges
    dealt = dealt.repartitionByRange(*order, F.col(column)).sortWithinPartitions(*order, F.col(column))
    return stored(dealt.withColumn(column, F.monotonically_increasing_id()), name)


def numbered(df: DataFrame, order: list[Column], name: str, column: str) -> DataFrame:
    """Number all rows 0, 1, ... in the given order without passing them through one task."""
    rows = in_order(df, order, name, column)
    task = F.shiftright(column, 33)
    held = rows.groupBy(task.alias("task")).agg(F.count("*").alias("held"))  # one row per task
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = {t: n for t, n in held.select("task", F.coalesce(F.sum("held").over(before), F.lit(0))).collect()}
    if not first:
        return rows
    offsets = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    return rows.withColumn(column, offsets[task] + F.col(column).bitwiseAND(F.lit((1 << 33) - 1)))

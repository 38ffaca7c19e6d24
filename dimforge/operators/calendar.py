"""Calendar dimension and period columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.dates import period_columns


def date_dimension(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date_key, year, quarter, month, day_of_month, day_of_week
    (Sunday = 0), month_name and day_name in English, year_quarter (2024-Q3).
    The table is generated, not read, and its size is fixed by the range.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if start_d > end_d:
        raise ValueError(f"calendar range is reversed: {start_d} > {end_d}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
    )


def with_periods(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Append ``<prefix>_year``, ``<prefix>_quarter`` and ``<prefix>_year_quarter`` of a date column."""
    return df.withColumns(period_columns(date_col, prefix))

"""Source audits and warehouse metadata reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.dates import parse_date_text
from dimforge.operators.quality import union_reports

# Key columns profiled per raw source.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "providers": ("provider_id",),
    "raw_materials": ("raw_material_id",),
    "ingredients": ("ingredient_id", "provider_id"),
    "flavours": ("flavour_id",),
    "recipes": ("recipe_id", "raw_material_id", "flavour_id", "ingredient_id"),
    "sales_transactions": ("transaction_id", "customer_id", "flavour_id"),
}

# log2 of the values a theta sketch keeps. It counts exactly up to that many distinct
# values (16,384), errs by well under 1% beyond, and holds at most 8 bytes for each.
SKETCH_LG_K = 14


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Transaction ids sent more than once, with copies, batches and distinct amounts.

    Rows are compared as sent. Spark plans the two distinct counts by
    expanding each row into (id, batch) and (id, amount) groups, which are
    de-duplicated map-side before the shuffle, so a heavily repeated id costs
    no more than its distinct values.
    """
    per_id = sales.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_number").alias("batches"),
        F.count_distinct("amount_dollar").alias("distinct_amounts"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        F.col("copies").cast("bigint"),
        F.col("batches").cast("bigint"),
        F.col("distinct_amounts").cast("bigint"),
        (F.col("distinct_amounts") > 1).alias("conflicting"),
    )


def exact_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows (NULL equal to NULL) and the repeats between them."""
    reports = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        reports.append(
            groups.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                (F.col("row_count") == F.col("distinct_rows")).alias("passed"),
            )
        )
    return union_reports(reports)


def late_sales(stg_sales: DataFrame) -> DataFrame:
    """Per batch: rows, latest date, what earlier batches already covered, and rows dated within it.

    The sales are read once into a (batch, date) histogram, whose size is
    bounded by batches times calendar days; every later step runs on that
    histogram. The running maximum over earlier batches is a window over one
    row per batch, joined back to the histogram for the final per-batch sums.
    """
    hist = stg_sales.groupBy("batch_number", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("batch_number").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hist.groupBy("batch_number")
        .agg(F.max("transaction_date").alias("batch_max"))
        .select("batch_number", F.max("batch_max").over(earlier).alias("covered_until"))
    )
    date, until = F.col("transaction_date"), F.col("covered_until")
    return (
        hist.join(covered, "batch_number")
        .groupBy("batch_number")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.max(date).alias("max_date"),
            F.max(until).alias("covered_until"),
            F.sum(F.when(date <= until, F.col("n")).otherwise(0)).cast("bigint").alias("late_rows"),
        )
        .select(F.col("batch_number").cast("int"), "rows", "max_date", "covered_until", "late_rows")
    )


def generation_date_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and distinct raw extract-date text: its parsed date and row count."""
    reports = []
    for name, df in tables.items():
        per_text = df.groupBy(F.col("generation_date").alias("raw_text")).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count")
        )
        reports.append(
            per_text.select(
                F.lit(name).alias("table_name"),
                "raw_text",
                parse_date_text("raw_text").alias("parsed_date"),
                "row_count",
            )
        )
    return union_reports(reports)


def approximate_key_profile(
    tables: Mapping[str, DataFrame], key_columns: Mapping[str, Sequence[str]] = KEY_COLUMNS
) -> DataFrame:
    """Approximate distinct non-NULL values of each key column, and each table's exact row count.

    Each table is read once: one aggregation builds a theta sketch per key
    column (mergeable, bounded size) next to the row count.
    """
    reports = []
    for name, cols in key_columns.items():
        df = tables[name]
        agg = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
            *[F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LG_K)).alias(f"__d{i}") for i, c in enumerate(cols)],
        )
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias("approx_distinct"))
                for i, c in enumerate(cols)
            ]
        )
        reports.append(
            agg.select(F.lit(name).alias("table_name"), F.inline(rows), "exact_rows").select(
                "table_name", "column_name", "approx_distinct", "exact_rows"
            )
        )
    return union_reports(reports)


def amount_quantiles(fct_sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of line amounts per country.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task, so a dominant country is summarised map-side; its rank error is at
    most 1/accuracy of the group size.
    """
    q = (
        fct_sales.where(F.col("amount_dollars").isNotNull())
        .groupBy("transaction_country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.percentile_approx("amount_dollars", [0.5, 0.95], accuracy).alias("__q"),
        )
    )
    return q.select(
        "transaction_country",
        "lines",
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p95"),
    )


def row_counts(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """(layer, table_name, row_count) for every table, as one union of counts."""
    return union_reports(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            for (layer, name), df in tables.items()
        ]
    )


CATALOG_SCHEMA = "layer string, table_name string, position int, column_name string, data_type string"


def catalog(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per column of every table: layer, table, 1-based position, name and Spark SQL type."""
    rows = [
        (layer, name, i, field.name, field.dataType.simpleString())
        for (layer, name), df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)

"""Structured Streaming jobs over sales lines.

Sales lines land as Parquet files in a folder. The fact stream standardises
each micro-batch exactly like the batch model and appends it to a Parquet
sink; the file sink's commit log and the checkpoint make every source file
count once across stops and restarts. The totals stream keeps one state row
per (country, quarter) -- a bounded key set, so no watermark is needed and no
late line is ever dropped -- and publishes the complete, small result table
after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimforge.functions.numeric import to_cents
from dimforge.plans import marts, staging
from dimforge.sources.manifest import RAW_SCHEMAS


def sales_line_stream(
    spark: SparkSession,
    folder: str,
    *,
    name_glob: str = "sales_transactions*",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw sales lines read as an append-only stream of Parquet files, with the declared schema.

    Every entry of ``folder`` matching ``name_glob`` is a source: a single
    ``sales_transactions.parquet`` file, a directory of that name holding
    part files, or files that keep landing next to it
    (``sales_transactions-0042.parquet``). Each file is read exactly once.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["sales_transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name_glob}")


def sales_fact_stream(lines: DataFrame) -> DataFrame:
    """The sales fact, derived row by row exactly as the batch model derives it."""
    return marts.fct_sales_transactions(staging.stg_sales_transactions(lines))


def quarterly_totals_stream(lines: DataFrame) -> DataFrame:
    """Running lines, litres and exact amount (in cents) per (country, quarter label)."""
    fact = sales_fact_stream(lines)
    return fact.groupBy("transaction_country", "transaction_year_quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_liters").alias("liters"),
        F.sum(to_cents("amount_dollars")).alias("cents"),
    )


def run_sales_fact_stream(
    lines: DataFrame, output: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Append the standardised fact to a Parquet sink; with ``available_now`` the query stops once caught up."""
    writer = (
        sales_fact_stream(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


TOTALS_SCHEMA = "transaction_country string, transaction_year_quarter string, lines bigint, liters bigint, amount double"


def totals_table(df: DataFrame) -> DataFrame:
    """The published shape of the running totals."""
    return df.select(
        "transaction_country",
        "transaction_year_quarter",
        F.col("lines").cast("bigint"),
        F.col("liters").cast("bigint"),
        (F.col("cents") / F.lit(100.0)).cast("double").alias("amount"),
    )


def run_quarterly_totals(
    lines: DataFrame, output: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Maintain the totals in the state store and rewrite the published table after each micro-batch.

    Rewriting the complete result is idempotent, so a micro-batch replayed
    after a restart publishes the same table again. Each part of the state is
    updated by a task of its own; only the finished totals meet in one file.
    """

    def publish(batch: DataFrame, _epoch: int) -> None:
        totals_table(batch).repartition(1).write.mode("overwrite").parquet(output)

    writer = (
        quarterly_totals_stream(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Streaming fact and totals across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dimforge.plans import analytics
from dimforge.plans.graph import Warehouse
from dimforge.streaming import sales as stream
from tests.helpers import assert_same_rows


def _land(spark, source_dir: str, folder: str, parts: list[int]) -> None:
    """Split the sales extract into files, arriving in an order unrelated to dates."""
    sales = spark.read.parquet(f"{source_dir}/sales_transactions.parquet")
    bucket = F.pmod(F.xxhash64("transaction_id", "batch_number", "amount_dollar"), F.lit(4))
    for p in parts:
        sales.where(bucket == p).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
        for name in os.listdir(f"{folder}/part{p}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{p}/{name}", f"{folder}/sales_transactions-{p}.parquet")


def test_fact_and_totals_survive_restarts(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    fact_out, fact_ck = os.path.join(scratch, "fact"), os.path.join(scratch, "fact_ck")
    tot_out, tot_ck = os.path.join(scratch, "totals"), os.path.join(scratch, "totals_ck")

    def run():
        lines = stream.sales_line_stream(spark, landing, max_files_per_trigger=1)
        stream.run_sales_fact_stream(lines, fact_out, fact_ck).awaitTermination()
        lines = stream.sales_line_stream(spark, landing, max_files_per_trigger=1)
        stream.run_quarterly_totals(lines, tot_out, tot_ck).awaitTermination()

    _land(spark, sf001, landing, [2, 0])
    run()
    run()  # a restart with nothing new changes nothing
    _land(spark, sf001, landing, [3, 1])
    run()

    w = Warehouse.from_folder(spark, sf001)
    assert_same_rows(spark.read.parquet(fact_out).collect(), w.fct_sales_transactions.collect())
    assert_same_rows(
        spark.read.parquet(tot_out).collect(), analytics.sales_cube_by_quarter(w.fct_sales_transactions).collect()
    )


def test_totals_of_an_empty_landing_folder(spark, scratch):
    from dimforge import jobs

    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    # No sales files have landed yet: the job returns empty totals with the full schema.
    df = jobs.sales_stream_quarterly_totals(spark, empty)
    assert df.count() == 0
    assert df.columns == ["transaction_country", "transaction_year_quarter", "lines", "liters", "amount"]


def test_state_of_the_totals_is_updated_by_many_tasks(spark, sf001, scratch):
    lines = stream.sales_line_stream(spark, sf001)
    query = stream.run_quarterly_totals(lines, f"{scratch}/totals", f"{scratch}/checkpoint")
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(job).stageIds]
    tasks = [status.getStageInfo(s).numTasks for s in stages]
    assert max(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len([f for f in os.listdir(f"{scratch}/totals") if f.endswith(".parquet")]) == 1

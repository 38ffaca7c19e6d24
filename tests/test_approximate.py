"""Approximate reports against exact answers computed here."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.sources.raw import read_raw_tables


def test_key_profile_within_error_and_exact_when_small(spark, sf001, odd):
    for source_dir in (sf001, odd):
        tables = read_raw_tables(spark, source_dir)
        for r in jobs.approx_key_profile(spark, source_dir).collect():
            df = tables[r.table_name]
            exact = df.select(F.count_distinct(r.column_name)).collect()[0][0]
            assert r.exact_rows == df.count()
            if exact < 1000:
                assert r.approx_distinct == exact, (r.table_name, r.column_name)
            else:
                assert abs(r.approx_distinct - exact) <= 0.05 * exact, (r.table_name, r.column_name)


def test_amount_quantiles_have_rank_error_within_one_percent(spark, sf001):
    w = jobs._w(spark, sf001)
    amounts = {}
    for row in w.fct_sales_transactions.where("amount_dollars IS NOT NULL").select(
        "transaction_country", "amount_dollars"
    ).collect():
        amounts.setdefault(row[0], []).append(row[1])
    for r in jobs.sales_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r.transaction_country])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            assert got in values
            below = sum(v < got for v in values) / n
            upto = sum(v <= got for v in values) / n
            assert below <= q + 0.01 and upto >= q - 0.01, (r.transaction_country, q)

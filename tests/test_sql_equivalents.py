"""Every job against its SQL statement, on the regular and the odd data set."""

from __future__ import annotations

import pytest

from dimforge import jobs
from dimforge.plans.sql_equivalents import STATEMENTS
from tests.helpers import assert_same_rows, duckdb_rows

# Reports whose row order is part of the answer.
ORDERED = {"flavour_history", "inventory_by_country"}

# Jobs that write tables, merge batches or run streams: slower, so only on one data set.
STORING = {
    "raw_ingest",
    "staging_build",
    "intermediate_build",
    "marts_build",
    "warehouse_build",
    "table_overwrite",
    "customer_incremental_upsert",
    "sales_fact_incremental_merge",
    "sales_stream_fact",
    "sales_stream_quarterly_totals",
}


def _check(spark, source_dir: str, name: str) -> None:
    job = jobs.warehouse_build_recorded if name == "warehouse_build" else getattr(jobs, name)  # the given rows break rules
    df = job(spark, source_dir)
    cols, expected = duckdb_rows(source_dir, STATEMENTS[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_regular_data(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - STORING))
def test_matches_sql_on_odd_data(spark, odd, name):
    _check(spark, odd, name)

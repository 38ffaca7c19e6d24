"""Full builds into a layer store: counts, the quality gate, reruns and missing sources."""

from __future__ import annotations

import dataclasses
import os
import shutil

import pytest

from dimforge.plans import quality
from dimforge.plans.graph import LAYERS
from dimforge.plans.warehouse import (
    MissingTableError,
    QualityGateError,
    build_staging,
    build_warehouse,
    ingest_raw,
)
from dimforge.sources.layers import LayerStore
from tests.helpers import assert_same_rows


def test_build_reports_every_table_and_gate_failure(spark, sf001, scratch):
    store = LayerStore(spark, os.path.join(scratch, "wh"))
    with pytest.raises(QualityGateError) as failure:
        build_warehouse(spark, sf001, store)
    # The extracts carry repeated keys and orphans, so the gate names those rules.
    assert "primary_key_dim_recipes" in failure.value.failed
    assert "sales_customer" in failure.value.failed
    report = store.read("reports", "dq_suite")
    assert report.count() == 38
    assert report.where("gate_passed").count() == 0
    result = build_warehouse(spark, sf001, store, enforce_gate=False)
    assert len(result.counts) == 28 and set(l for l, _ in result.counts) == set(LAYERS)
    assert result.counts[("marts", "dim_date")] == 1096


def test_rerun_rebuilds_identical_tables(spark, sf001, scratch):
    store = LayerStore(spark, os.path.join(scratch, "wh"))
    build_warehouse(spark, sf001, store, enforce_gate=False)
    first = {t: store.read("marts", t).collect() for t in LAYERS["marts"]}
    # A stop part way: the marts were left half rewritten; the rerun restores the same tables.
    for t, rows in first.items():
        fragment = spark.createDataFrame(rows[:1], store.read("marts", t).schema)
        store.write("marts", t, fragment)
    build_warehouse(spark, sf001, store, enforce_gate=False)
    for t, rows in first.items():
        assert_same_rows(store.read("marts", t).collect(), rows)


def test_missing_source_is_reported_and_staging_names_it(spark, sf001, scratch):
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    for name in LAYERS["raw"]:
        if name != "flavours":
            shutil.copy(f"{sf001}/{name}.parquet", partial)
    store = LayerStore(spark, os.path.join(scratch, "wh"))
    report = {name: (loaded, rows) for name, loaded, rows in ingest_raw(spark, partial, store)}
    assert report["flavours"] == (False, None)
    assert report["customers"][0] and report["customers"][1] > 0
    with pytest.raises(MissingTableError, match="flavours"):
        build_staging(store)


def test_suite_gate_passes_with_matching_expectations_on_clean_marts(spark, sf001):
    from dimforge.plans.graph import Warehouse

    w = Warehouse.from_folder(spark, sf001)
    rows = {r.check_name: r for r in quality.suite(w).collect()}
    assert len(rows) == 38
    # Checks reconciled with the sources pass; checks on defects the extracts carry fail.
    assert rows["row_count_dim_customers"].passed and rows["distinct_flavours"].passed
    assert rows["zero_amount"].passed and rows["ingredient_without_provider"].passed
    assert not rows["primary_key_fct_sales_transactions"].passed


def test_csv_deliveries_build_the_same_marts(spark, sf001, scratch):
    from dimforge.plans.graph import Warehouse
    from dimforge.plans.warehouse import build_intermediate, build_marts
    from dimforge.sources.manifest import csv_manifest

    csv_dir = os.path.join(scratch, "csv")
    for name in LAYERS["raw"]:
        (
            spark.read.parquet(f"{sf001}/{name}.parquet")
            .write.option("header", True)
            .option("escape", '"')
            .option("nullValue", "\\N")
            .option("lineSep", "\r\n")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(csv_dir, f"{name}.csv"))
        )
    store = LayerStore(spark, os.path.join(scratch, "wh"))
    loaded = ingest_raw(spark, csv_dir, store, csv_manifest(null_value="\\N"))
    assert all(ok for _, ok, _ in loaded)
    build_staging(store)
    build_intermediate(store)
    build_marts(store)
    w = Warehouse.from_folder(spark, sf001)
    for t in LAYERS["marts"]:
        assert_same_rows(store.read("marts", t).collect(), w.table(t).collect())


def test_catalog_matches_the_tables_a_build_writes(spark, sf001, scratch):
    from dimforge import jobs

    store = LayerStore(spark, os.path.join(scratch, "wh"))
    build_warehouse(spark, sf001, store, enforce_gate=False)
    written = sorted(
        (layer, table, i, f.name, f.dataType.simpleString())
        for layer, tables in LAYERS.items()
        for table in tables
        for i, f in enumerate(store.read(layer, table).schema.fields, start=1)
    )
    catalog = sorted(tuple(r) for r in jobs.warehouse_catalog(spark, sf001).collect())
    assert catalog == written
    assert len({(l, t) for l, t, *_ in catalog}) == 28


def test_rebuild_fails_when_a_source_has_gone(spark, sf001, scratch):
    from dimforge.sources.manifest import MANIFEST

    store = LayerStore(spark, f"{scratch}/again")
    ingest_raw(spark, sf001, store)
    build_staging(store)
    gone = [dataclasses.replace(s, file="gone.parquet") if s.name == "flavours" else s for s in MANIFEST]
    report = {name: loaded for name, loaded, _ in ingest_raw(spark, sf001, store, gone)}
    assert [name for name, loaded in report.items() if not loaded] == ["flavours"]
    with pytest.raises(MissingTableError, match="flavours"):
        build_staging(store)

"""Building the warehouse layer by layer into a :class:`LayerStore`.

Each layer is written as Parquet and read back before the next layer is
built, which cuts the lineage at every layer (the same effect as a
checkpoint) and lets any layer be rebuilt alone from the one below it.
Row counts are observed while tables are written, never by a second pass.
Writes replace tables, so a rerun -- including one after a stop part way --
rebuilds the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import analytics, quality
from dimforge.plans.graph import LAYERS, Warehouse
from dimforge.sources.layers import LayerStore
from dimforge.sources.manifest import MANIFEST, SourceSpec
from dimforge.sources.raw import try_read_source

INGEST_SCHEMA = "table_name string, loaded boolean, row_count bigint"
COUNT_SCHEMA = "table_name string, row_count bigint"
AUDIT_SCHEMA = "layer string, table_name string, row_count bigint"

INGEST_REPORT = "raw_ingest"

log = logging.getLogger(__name__)


class MissingTableError(RuntimeError):
    """A table a layer needs has not been loaded."""


class QualityGateError(RuntimeError):
    """At least one data-quality rule failed."""

    def __init__(self, failed: list[str]) -> None:
        super().__init__("quality gate failed: " + ", ".join(failed))
        self.failed = failed


@dataclass
class BuildResult:
    """Row counts written per (layer, table) and the gate outcome of a full build."""

    counts: dict[tuple[str, str], int]
    gate_passed: bool | None = None
    failed_rules: list[str] | None = None

    def audit(self, spark: SparkSession) -> DataFrame:
        rows = [(layer, table, n) for (layer, table), n in self.counts.items()]
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


def ingest_raw(
    spark: SparkSession, source_dir: str, store: LayerStore, manifest: Iterable[SourceSpec] = MANIFEST
) -> list[tuple[str, bool, int | None]]:
    """Copy every present source unchanged into the raw layer; report missing ones and load the rest."""
    specs = list(manifest)
    found = {spec.name: try_read_source(spark, spec, source_dir) for spec in specs}
    for spec in specs:
        if found[spec.name] is None:
            log.warning("source %s not found at %s; skipped", spec.name, spec.path(source_dir))
    counts = store.write_all("raw", {name: df for name, df in found.items() if df is not None})
    report = [(spec.name, spec.name in counts, counts.get(spec.name)) for spec in specs]
    store.write("reports", INGEST_REPORT, spark.createDataFrame(report, INGEST_SCHEMA))
    return report


def _stored(store: LayerStore, layer: str) -> dict[str, DataFrame]:
    tables = {}
    for name in LAYERS[layer]:
        try:
            tables[name] = store.read(layer, name)
        except AnalysisException as exc:
            raise MissingTableError(f"{layer} table {name} is missing from {store.root}") from exc
    return tables


def build_layer(store: LayerStore, layer: str, inputs: dict[str, DataFrame]) -> dict[str, int]:
    """Build and write every table of ``layer`` from already stored input tables."""
    w = Warehouse(store.spark, inputs)
    return store.write_all(layer, {name: w.table(name) for name in LAYERS[layer]})


def build_staging(store: LayerStore) -> dict[str, int]:
    """Build staging from the last raw load; a source that load missed is an error, even if an older copy is stored."""
    missing = store.read("reports", INGEST_REPORT).where("not loaded").select("table_name").collect()
    if missing:
        raise MissingTableError(f"raw table {', '.join(sorted(r[0] for r in missing))} is missing from the last load of {store.root}")
    return build_layer(store, "staging", _stored(store, "raw"))


def build_intermediate(store: LayerStore) -> dict[str, int]:
    staged = _stored(store, "staging")
    counts = build_layer(store, "intermediate", staged)
    stats = analytics.flavour_change_stats(store.read("intermediate", "int_flavours_scd2"))
    store.write("reports", "scd2_change_stats", stats)
    return counts


def build_marts(store: LayerStore) -> dict[str, int]:
    inputs = {**_stored(store, "staging"), **_stored(store, "intermediate")}
    return build_layer(store, "marts", inputs)


def stored_warehouse(store: LayerStore) -> Warehouse:
    """A warehouse whose tables are the ones stored in every layer."""
    tables: dict[str, DataFrame] = {}
    for layer in LAYERS:
        tables.update(_stored(store, layer))
    return Warehouse(store.spark, tables)


def run_quality_gate(
    store: LayerStore, expect: quality.Expectations | None = None
) -> tuple[bool, list[str]]:
    """Evaluate the suite on the stored marts, write the report and return (passed, failed rules)."""
    report = quality.suite(stored_warehouse(store), expect)
    store.write("reports", "dq_suite", report)
    rows = store.read("reports", "dq_suite").select("check_name", "passed").collect()
    failed = quality.failed_rules(rows)
    return not failed, failed


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    store: LayerStore,
    *,
    expect: quality.Expectations | None = None,
    enforce_gate: bool = True,
    manifest: Iterable[SourceSpec] = MANIFEST,
) -> BuildResult:
    """Raw load, staging, intermediate and marts in order, then the quality gate.

    With ``enforce_gate`` a failed rule raises :class:`QualityGateError`
    naming the failed rules; the tables already written stay in place. A
    missing source fails the staging step, which names it. ``manifest``
    says where and in which format the sources arrive (Parquet by default,
    see :func:`dimforge.sources.manifest.csv_manifest` for CSV deliveries).
    """
    counts: dict[tuple[str, str], int] = {}
    for name, loaded, rows in ingest_raw(spark, source_dir, store, manifest):
        if loaded:
            counts[("raw", name)] = rows
    for layer, step in (("staging", build_staging), ("intermediate", build_intermediate), ("marts", build_marts)):
        counts.update({(layer, t): n for t, n in step(store).items()})
    passed, failed = run_quality_gate(store, expect)
    result = BuildResult(counts, passed, failed)
    if enforce_gate and not passed:
        raise QualityGateError(failed)
    return result


def overwrite_table(store: LayerStore, layer: str, table: str, df: DataFrame, times: int = 2) -> DataFrame:
    """Write a table into a layer ``times`` times and read the stored table back."""
    for _ in range(times):
        store.write(layer, table, df)
    return store.read(layer, table)

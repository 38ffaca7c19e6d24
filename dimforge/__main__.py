"""Command line: build the warehouse, run one report, or merge extract batches.

    python -m dimforge build SOURCE_DIR TARGET_DIR [--record-only] [--csv [--null-value TEXT]]
    python -m dimforge report NAME SOURCE_DIR [--out PATH] [--show N]
    python -m dimforge upsert {customers,sales} SOURCE_DIR STORE_DIR

The same module runs under spark-submit; the session comes from the
submitting environment (master, memory, spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dimforge", description=__doc__.split("\n\n")[0])
    p.add_argument(
        "--keep-shuffle-settings",
        action="store_true",
        help="do not size shuffle partitions from the volume of the sources",
    )
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="raw -> staging -> intermediate -> marts, then the quality gate")
    b.add_argument("source_dir")
    b.add_argument("target_dir")
    b.add_argument("--record-only", action="store_true", help="write the gate report but do not fail the run")
    b.add_argument("--csv", action="store_true", help="sources arrive as <name>.csv files or folders")
    b.add_argument("--null-value", default="", help="text that stands for NULL in CSV sources")

    r = sub.add_parser("report", help="run one job by name")
    r.add_argument("name")
    r.add_argument("source_dir")
    r.add_argument("--out", help="write the result as Parquet here instead of showing it")
    r.add_argument("--show", type=int, default=20)

    u = sub.add_parser("upsert", help="merge every unapplied extract batch into a stored table")
    u.add_argument("table", choices=["customers", "sales"])
    u.add_argument("source_dir")
    u.add_argument("store_dir")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dimforge-{args.command}").getOrCreate()
    if not args.keep_shuffle_settings:
        from dimforge.sources.manifest import MANIFEST, csv_manifest
        from dimforge.sources.sizing import size_shuffles

        csv = getattr(args, "csv", False)
        size_shuffles(spark, args.source_dir, manifest=csv_manifest() if csv else MANIFEST)

    if args.command == "build":
        from dimforge.plans.warehouse import QualityGateError, build_warehouse
        from dimforge.sources.layers import LayerStore
        from dimforge.sources.manifest import MANIFEST, csv_manifest

        store = LayerStore(spark, args.target_dir)
        manifest = csv_manifest(args.null_value) if args.csv else MANIFEST
        try:
            result = build_warehouse(
                spark, args.source_dir, store, enforce_gate=not args.record_only, manifest=manifest
            )
        except QualityGateError as failure:
            print(failure, file=sys.stderr)
            return 1
        result.audit(spark).orderBy("layer", "table_name").show(40, truncate=False)
        return 0

    if args.command == "report":
        from dimforge import jobs

        job = getattr(jobs, args.name, None)
        is_job = callable(job) and getattr(job, "__module__", None) == jobs.__name__
        if not is_job or args.name.startswith("_"):
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        df = job(spark, args.source_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    from dimforge.operators.merge import SnapshotTable
    from dimforge.plans import incremental
    from dimforge.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, args.source_dir)
    table = SnapshotTable(spark, args.store_dir)
    if args.table == "customers":
        applied = incremental.upsert_customers(table, raw["customers"])
    else:
        applied = incremental.upsert_sales(table, raw["sales_transactions"])
    print(f"applied batches: {applied or 'none'}; current version: {table.current_version()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

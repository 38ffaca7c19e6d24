"""The command line entry."""

from __future__ import annotations

import os

from dimforge.__main__ import main


def test_report_and_upsert_commands(spark, sf001, scratch, capsys):
    out = os.path.join(scratch, "report")
    assert main(["report", "sales_by_quarter", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "no_such_job", sf001]) == 2
    assert main(["report", "read_raw_tables", sf001]) == 2
    store = os.path.join(scratch, "store")
    assert main(["upsert", "customers", sf001, store]) == 0
    assert main(["upsert", "customers", sf001, store]) == 0
    printed = capsys.readouterr().out
    assert "applied batches: none" in printed


def test_build_command_exit_codes(spark, sf001, scratch, capsys):
    target = os.path.join(scratch, "wh")
    assert main(["build", sf001, target, "--record-only"]) == 0
    assert spark.read.parquet(os.path.join(target, "reports", "dq_suite")).count() == 38
    assert main(["build", sf001, target]) == 1
    assert "quality gate failed" in capsys.readouterr().err

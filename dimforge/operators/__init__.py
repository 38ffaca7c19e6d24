"""Reusable table operators, each written once for any DataFrame.

* ``standardize``  rename, trim, upper-case, blank to NULL, cast and parse dates in one projection
* ``dedup``        the newest whole row per key under a total order
* ``scd2``         snapshot diffs, Type 2 versions from two snapshots or from any number of
                   batches, and the current view
* ``calendar``     a calendar dimension for a date range and period columns for facts
* ``lookup``       dimension enrichment, component shares and stock value
* ``asof``         the point-in-time join of facts to the version valid on their date
* ``merge``        batch-by-batch upserts into a stored table with a commit log
* ``quality``      data-quality rules fused into one aggregation per table, and orphan checks
"""

from dimforge.operators.asof import as_of_join
from dimforge.operators.calendar import date_dimension, with_periods
from dimforge.operators.dedup import latest_per_key, newest_first
from dimforge.operators.lookup import component_shares, enrich, row_total, stock_value
from dimforge.operators.merge import SnapshotTable, apply_batches, merge_latest
from dimforge.operators.scd2 import current_rows, history_versions, snapshot_diff, two_snapshot_versions
from dimforge.operators.standardize import ColumnSpec, standardize

__all__ = [
    "ColumnSpec",
    "SnapshotTable",
    "apply_batches",
    "as_of_join",
    "component_shares",
    "current_rows",
    "date_dimension",
    "enrich",
    "history_versions",
    "latest_per_key",
    "merge_latest",
    "newest_first",
    "row_total",
    "snapshot_diff",
    "standardize",
    "stock_value",
    "two_snapshot_versions",
    "with_periods",
]

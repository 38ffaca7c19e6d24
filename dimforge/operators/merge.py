"""Incremental upserts into a stored table, one extract batch at a time.

A :class:`SnapshotTable` spreads a table over a fixed number of buckets by a hash
of the key. Applying a batch finds the rows that win against the stored ones,
writes the buckets that hold such rows as a new version, and only then appends
an entry to the commit log, so a stop at any point leaves the last committed
state intact and a rerun redoes just the unfinished batch. Buckets without a
winning row keep their files.

The merge keeps, per key, the first row under a total order over the stored
and incoming rows. Because "first under a total order" is associative,
commutative and idempotent, the final table does not depend on how batches
are split: rows of a batch that arrive after the rest of it compete like any
other, and a repeated delivery wins nothing and writes nothing.

Earlier versions stay in the store; storage lifecycle rules may expire the
versions that :meth:`SnapshotTable.live_versions` no longer names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.dedup import latest_per_key

LOG_SCHEMA = "version int, batch_number int, buckets array<int>, of int"
BUCKET = "__bucket"


def winning_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The incoming rows that come before every stored row of their key."""
    best = latest_per_key(incoming, keys, order)
    mine, theirs = best.select(*[F.col(k).alias(f"__t_{k}") for k in keys]), stored
    cond = reduce(and_, (theirs[k].eqNullSafe(mine[f"__t_{k}"]) for k in keys))
    rivals = theirs.join(mine, cond, "left_semi").withColumn("__new", F.lit(0))
    first = latest_per_key(rivals.unionByName(best.withColumn("__new", F.lit(1))), keys, [*order, F.col("__new")])
    return first.where("__new = 1").drop("__new")


def merge_latest(stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the first row under ``order`` among stored and incoming rows.

    Only keys present in the batch compete: stored rows are split by a join
    against the batch's distinct keys -- a broadcast when adaptive execution
    measures them small, as for a typical batch -- so untouched stored rows
    are neither shuffled nor sorted, just carried into the new snapshot.
    """
    if stored is None:
        return latest_per_key(incoming, keys, order)
    touched = incoming.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct()
    touched = touched.withColumn("__touched", F.lit(True))
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(touched[f"__t_{k}"])
        cond = c if cond is None else cond & c
    marked = stored.join(touched, cond, "left").drop(*[f"__t_{k}" for k in keys])
    untouched = marked.where(F.col("__touched").isNull()).drop("__touched")
    competing = marked.where(F.col("__touched")).drop("__touched")
    winners = latest_per_key(competing.unionByName(incoming), keys, order)
    return untouched.unionByName(winners)


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored in hash buckets, with versions and a log of applied batches.

    ``buckets`` is fixed when the table is created: a batch rewrites the buckets
    it changes, so more buckets mean smaller rewrites and more files.
    """

    spark: SparkSession
    root: str
    buckets: int = 64

    def _version_path(self, version: int) -> str:
        return f"{self.root}/snapshots/v{version:06d}"

    def _log_path(self, version: int | None = None) -> str:
        base = f"{self.root}/log"
        return base if version is None else f"{base}/v{version:06d}"

    def log(self) -> list[tuple[int, int, list[int], int]]:
        """Committed (version, batch number, buckets written, buckets of the table), oldest first."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self._log_path()).collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(tuple(r) for r in rows)

    def applied_batches(self) -> set[int]:
        return {entry[1] for entry in self.log()}

    def current_version(self) -> int | None:
        entries = self.log()
        return entries[-1][0] if entries else None

    def live_versions(self) -> dict[int, int]:
        """The version that holds each bucket's current rows."""
        return {bucket: version for version, _, written, _ in self.log() for bucket in written}

    def read(self, only: Sequence[int] | None = None) -> DataFrame | None:
        """The current table, or only some of its buckets; None before the first batch."""
        live = self.live_versions()
        if not live:
            return None
        paths = [f"{self._version_path(v)}/{BUCKET}={b}" for b, v in sorted(live.items()) if only is None or b in only]
        schema = self.spark.read.parquet(f"{self._version_path(max(live.values()))}").drop(BUCKET).schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def create(self) -> None:
        """Create the (empty) commit log if the table is new; harmless when it exists."""
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self._log_path())

    def apply(self, batch_number: int, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> bool:
        """Merge rows of one batch; returns False if the batch is known and none of its rows won."""
        self.create()
        entries = self.log()
        buckets = entries[0][3] if entries else self.buckets
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        stored = self.read()
        version = entries[-1][0] + 1 if entries else 1
        if stored is None:
            changed, merged = None, latest_per_key(incoming, keys, order)
        else:
            winners = winning_rows(stored, incoming, keys, order)
            changed = sorted(r[0] for r in winners.select(bucket).distinct().collect())
            if not changed and any(b == batch_number for _, b, _, _ in entries):
                return False
            merged = merge_latest(self.read(changed), incoming.where(bucket.isin(changed)), keys, order)
        if changed is None or changed:
            placed = merged.withColumn(BUCKET, bucket)
            placed.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(self._version_path(version))
            written = self.spark.read.parquet(self._version_path(version)).select(BUCKET).distinct() if changed is None else None
            changed = changed if written is None else sorted(r[0] for r in written.collect())
        entry = self.spark.createDataFrame([(version, batch_number, changed, buckets)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(self._log_path(version))
        return True


def batch_numbers(df: DataFrame, batch_col: str = "batch_number") -> list[int]:
    """The distinct batch numbers of a source, ascending (a handful of values)."""
    return sorted(r[0] for r in df.select(batch_col).distinct().collect() if r[0] is not None)


def apply_batches(
    table: SnapshotTable,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    *,
    batch_col: str = "batch_number",
    batches: Sequence[int] | None = None,
) -> list[int]:
    """Apply the source's batches in order; returns those that were new or changed the table."""
    applied = []
    for b in batches if batches is not None else batch_numbers(source, batch_col):
        if table.apply(b, source.where(F.col(batch_col) == F.lit(b)), keys, order):
            applied.append(b)
    return applied

"""Results that later input amends, kept as a log of versions.

A stream hands over one micro-batch at a time. Its rows are stored, and the results that
they change are written beside them: all rows of a key replace the key's earlier ones, and
rows that are not live remove it. A log entry, written last, makes both visible, so
readers see a batch whole or not at all. A batch handed over again after a restart is
recognised by its stream and number.

Readers combine the versions since the latest full one, which the table writes by itself
every FULL_EVERY batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

LOG_SCHEMA = "version int, stream string, batch bigint, folder string, whole boolean"
FULL_EVERY = 20
VERSION, LIVE = "__version", "__live"


@dataclass(frozen=True)
class AmendedTable:
    """Results below ``root``; ``keys`` name the rows that are replaced together."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    input_schema: str
    schema: str

    def log(self) -> list[Row]:
        """Committed batches, oldest first."""
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").collect())
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def inputs(self, stream: str, condition: str = "true") -> DataFrame:
        """Stored rows of a stream's batches; repeated ones are still repeated."""
        paths = [f"{self.root}/{e['folder']}/input" for e in self.log() if e["stream"] == stream and e["batch"] >= 0]
        rows = self.spark.read.schema(self.input_schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.input_schema)
        return rows.where(condition)

    def _versions(self) -> DataFrame:
        entries = self.log()
        start = max((i for i, e in enumerate(entries) if e["whole"]), default=0)
        schema, parts = f"{self.schema}, {LIVE} boolean, {VERSION} int", [f"{self.root}/{e['folder']}/results" for e in entries[start:]]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current results."""
        newest = F.max(VERSION).over(Window.partitionBy(*self.keys)).alias("__newest")
        return self._versions().select("*", newest).where(f"{VERSION} = __newest and {LIVE}").drop(VERSION, LIVE, "__newest")

    def take(self, stream: str, batch: int, rows: DataFrame, results: Callable[[DataFrame], DataFrame]) -> bool:
        """Store a batch and the results it changes; False if it was taken before.

        ``results`` gets the stored rows and returns rows with a live flag.
        """
        entries = self.log()
        if any(e["stream"] == stream and e["batch"] == batch for e in entries):
            return False
        folder, version = f"batch-{uuid.uuid4().hex}", len(entries) + 1
        rows.write.parquet(f"{self.root}/{folder}/input")
        taken = self.spark.read.schema(self.input_schema).parquet(f"{self.root}/{folder}/input")
        self._commit(version, stream, batch, folder, results(taken), False)
        if version % FULL_EVERY == 0:
            whole = self.read().withColumn(LIVE, F.lit(True))
            self._commit(version + 1, stream, -1 - batch, f"whole-{uuid.uuid4().hex}", whole, True)
        return True

    def _commit(self, version: int, stream: str, batch: int, folder: str, results: DataFrame, whole: bool) -> None:
        results.withColumn(VERSION, F.lit(version)).write.parquet(f"{self.root}/{folder}/results")
        entry = self.spark.createDataFrame([(version, stream, batch, folder, whole)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

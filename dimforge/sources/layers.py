"""Layer storage: each warehouse layer is a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, *, count_rows: bool = True) -> int | None:
    """Write ``df`` to ``path`` as Parquet, replacing any previous table there.

    The row count is observed while the rows are written, so no second pass
    over the data is needed. Parent folders are created as needed. Tables are
    packed with Zstandard: the hashed keys that many of them hold take about
    half the space that they take with Snappy, which cannot pack them at all.
    """
    if count_rows:
        obs = Observation()
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    df.write.mode("overwrite").parquet(path, compression="zstd")
    if count_rows:
        return int(obs.get["rows"])
    return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


@dataclass(frozen=True)
class LayerStore:
    """Tables of a warehouse stored as ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def write(self, layer: str, table: str, df: DataFrame) -> int:
        """Write a table into a layer (the layer folder is created if missing)."""
        rows = write_table(df, self.path(layer, table))
        assert rows is not None
        return rows

    def read(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, table))

    def write_all(self, layer: str, tables: Mapping[str, DataFrame], parallelism: int = 4) -> dict[str, int]:
        """Write independent tables of one layer as concurrent Spark jobs.

        Each write is its own job with its own tasks; running a few at once
        keeps the cluster busy while small tables finish and large ones
        still spread over every executor.
        """
        if parallelism <= 1 or len(tables) <= 1:
            return {name: self.write(layer, name, df) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
            futures = {name: pool.submit(self.write, layer, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

"""A lasting warehouse that takes one delivery of extracts after another.

Every delivery is stored, and a log entry per batch and mart names the folders that
hold the mart as it stands after that batch. Marts that are made row by row only gain
the delivery's own rows; any other mart is built again if the delivery has rows it
reads, and keeps its folder if not. When a batch is delivered again, or late, the
states of the batches after it follow, so the log always adds up in batch order.

All entries of a delivery are committed as one file. Readers follow the log, so they
see all marts before a delivery or all after it. A run that stops halfway leaves no
entry, and the next run starts with that delivery again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.merge import batch_numbers
from dimforge.plans.graph import LAYERS, MODELS, Warehouse
from dimforge.sources.layers import LayerStore
from dimforge.sources.manifest import SOURCE_NAMES

LOG_SCHEMA = (
    "version int, delivery string, batch_number int, digest string, table_name string, folders array<string>, "
    "rows_added bigint, rows_removed bigint, row_count bigint"
)
DELIVERED, PARTS = "delivered", "parts"
#: Marts with one row per source row, made from that row alone.
ROW_BY_ROW = ("dim_raw_materials", "dim_ingredients", "dim_recipes", "fct_sales_transactions", "fct_recipe_composition")


def bag_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: rows_added, rows_removed and row_count of a table; repeats count and NULL equals NULL."""
    rows = after.withColumn("__n", F.lit(1))
    if before is not None:
        rows = rows.unionByName(before.withColumn("__n", F.lit(-1)))
    kinds = rows.groupBy(*after.columns).agg(F.sum("__n").alias("change"), F.count_if(F.col("__n") > 0).alias("now"))
    change, none = F.col("change"), F.lit(0)
    totals = {"rows_added": F.greatest(change, none), "rows_removed": F.greatest(-change, none), "row_count": F.col("now")}
    return kinds.agg(*[F.coalesce(F.sum(c), none).cast("bigint").alias(name) for name, c in totals.items()])


def digest(tables: Mapping[str, DataFrame]) -> str:
    """A text that is equal for equal bags of rows in all tables; it has one word per table."""
    parts = [
        t.agg(F.concat_ws(":", F.lit(name), F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).alias("part"))
        for name, t in sorted(tables.items())
    ]
    return " ".join(p.first()["part"] for p in parts)


def sources_of(table: str) -> set[str]:
    """The raw tables that a table of the warehouse is made from."""
    if table in SOURCE_NAMES:
        return {table}
    return {s for i in (MODELS[table][1] if table in MODELS else ()) for s in sources_of(i)}


@dataclass(frozen=True)
class LivingWarehouse:
    """The ten marts below ``root``, kept current delivery by delivery."""

    spark: SparkSession
    root: str

    def log(self) -> DataFrame:
        """One row per mart and batch, for each delivery that set or changed the mart's state after that batch."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _standing(self) -> DataFrame:
        """The log entries in force: the latest of each batch and mart."""
        latest = Window.partitionBy("batch_number", "table_name").orderBy(F.desc("version"))
        return self.log().withColumn("place", F.row_number().over(latest)).where("place = 1").drop("place")

    def _states(self) -> dict[int, dict[str, Row]]:
        """Entries in force by batch, ascending, and mart."""
        states: dict[int, dict[str, Row]] = {}
        for entry in self._standing().orderBy("batch_number").collect():
            states.setdefault(entry["batch_number"], {})[entry["table_name"]] = entry
        return states

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def mart(self, name: str, batch_number: int | None = None) -> DataFrame:
        """A mart as it stands after a batch, by default the last one."""
        states = self._states()
        return self._read(states[max(states) if batch_number is None else batch_number][name]["folders"])

    def deliver(self, batch_number: int, sources: Mapping[str, DataFrame]) -> bool:
        """Apply all rows of one batch, in place of its earlier delivery; False if they are the same."""
        states = self._states()
        mark = digest(sources)
        standing = states.get(batch_number)
        replaced = standing["dim_date"]["digest"] if standing else " ".join(f"{name}:0" for name in sources)
        if standing and mark == replaced:
            return False
        changed = {part.split(":")[0] for part in {*mark.split()} ^ {*replaced.split()}}

        delivery = f"delivery-{uuid.uuid4().hex}"
        store = LayerStore(self.spark, f"{self.root}/{delivery}")
        store.write_all(DELIVERED, sources)
        own = Warehouse(self.spark, {name: store.read(DELIVERED, name) for name in sources})
        gained = store.write_all(PARTS, {name: own.table(name) for name in ROW_BY_ROW})

        deliveries = {b: state["dim_date"]["delivery"] for b, state in states.items()} | {batch_number: delivery}
        version = 1 + max((e["version"] for state in states.values() for e in state.values()), default=0)
        entries, before, before_was = [], {}, {}
        for batch in sorted(deliveries):
            was = states.get(batch, {})
            if batch < batch_number:
                before = before_was = was
                continue
            folders: dict[str, list[str]] = {}
            for name in ROW_BY_ROW:
                part = f"{delivery}/{PARTS}/{name}" if batch == batch_number else was[name]["folders"][-1]
                folders[name] = [*(before[name]["folders"] if before else []), part]
            for name in LAYERS["marts"]:
                known = was.get(name) or before.get(name)
                if name not in folders and known and not changed & sources_of(name):
                    folders[name] = known["folders"]
            missing = [name for name in LAYERS["marts"] if name not in folders]
            if missing:
                upto = [f for b, f in deliveries.items() if b <= batch]
                full = Warehouse(self.spark, {name: self._read([f"{f}/{DELIVERED}/{name}" for f in upto]) for name in sources})
                store.write_all(f"after-{batch}", {name: full.table(name) for name in missing})
                folders |= {name: [f"{delivery}/after-{batch}/{name}"] for name in missing}

            now = {}
            for name in LAYERS["marts"]:
                earlier, same = before.get(name), was.get(name)
                if name in ROW_BY_ROW:
                    added = gained[name] if batch == batch_number else same["rows_added"]
                    counts = (added, 0, added + (earlier["row_count"] if earlier else 0))
                elif earlier and folders[name] == earlier["folders"]:
                    counts = (0, 0, earlier["row_count"])
                elif same and earlier and name in before_was and (folders[name], earlier["folders"]) == (same["folders"], before_was[name]["folders"]):
                    counts = (same["rows_added"], same["rows_removed"], same["row_count"])
                else:
                    counts = tuple(bag_changes(earlier and self._read(earlier["folders"]), self._read(folders[name])).first())
                added, removed, held = counts
                now[name] = Row(
                    version=version, delivery=deliveries[batch], batch_number=batch, digest=mark if batch == batch_number else same["digest"],
                    table_name=name, folders=folders[name], rows_added=added, rows_removed=removed, row_count=held,
                )
            entries += now.values()
            before, before_was = now, was or before_was
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def changes(self) -> DataFrame:
        """What each batch changed in each mart, against the state after the batch before it."""
        return self._standing().select("batch_number", "table_name", "rows_added", "rows_removed", "row_count")


def apply_deliveries(target: LivingWarehouse, w: Warehouse) -> list[int]:
    """Deliver every batch of the sources in ascending order; returns those that were new or different."""
    sources = {name: w.table(name) for name in SOURCE_NAMES}
    batches = sorted({b for table in sources.values() for b in batch_numbers(table)})
    return [b for b in batches if target.deliver(b, {name: t.where(F.col("batch_number") == b) for name, t in sources.items()})]

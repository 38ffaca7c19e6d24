"""The warehouse as a graph of lazy DataFrames.

:class:`Warehouse` resolves any table of the four layers by name, building
it from its inputs on first use. Nothing runs until an action, so a report
that needs two columns of one mart compiles to a single plan in which
Catalyst prunes every other column down to the Parquet scan. Tables can be
overridden, for example by tables already written to a layer, which cuts the
lineage when a full build materialises each layer before the next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import intermediate, marts, staging
from dimforge.sources.manifest import MANIFEST, SOURCE_NAMES
from dimforge.sources.raw import read_source

# Tables of each layer, in build order.
LAYERS: dict[str, tuple[str, ...]] = {
    "raw": SOURCE_NAMES,
    "staging": (
        "stg_customers",
        "stg_providers",
        "stg_raw_materials",
        "stg_ingredients",
        "stg_flavours",
        "stg_recipes",
        "stg_sales_transactions",
    ),
    "intermediate": ("int_customers", "int_providers", "int_flavours_scd2", "int_recipes"),
    "marts": (
        "dim_customers",
        "dim_providers",
        "dim_raw_materials",
        "dim_ingredients",
        "dim_flavours",
        "dim_recipes",
        "dim_date",
        "fct_sales_transactions",
        "fct_provider_inventory",
        "fct_recipe_composition",
    ),
}

# How each derived table is built: the model function and the tables it reads.
MODELS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "stg_customers": (staging.stg_customers, ("customers",)),
    "stg_providers": (staging.stg_providers, ("providers",)),
    "stg_raw_materials": (staging.stg_raw_materials, ("raw_materials",)),
    "stg_ingredients": (staging.stg_ingredients, ("ingredients",)),
    "stg_flavours": (staging.stg_flavours, ("flavours",)),
    "stg_recipes": (staging.stg_recipes, ("recipes",)),
    "stg_sales_transactions": (staging.stg_sales_transactions, ("sales_transactions",)),
    "int_customers": (intermediate.int_customers, ("stg_customers",)),
    "int_providers": (intermediate.int_providers, ("stg_providers",)),
    "int_flavours_scd2": (intermediate.int_flavours_scd2, ("stg_flavours",)),
    "int_recipes": (intermediate.int_recipes, ("stg_recipes",)),
    "dim_customers": (marts.dim_customers, ("int_customers",)),
    "dim_providers": (marts.dim_providers, ("int_providers",)),
    "dim_raw_materials": (marts.dim_raw_materials, ("stg_raw_materials",)),
    "dim_ingredients": (marts.dim_ingredients, ("stg_ingredients",)),
    "dim_flavours": (marts.dim_flavours, ("int_flavours_scd2",)),
    "dim_recipes": (marts.dim_recipes, ("int_recipes",)),
    "fct_sales_transactions": (marts.fct_sales_transactions, ("stg_sales_transactions",)),
    "fct_provider_inventory": (marts.fct_provider_inventory, ("stg_ingredients", "int_providers")),
    "fct_recipe_composition": (marts.fct_recipe_composition, ("int_recipes",)),
}

LAYER_OF: dict[str, str] = {t: layer for layer, tables in LAYERS.items() for t in tables}


class Warehouse:
    """Lazily built tables of the warehouse over a set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        *,
        calendar: tuple[dt.date, dt.date] = (marts.CALENDAR_START, marts.CALENDAR_END),
        load_source: Callable[[str], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.calendar = calendar
        self._tables: dict[str, DataFrame] = dict(raw)
        self._load_source = load_source

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Warehouse:
        """A warehouse over the seven sources stored as Parquet in ``source_dir``.

        A source is opened only when a table needs it, so a report touching
        one extract never lists or reads the footers of the others.
        """
        specs = {spec.name: spec for spec in MANIFEST}
        return cls(spark, {}, load_source=lambda name: read_source(spark, specs[name], source_dir))

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """A copy in which ``tables`` replace (or pre-empt) the built ones."""
        other = Warehouse(self.spark, self._tables, calendar=self.calendar, load_source=self._load_source)
        other._tables.update(tables)
        return other

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name in SOURCE_NAMES and self._load_source is not None:
                self._tables[name] = self._load_source(name)
            elif name == "dim_date":
                self._tables[name] = marts.dim_date(self.spark, *self.calendar)
            elif name in MODELS:
                fn, inputs = MODELS[name]
                self._tables[name] = fn(*[self.table(i) for i in inputs])
            else:
                raise KeyError(f"unknown table {name!r}")
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError as exc:
            raise AttributeError(name) from exc

    def layer(self, layer: str) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in LAYERS[layer]}

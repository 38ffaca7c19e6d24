"""The source manifest: which raw extracts the warehouse loads, and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Declared schemas (DDL) of the seven raw extracts, as they arrive. Extract dates are
# text in several spellings and are parsed in staging; integer keys are 64-bit.
RAW_SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id bigint, name string, location_city string, location_country string, "
        "generation_date string, batch_number int"
    ),
    "providers": (
        "provider_id bigint, name string, location_city string, location_country string, "
        "generation_date string, batch_number int"
    ),
    "raw_materials": (
        "raw_material_id bigint, name string, generation_date string, batch_number int"
    ),
    "ingredients": (
        "ingredient_id bigint, name string, chemical_formula string, weight_in_grams double, "
        "cost_per_gram double, provider_id bigint, generation_date string, batch_number int"
    ),
    "flavours": (
        "flavour_id bigint, name string, description string, generation_date string, batch_number int"
    ),
    "recipes": (
        "recipe_id string, raw_material_id bigint, raw_material_ratio double, flavour_id bigint, "
        "flavour_ratio double, ingredient_id bigint, ingredient_ratio double, heat_process string, "
        "yield double, generation_date string, batch_number int"
    ),
    "sales_transactions": (
        "transaction_id bigint, customer_id bigint, flavour_id bigint, quantity_liters bigint, "
        "transaction_date date, transaction_country string, transaction_town string, "
        "postal_code string, amount_dollar double, generation_date string, batch_number int"
    ),
}


@dataclass(frozen=True)
class SourceSpec:
    """One raw extract: its table name, file name inside the source folder and format."""

    name: str
    file: str
    format: str = "parquet"
    # Text that stands for NULL in a CSV file; an empty field by default.
    null_value: str = ""
    # Quoted fields of a CSV file may hold line breaks; such a file is read by one task.
    multi_line: bool = False

    @property
    def schema(self) -> str:
        return RAW_SCHEMAS[self.name]

    def path(self, source_dir: str) -> str:
        return f"{source_dir.rstrip('/')}/{self.file}"


def parquet_manifest() -> tuple[SourceSpec, ...]:
    """The seven sources stored as ``<name>.parquet`` in one folder."""
    return tuple(SourceSpec(name, f"{name}.parquet") for name in RAW_SCHEMAS)


def csv_manifest(null_value: str = "") -> tuple[SourceSpec, ...]:
    """The seven sources delivered as ``<name>.csv`` files (or folders of CSV parts)."""
    return tuple(SourceSpec(name, f"{name}.csv", "csv", null_value) for name in RAW_SCHEMAS)


MANIFEST: tuple[SourceSpec, ...] = parquet_manifest()
SOURCE_NAMES: tuple[str, ...] = tuple(spec.name for spec in MANIFEST)

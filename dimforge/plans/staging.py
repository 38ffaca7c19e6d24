"""Staging layer: typed, trimmed, dates parsed; every raw row kept, nothing merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimforge.operators.standardize import (
    blank_as_null,
    copy,
    parsed_date,
    standardize,
    trimmed,
    upper_trimmed,
)


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customer snapshots with trimmed name, city and country and a parsed extract date."""
    return standardize(
        customers,
        [
            copy("customer_id", dtype="bigint"),
            trimmed("customer_name", "name"),
            trimmed("customer_city", "location_city"),
            trimmed("customer_country", "location_country"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_providers(providers: DataFrame) -> DataFrame:
    """Provider snapshots, shaped like customers with ``provider_`` names."""
    return standardize(
        providers,
        [
            copy("provider_id", dtype="bigint"),
            trimmed("provider_name", "name"),
            trimmed("provider_city", "location_city"),
            trimmed("provider_country", "location_country"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_raw_materials(raw_materials: DataFrame) -> DataFrame:
    """Raw materials with a trimmed name; repeated ids stay."""
    return standardize(
        raw_materials,
        [
            copy("raw_material_id", dtype="bigint"),
            trimmed("raw_material_name", "name"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_ingredients(ingredients: DataFrame) -> DataFrame:
    """Ingredients with trimmed name and formula; the three date spellings become one date."""
    return standardize(
        ingredients,
        [
            copy("ingredient_id", dtype="bigint"),
            trimmed("ingredient_name", "name"),
            trimmed("chemical_formula"),
            copy("weight_in_grams", dtype="double"),
            copy("cost_per_gram", dtype="double"),
            copy("provider_id", dtype="bigint"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_flavours(flavours: DataFrame) -> DataFrame:
    """Flavour catalogue snapshots with trimmed name and description."""
    return standardize(
        flavours,
        [
            copy("flavour_id", dtype="bigint"),
            trimmed("flavour_name", "name"),
            trimmed("flavour_description", "description"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_recipes(recipes: DataFrame) -> DataFrame:
    """Recipe lines: typed keys, blank heat process as NULL, ``yield`` as ``yield_percentage``.

    The recipe id is kept exactly as sent.
    """
    return standardize(
        recipes,
        [
            copy("recipe_id", dtype="string"),
            copy("raw_material_id", dtype="bigint"),
            copy("raw_material_ratio", dtype="double"),
            copy("flavour_id", dtype="bigint"),
            copy("flavour_ratio", dtype="double"),
            copy("ingredient_id", dtype="bigint"),
            copy("ingredient_ratio", dtype="double"),
            blank_as_null("heat_process"),
            copy("yield_percentage", "yield", dtype="double"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )


def stg_sales_transactions(sales: DataFrame) -> DataFrame:
    """Sales lines: upper-cased trimmed country, trimmed town and postal code (zeros kept)."""
    return standardize(
        sales,
        [
            copy("transaction_id", dtype="bigint"),
            copy("customer_id", dtype="bigint"),
            copy("flavour_id", dtype="bigint"),
            copy("quantity_liters", dtype="bigint"),
            parsed_date("transaction_date"),
            upper_trimmed("transaction_country"),
            trimmed("transaction_town"),
            trimmed("postal_code"),
            copy("amount_dollars", "amount_dollar", dtype="double"),
            parsed_date("generation_date"),
            copy("batch_number", dtype="int"),
        ],
    )

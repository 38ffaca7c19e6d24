"""Marts: the star schema of seven dimensions and three facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.calendar import date_dimension, with_periods
from dimforge.operators.lookup import component_shares, enrich, stock_value

# Span of the calendar dimension.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def dim_customers(int_customers: DataFrame) -> DataFrame:
    return int_customers.select("customer_id", "customer_name", "customer_city", "customer_country")


def dim_providers(int_providers: DataFrame) -> DataFrame:
    return int_providers.select("provider_id", "provider_name", "provider_city", "provider_country")


def dim_raw_materials(stg_raw_materials: DataFrame) -> DataFrame:
    """Straight from staging; an id sent in two batches appears twice."""
    return stg_raw_materials.select("raw_material_id", "raw_material_name")


def dim_ingredients(stg_ingredients: DataFrame) -> DataFrame:
    """Ingredients with stock value (weight x unit cost, in cents); orphan provider ids stay."""
    return stg_ingredients.select(
        "ingredient_id",
        "ingredient_name",
        "chemical_formula",
        "weight_in_grams",
        "cost_per_gram",
        stock_value("weight_in_grams", "cost_per_gram").alias("total_ingredient_value"),
        "provider_id",
    )


def dim_flavours(int_flavours_scd2: DataFrame) -> DataFrame:
    return int_flavours_scd2.select(
        "flavour_scd_key",
        "flavour_id",
        "flavour_name",
        "flavour_description",
        "valid_from",
        "valid_to",
        "is_current",
    )


def dim_recipes(int_recipes: DataFrame) -> DataFrame:
    return int_recipes.select("recipe_key", "recipe_id", "heat_process", "yield_percentage", "batch_number")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return date_dimension(spark, start, end)


def fct_sales_transactions(stg_sales_transactions: DataFrame) -> DataFrame:
    """Sales at line grain with the sale's year, quarter and quarter label; no join or filter."""
    base = stg_sales_transactions.select(
        "transaction_id",
        "customer_id",
        "flavour_id",
        "quantity_liters",
        "transaction_date",
        "transaction_country",
        "transaction_town",
        "postal_code",
        "amount_dollars",
    )
    return with_periods(base, "transaction_date", "transaction")


def fct_provider_inventory(stg_ingredients: DataFrame, int_providers: DataFrame) -> DataFrame:
    """Ingredient stock value with the provider's current attributes.

    ``provider_id`` comes from the provider side of the lookup, so it is NULL
    for ingredients whose provider is missing or unknown.
    """
    ingredients = stg_ingredients.select(
        "ingredient_id",
        "ingredient_name",
        "chemical_formula",
        "weight_in_grams",
        "cost_per_gram",
        stock_value("weight_in_grams", "cost_per_gram").alias("total_ingredient_value"),
        F.col("provider_id").alias("__ingredient_provider"),
    )
    joined = enrich(
        ingredients,
        int_providers,
        on="__ingredient_provider",
        dim_key="provider_id",
        columns={
            "provider_id": "provider_id",
            "provider_name": "provider_name",
            "provider_city": "provider_city",
            "provider_country": "provider_country",
        },
    )
    return joined.select(
        "ingredient_id",
        "ingredient_name",
        "chemical_formula",
        "weight_in_grams",
        "cost_per_gram",
        "total_ingredient_value",
        "provider_id",
        "provider_name",
        "provider_city",
        "provider_country",
    )


RECIPE_FACT_COLUMNS = (
    "recipe_key",
    "recipe_id",
    "raw_material_id",
    "raw_material_ratio",
    "flavour_id",
    "flavour_ratio",
    "ingredient_id",
    "ingredient_ratio",
    "total_ratio",
    "raw_material_pct",
    "flavour_pct",
    "ingredient_pct",
    "heat_process",
    "yield_percentage",
    "batch_number",
)


def recipe_rows(int_recipes: DataFrame) -> DataFrame:
    """Recipe fact rows, plus the extract date."""
    shares = component_shares(
        int_recipes,
        ["raw_material_ratio", "flavour_ratio", "ingredient_ratio"],
        "total_ratio",
        ["raw_material_pct", "flavour_pct", "ingredient_pct"],
    )
    return shares.select(*RECIPE_FACT_COLUMNS, "generation_date")


def fct_recipe_composition(int_recipes: DataFrame) -> DataFrame:
    """Recipe lines with each component's share of the ratio total (fractions of 1, 4 places)."""
    return recipe_rows(int_recipes).select(*RECIPE_FACT_COLUMNS)

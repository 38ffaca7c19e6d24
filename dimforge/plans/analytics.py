"""Analyst reports over the star schema.

Each report aggregates the large fact before it meets a dimension, so joins
see one row per key instead of one row per line, and Spark's partial
(map-side) aggregation absorbs hot keys such as a house flavour or a
distributor customer before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.numeric import round_whole, to_cents
from dimforge.operators.asof import as_of_join
from dimforge.operators.scd2 import current_rows, snapshot_diff
from dimforge.plans.marts import CALENDAR_END, CALENDAR_START


def _dollars(cents: str) -> F.Column:
    return (F.col(cents) / F.lit(100.0)).cast("double")


def top_customers_by_sales(fct_sales: DataFrame, dim_customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customer names with the largest total sales.

    Sales are summed exactly in cents per customer id, matched to the
    customer dimension (unmatched sales drop out) and summed again per name,
    so namesakes merge. Ties go to the smaller name, NULL last.
    """
    per_customer = fct_sales.groupBy("customer_id").agg(F.sum(to_cents("amount_dollars")).alias("cents"))
    named = per_customer.join(dim_customers.select("customer_id", "customer_name"), "customer_id", "inner")
    per_name = named.groupBy("customer_name").agg(F.sum("cents").alias("cents"))
    top = per_name.orderBy(F.desc_nulls_last("cents"), F.asc_nulls_last("customer_name")).limit(n)
    return top.select("customer_name", _dollars("cents").alias("total_sales"))


def inventory_value_by_country(fct_provider_inventory: DataFrame) -> DataFrame:
    """Stock value per provider country, largest first; unmatched ingredients form the NULL group."""
    per_country = fct_provider_inventory.groupBy("provider_country").agg(
        F.sum(to_cents("total_ingredient_value")).alias("cents")
    )
    return per_country.select("provider_country", _dollars("cents").alias("total_value")).orderBy(
        F.desc_nulls_last("total_value"), F.asc_nulls_last("provider_country")
    )


def flavour_versions(dim_flavours: DataFrame, flavour_id: int = 7) -> DataFrame:
    """Every version of one flavour, oldest first (NULL start dates last).

    Versions starting on the same day (repeated source keys) follow in a
    fixed order: by end date, description, name and current flag.
    """
    return (
        dim_flavours.where(F.col("flavour_id") == F.lit(flavour_id))
        .select("flavour_name", "flavour_description", "valid_from", "valid_to", "is_current")
        .orderBy(
            F.asc_nulls_last("valid_from"),
            F.asc_nulls_last("valid_to"),
            F.asc_nulls_last("flavour_description"),
            F.asc_nulls_last("flavour_name"),
            F.asc_nulls_last("is_current"),
        )
    )


def sales_cube_by_quarter(fct_sales: DataFrame) -> DataFrame:
    """Lines, litres and exact amount per (country, quarter label)."""
    return fct_sales.groupBy("transaction_country", "transaction_year_quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_liters").cast("bigint").alias("liters"),
        (F.sum(to_cents("amount_dollars")) / F.lit(100.0)).cast("double").alias("amount"),
    )


def current_attribute(dim_flavours: DataFrame, attribute: str) -> DataFrame:
    """One row per flavour with a current version: the smallest current value of ``attribute``."""
    return current_rows(dim_flavours).groupBy("flavour_id").agg(F.min(attribute).alias(attribute))


def top_flavours_by_liters(fct_sales: DataFrame, dim_flavours: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` flavours with the most litres sold, with their current name.

    The top ids are found first (a distributed top-k); only their versions
    are then looked up, through a broadcast of at most ``n`` ids.
    """
    per_flavour = (
        fct_sales.where(F.col("flavour_id").isNotNull())
        .groupBy("flavour_id")
        .agg(F.sum("quantity_liters").cast("bigint").alias("liters"))
    )
    top = per_flavour.orderBy(F.desc_nulls_last("liters"), F.asc("flavour_id")).limit(n)
    wanted = current_rows(dim_flavours).join(F.broadcast(top.select("flavour_id")), "flavour_id", "left_semi")
    names = wanted.groupBy("flavour_id").agg(F.min("flavour_name").alias("flavour_name"))
    return top.join(names, "flavour_id", "left").select("flavour_id", "flavour_name", "liters")


def flavour_usage_in_recipes(fct_recipe: DataFrame, dim_flavours: DataFrame) -> DataFrame:
    """Recipe rows, distinct recipes and mean flavour share per flavour, with its current description.

    The first aggregation groups by (flavour, recipe), which spreads a hot
    flavour over many reducers and yields the distinct recipe count without
    a separate distinct pass; the second collapses to one row per flavour.
    The description lookup holds one row per flavour, so counts never multiply.
    """
    # Shares are 4-decimal values: summing them as whole ten-thousandths is
    # exact, so the mean does not depend on the order partitions arrive in.
    pct_units = round_whole(F.col("flavour_pct") * F.lit(10_000.0)).cast("bigint")
    per_recipe = fct_recipe.groupBy("flavour_id", "recipe_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(pct_units).alias("pct_units"),
        F.count("flavour_pct").alias("pct_n"),
    )
    per_flavour = per_recipe.groupBy("flavour_id").agg(
        F.sum("rows").cast("bigint").alias("recipe_rows"),
        F.count("recipe_id").cast("bigint").alias("distinct_recipes"),
        (F.try_divide(F.sum("pct_units").cast("double"), F.sum("pct_n").cast("double")) / F.lit(10_000.0))
        .cast("double")
        .alias("avg_flavour_pct"),
    )
    descriptions = current_attribute(dim_flavours, "flavour_description")
    return per_flavour.join(descriptions, "flavour_id", "left").select(
        "flavour_id", "flavour_description", "recipe_rows", "distinct_recipes", "avg_flavour_pct"
    )


def sales_with_flavour_version(fct_sales: DataFrame, dim_flavours: DataFrame) -> DataFrame:
    """Each sale with the flavour version valid on its transaction date (point-in-time join)."""
    sales = fct_sales.select("transaction_id", "flavour_id", "transaction_date")
    versions = dim_flavours.select("flavour_id", "valid_from", "valid_to", "flavour_scd_key", "flavour_description")
    joined = as_of_join(
        sales, versions, key="flavour_id", at="transaction_date", columns=["flavour_scd_key", "flavour_description"]
    )
    return joined.select("transaction_id", "flavour_id", "transaction_date", "flavour_scd_key", "flavour_description")


def ratio_violations(fct_recipe: DataFrame, low: float = 0.99, high: float = 1.01) -> DataFrame:
    """Recipe lines whose ratio total lies outside [low, high]; NULL totals are not listed."""
    t = F.col("total_ratio")
    return fct_recipe.where((t < F.lit(low)) | (t > F.lit(high))).select(
        "recipe_key",
        "recipe_id",
        "batch_number",
        "raw_material_ratio",
        "flavour_ratio",
        "ingredient_ratio",
        "total_ratio",
    )


def orphan_ingredients_in_recipes(fct_recipe: DataFrame, dim_ingredients: DataFrame) -> DataFrame:
    """Recipe rows and distinct recipes per ingredient id missing from the ingredient dimension.

    Lines are aggregated per (ingredient, recipe) and then per ingredient
    before the anti-join, which therefore moves one row per distinct id.
    A NULL id is its own group and never matches.
    """
    per_recipe = fct_recipe.groupBy("ingredient_id", "recipe_id").agg(F.count(F.lit(1)).alias("rows"))
    per_ingredient = per_recipe.groupBy("ingredient_id").agg(
        F.sum("rows").cast("bigint").alias("recipe_rows"),
        F.count("recipe_id").cast("bigint").alias("distinct_recipes"),
    )
    known = dim_ingredients.select(F.col("ingredient_id").alias("__known"))
    return per_ingredient.join(known, per_ingredient["ingredient_id"] == known["__known"], "left_anti")


def ingredients_missing_provider(dim_ingredients: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Ingredient rows whose provider id is NULL or names no provider."""
    known = dim_providers.select(F.col("provider_id").alias("__known"))
    orphans = dim_ingredients.join(known, dim_ingredients["provider_id"] == known["__known"], "left_anti")
    return orphans.select("ingredient_id", "ingredient_name", "provider_id")


def sales_off_calendar(
    stg_sales: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Sales lines with no date or a date outside the calendar dimension's span."""
    d = F.col("transaction_date")
    return stg_sales.where(d.isNull() | (d < F.lit(start)) | (d > F.lit(end))).select(
        "transaction_id", "transaction_date", "batch_number", "amount_dollars"
    )


def current_flavour_versions(dim_flavours: DataFrame) -> DataFrame:
    """The flavour versions in force now."""
    return current_rows(dim_flavours).select(
        "flavour_scd_key", "flavour_id", "flavour_name", "flavour_description", "valid_from"
    )


def flavour_change_stats(int_flavours_scd2: DataFrame) -> DataFrame:
    """Distinct flavours with a closed version (changed) and distinct flavours in the history.

    One shuffle on flavour_id collapses each flavour to one row; the counts
    then run over that.
    """
    per_flavour = (
        int_flavours_scd2.where(F.col("flavour_id").isNotNull())
        .groupBy("flavour_id")
        .agg(F.bool_or(~F.col("is_current")).alias("has_closed"))
    )
    return per_flavour.agg(
        F.count_if(F.col("has_closed")).cast("bigint").alias("changed"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def provider_snapshot_changes(stg_providers: DataFrame) -> DataFrame:
    """Batch-1 against batch-2 provider snapshots, with a changed flag per attribute."""
    b1 = stg_providers.where(F.col("batch_number") == 1)
    b2 = stg_providers.where(F.col("batch_number") == 2)
    diff = snapshot_diff(b1, b2, "provider_id", ["provider_name", "provider_city", "provider_country"])
    return diff.select(
        "provider_id",
        F.col("provider_country_1").alias("country_1"),
        F.col("provider_country_2").alias("country_2"),
        F.col("provider_city_1").alias("city_1"),
        F.col("provider_city_2").alias("city_2"),
        F.col("provider_name_changed").alias("name_changed"),
        F.col("provider_city_changed").alias("city_changed"),
        F.col("provider_country_changed").alias("country_changed"),
        "any_changed",
    )

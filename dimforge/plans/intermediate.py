"""Intermediate layer: latest records, flavour description history and keyed recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.keys import surrogate_key
from dimforge.operators.dedup import latest_per_key, newest_first
from dimforge.operators.lookup import row_total
from dimforge.operators.scd2 import two_snapshot_versions

CUSTOMER_ATTRIBUTES = ("customer_name", "customer_city", "customer_country")
PROVIDER_ATTRIBUTES = ("provider_name", "provider_city", "provider_country")
RATIOS = ("raw_material_ratio", "flavour_ratio", "ingredient_ratio")


def int_customers(stg_customers: DataFrame) -> DataFrame:
    """Each customer's newest record: highest batch, then latest date, then smallest text.

    The order is total over the output columns, so the winner does not depend
    on how the input is ordered or partitioned.
    """
    order = newest_first("batch_number", "generation_date", CUSTOMER_ATTRIBUTES)
    latest = latest_per_key(stg_customers, ["customer_id"], order)
    return latest.select("customer_id", *CUSTOMER_ATTRIBUTES)


def int_providers(stg_providers: DataFrame) -> DataFrame:
    """Each provider's newest record; batch 2 beats batch 1 whatever the file order or date."""
    order = newest_first("batch_number", "generation_date", PROVIDER_ATTRIBUTES)
    latest = latest_per_key(stg_providers, ["provider_id"], order)
    return latest.select("provider_id", *PROVIDER_ATTRIBUTES)


def int_flavours_scd2(stg_flavours: DataFrame) -> DataFrame:
    """Description history of flavours between catalogue batches 1 and 2.

    A flavour whose two descriptions are present and differ gets a closed
    batch-1 version and a current batch-2 version; any other flavour in both
    batches gets one current batch-1 version. The batch-1 name is kept on
    every version. The version key hashes id, valid_from and source batch.
    """
    b1 = stg_flavours.where(F.col("batch_number") == 1)
    b2 = stg_flavours.where(F.col("batch_number") == 2)
    versions = two_snapshot_versions(
        b1,
        b2,
        key="flavour_id",
        tracked="flavour_description",
        effective="generation_date",
        carried=["flavour_name"],
    )
    return versions.select(
        surrogate_key("flavour_id", "valid_from", "source_batch_number").alias("flavour_scd_key"),
        "flavour_id",
        "flavour_name",
        "flavour_description",
        "valid_from",
        "valid_to",
        "is_current",
        "source_batch_number",
    )


def int_recipes(stg_recipes: DataFrame) -> DataFrame:
    """Every recipe line with a hashed recipe-and-batch key and the total of its three ratios."""
    return stg_recipes.select(
        surrogate_key("recipe_id", "batch_number").alias("recipe_key"),
        "recipe_id",
        "raw_material_id",
        "raw_material_ratio",
        "flavour_id",
        "flavour_ratio",
        "ingredient_id",
        "ingredient_ratio",
        row_total(RATIOS).alias("total_ratio"),
        "heat_process",
        "yield_percentage",
        "generation_date",
        "batch_number",
    )

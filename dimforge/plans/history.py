"""Type 2 history over every extract batch (not only the first two)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.keys import surrogate_key
from dimforge.operators.dedup import newest_first
from dimforge.operators.scd2 import history_versions


def flavour_history_all_batches(stg_flavours: DataFrame) -> DataFrame:
    """Flavour description versions across all batches; flavours seen in one batch are kept.

    Per (flavour, batch) the row with the latest date (NULL last), then the
    smallest description and name (NULL last) stands for the batch. A change to or
    from NULL opens a version.
    """
    versions = history_versions(
        stg_flavours,
        key="flavour_id",
        batch="batch_number",
        tracked=["flavour_description"],
        effective="generation_date",
        carried=["flavour_name"],
        pick_order=[
            F.col("generation_date").desc_nulls_last(),
            F.col("flavour_description").asc_nulls_last(),
            F.col("flavour_name").asc_nulls_last(),
        ],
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


def customer_location_history(stg_customers: DataFrame) -> DataFrame:
    """Customer location (city, country) versions across all batches; name changes alone open none."""
    pick = newest_first("batch_number", "generation_date", ["customer_name", "customer_city", "customer_country"])[1:]
    versions = history_versions(
        stg_customers,
        key="customer_id",
        batch="batch_number",
        tracked=["customer_city", "customer_country"],
        effective="generation_date",
        carried=["customer_name"],
        pick_order=pick,
    )
    return versions.select(
        "customer_id",
        "customer_name",
        "customer_city",
        "customer_country",
        "valid_from",
        "valid_to",
        "is_current",
        "source_batch_number",
    )

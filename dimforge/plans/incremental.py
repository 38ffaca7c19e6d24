"""Dimension and fact maintenance by merging each extract batch into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.dedup import newest_first
from dimforge.operators.merge import SnapshotTable, apply_batches
from dimforge.operators.calendar import with_periods
from dimforge.plans import staging

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_city", "customer_country")
SALES_FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "flavour_id",
    "quantity_liters",
    "transaction_date",
    "transaction_country",
    "transaction_town",
    "postal_code",
    "amount_dollars",
    "transaction_year",
    "transaction_quarter",
    "transaction_year_quarter",
)


def customer_merge_order():
    return newest_first("batch_number", "generation_date", ["customer_name", "customer_city", "customer_country"])


def sales_merge_order():
    """Highest batch, latest extract date, largest amount, then smallest remaining fact columns; NULL last."""
    rest = [c for c in SALES_FACT_COLUMNS if c not in ("transaction_id", "amount_dollars")]
    return [
        F.col("batch_number").desc_nulls_last(),
        F.col("generation_date").desc_nulls_last(),
        F.col("amount_dollars").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def customer_rows(customers: DataFrame) -> DataFrame:
    """Standardised customer rows with the columns the merge ranks on."""
    return staging.stg_customers(customers)


def sales_rows(sales: DataFrame) -> DataFrame:
    """Standardised sales fact rows, plus the extract date and batch the merge ranks on."""
    stg = staging.stg_sales_transactions(sales)
    base = stg.select(*SALES_FACT_COLUMNS[:9], "generation_date", "batch_number")
    return with_periods(base, "transaction_date", "transaction")


def upsert_customers(table: SnapshotTable, customers: DataFrame) -> list[int]:
    """Merge every customer batch with new or better rows into the stored dimension."""
    return apply_batches(table, customer_rows(customers), ["customer_id"], customer_merge_order())


def upsert_sales(table: SnapshotTable, sales: DataFrame) -> list[int]:
    """Merge every sales batch with new or better rows into the stored fact."""
    return apply_batches(table, sales_rows(sales), ["transaction_id"], sales_merge_order())


def stored_customers(table: SnapshotTable) -> DataFrame:
    return table.read().select(*CUSTOMER_COLUMNS)


def stored_sales(table: SnapshotTable) -> DataFrame:
    return table.read().select(*SALES_FACT_COLUMNS)

"""Keep the newest whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(
    batch_col: str, date_col: str, tie_breakers: Sequence[str] = ()
) -> list[Column]:
    """Order: highest batch, then latest date (NULL last), then smallest tie-breakers (NULL last)."""
    return [
        F.col(batch_col).desc_nulls_last(),
        F.col(date_col).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_breakers],
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row of each key under ``order_by``.

    Written as ``row_number() = 1`` so Spark plans a window group limit: each
    task keeps only its best row per key before the shuffle, which bounds the
    data a hot key sends to one reducer. Give ``order_by`` a total order
    (ending in every remaining column) when the result must not depend on
    partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")

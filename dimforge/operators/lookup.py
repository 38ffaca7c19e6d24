"""Lookups and derived measures: dimension enrichment, component shares, stock value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.numeric import round_half_away


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Mapping[str, str],
    *,
    dim_key: str | None = None,
) -> DataFrame:
    """Attach dimension attributes with a left join; unmatched rows keep NULLs.

    ``columns`` maps dimension columns to output names. The dimension must
    hold one row per key, so the lookup never multiplies rows. Spark picks the
    join strategy: a broadcast when the dimension is measured to be small
    (statically or from runtime shuffle statistics), a sort-merge join
    otherwise. There, rows with a NULL key, which match nothing, are spread
    over all tasks by a hash of the row instead of meeting in one.
    """
    key = dim_key or on
    right = dim.select(F.col(key).alias("__lookup_key"), *[F.col(c).alias(a) for c, a in columns.items()])
    right = right.withColumn("__lookup_part", F.lit(0))
    part = F.when(df[on].isNull(), F.xxhash64(*[df[c] for c in df.columns])).otherwise(F.lit(0))
    joined = df.join(right, (df[on] == right["__lookup_key"]) & (part == right["__lookup_part"]), "left")
    return joined.drop("__lookup_key", "__lookup_part")


def component_shares(
    df: DataFrame,
    components: Sequence[str],
    total: str,
    share_names: Sequence[str],
    scale: int = 4,
) -> DataFrame:
    """Each component divided by ``total``, rounded half away from zero to ``scale`` places.

    A share is NULL when the total is NULL or zero.
    """
    return df.withColumns(
        {
            name: round_half_away(F.try_divide(F.col(c), F.col(total)), scale)
            for c, name in zip(components, share_names, strict=True)
        }
    )


def row_total(components: Sequence[str]):
    """Sum of components left to right in double arithmetic; NULL if any is NULL."""
    total = F.col(components[0])
    for c in components[1:]:
        total = total + F.col(c)
    return total


def stock_value(quantity: str, unit_cost: str, scale: int = 2):
    """Quantity times unit cost, rounded half away from zero to ``scale`` places."""
    return round_half_away(F.col(quantity) * F.col(unit_cost), scale)

"""Type 2 slowly changing dimensions: snapshot diffs, version building and current views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.dedup import latest_per_key


def changed(old: Column, new: Column, *, null_safe: bool = False) -> Column:
    """Whether a tracked value changed between two snapshots.

    By default a NULL on either side counts as unchanged; with ``null_safe``
    NULL is compared as a value, so a change to or from NULL counts.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    key: str,
    tracked: Sequence[str],
    *,
    old_suffix: str = "_1",
    new_suffix: str = "_2",
    null_safe: bool = False,
) -> DataFrame:
    """Pair every old row with every new row of the same key and flag changed columns.

    Keys present in only one snapshot give no row; keys repeated within a
    snapshot multiply. Output: ``key``, each tracked column twice (suffixed),
    ``<col>_changed`` per tracked column and ``any_changed``.
    """
    o = old.select(key, *[F.col(c).alias(c + old_suffix) for c in tracked])
    n = new.select(key, *[F.col(c).alias(c + new_suffix) for c in tracked])
    pairs = o.join(n, key, "inner")
    flags = {
        f"{c}_changed": changed(F.col(c + old_suffix), F.col(c + new_suffix), null_safe=null_safe)
        for c in tracked
    }
    any_changed = F.lit(False)
    for flag in flags.values():
        any_changed = any_changed | flag
    return pairs.withColumns(flags).withColumn("any_changed", any_changed)


def two_snapshot_versions(
    old: DataFrame,
    new: DataFrame,
    key: str,
    tracked: str,
    effective: str,
    carried: Sequence[str] = (),
    *,
    old_batch: int = 1,
    new_batch: int = 2,
    null_safe: bool = False,
    keep_unmatched: bool = False,
) -> DataFrame:
    """SCD2 versions from an old and a new snapshot of a dimension.

    Each old row pairs with each new row of its key. A pair whose tracked
    values are both present and differ gives a closed old version
    ``[d_old, d_new)`` and an open new version from ``d_new``; any other pair
    gives one open old version from ``d_old``. Columns in ``carried`` always
    come from the old row. All versions of a pair come out of one projection
    (an ``inline`` of one or two structs), so the pair is computed once.

    Opt-in variations: ``null_safe`` counts a change to or from NULL as a
    change; ``keep_unmatched`` keeps keys found in one snapshot only, as one
    open version from that snapshot (carried columns from that row).

    Output: key, carried columns, tracked, valid_from, valid_to, is_current,
    source_batch_number.
    """
    o = old.select(
        key,
        *[F.col(c).alias(f"__old_{c}") for c in carried],
        F.col(tracked).alias("__old_value"),
        F.col(effective).alias("__old_from"),
        F.lit(True).alias("__in_old"),
    )
    n = new.select(
        key,
        *[F.col(c).alias(f"__new_{c}") for c in carried],
        F.col(tracked).alias("__new_value"),
        F.col(effective).alias("__new_from"),
        F.lit(True).alias("__in_new"),
    )
    pairs = o.join(n, key, "full" if keep_unmatched else "inner")

    def version(value: str, valid_from: str, valid_to: Column, current: bool, batch: int) -> Column:
        return F.struct(
            F.col(value).alias(tracked),
            F.col(valid_from).alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
            F.lit(current).alias("is_current"),
            F.lit(batch).cast("int").alias("source_batch_number"),
        )

    in_old = F.col("__in_old").isNotNull()
    in_new = F.col("__in_new").isNotNull()
    is_change = in_old & in_new & changed(F.col("__old_value"), F.col("__new_value"), null_safe=null_safe)
    old_open = F.array(version("__old_value", "__old_from", F.lit(None), True, old_batch))
    versions = (
        F.when(
            is_change,
            F.array(
                version("__old_value", "__old_from", F.col("__new_from"), False, old_batch),
                version("__new_value", "__new_from", F.lit(None), True, new_batch),
            ),
        )
        .when(in_old, old_open)
        .otherwise(F.array(version("__new_value", "__new_from", F.lit(None), True, new_batch)))
    )
    return pairs.select(
        key,
        *[F.when(in_old, F.col(f"__old_{c}")).otherwise(F.col(f"__new_{c}")).alias(c) for c in carried],
        F.inline(versions),
    )


def history_versions(
    df: DataFrame,
    key: str,
    batch: str,
    tracked: Sequence[str],
    effective: str,
    carried: Sequence[str] = (),
    *,
    pick_order: Sequence[Column] = (),
) -> DataFrame:
    """SCD2 versions over any number of batches.

    Each (key, batch) first keeps one row, the first under ``pick_order``.
    Ordered by batch, a key's first row opens a version, and a later row opens
    a new one when any tracked value differs from the previous row's (NULL
    compared as a value); the previous row always carries the open version's
    values. ``valid_to`` is the next version's ``valid_from`` and only the last
    version is current. Both windows are partitioned by key, and after the first
    step a key holds at most one row per batch.

    Output: key, carried columns, tracked columns, valid_from, valid_to,
    is_current, source_batch_number.
    """
    one_per_batch = latest_per_key(df, [key, batch], list(pick_order) or [F.col(effective).desc_nulls_last()])
    by_batch = Window.partitionBy(key).orderBy(F.col(batch).asc())
    opens = F.lit(False)
    for c in tracked:
        opens = opens | ~F.col(c).eqNullSafe(F.lag(c).over(by_batch))
    first = F.lag(batch).over(by_batch).isNull()
    marked = one_per_batch.withColumn("__opens", first | opens).where("__opens")
    next_from = F.lead(effective).over(by_batch)
    is_last = F.lead(batch).over(by_batch).isNull()
    return marked.select(
        key,
        *carried,
        *tracked,
        F.col(effective).alias("valid_from"),
        next_from.alias("valid_to"),
        is_last.alias("is_current"),
        F.col(batch).cast("int").alias("source_batch_number"),
    )


def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """The versions in force now: rows whose current flag is true."""
    return dim.where(F.col(flag))

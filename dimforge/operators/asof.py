"""Point-in-time join of facts to the dimension version valid on the fact's date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key holding at least this share of all fact rows is treated as hot.
HOT_SHARE = 0.01


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE, partitions: int | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows of ``facts``, and the pieces to split each into.

    A key gets twice its share of the shuffle's partitions, so a piece is no larger
    than half a partition at any size of table.

    Counting is a partial (map-side) aggregation, so the hot key itself is
    collapsed before the shuffle. At most ``1 / share`` keys can qualify, which
    bounds the result's size whatever the data.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    partitions = partitions or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.greatest(F.lit(2), F.ceil(F.col("__rows") * F.lit(2 * partitions) / total)).cast("int")
    return counts.where(F.col("__rows") >= total * F.lit(share)).select(key, pieces.alias("__pieces"))


def _row_salt(facts: DataFrame, buckets: Column) -> Column:
    """A salt from a hash of the row's own values: the same on every retry of a task."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), buckets).cast("int")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    columns: Sequence[str],
    *,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    salted: bool = True,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """Pair each fact with every version of its key valid on the fact's date.

    A version is valid on day ``t`` when ``valid_from <= t`` and either
    ``t < valid_to`` or ``valid_to`` is NULL. A fact with no valid version
    (including a NULL key or date) is kept once with NULL version columns;
    overlapping versions give one row each.

    The join is an equi-join on ``key`` with the validity interval as a
    residual condition. Keys that hold at least ``hot_share`` of the facts
    are salted: their fact rows are spread over several join keys and only
    their versions are copied to each, so no single task receives a hot key's
    rows. Rows with a NULL key, which match nothing, are spread likewise.
    Other keys join on salt 0. ``salted=False`` turns salting off.
    """
    v = versions.select(
        F.col(key).alias("__v_key"),
        F.col(valid_from).alias("__v_from"),
        F.col(valid_to).alias("__v_to"),
        *columns,
    )
    t = F.col(at)
    if not salted:
        cond = (facts[key] == v["__v_key"]) & (v["__v_from"] <= t) & (v["__v_to"].isNull() | (t < v["__v_to"]))
        return facts.join(v, cond, "left").drop("__v_key", "__v_from", "__v_to")

    hot = F.broadcast(hot_keys(facts, key, hot_share).withColumnRenamed(key, "__hot_key"))
    tagged = facts.join(hot, facts[key] == hot["__hot_key"], "left").drop("__hot_key")
    salted_facts = tagged.withColumn(
        "__salt",
        F.when(F.col("__pieces").isNotNull(), _row_salt(facts, F.col("__pieces")))
        .when(F.col(key).isNull(), _row_salt(facts, F.lit(1 << 30)))
        .otherwise(F.lit(0)),
    ).drop("__pieces")

    v_tagged = v.join(hot, v["__v_key"] == hot["__hot_key"], "left").drop("__hot_key")
    copies = F.when(F.col("__pieces").isNotNull(), F.sequence(F.lit(0), F.col("__pieces") - 1)).otherwise(F.array(F.lit(0)))
    salted_versions = v_tagged.withColumn("__v_salt", F.explode(copies)).drop("__pieces")

    cond = (
        (salted_facts[key] == salted_versions["__v_key"])
        & (salted_facts["__salt"] == salted_versions["__v_salt"])
        & (salted_versions["__v_from"] <= t)
        & (salted_versions["__v_to"].isNull() | (t < salted_versions["__v_to"]))
    )
    joined = salted_facts.join(salted_versions, cond, "left")
    return joined.drop("__v_key", "__v_from", "__v_to", "__salt", "__v_salt")

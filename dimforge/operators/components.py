"""Connected components of a link table, by alternating star contractions.

Each pass rewires every node to the smallest node it can see, first across its
larger neighbours and then across its smaller ones. The links of a component end
as a star around its smallest node. Both steps are joins and minima over links,
so no component ever has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.sources.workspace import work_dir


def _stored(links: DataFrame) -> DataFrame:
    """Cut the lineage: the next pass, or a retry after a lost executor, starts from these files."""
    path = work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _towards_larger(links: DataFrame) -> DataFrame:
    """Links (a > b): every larger neighbour of a node moves to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Links (a > b): a node and its smaller neighbours all move to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat_ws(":", "a", "b")))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked node to the smallest node it is connected with.

    Returns (node, component) for every node that is not itself the smallest of
    its component; nodes without links don't appear. Links may repeat, point
    either way or join a node with itself.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    now = _stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    )
    state = _state(now)
    while state[0]:
        now = _stored(_towards_smaller(_towards_larger(now)))
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))

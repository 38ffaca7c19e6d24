"""Put records into weighted shards by rendezvous hashing of their keys.

Each shard bids for a record with -weight / ln(u), where u is a uniform number hashed
from the key and the shard's number; the highest bid wins. Shards win in proportion to
their weights, and a further shard only takes the records for which it bids highest:
nothing moves between the shards that were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.tables import stored


def shard_of(key: Column, weights: Sequence[float], seed: int = 7) -> Column:
    """The winning shard (0, 1, ...) of a key among shards of the given weights."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights need a positive number and no negative one")

    def bid(i: int) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(i), key), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((F.lit(-float(weights[i])) / F.ln(u)).alias("bid"), F.lit(i).alias("shard"))

    bids = [bid(i) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], seed: int = 7) -> DataFrame:
    """Shard, place in the shard, and the shard after one more is added, for each row.

    Returns doc_id, size (bytes of the text and one for its end), text_crc32, shard, slot
    (0, 1, ... without gaps in each shard) and grown_shard (with one more shard of mean
    weight). Null and empty texts have size 1 and crc32 0. Rows with equal doc_id share a
    shard; rows without doc_id are spread by their text's checksum and size.
    Other columns of docs are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat_ws(":", F.lit("text"), "text_crc32", "size"))
    grown = [*weights, sum(weights) / len(weights)]
    lots = max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = stored(
        rows.select(
            "*",
            shard_of(key, weights, seed).alias("shard"),
            shard_of(key, grown, seed).alias("grown_shard"),
            F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(lots)).cast("int").alias("lot"),
        ),
        "shards",
    )
    # A shard is numbered lot by lot: one row per shard and lot gives each lot its first slot.
    held = rows.groupBy("shard", "lot").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("shard", "lot", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(first), ["shard", "lot"])  # at most shards x lots rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, seed: int = 7) -> None:
    """Write whole rows to one folder per shard (path/shard=0, ...).

    A column of docs named shard is replaced. Each shard gets as many files as tasks hold
    rows for it; rows without doc_id are spread by their text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.coalesce("text", F.lit(""))))
    docs.withColumn("shard", shard_of(key, weights, seed)).write.partitionBy("shard").parquet(path)

"""Sizing shuffles from the volume of the sources.

Adaptive execution merges small shuffle partitions but cannot split a
shuffle that was planned with too few: at 100 TB the default of 200
partitions would give reducers hundreds of gigabytes each. The helpers here
measure the extracts' bytes and plan the shuffle partition count so each
reducer receives about ``target_bytes``, leaving adaptive execution to merge
the partitions of smaller stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dimforge.sources.manifest import MANIFEST, SourceSpec

MB = 1024 * 1024


def source_bytes(spark: SparkSession, source_dir: str, manifest: Iterable[SourceSpec] = MANIFEST) -> int:
    """Total size on storage of the manifest's files (single files or folders of parts).

    Uses the ``binaryFile`` source with only its ``length`` column selected,
    so file contents are never read -- only the listing.
    """
    listings = []
    for spec in manifest:
        try:
            listings.append(
                spark.read.format("binaryFile").option("recursiveFileLookup", True).load(spec.path(source_dir))
            )
        except AnalysisException:
            continue  # a missing source adds nothing
    if not listings:
        return 0
    listing = listings[0]
    for more in listings[1:]:
        listing = listing.unionByName(more)
    total = listing.agg(F.sum("length")).collect()[0][0]
    return int(total or 0)


def plan_shuffle_partitions(
    total_bytes: int,
    *,
    target_bytes: int = 256 * MB,
    expansion: float = 2.0,
    minimum: int = 8,
) -> int:
    """Partitions so that ``total_bytes * expansion`` (decoded, in shuffle) splits into ``target_bytes`` pieces."""
    wanted = math.ceil(total_bytes * expansion / target_bytes)
    return max(minimum, wanted)


def size_shuffles(
    spark: SparkSession,
    source_dir: str,
    *,
    manifest: Iterable[SourceSpec] = MANIFEST,
    target_bytes: int = 256 * MB,
    expansion: float = 2.0,
    minimum: int | None = None,
) -> int:
    """Set the session's shuffle partitions (and the advisory size AQE merges towards) for these sources."""
    floor = minimum if minimum is not None else spark.sparkContext.defaultParallelism
    n = plan_shuffle_partitions(
        source_bytes(spark, source_dir, manifest), target_bytes=target_bytes, expansion=expansion, minimum=floor
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes // 2))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return n

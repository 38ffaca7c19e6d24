"""The event stream of the ordering site: views, clicks, purchases and others, as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """All events landed so far."""
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{folder.rstrip('/')}/events.parquet")


def event_stream(spark: SparkSession, folder: str, *, name_glob: str = "events*", files_per_batch: int = 1000) -> DataFrame:
    """Events as a stream of the files that land in a folder; each file is read once, in any order."""
    reader = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name_glob}")

"""Sessions and purchase credits, kept current from a stream of events that may come late.

Neither holds anything in streaming state. A micro-batch is merged into stored results
right away, and only the sessions or purchases that its events touch are computed again,
so an event counts however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimforge.operators.amended import LIVE, AmendedTable

GAP, CREDIT_DAYS = "INTERVAL 30 MINUTES", 7
SESSION_EVENTS = "user_id bigint, ts timestamp_ntz, event_id bigint, purchase boolean"
SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, purchases bigint"
CREDIT_EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, value double, mark1 bigint, mark2 bigint"
CREDITS = (
    "purchase_id bigint, view_id bigint, user_id bigint, purchase_ts timestamp_ntz, view_ts timestamp_ntz, credit double, mark1 bigint, mark2 bigint"
)


def sessions_table(spark: SparkSession, root: str) -> AmendedTable:
    return AmendedTable(spark, root, ("user_id", "session_start"), SESSION_EVENTS, SESSIONS)


def credits_table(spark: SparkSession, root: str) -> AmendedTable:
    return AmendedTable(spark, root, ("mark1", "mark2"), CREDIT_EVENTS, CREDITS)


def _between(rows: DataFrame, first: str, last: str, margin: str) -> Callable[[str, str], str]:
    """A condition that keeps what may touch the rows' time range; it reaches the Parquet scan."""
    low, high = rows.agg(F.expr(f"cast(min({first}) - {margin} as string)"), F.expr(f"cast(max({last}) + {margin} as string)")).first()
    if low is None:
        return lambda start, end: "false"
    return lambda start, end: f"{end} >= timestamp_ntz'{low}' and {start} <= timestamp_ntz'{high}'"


def merged_spans(spans: DataFrame) -> DataFrame:
    """Number each user's spans (session_start, session_end) so that those at most a gap apart share an island."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reached + F.expr(GAP), F.lit(True)).cast("int")
    return spans.withColumn("__opens", opens).withColumn("island", F.sum("__opens").over(order)).drop("__opens")


def take_session_events(table: AmendedTable, batch: DataFrame, number: int) -> None:
    """Merge a micro-batch into the sessions.

    Events less than half an hour apart always share a session, so a user's events are
    first reduced to one span for each half hour. Spans and the stored sessions around them
    are merged into islands; only islands with new events are counted again.
    """

    def changed(new: DataFrame) -> DataFrame:
        spans = new.groupBy("user_id", F.window("ts", "30 minutes")["start"].alias("half_hour"))
        spans = spans.agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end")).drop("half_hour").withColumn("old", F.lit(False))
        near = table.read().where(_between(new, "ts", "ts", GAP)("session_start", "session_end"))
        both = merged_spans(spans.unionByName(near.select("user_id", "session_start", "session_end", F.lit(True).alias("old"))))
        island = Window.partitionBy("user_id", "island")
        both = both.withColumn("first", F.min("session_start").over(island)).withColumn("touched", F.min("old").over(island))
        both = both.withColumn("last", F.max("session_end").over(island)).where("not touched")
        gone = both.where("old and session_start != first").select("user_id", "session_start")
        islands = both.select("user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end")).distinct()
        inside = _between(islands, "session_start", "session_end", "INTERVAL 0 SECONDS")("ts", "ts")
        events = table.inputs("events", inside).unionByName(new).withColumn("day", F.to_date("ts"))
        days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end")))
        held = events.join(islands.withColumn("day", days), ["user_id", "day"]).where("ts between session_start and session_end")
        counted = held.groupBy("user_id", "session_start", "session_end").agg(
            F.count_distinct("event_id").alias("events"), F.count_distinct(F.when(F.col("purchase"), F.col("event_id"))).alias("purchases")
        )
        return counted.withColumn(LIVE, F.lit(True)).unionByName(gone.withColumn(LIVE, F.lit(False)), allowMissingColumns=True)

    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase")
    rows = batch.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id", purchase)
    table.take("events", number, rows.distinct(), changed)


def take_credit_events(table: AmendedTable, stream: str, batch: DataFrame, number: int) -> None:
    """Merge a micro-batch of the stream 'views' or 'purchases' into the credits.

    New views change the credits of the purchases up to seven days after them. Purchases
    and views meet by user and week, so that one busy user is spread over many tasks.
    """
    week = lambda c: F.floor(F.unix_date(F.to_date(c)) / CREDIT_DAYS)
    limit = f"INTERVAL {CREDIT_DAYS} DAYS"

    def meet(purchases: DataFrame, views: DataFrame, how: str = "inner") -> DataFrame:
        p = purchases.withColumn("week", F.explode(F.array(week("ts"), week("ts") - 1))).alias("p")
        v = views.withColumn("week", week("ts")).alias("v")
        near = F.expr(f"p.user_id = v.user_id and p.week = v.week and v.ts < p.ts and v.ts >= p.ts - {limit}")
        return p.join(v, near, how)

    def changed(new: DataFrame) -> DataFrame:
        around = _between(new, "ts", "ts", limit)("ts", "ts")
        if stream == "views":
            touched = meet(table.inputs("purchases", around).distinct(), new, "left_semi").drop("week").distinct()
        else:
            touched = new
        views = table.inputs("views", around)
        pairs = meet(touched, (views.unionByName(new) if stream == "views" else views).distinct()).select(
            "p.mark1", "p.mark2", "p.value", F.col("p.event_id").alias("purchase_id"), F.col("v.event_id").alias("view_id"),
            "p.user_id", F.col("p.ts").alias("purchase_ts"), F.col("v.ts").alias("view_ts"),
        )
        share = F.col("value") / F.count("*").over(Window.partitionBy("mark1", "mark2"))
        alone = touched.join(pairs.select("mark1", "mark2"), ["mark1", "mark2"], "left_anti")
        alone = alone.select("mark1", "mark2", F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchase_ts"), F.col("value").alias("credit"))
        rows = pairs.withColumn("credit", share).drop("value").unionByName(alone, allowMissingColumns=True)
        return rows.withColumn(LIVE, F.lit(True))

    marks = [F.xxhash64(F.lit(i), *_told_apart(batch)).alias(f"mark{i}") for i in (1, 2)]
    table.take(stream, number, batch.select("event_id", "ts", "user_id", "value", *marks).distinct(), changed)


def _told_apart(batch: DataFrame) -> list[Column]:
    """All columns, and which of them are null: the checksum alone passes over nulls."""
    return [*(F.col(c) for c in batch.columns), F.concat_ws("", *(F.col(c).isNull().cast("int").cast("string") for c in batch.columns))]


def _start(rows: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return rows.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_sessions(events: DataFrame, run_dir: str) -> DataFrame:
    """Take all events that have landed since the last run; returns the sessions as they are now."""
    table = sessions_table(events.sparkSession, f"{run_dir}/sessions")
    _start(events, lambda batch, number: take_session_events(table, batch, number), f"{run_dir}/checkpoint").awaitTermination()
    return table.read()


def run_purchase_credits(events: DataFrame, run_dir: str) -> DataFrame:
    """Take all purchases and views that have landed since the last run; returns the credits as they are now."""
    table = credits_table(events.sparkSession, f"{run_dir}/credits")
    for stream, kind in (("views", "view"), ("purchases", "purchase")):
        rows = events.where(F.col("event_type") == kind)
        take = lambda batch, number, stream=stream: take_credit_events(table, stream, batch, number)
        _start(rows, take, f"{run_dir}/checkpoint-{stream}").awaitTermination()
    return table.read().drop("mark1", "mark2")

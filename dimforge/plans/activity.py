"""Reports on the event stream: the purchase funnel, users active at once, and what properties events carry."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS = 3


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per day who viewed, then clicked, then purchased, all within three days of the view.

    Each step has a later time than the one before. A user's events are read once, latest
    first, carrying the next click and the purchase after it. They are cut at every third
    midnight, and clicks and purchases also serve the views of the three days before, so a busy user's
    events are spread over many tasks.
    """
    kinds = {"view": "viewed", "click": "clicked", "purchase": "purchased"}
    steps = events.where(F.col("event_type").isin(*kinds)).where("user_id is not null and ts is not null")
    at_once = steps.groupBy("user_id", "ts").agg(*[F.bool_or(F.col("event_type") == k).alias(v) for k, v in kinds.items()])
    part = F.floor(F.unix_date(F.to_date("ts")) / DAYS)
    rows = at_once.withColumn("part", F.explode(F.when(F.col("clicked") | F.col("purchased"), F.array(part, part - 1)).otherwise(F.array(part))))
    later = Window.partitionBy("user_id", "part").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next_purchase", F.min(F.when(F.col("purchased"), F.col("ts"))).over(later))
    rows = rows.withColumn("next_click", F.min(F.when(F.col("clicked"), F.col("ts"))).over(later))
    rows = rows.withColumn("bought", F.min(F.when(F.col("clicked"), F.col("next_purchase"))).over(later))
    limit = F.col("ts") + F.expr(f"INTERVAL {DAYS} DAYS")
    views = rows.where(F.col("viewed") & (F.col("part") == part)).groupBy(F.to_date("ts").alias("day"), "user_id")
    users = views.agg(F.bool_or(F.col("next_click") <= limit).alias("clicker"), F.bool_or(F.col("bought") <= limit).alias("buyer"))
    return users.groupBy("day").agg(F.count("*").alias("viewers"), F.count_if("clicker").alias("clickers"), F.count_if("buyer").alias("buyers"))


def _start_of(ts: Column, span: str) -> Column:
    return F.window(ts, span)["start"]


def peak_active_users(events: DataFrame) -> DataFrame:
    """Most distinct users active at one instant of each hour; an event makes its user active for half an hour.

    A user's events within one half hour make one span. Spans that touch are merged, and
    each start and end changes the number of active users. Changes are added up minute
    by minute first: a minute starts with the users that earlier minutes left active.
    """
    active = events.where("user_id is not null and ts is not null").groupBy("user_id", _start_of(F.col("ts"), "30 minutes").alias("cell"))
    spans = active.agg(F.min("ts").alias("start"), (F.max("ts") + F.expr("INTERVAL 30 MINUTES")).alias("end"))
    order = Window.partitionBy("user_id").orderBy("start")
    joins = F.coalesce(F.lag("end").over(order) >= F.col("start"), F.lit(False))
    joined = F.coalesce(F.lead("start").over(order) <= F.col("end"), F.lit(False))
    spans = spans.select("start", "end", joins.alias("joins"), joined.alias("joined"))
    # Where two spans of a user meet, the later one starts no activity and the earlier one ends none.
    starts = spans.where("not joins").select(F.col("start").alias("at"), F.lit(1).cast("long").alias("change"))
    moments = starts.union(spans.where("not joined").select("end", F.lit(-1).cast("long")))
    last = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    hours = spans.select("start").union(spans.select(last)).select(_start_of(F.col("start"), "1 hour").alias("at")).distinct()
    changes = moments.union(hours.select("at", F.lit(0).cast("long"))).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.select("at", "change", _start_of(F.col("at"), "1 minute").alias("minute"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)  # one row a minute
    carried = changes.groupBy("minute").agg(F.sum("change").alias("change")).select("minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    users = changes.withColumn("so_far", so_far).join(carried, "minute").select("at", (F.col("so_far") + F.col("carried")).alias("users"))
    best = F.max(F.struct(F.col("users"), -_seconds("at"), F.col("at"))).alias("best")
    peaks = users.select(_start_of(F.col("at"), "1 hour").alias("hour"), "users", "at").groupBy("hour").agg(best)
    return peaks.where("best.users > 0").select("hour", F.col("best.users").alias("peak_users"), F.col("best.at").alias("peak_at"))


def _seconds(c: str) -> Column:
    """Seconds into the hour, exact to the microsecond."""
    return F.minute(c) * 60 + F.expr(f"extract(SECOND FROM {c})")


def _reject(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def value_types(text: str) -> frozenset[tuple[str | None, str]]:
    """The (path, type) pairs that a JSON text holds; members of objects that repeat a name all count."""
    try:
        value = json.loads(text, object_pairs_hook=tuple, parse_constant=_reject)
    except ValueError:
        return frozenset([(None, "invalid")])
    found, todo = set(), [("$", value)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, tuple):
            kind = "object"
            todo += [(f"{path}.{name}", v) for name, v in value]
        elif isinstance(value, list):
            kind = "array"
            todo += [(f"{path}[]", v) for v in value]
        else:
            kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
        found.add((path, kind))
    return frozenset(found)


def property_profile(events: DataFrame) -> DataFrame:
    """How many events have which path and type of value in their JSON properties.

    Each batch counts its distinct texts first and its paths next, so only a few rows per
    task are shuffled, whatever the structure turns out to be.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, n in zip(*pc.value_counts(batch.column(0)).flatten(), strict=True):
                for pair in value_types(text.as_py()):
                    counts[pair] += n.as_py()
            columns = [pa.array([p for p, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.string()), pa.array(counts.values(), pa.int64())]
            yield pa.record_batch(columns, names=["path", "value_type", "event_rows"])

    found = events.where("props is not null").select("props").mapInArrow(run, "path string, value_type string, event_rows long")
    total = events.agg(F.count("*").alias("total"))
    found = found.groupBy("path", "value_type").agg(F.sum("event_rows").alias("event_rows"))
    return found.crossJoin(total).select("path", "value_type", "event_rows", (F.col("event_rows") / F.col("total")).alias("fill_rate"))

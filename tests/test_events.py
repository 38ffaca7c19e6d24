"""Event reports and streams against plain Python. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from dimforge import jobs
from dimforge.operators import amended
from dimforge.plans import activity
from dimforge.sources.events import EVENTS_SCHEMA

START = dt.datetime(2024, 3, 30, 20)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def made_up_events(seed: int, count: int = 900, days: int = 12) -> list[tuple]:
    """Whole minutes, so that ties and gaps of exactly half an hour are common; repeats, shared ids and nulls."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        user = rng.choice([1, 1, 1, 2, 3, 4, None]) if rng.random() < 0.5 else rng.randrange(10)
        ts = None if rng.random() < 0.02 else START + rng.randrange(days * 48) * 30 * MINUTE + rng.choice([0, 0, 1, 29]) * MINUTE
        kind = rng.choice(["view", "click", "purchase", "View", None])
        rows.append((i if rng.random() < 0.95 else i // 2, ts, user, kind, rng.choice([None, 1.5, 8.0]), None))
    return rows + rng.choices(rows, k=60)


def land(spark, folder: str, parts: dict[str, list[tuple]]) -> None:
    """Each part becomes one file of the stream."""
    for name, rows in parts.items():
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/draft-{name}")
        file = next(f for f in os.listdir(f"{folder}/draft-{name}") if f.endswith(".parquet"))
        os.rename(f"{folder}/draft-{name}/{file}", f"{folder}/events-{name}.parquet")


def plain_sessions(rows: list[tuple]) -> list[tuple]:
    users, found = defaultdict(list), []
    for event, ts, user, kind, *_ in rows:
        if user is not None and ts is not None:
            users[user].append((ts, event, kind == "purchase"))
    for user, events in users.items():
        session = []
        for e in sorted(events) + [(dt.datetime.max, 0, False)]:
            if session and e[0] - session[-1][0] > 30 * MINUTE:
                found.append((user, session[0][0], session[-1][0], len({i for _, i, _ in session}), len({i for _, i, p in session if p})))
                session = []
            session.append(e)
    return sorted(found)


def plain_credits(rows: list[tuple]) -> list[tuple]:
    rows, found = set(rows), []
    for event, ts, user, kind, value, _ in rows:
        if kind == "purchase":
            views = [
                (e, t) for e, t, u, k, *_ in rows if k == "view" and None not in (user, ts, t) and u == user and ts - 7 * DAY <= t < ts
            ]
            share = value and value / len(views or "1")
            found += [(event, v, user, ts, t, share) for v, t in views or [(None, None)]]
    return sorted(found, key=str)


@pytest.mark.parametrize("full_every", [2, 20])
def test_streams_take_late_events_and_restarts(spark, scratch, monkeypatch, full_every):
    """Files land in random order, between runs that each go on where the last one stopped."""
    monkeypatch.setattr(amended, "FULL_EVERY", full_every)
    rows = made_up_events(full_every)
    random.Random(5).shuffle(rows)
    for run in range(3):
        upto = [200, 201, len(rows)][run]
        land(spark, scratch, {str(run): rows[[0, 200, 201][run] : upto]})
        sessions = jobs.user_sessions(spark, scratch, f"{scratch}/sessions")
        assert sorted(tuple(r) for r in sessions.collect()) == plain_sessions(rows[:upto])
        credits = jobs.purchase_view_credit(spark, scratch, f"{scratch}/credits")
        assert sorted((tuple(r) for r in credits.collect()), key=str) == plain_credits(rows[:upto])
    again = jobs.user_sessions(spark, scratch, f"{scratch}/sessions")
    assert sorted(tuple(r) for r in again.collect()) == plain_sessions(rows)


def test_a_batch_taken_twice_counts_once(spark, scratch):
    from dimforge.streaming import events as stream

    table = stream.sessions_table(spark, f"{scratch}/table")
    batch = spark.createDataFrame([(1, START, 1, "view", 1.0, None)], EVENTS_SCHEMA)
    stream.take_session_events(table, batch, 0)
    stream.take_session_events(table, batch, 0)
    stream.take_session_events(table, batch.limit(0), 1)
    assert len(table.log()) == 2 and [r["events"] for r in table.read().collect()] == [1]


def test_purchase_funnel(spark):
    rows, want = made_up_events(3), []
    for day in {r[1].date() for r in rows if r[3] == "view" and r[1] and r[2] is not None}:
        steps = [set(), set(), set()]
        for _, v, user, kind, *_ in rows:
            if kind == "view" and v and v.date() == day and user is not None:
                mine = [(t, k) for _, t, u, k, *_ in rows if u == user and t and v < t <= v + 3 * DAY]
                clicks = [t for t, k in mine if k == "click"]
                steps[0].add(user)
                steps[1] |= {user} if clicks else set()
                steps[2] |= {user} if any(k == "purchase" and t > min(clicks) for t, k in mine if clicks) else set()
        want.append((day, *map(len, steps)))
    got = activity.purchase_funnel(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and len({w[1:] for w in want}) > 3


def test_peak_active_users(spark):
    """Activity over midnight, users who follow each other without overlap, and hours that only carry users on."""
    rows = made_up_events(4, count=250, days=3)
    spans = [(t, t + 30 * MINUTE, u) for _, t, u, *_ in rows if t and u is not None]
    hours = {e.replace(minute=0) for a, b, _ in spans for e in (a, b - dt.timedelta(microseconds=1))}
    want = []
    for hour in {h.replace(second=0, microsecond=0) for h in hours}:
        moments = sorted({hour, *(m for s in spans for m in s[:2] if hour <= m < hour + HOUR)})
        users = [len({u for a, b, u in spans if a <= m < b}) for m in moments]
        want.append((hour, max(users), moments[users.index(max(users))]))
    got = activity.peak_active_users(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_property_profile(spark):
    texts = ['{"k": 1, "K": "1"}', '{"k": 1.5e3, "k": null}', '{"a": [{"id": 1}, {"id": 2}, []]}', "[]", "", "{", "NaN", "true", ' "x" ', None, None]
    rows = [(1, START, 1, "view", 1.0, t) for t in [*texts, '{"k": 1, "K": "1"}']]
    got = {(r["path"], r["value_type"]): r["event_rows"] for r in activity.property_profile(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()}
    assert got == {
        ("$", "object"): 4, ("$.k", "number"): 3, ("$.K", "string"): 2, ("$.k", "null"): 1, ("$.a", "array"): 1, ("$.a[]", "object"): 1,
        ("$.a[].id", "number"): 1, ("$.a[]", "array"): 1, ("$", "array"): 1, (None, "invalid"): 3, ("$", "boolean"): 1, ("$", "string"): 1,
    }
    assert activity.property_profile(spark.createDataFrame([], EVENTS_SCHEMA)).count() == 0

"""Customer and supply reports against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from dimforge.operators.calendar import date_dimension
from dimforge.plans import baskets, daily_customers, parties, supply


def test_component_requirements(spark):
    sales = spark.createDataFrame(
        [(1, "2024-Q1", 100), (1, "2024-Q1", None), (1, "2024-Q2", 40), (2, "2024-Q1", 7), (None, "2024-Q1", 5), (1, None, 5), (3, "2024-Q1", 9)],
        "flavour_id long, transaction_year_quarter string, quantity_liters long",
    )
    recipes = [(1, 10, 0.5, 20, 0.25, 50.0), (1, 10, 0.5, None, 0.25, None), (2, 10, None, 20, 1.0, 0.0), (4, 11, 1.0, 21, 1.0, 100.0), (None, 11, 1.0, 21, 1.0, 100.0)]
    columns = "flavour_id long, raw_material_id long, raw_material_pct double, ingredient_id long, ingredient_pct double, yield_percentage double"
    got = {tuple(r)[:3]: r["liters_needed"] for r in supply.component_requirements(sales, spark.createDataFrame(recipes, columns)).collect()}
    assert got == {
        ("2024-Q1", "raw_material", 10): 50 * 0.5 / 0.5 + 50 * 0.5,
        ("2024-Q1", "ingredient", 20): 50 * 0.25 / 0.5 + 7.0,
        ("2024-Q2", "raw_material", 10): 20 * 0.5 / 0.5 + 20 * 0.5,
        ("2024-Q2", "ingredient", 20): 20 * 0.25 / 0.5,
    }


def test_provider_rank_settles_and_resumes(spark, scratch):
    """Scores equal the solved walk; a run that lost its last rounds goes on to the same scores."""
    rng = np.random.default_rng(1)
    weights = {(int(f), int(p)): int(rng.integers(1, 9)) for f, p in rng.integers(0, [30, 8], (70, 2))}
    links = spark.createDataFrame([(f, p, w) for (f, p), w in weights.items()], "flavour_id long, provider_id long, weight long")
    providers = spark.createDataFrame([(p, f"p{p}") for p in range(10)], "provider_id long, provider_name string")
    flavours = sorted({f for f, _ in weights})
    n = len(flavours) + 10
    step = np.zeros((n, n))
    for (f, p), w in weights.items():
        i, j = flavours.index(f), len(flavours) + p
        step[j, i] = step[i, j] = w
    walk = 0.85 * step / np.maximum(step.sum(axis=0), 1)
    start = np.where(np.arange(n) < len(flavours), 0.15 / len(flavours), 0)
    visits = np.linalg.solve(np.eye(n) - walk, start)[len(flavours) :]
    got = {r["provider_id"]: r for r in supply.provider_rank(links, providers, f"{scratch}/run").collect()}
    assert all(math.isclose(got[p]["score"], visits[p] / visits.sum(), rel_tol=1e-3) for p in range(10)) and len(got) == 10
    assert [got[p]["linked_flavours"] for p in range(10)] == [sum(q == p for _, q in weights) for p in range(10)]
    rounds = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/run/rounds").collect())
    assert rounds[-1][1] <= supply.SETTLED < rounds[-2][1]
    again = supply.provider_rank(links, providers, f"{scratch}/run")
    assert {r["provider_id"]: r for r in again.collect()} == got and spark.read.parquet(f"{scratch}/run/rounds").count() == len(rounds)
    nothing = supply.provider_rank(links.limit(0), providers, f"{scratch}/none").collect()
    assert [r["score"] for r in nothing] == [0.0] * 10


def plain_edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_spelling_groups(spark):
    rng = random.Random(2)
    rows = [(1000, None, "a", "b"), (1001, "...", "a", "b"), (1002, "Acme Trading", None, "b"), (1003, "Short 1", "a", "b"), (1004, "short-1", "A", "b"), (1005, "short 2", "a", "b")]
    names = ["".join(rng.choices("abé ", k=rng.randint(6, 14))) + rng.choice([" Trading", "", " & Söhne"]) for _ in range(60)] + ["aaaaaaaaaaaa", "x" * 250]
    for i in range(400):
        name = list(rng.choice(names))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "B", "-"])
        rows.append((i, "".join(name), rng.choice(["Wien", "wien", "Graz"]), rng.choice(["AT", "at"])))
    customers = spark.createDataFrame(rows, "customer_id long, customer_name string, customer_city string, customer_country string")
    match = {i: "".join(c for c in (n or "").lower() if c.isalpha() or c.isdigit()) if c and l else "" for i, n, c, l in rows}
    place = {i: ((c or "").lower(), (l or "").lower()) for i, _, c, l in rows}
    party = {i: i for i in match}
    for a, b in itertools.combinations(sorted(match), 2):
        x, y = match[a], match[b]
        if x and y and place[a] == place[b] and (x == y or (min(len(x), len(y)) >= 8 and abs(len(x) - len(y)) < 3 and plain_edits(x, y) <= 2)):
            low, high = sorted((party[a], party[b]))
            party = {i: low if p == high else p for i, p in party.items()}
    sizes = defaultdict(int)
    for p in party.values():
        sizes[p] += 1
    got = {r["customer_id"]: (r["party_id"], r["party_size"]) for r in parties.spelling_groups(customers).collect()}
    assert got == {i: (p, sizes[p]) for i, p in party.items()}
    assert len(set(party.values())) < len(rows) - 100


@pytest.mark.parametrize("least", [1, 4, 10])
def test_bought_together(spark, least):
    """Two distributors buy nearly everything; some customers buy the same large set."""
    rng = random.Random(least)
    held = {c: {int(rng.paretovariate(0.7)) % 40 for _ in range(4)} for c in range(80 if least > 1 else 6)}
    if least > 1:
        held |= {100: set(range(40)), 101: set(range(5, 39)), **{c: {1, 2, 3, 50, 51, 52} for c in range(200, 211)}}
    lines = [(c, f) for c, flavours in held.items() for f in flavours] * 2 + [(None, 1), (1, None), (999, 77)]
    held[999] = {77}
    held[1].discard(None)
    want, n = {}, len(held)
    level = [(f,) for f in sorted({f for s in held.values() for f in s})]
    while level:
        counts = {s: sum(set(s) <= b for b in held.values()) for s in level}
        frequent = [s for s in level if counts[s] >= least]
        want |= {s: counts[s] for s in frequent}
        level = [(*s, f) for s in frequent for f in range(s[-1] + 1, 78)]
    lift = {s: c / n / math.prod(want[(f,)] / n for f in s) for s, c in want.items() if len(s) > 1}
    got = {tuple(r["flavour_ids"]): r for r in baskets.bought_together(spark.createDataFrame(lines, "customer_id long, flavour_id long"), least).collect()}
    assert set(got) == set(lift) and all(got[s]["customers"] == want[s] and math.isclose(got[s]["lift"], x) for s, x in lift.items())


def test_customers_by_span(spark, scratch):
    """Spans reach back over the calendar's start; late sales change their day's sketch only."""
    rng, day = random.Random(7), dt.date(2024, 1, 1)
    rows = [(rng.choice([None, *range(1, 900)]), day + dt.timedelta(rng.randrange(-20, 40))) for _ in range(4000)] + [(5, None)]
    rows = [r for r in rows if r[1] is None or r[1].day != 13]
    columns, spans = "customer_id long, transaction_date date", (1, 2, 7, 30)
    days = date_dimension(spark, day, day + dt.timedelta(30))

    def check(rows: list[tuple]) -> None:
        got = {(r["day"], r["span_days"]): r["customers"] for r in daily_customers.customers_by_span(sketches, days, spans).collect()}
        assert len(got) == 31 * len(spans)
        for (last, span), found in got.items():
            exact = len({c for c, d in rows if c and d and last - dt.timedelta(span) < d <= last})
            assert abs(found - exact) <= max(1, 0.05 * exact) and (found == 0) == (exact == 0)

    daily_customers.store_daily_sketches(spark.createDataFrame(rows, columns), f"{scratch}/days")
    sketches = daily_customers.read_daily_sketches(spark, f"{scratch}/days")
    check(rows)
    late = [(c, dt.date(2024, 1, 13)) for c in range(2000, 2300)]
    daily_customers.store_daily_sketches(spark.createDataFrame(late, columns), f"{scratch}/days")
    sketches = daily_customers.read_daily_sketches(spark, f"{scratch}/days")
    check(rows + late)

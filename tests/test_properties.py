"""Property tests: dedup ignores row order and partitioning; SCD2 output keeps its invariants."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.operators.quality import evaluate_rules
from dimforge.plans.intermediate import int_customers, int_flavours_scd2
from dimforge.plans.quality import continuity_check, one_current_check, validity_rules

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "ä", ""]))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 5)))
customer_rows = st.lists(
    st.tuples(st.integers(1, 4), texts, texts, texts, dates, st.integers(1, 3)), min_size=1, max_size=30
)
CUST = "customer_id bigint, customer_name string, customer_city string, customer_country string, generation_date date, batch_number int"


@SETTINGS
@given(rows=customer_rows, parts=st.integers(1, 5), seed=st.integers(0, 99))
def test_latest_record_ignores_order_and_partitioning(spark, rows, parts, seed):
    df = spark.createDataFrame(rows, CUST)
    base = sorted(int_customers(df).collect())
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    assert sorted(int_customers(shuffled).collect()) == base
    assert len(base) == len({r[0] for r in rows})


FLAV = "flavour_id bigint, flavour_name string, flavour_description string, generation_date date, batch_number int"
descriptions = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))


@SETTINGS
@given(
    ids=st.lists(st.integers(1, 30), min_size=1, max_size=20, unique=True),
    b1=st.lists(descriptions, min_size=20, max_size=20),
    b2=st.lists(descriptions, min_size=20, max_size=20),
)
def test_two_batch_history_invariants(spark, ids, b1, b2):
    d1, d2 = dt.date(2024, 5, 5), dt.date(2024, 9, 1)
    rows = [(i, "n", b1[k], d1, 1) for k, i in enumerate(ids)] + [(i, "n", b2[k], d2, 2) for k, i in enumerate(ids)]
    dim = int_flavours_scd2(spark.createDataFrame(rows, FLAV)).drop("source_batch_number")
    assert {r.check_name: r.observed for r in evaluate_rules(dim, validity_rules()).collect()} == {
        "closed_has_valid_to": 0,
        "current_open": 0,
    }
    assert one_current_check(dim).collect()[0].observed == 0
    assert continuity_check(dim).collect()[0].observed == 0
    assert dim.select("flavour_id").distinct().count() == len(ids)
    assert dim.select("flavour_scd_key").distinct().count() == dim.count()


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 6), descriptions, st.integers(1, 4)), min_size=1, max_size=40
    )
)
def test_all_batch_history_invariants(spark, rows):
    from dimforge.plans.history import flavour_history_all_batches

    # Dates rise with the batch, so versions of a flavour never overlap.
    data = [(i, "n", d, dt.date(2024, b, 1), b) for i, d, b in rows]
    hist = flavour_history_all_batches(spark.createDataFrame(data, FLAV))
    dim = hist.drop("source_batch_number")
    assert one_current_check(dim).collect()[0].observed == 0
    assert continuity_check(dim).collect()[0].observed == 0
    assert {r.check_name: r.observed for r in evaluate_rules(dim, validity_rules()).collect()} == {
        "closed_has_valid_to": 0,
        "current_open": 0,
    }
    # Exactly one current version per flavour seen, and no two consecutive versions alike.
    assert hist.where("is_current").count() == len({i for i, _, _ in rows})
    versions = sorted((r.flavour_id, r.source_batch_number, r.flavour_description) for r in hist.collect())
    for (a, _, da), (b, _, db) in zip(versions, versions[1:]):
        if a == b:
            assert da != db


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=30),
    splits=st.lists(st.integers(0, 3), min_size=30, max_size=30),
    repeat=st.integers(0, 3),
)
def test_batch_merges_equal_one_global_pick(spark, rows, splits, repeat):
    from dimforge.operators.dedup import latest_per_key
    from dimforge.operators.merge import merge_latest

    schema = "k bigint, v bigint"
    order = [F.col("v").desc(), F.col("k").asc()]
    batches = [[r for r, s in zip(rows, splits) if s == b] for b in range(4)]
    stored = None
    for b in batches + [batches[repeat]]:  # one batch is applied twice
        if b:
            merged = merge_latest(stored, spark.createDataFrame(b, schema), ["k"], order)
            stored = spark.createDataFrame(merged.collect(), schema)
    expected = latest_per_key(spark.createDataFrame(rows, schema), ["k"], order)
    assert sorted(stored.collect()) == sorted(expected.collect())


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _expected_date(text):
    """The parsing rule written out in plain Python."""
    import re

    def make(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    if text is None:
        return None
    if m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text):
        return make(int(m[3]), int(m[1]), int(m[2]))
    if m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", text):
        yy = int(m[3])
        return make(2000 + yy if yy < 69 else 1900 + yy, int(m[1]), int(m[2]))
    if m := re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})", text):
        names = [n.lower() for n in MONTHS]
        if m[2].lower() not in names:
            return None
        yy = int(m[3])
        return make(2000 + yy if yy < 69 else 1900 + yy, names.index(m[2].lower()) + 1, int(m[1]))
    return None


def _pad(n, wide):
    return f"{n:02d}" if wide else str(n)


spellings = st.one_of(
    st.builds(
        lambda m, d, y, w: f"{_pad(m, w)}/{_pad(d, w)}/{y}",
        st.integers(0, 13), st.integers(0, 32), st.integers(1000, 2999), st.booleans(),
    ),
    st.builds(
        lambda m, d, y, w: f"{_pad(m, w)}/{_pad(d, w)}/{y:02d}",
        st.integers(0, 13), st.integers(0, 32), st.integers(0, 99), st.booleans(),
    ),
    st.builds(
        lambda d, name, up, y: f"{d}-{name.upper() if up else name}-{y:02d}",
        st.integers(0, 32), st.sampled_from(MONTHS + ["Foo", "Sept"]), st.booleans(), st.integers(0, 99),
    ),
    st.sampled_from(["", "n/a", " 5/5/24", "5/5/24 ", "2024-05-05", None]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(spellings, min_size=50, max_size=200))
def test_date_parsing_matches_the_written_rule(spark, texts):
    from dimforge.functions.dates import parse_date_text

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [_expected_date(t) for t in texts]

"""Source mixing and sharding: distributions, stability and odd rows."""

from __future__ import annotations

import math
import zlib
from collections import Counter

from pyspark.sql import functions as F

from dimforge.llm import mixing, sharding


def test_cumulative_poisson(spark):
    rates = [0.0, 0.3, 2.5, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing.poisson_cdf(F.col("rate")).alias("cdf")).collect()
    for rate, cdf in rows:
        total = 0.0
        for k, p in enumerate(cdf[:1200]):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert abs(p - total) < 1e-9
        assert cdf[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    rows = spark.range(12_000).selectExpr("id as doc_id", "repeat('x', 50) as text", "if(id % 4 = 0, 'small', 'large') as source", "'kept' as copy", "id as cdf")
    mixed = mixing.mix(rows, {"small": 1, "large": 1})
    assert sorted(mixed.columns) == sorted(rows.columns)
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(got["small"] - 6000) < 400 and abs(got["large"] - 6000) < 300
    repeats = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(repeats[1] - 3000 * 2 * math.exp(-2)) < 120 and abs(repeats[3] - 3000 * 8 / 6 * math.exp(-2)) < 100
    assert mixed.exceptAll(mixing.mix(rows, {"small": 1, "large": 1})).count() == 0  # the same draw again
    assert mixing.mix(rows, {"small": 1}).where("source = 'large'").count() == 0


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (None, "some text", "a"), (None, "some text", "a"), (3, "t", "b")], "doc_id long, text string, source string")
    got = mixing.mix(docs, epochs=200.0)
    counts = {tuple(r)[:3]: r["count"] for r in got.groupBy("doc_id", "text", "source").count().collect()}
    assert counts.keys() >= {(None, "some text", "a"), (3, "t", "b")}
    assert counts[(None, "some text", "a")] % 2 == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards(spark):
    rows = [(i, "same text" if i % 3 else "é" * (i % 50)) for i in range(6000)] + [(None, None), (None, "x"), (5, "same text"), (5, "same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lot", F.lit("clash"))
    weights = [1.0, 1.0, 2.0]
    got = sharding.assign_shards(docs, weights).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    held = Counter(r.shard for r in got)
    assert all(abs(held[s] - len(rows) * w / 4) < 200 for s, w in enumerate(weights))
    for shard, n in held.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    assert abs(sum(r.grown_shard == 3 for r in got) - len(rows) / 4) < 200
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    assert sharding.assign_shards(docs.limit(0), weights).count() == 0


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, [1.0, 1.0], f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("doc_id", "text").exceptAll(docs).count() == 0 and back.count() == 100
    assert back.select("shard").distinct().count() == 2

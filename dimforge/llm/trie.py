"""A trie of conversation prefixes: which openings conversations share, and what sharing saves.

Every distinct sequence of first turns is a node. Its key combines checksums of the turns
and their places, so a prefix has the same key in every conversation and no text travels
beyond the first step.

Totals over subtrees are rolled up by bands of fixed height. A node is copied only to its
ancestors within its band, at most HEIGHT of them. The totals of a band's top are completed
first, by the same rollup over a trie that holds one level for each band, and then passed
into the band above. A conversation of a million turns thus takes four rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.tables import numbered, stored

#: Levels of a band.
HEIGHT = 32
#: Turns of a conversation, or ids of conversations, that one task handles together.
SPAN = 1 << 16


def _span(c: str, size: int = SPAN) -> Column:
    return F.floor(F.col(c) / size).cast("long")


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _zero() -> Column:
    return F.lit(0).cast("long")


def _steps(turns: DataFrame) -> DataFrame:
    """A row for each conversation and turn: depth, held (its turns), the prefix's key, its parent's, and the text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    marks = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.xxhash64(F.lit(i), role, text).alias(f"mark{i}") for i in (1, 2)],
        F.octet_length(text).cast("long").alias("size"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("mark1"), F.col("mark2")]
    rows = numbered(stored(marks, "turn-marks"), order, "turns", "number")
    lengths = rows.groupBy("conv_id").agg(F.min("number").alias("first"), F.count("*").alias("held"))
    rows = rows.join(lengths, "conv_id").withColumn("depth", F.col("number") - F.col("first") + 1).withColumn("span", _span("depth"))
    rows = rows.select("conv_id", "span", "depth", "held", "size", *[F.xxhash64("depth", f"mark{i}").alias(f"own{i}") for i in (1, 2)])
    # Only a conversation of more than SPAN turns has rows here, one for each span.
    spans = rows.where(F.col("held") >= SPAN).groupBy("conv_id", "span").agg(*[F.bit_xor(f"own{i}").alias(f"own{i}") for i in (1, 2)])
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "span", *[F.bit_xor(f"own{i}").over(before).alias(f"before{i}") for i in (1, 2)])
    so_far = Window.partitionBy("conv_id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = [F.bit_xor(f"own{i}").over(so_far).bitwiseXOR(F.coalesce(f"before{i}", _zero())) for i in (1, 2)]
    rows = rows.join(spans, ["conv_id", "span"], "left").select("*", keys[0].alias("key1"), keys[1].alias("key2"))
    parent = _key(*[F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")) for i in (1, 2)])
    return rows.select("conv_id", "depth", "held", _key(F.col("key1"), F.col("key2")).alias("key"), parent.alias("parent"), "size")


def _banded(steps: DataFrame) -> DataFrame:
    """Add top, the key just above a step's band, and above, its ancestors within the band."""
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / HEIGHT)).orderBy("depth")
    return steps.select(
        "*",
        F.first("parent").over(band).alias("top"),
        F.collect_list("key").over(band.rowsBetween(Window.unboundedPreceding, -1)).alias("above"),
    )


def _sums(rows: DataFrame, targets: Column) -> DataFrame:
    spread = rows.select(F.explode(targets).alias("key"), "leaves", "saved")
    return spread.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _totals(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """leaves and saved of every node, summed over its subtree.

    nodes: key, depth, top, above, leaves, saved; the root has neither top nor ancestors.
    steps: conv_id, depth, key and parent of the same trie.
    """
    itself = F.array("key")
    if (nodes.agg(F.max("depth")).first()[0] or 0) <= HEIGHT:
        up = F.when(F.col("depth") > 0, F.concat(itself, "above", F.array("top"))).otherwise(itself)
        return _sums(nodes, up)
    is_top = F.col("depth") % HEIGHT == 0
    own = _sums(nodes, F.when(is_top, itself).otherwise(F.array("top")))
    upper = _banded(steps).where(is_top).select("conv_id", (F.col("depth") / HEIGHT).cast("long").alias("depth"), "key", F.col("top").alias("parent"))
    upper = stored(upper, "band-tops")
    places = _banded(upper).select("key", "depth", "top", "above").distinct()
    tops = own.join(places, "key", "left").withColumn("depth", F.coalesce("depth", _zero()))
    done = stored(_totals(stored(tops, "band-totals"), upper), "tops-done")
    inner = nodes.where(~is_top).select("key", "above", "leaves", "saved")
    bottom = nodes.where(is_top & (F.col("depth") > 0)).select("key", "above").join(done, "key")
    return _sums(inner, F.concat(itself, "above")).union(_sums(bottom, F.col("above"))).groupBy("key").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    ).union(done)


def _joined_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's conversations.

    Ids are joined in spans first. The texts of a node then stream through one hash, which
    holds no more than one of them.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    parts = ends.groupBy("key", _span("conv_id").alias("span")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, first = None, None, True
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) != now:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha, first = (a, b), hashlib.sha256(), True
                sha.update(ids.encode() if first else b"," + ids.encode())
                first = False
            yield _digests(done)
        if now:
            yield _digests([(*now, sha.hexdigest())])

    flat = parts.select(F.col("key.a").alias("a"), F.col("key.b").alias("b"), "span", "ids")
    ordered = flat.repartition("a", "b").sortWithinPartitions("a", "b", "span").select("a", "b", "ids")
    found = ordered.mapInArrow(run, "a long, b long, ends_sha256 string")
    return found.select(_key(F.col("a"), F.col("b")).alias("key"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    turns: conv_id, turn, role and text, ordered by turn, null first, and among equal turns
    by checksum. conversations: the conv_id of every conversation, also of those without
    turns. Null roles and texts are empty; repeated rows are turns of their own. Turns
    without conv_id, and conversations without one, are left out. Other columns are ignored.
    Without conversations the result is empty.

    A node has conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (bytes that members share, summed over the subtree), and
    ends_sha256, the digest of the ids of conversations that end there.
    """
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    steps = stored(_steps(turns), "turn-keys")
    kinds = _banded(steps).groupBy("key", "parent", "depth", "size", "top", "above")
    nodes = kinds.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.max("held") == F.col("depth")).cast("long").alias("leaves"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select("*", _key(_zero(), _zero()).alias("key"), _zero().alias("depth"), _zero().alias("size"), F.lit(int(steps.isEmpty())).cast("long").alias("leaves"))
    nodes = nodes.unionByName(root, allowMissingColumns=True).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    nodes = stored(nodes, "trie-nodes")
    totals = _totals(nodes.select("key", "depth", "top", "above", "leaves", "saved"), steps.select("conv_id", "depth", "key", "parent"))
    last = steps.where("depth = held").select("conv_id", "key")
    turnless = ids.join(last.select("conv_id"), "conv_id", "left_anti").select("conv_id", _key(_zero(), _zero()).alias("key"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    rows = nodes.select("key", "parent", "conv_id", "depth", "n_convs").join(parents, "parent", "left").join(children, "key", "left")
    rows = rows.join(totals, "key").join(_joined_ids(last.union(turnless)), "key", "left")
    return rows.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", _zero()).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

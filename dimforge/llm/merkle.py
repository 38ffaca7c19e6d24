"""A Merkle manifest: one root digest vouches for every record, and each record gets its proof.

Records are leaves, ordered within their group; runs of eight nodes are hashed together,
level by level, up to the group's subroot. The subroots form one more tree, whose top is
the root.

Digests travel by time-forward processing. Every node has a label, (last leaf below it,
level), so that children come before their parents. A node sends its digest to its
parent through a priority queue ordered by label, which never holds more than a run for
each level. A second sweep takes the labels in reverse: each node hands every child its
siblings followed by the path that the node itself received. A task sweeps a block of
4,096 nodes. Sorted shuffles carry the messages between blocks, so a tree of any
size takes one round for each four levels, and its leaves may all be of one group.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dimforge.llm.tables import numbered, stored

#: Nodes hashed together, and levels that one task folds at once.
RUN, LEVELS = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = ArrayType(StructType().add("before", "string").add("after", "string"))


def digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its byte count, a colon and its text; '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def sweep_up(digests: Sequence[str], levels: int) -> tuple[str, list[list[str]]]:
    """The digest on top of a block, and the children of its inner nodes in the order of their labels."""
    n, queue, runs = len(digests), [], []

    def send(level: int, place: int, value: str) -> None:
        if level < levels:
            parent = place // RUN
            heapq.heappush(queue, (min((parent + 1) * RUN ** (level + 1), n) - 1, level + 1, place, value))

    top = digests[0]
    for leaf, value in enumerate(digests):
        send(0, leaf, value)
        while queue and queue[0][0] <= leaf:
            label, run = queue[0][:2], []
            while queue and queue[0][:2] == label:
                _, level, place, child = heapq.heappop(queue)
                run.append(child)
            top = hashlib.sha256("".join(run).encode()).hexdigest()
            runs.append(run)
            send(level, place // RUN, top)
    return top, runs


def sweep_down(n: int, levels: int, runs: list[list[str]], path: list[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    """The path of each of a block's n nodes, last node first; path is that of the block's top."""
    queue = [(1 - n, -levels, 0, path)]
    while queue:
        _, level, place, path = heapq.heappop(queue)
        if not level:
            yield path
            continue
        run, first = runs.pop(), -place * RUN
        for i in range(len(run)):
            last = min((first + i + 1) * RUN ** (-level - 1), n) - 1
            step = ("".join(run[:i]), "".join(run[i + 1 :]))
            heapq.heappush(queue, (-last, level + 1, -(first + i), [step, *path]))


def _levels() -> Column:
    """Levels that a block folds: up to the top of its tree, or LEVELS of them."""
    return sum(F.when(F.col("held") > RUN**i, 1).otherwise(0) for i in range(LEVELS))


def _up(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks, as the nodes of the next round."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        first = rows.slice(0, 1)
        top, _ = sweep_up(rows["digest"].to_pylist(), first["levels"][0].as_py())
        held = -(-first["held"][0].as_py() // RUN**LEVELS)
        return pa.table({"tree": first["tree"], "place": first["block"], "held": pa.array([held], pa.int64()), "digest": pa.array([top])})

    columns = nodes.select("tree", "place", "held", "digest", "block", _levels().alias("levels"))
    return columns.groupBy("tree", "block").applyInArrow(run, "tree long, place long, held long, digest string")


def _down(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add path and subroot to the nodes of a round, from those of their blocks' tops."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = rows["levels"][0].as_py()
        path = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
        _, runs = sweep_up(rows["digest"].to_pylist(), levels)
        found = list(sweep_down(len(rows), levels, runs, path))[::-1]
        steps = [s for p in found for s in p]
        ends = [0]
        for p in found:
            ends.append(ends[-1] + len(p))
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        subroot = pa.array([above["subroot"][0].as_py()] * len(rows), pa.string())
        kept = rows.drop_columns(["levels", "block"])
        return kept.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)).append_column("subroot", subroot)

    schema = StructType([f for f in nodes.schema if f.name != "block"]).add("path", PATH).add("subroot", "string")
    left = nodes.withColumn("levels", _levels()).groupBy("tree", "block")
    right = paths.select("tree", F.col("place").alias("block"), "path", "subroot").groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(run, schema)


def _rounds(nodes: DataFrame, held: int) -> list[DataFrame]:
    """The nodes of each round; in the last one every tree has a single node."""
    block = F.floor(F.col("place") / RUN**LEVELS).cast("long")
    rounds = [nodes.withColumn("block", block)]
    while held > 1 or len(rounds) == 1:
        rounds.append(stored(_up(rounds[-1]), "merkle-tops").withColumn("block", block))
        held = -(-held // RUN**LEVELS)
    return rounds


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add subroot, root and path to records that have a digest in the column leaf.

    Leaves of one group (null is a group too) ascend by the order column, null first;
    equal ones by their digest. path lists for each level, from the leaf up to the root,
    the digests before and after the node among its run. An empty table stays empty.
    """
    record = F.struct(*leaves.columns).alias("record")
    rows = leaves.select(record, F.col("leaf").alias("digest"))
    number = numbered(rows, [F.col(f"record.{group}"), F.col(f"record.{order}"), F.col("digest")], "merkle-leaves", "number")
    trees = number.groupBy(F.col(f"record.{group}").alias("group")).agg(F.min("number").alias("first"), F.count("*").alias("held"))
    trees = numbered(trees, [F.col("first")], "merkle-trees", "tree")
    most, count = trees.agg(F.max("held"), F.count("*")).first()
    nodes = number.join(trees, F.col(f"record.{group}").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "held", "digest", "record"
    )
    rounds = _rounds(nodes, most or 0)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("held"), "digest")
    upper = _rounds(subroots, count)
    root = upper[-1].select("digest").first()
    found = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    for level in reversed(upper[:-1]):
        found = _down(level, found)
    found = found.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    for level in reversed(rounds[:-1]):
        found = _down(level, found)
    return found.select("record.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "path")


def check_received(docs: DataFrame, received: str) -> DataFrame:
    """Tell for each document whether its text, as received, is the one that the manifest vouches for.

    The manifest covers docs, in one subtree for each language. The column named by received
    holds the text that arrived; it is hashed with the document's other fields and folded
    along the document's path. Returns doc_id, leaf, subroot, root, proof_sha256 (of the
    path's digests), folded_root and verified. Nulls are values of their own, unlike empty
    texts. Repeated rows are leaves of their own, side by side. Other columns are ignored.
    """
    arrived = digest(*[F.col(received if f == "text" else f) for f in FIELDS])
    leaves = docs.select("doc_id", "lang", digest(*map(F.col, FIELDS)).alias("leaf"), arrived.alias("arrived"))
    proved = prove(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.col("arrived"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

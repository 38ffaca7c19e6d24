"""SimHash near-duplicate groups by a self-join of the fingerprints' binary trie.

Fingerprints within a few bits of each other are found by walking pairs of trie
nodes from the root: each step goes one level down on both sides, adds the bits in
which the two branches differ, and gives a pair up once it exceeds the bit budget.

The upper levels are walked as Spark tables. A row is a fingerprint together with
the differences ("mask") between its own node and its partner node; node pairs that
still hold many fingerprints go further down, however unevenly the fingerprints are
spread. The remaining subtrees are small and each pair of them is finished in one
task, which returns a spanning forest of the links it found, not every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import components
from dimforge.llm.tables import stored

SEED = 42
STEP_BITS = 4
SUBTREE_ROWS = 30_000
MIN_SUBTREE_ROWS = 500
_CHUNK = 1 << 18


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text, as an unsigned integer.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes. A text of fewer words than a
    shingle has one shingle, its whole word sequence; without words the result is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter(
        (digest(join(s), SEED) for s in zip(*(words[i:] for i in range(n)))), np.uint64, len(words) - n + 1
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i : i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *others: str) -> DataFrame:
    """(doc_id, others, fingerprint) of every row; others are long columns, fingerprint holds the 64 bits in a long."""
    names = ["doc_id", *others, "fingerprint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (simhash(t.as_py(), shingle_words) for t in batch.column(len(names) - 1)),
                np.uint64,
                batch.num_rows,
            )
            yield pa.record_batch([*batch.columns[:-1], pa.array(values.view(np.int64))], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), *others, F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def spanning(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links among n nodes by at most n - 1 links that connect the same nodes."""
    label = np.arange(n)
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            break
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    node = np.flatnonzero(label != np.arange(n))
    return node, label[node]


def trie_links(values: np.ndarray, depth: int, mask: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct fingerprints of one node pair, as a spanning forest.

    values: unsigned, all below one of two trie nodes at this depth whose prefixes
    differ by mask (one node if mask is 0).
    """
    n = len(values)
    if mask:
        top = np.uint64((1 << 64) - (1 << (64 - depth)))
        cut = int(np.searchsorted(values & top, values[-1] & top))
        start = (0, cut, cut, n)
    else:
        start = (0, n, 0, n)
    below = [np.concatenate([[0], np.cumsum((values >> np.uint64(63 - t)) & np.uint64(1)).astype(np.int64)]) for t in range(depth, 64)]
    stack = [(depth, np.array([[*start, bin(mask).count("1")]], np.int64))]
    found: list[np.ndarray] = []
    held = 0
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > _CHUNK:
            stack += [(level, half) for half in np.array_split(pairs, 2)]
            continue
        few = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 8
        if level == 64:
            few[:] = True
        if few.any():
            lo_a, hi_a, lo_b, hi_b, _ = pairs[few].T
            count = (hi_a - lo_a) * (hi_b - lo_b)
            of = np.repeat(np.arange(len(count)), count)
            k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            i, j = lo_a[of] + k // (hi_b - lo_b)[of], lo_b[of] + k % (hi_b - lo_b)[of]
            near = (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & (i != j)
            found.append(np.stack([i[near], j[near]]))
            held += int(near.sum())
            if held > 4 * _CHUNK + n:
                found = [np.stack(spanning(n, *np.concatenate(found, axis=1)))]
                held = found[0].shape[1]
        pairs = pairs[~few]
        if not len(pairs):
            continue
        lo_a, hi_a, lo_b, hi_b, bits = pairs.T
        ones = below[level - depth]
        mid_a, mid_b = hi_a - (ones[hi_a] - ones[lo_a]), hi_b - (ones[hi_b] - ones[lo_b])
        same = (lo_a == lo_b) & (hi_a == hi_b)
        down = [
            np.stack([lo_a, mid_a, lo_b, mid_b, bits], 1),
            np.stack([mid_a, hi_a, mid_b, hi_b, bits], 1),
            np.stack([lo_a, mid_a, mid_b, hi_b, bits + 1], 1),
            np.stack([mid_a, hi_a, lo_b, mid_b, bits + 1], 1)[~same],
        ]
        down = np.concatenate(down)
        keep = (down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= max_bits)
        stack.append((level + 1, down[keep]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return spanning(n, *np.concatenate(found, axis=1))


def _descend(rows: DataFrame, depth: int, bits: int, max_bits: int) -> DataFrame:
    """Take each row's node pair `bits` levels down, to every partner within the budget."""
    flips = [sum(1 << b for b in c) for k in range(max_bits + 1) for c in combinations(range(bits), k)]
    shift = 64 - depth - bits
    signed = [(f << shift) - (1 << 64) if (f << shift) >= 1 << 63 else f << shift for f in flips]
    rows = rows.withColumn("flip", F.explode(F.array(*(F.lit(f).cast("long") for f in signed))))
    rows = rows.where(F.bit_count("mask") + F.bit_count("flip") <= max_bits)
    top = (-1 << shift) if shift < 64 else 0
    own = F.col("fingerprint").bitwiseAND(F.lit(top).cast("long"))
    mask = F.col("mask").bitwiseOR(F.col("flip"))
    return rows.select("fingerprint", "node", mask.alias("mask"), F.least(own, own.bitwiseXOR(mask)).alias("pair"), own.alias("own"))


def near_links(distinct: DataFrame, max_bits: int, subtree_rows: int | None = None) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in up to max_bits bits.

    distinct: (fingerprint, node), each fingerprint once. Subtrees of about subtree_rows
    fingerprints are finished in one task each; by default there are enough of them to keep
    all shuffle partitions busy.
    """

    def finish(depth: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.assign(u=rows["fingerprint"].to_numpy().view(np.uint64)).sort_values("u")
            node = rows["node"].to_numpy()
            i, j = trie_links(rows["u"].to_numpy(), depth, int(key[1]) & ((1 << 64) - 1), max_bits)
            return pd.DataFrame({"a": node[i], "b": node[j]})

        return run

    n, depth, links = distinct.count(), 0, None
    if subtree_rows is None:
        partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        subtree_rows = min(SUBTREE_ROWS, max(MIN_SUBTREE_ROWS, n // partitions))
    open_rows = distinct.select("fingerprint", "node", F.lit(0).cast("long").alias("mask"))
    bits = min(60, max(0, (n // subtree_rows).bit_length()))
    while True:
        rows = _descend(open_rows, depth, bits, max_bits)
        depth += bits
        pairs = rows.groupBy("pair", "mask").agg(
            F.count("*").alias("held"), (F.min("own") != F.max("own")).alias("two")
        )
        pairs = stored(pairs.where("held > 1 and (mask = 0 or two)"), "node-pairs")
        large = pairs.where(F.col("held") > subtree_rows * 2) if depth < 64 else pairs.limit(0)
        is_large = not large.isEmpty()
        ready = rows if not is_large else rows.join(pairs.where(F.col("held") <= subtree_rows * 2), ["pair", "mask"], "left_semi")
        part = ready.select("pair", "mask", "fingerprint", "node").groupBy("pair", "mask").applyInPandas(finish(depth), "a long, b long")
        links = part if links is None else links.union(part)
        if not is_large:
            return links
        open_rows = stored(rows.join(large, ["pair", "mask"], "left_semi").select("fingerprint", "node", "mask"), "open-pairs")
        bits = min(STEP_BITS, 64 - depth)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of up to max_bits bits.

    Returns one row per row of docs: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group. Null and empty texts have the
    fingerprint zero and are linked like any other. A row without doc_id has no
    component_id of its own: it takes that of its fingerprint, or null. Repeated rows
    come back repeated; other columns of docs are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-simhash")
    merged = components(near_links(distinct, max_bits), "a", "b")
    groups = distinct.join(merged, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the smallest doc_id; columns are unchanged.

    Of rows that repeat this doc_id one is kept, and a row without doc_id only if its whole
    group has none. Rows are told apart by a stored number, so different texts under one
    doc_id are judged each by its own group.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    marks = stored(fingerprints(numbered, shingle_words, row), "simhash")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    distinct = stored(marks.groupBy("fingerprint").agg(F.min(row).alias("node"), F.min(rank).alias("first")), "distinct-simhash")
    merged = components(near_links(distinct, max_bits), "a", "b")
    groups = distinct.join(merged, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    extra = marks.select(row).join(groups.select(f"first.{row}"), row, "left_anti")
    return numbered.join(stored(extra, "extra-rows"), row, "left_anti").drop(row)

"""The manifest against a plain recursive Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dimforge.llm import merkle


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for each leaf, the other digests of its run on every level."""
    siblings, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf].append("".join(d for i, (d, _) in enumerate(run) if i != place))
        nodes = [(sha(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], siblings


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513, 4096])
def test_sweeps_equal_a_plain_tree(n):
    leaves, levels = [sha(str(i)) for i in range(n)], next(i for i in range(5) if 8**i >= n)
    root, siblings = plain_tree(leaves)
    top, runs = merkle.sweep_up(leaves, levels)
    paths = list(merkle.sweep_down(n, levels, runs, []))[::-1]
    assert top == root and ["".join(map("".join, p)) for p in paths] == ["".join(s) for s in siblings]


def test_large_group_beside_small_ones(spark):
    """One group needs two rounds; others have one leaf, or no name."""
    sizes = {"a": 4700, "b": 1, None: 3}
    rows = [(g, i, sha(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    found = merkle.prove(spark.createDataFrame(rows, "grp string, id long, leaf string"), "grp", "id")
    found = found.withColumn("siblings", F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""))
    got = {(r["grp"], r["id"]): (r["subroot"], r["root"], r["siblings"]) for r in found.collect()}
    trees = {g: plain_tree([d for name, _, d in rows if name == g]) for g in (None, "a", "b")}
    root, above = plain_tree([t[0] for t in trees.values()])
    want = {(g, i): (top, root, "".join(s + up)) for (g, (top, all_)), up in zip(trees.items(), above, strict=True) for i, s in enumerate(all_)}
    assert got == want


DOCS = "doc_id long, source string, lang string, n_chars long, text string, got string, path int, root int"


def test_received_texts(spark):
    """Nulls, empty texts, repeated rows and column names that the result uses too."""
    rows = [
        (1, "s", "en", 3, "Abc", "Abc", 1, 1),
        (2, "s", "en", 3, "Abc", "abc", 1, 1),
        (2, "s", "en", 3, "Abc", "Abc", 1, 1),
        (2, "s", "en", 3, "Abc", "Abc", 1, 1),
        (None, None, None, None, None, None, None, None),
        (4, None, None, 0, "", None, None, None),
        (5, "é", "en", 1, "é", "é", 0, 0),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    got = merkle.check_received(docs, "got").collect()
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in got) == [(0, True), (1, True), (2, False), (2, True), (2, True), (4, False), (5, True)]
    assert len({r["root"] for r in got}) == 1 and len({r["subroot"] for r in got}) == 2
    assert {r["leaf"] for r in got if r["doc_id"] == 5} == {sha("1:5", "2:é", "2:en", "1:1", "2:é")}
    assert {r["leaf"] for r in got if r["doc_id"] is None} == {sha("-----")}
    assert merkle.check_received(docs.limit(0), "got").count() == 0

"""Near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from dimforge.llm import components, simhash

DOCS = "doc_id long, text string, score string"


def plain_simhash(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    least = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b C d E", "a a a a a", "Été ÉTÉ x y z", "w " * 5000])
def test_fingerprint_of_a_text(text):
    assert simhash.simhash(None if text is None else text.encode()) == plain_simhash(text)


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_trie_finds_the_links_of_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:60]:  # chains and clusters of neighbours
        for _ in range(rng.randint(1, 4)):
            v ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
            values.add(v)
    fingerprint = dict(enumerate(values))
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)), i) for i, v in fingerprint.items()], "fingerprint long, node long")
    for subtree_rows in (30_000, 25):  # one task, and many levels of node pairs
        links = simhash.near_links(rows, max_bits, subtree_rows)
        found = {r.node: r.component for r in components.components(links, "a", "b").collect()}
        assert {i: found.get(i, i) for i in fingerprint} == groups(fingerprint, max_bits)


def test_links_of_one_crowded_node():
    values = np.unique(np.array([sum(1 << b for b in range(20) if i >> b & 1) for i in range(3000)], np.uint64))
    i, j = simhash.trie_links(values, 0, 0, 1)
    assert len(i) == len(values) - 1  # a spanning forest of one component, not every link


def test_documents_with_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, "x"), (3, text.upper(), "x"), (3, text.upper(), "x"), (9, None, None), (8, "", "x"), (None, text, "x"), (7, "other words entirely here", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect())
    mark = f"{plain_simhash(text):016x}"
    other = f"{plain_simhash(rows[-1][1]):016x}"
    assert got == [(-1, mark, 3), (3, mark, 3), (3, mark, 3), (5, mark, 3), (7, other, 7), (8, "0" * 16, 8), (9, "0" * 16, 8)]
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [3, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    first, second, third = ("the quick brown fox jumps over the lazy dog", "some other words that stand here alone", "rows that nobody gave any id at all")
    rows = [(1, first, "x"), (2, first, "x"), (2, second, "x"), (4, second, "x"), (4, second, "x"), (None, third, "x"), (None, third, "x")]
    kept = simhash.keep_first(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == [(-1, third), (1, first), (2, second)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51), (51, 50)], "x long, y long")
    got = {r.node: r.component for r in components.components(links, "x", "y").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {51: 50}

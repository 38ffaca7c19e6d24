"""The prefix trie against one built in plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from dimforge.llm import trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below, held = children.get(prefix, []), members[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        saved[prefix] = sum(saved[p] for p in below) + (len(held) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(prefix))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(held), len(prefix), parent, len(held), len(below), leaves[prefix], saved[prefix], digest))
    return sorted(rows, key=str)


def trie_of(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()), key=str)


@pytest.mark.parametrize("height, span", [(32, 1 << 16), (2, 4)])
def test_equals_a_plain_trie(spark, monkeypatch, height, span):
    """Copies, shared openings, turnless conversations and a long one; low bands and spans take more rounds."""
    monkeypatch.setattr(trie, "HEIGHT", height)
    monkeypatch.setattr(trie, "SPAN", span)
    rng = random.Random(height)
    conversations = {i: [("user", rng.choice("aé")), *(("bot", rng.choice("xy")) for _ in range(rng.randrange(6)))] for i in range(0, 300, 2)}
    conversations |= {901: [], 902: [], 903: [("user", "a")] * 45, **{i: [("user", "same"), ("bot", "")] for i in range(1000, 1040)}}
    assert trie_of(spark, conversations) == plain_trie(conversations)


def test_odd_turns(spark):
    """Null turns come first, null texts are empty, repeated rows are turns, and rows without conv_id are left out."""
    rows = [(1, 5, "u", "b", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 1, "u", "b", ""), (2, 1, "u", "b", ""), (None, 0, "u", "b", "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = sorted((tuple(r) for r in trie.prefix_trie(turns, turns).collect()), key=str)
    assert got == plain_trie({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})
    assert trie.prefix_trie(turns.limit(0), turns.limit(0)).count() == 0
    assert [r[1] for r in trie.prefix_trie(turns.limit(0), turns).collect()] == [0]

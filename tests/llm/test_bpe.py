"""The lexicon against a dictionary, and encoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dimforge.llm import bpe, lexicon

PATH = "word_bpe_49k.json"


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_lexicon_finds_its_words_only(scratch, count):
    rng = random.Random(count)
    words = sorted({"".join(rng.choices(["st", "ing", "é", "a", "re"], k=rng.randint(1, 6))).encode() for _ in range(count)})
    ids = [[rng.randrange(49000) for _ in range(rng.randint(1, 4))] for _ in words]
    with open(f"{scratch}/lexicon", "wb") as out:
        out.write(lexicon.compiled(words, ids))
    found = lexicon.Lexicon(f"{scratch}/lexicon")
    asked = [*words, b"", *(w + b"q" for w in words), *(w[:-2] for w in words), b"\xc3\xb1"]
    places = found.find(pa.array([w.decode(errors="replace") for w in asked]))
    known = {w: i for i, w in enumerate(words)}
    assert places.tolist() == [known.get(w.decode(errors="replace").encode(), -1) for w in asked]
    flat, size = found.ids_of(places[: len(words)])
    assert flat.tolist() == [i for x in ids for i in x] and size.tolist() == [len(x) for x in ids]


def test_words_share_states():
    """All words that end alike need the states of one such end only."""
    states, _ = lexicon._states([a + b"tion" for a in (b"a", b"b", b"c")])
    assert len(states) == 6


@pytest.mark.parametrize("words", [0, 3, 1 << 16])
def test_round_trip_equals_the_library(spark, monkeypatch, words):
    monkeypatch.setattr(bpe, "AT_ONCE", words + 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], PATH)
    library = Tokenizer.from_file(path)
    texts = ["The cat's  hat, THE CAT", None, "", " \n", "x" * 3000, "été Été été été", "a <|endoftext|> b", "1984 été, 日本 the the", "the " * 4000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "the cat", 1), (3, "the cat", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").coalesce(2)
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"], r["ids"], r["text"]) for r in bpe.decode(bpe.encode(docs, path, words), path).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    digests = {(r["n_tokens"], r["ids_sha256"]) for r in bpe.round_trip_digests(docs, path).collect()}
    assert digests == {(len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()) for _, ids, _ in want}
    assert bpe.round_trip_digests(docs.limit(0), path).count() == 0

"""Token counts and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dimforge.llm import tokencount, tokenfiles, tokens

SPECIAL = "<|endoftext|>"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list[str]:
    rng = random.Random(3)
    parts = [*" \n\t\r \x1c'sa,é。1ªİ", "'s", " 're", "Word", "word,", " \n", SPECIAL, "é"]
    every = [f"a{chr(i)}b {chr(i)} c{chr(i)}  {chr(i)}\n{chr(i)}, \n\n{chr(i)}\n" for i in range(0x3100)]
    return ["", " ", "x" * 20_000, "word " * 5000, *every, *("".join(rng.choices(parts, k=10)) for _ in range(3000))]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_tokens_as_the_library(file):
    library = Tokenizer.from_file(path(file))
    tool = (tokens.Encoder if file.startswith("byte") else tokens.Counter)(tokens.read_definition(path(file)))
    many = texts()
    want = [library.encode(text, add_special_tokens=False).ids for text in many]
    for start in range(0, len(many), 997):
        part, ids = pa.array(many[start : start + 997]), want[start : start + 997]
        assert [(ascii(t), w) for t, f, w in zip(many[start:], tool.encode_all(part), ids, strict=False) if f.tolist() != w] == []
        if isinstance(tool, tokens.Counter):
            assert tool.count_all(part).tolist() == [len(x) for x in ids]


ROWS = [(7, "Some text, here.", 1), (None, "no id", 2), (2, None, 3), (2, "", 4), (9, "word " * 3000, 5), (4, "Some text, here.", 6), (4, "Some text, here.", 6)]


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t, _ in ROWS]
    got = [tuple(r) for r in tokencount.count_tokens(docs, path("word_bpe_49k.json")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert tokencount.count_tokens(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_files_give_the_ids_back(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, start int")
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    files = tokenfiles.write_tokens(docs, scratch, path("byte_bpe_50k.json"))
    want, start = [], 0
    for i, t, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in tokenfiles.read_digests(spark, files).collect()), key=lambda r: r[1])
    assert sorted(((r[0], *r[2:]) for r in got), key=str) == sorted(want, key=str)
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist() and sum(r[2] for r in got) == start
    assert [r[0] for r in got] == [None, 2, 2, 4, 4, 7, 9]
    one = tokenfiles.TokenFile(files[-1][1])  # a single document by its index entry
    assert one.index["doc_id"][-1] == 9 and len(one.ids(len(one) - 1)) == dict((w[0], w[1]) for w in want)[9]
    assert tokenfiles.read_digests(spark, tokenfiles.write_tokens(docs.limit(0), scratch + "/none", path("byte_bpe_50k.json"))).count() == 0

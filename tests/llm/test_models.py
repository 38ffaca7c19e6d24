"""Language identification and the quality classifier on held-out documents; fingerprints; benchmark leaks."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import decontaminate, imatch, langid, quality


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").cache()


def test_languages_of_held_out_documents(spark, documents):
    found = langid.identify_languages(documents.withColumnRenamed("n_chars", "score"), "doc_id % 4 != 2")
    rows = found.where("not learned").join(documents.select("doc_id", "lang", "text"), "doc_id").where("lang is not null and length(text) > 20").collect()
    assert len(rows) > 150
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.accepted for r in rows]) > 0.9


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "der hund und die katze " * 9, "de"), (3, None, "en"), (4, "123 !?", None), (5, "the dog", None), (None, "die katze", None), (6, "жук", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in langid.identify_languages(docs, "true").collect()}
    assert {i: r.lang_pred for i, r in got.items() if i != 6} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", None: "de"}
    assert not got[6].accepted and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in langid.identify_languages(docs, "false").collect()} == {"und"}
    assert langid.identify_languages(docs.limit(0), "true").count() == 0


def learned(spark, text: str, **options) -> langid.Identifier:
    return langid.train(spark.createDataFrame([("en", text), ("en", None), (None, "nobody")], "lang string, text string"), **options)


def test_emoji_are_no_letters(spark):
    model = learned(spark, "the cat and the dog")
    assert model.identify("😀🎉 🚀")[0] == "und"
    assert model.identify("😀 the dog")[0] == model.identify("𝒳𐐷")[0] == "en"


def plain_kneser_ney(text: str, context: str, letter: str) -> float:
    """The estimate by its definition, from n-grams held as texts."""
    padded = "   " + text
    tables = {4: Counter(padded[i : i + 4] for i in range(len(text)))}
    for length in (3, 2, 1):
        tables[length] = Counter(g[1:] for g in tables[length + 1])

    def estimate(length: int, context: str) -> float:
        if not length:
            return 1 / (len(tables[1]) + 1)
        table, shorter = tables[length], estimate(length - 1, context[1:])
        once, twice = ([*table.values()].count(k) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = {g: n for g, n in table.items() if g[:-1] == context}
        if not after:
            return shorter
        total = sum(after.values())
        return max(0, after.get(context + letter, 0) - discount) / total + discount * len(after) / total * shorter

    return estimate(4, context)


def code(gram: str) -> int:
    return sum((0 if c == " " else ord(c)) << 16 * i for i, c in enumerate(reversed(gram)))


def test_kneser_ney_probabilities(spark):
    text = "the cat sat on the mat and that was that and the other thing then sat there"
    whole, pruned = learned(spark, text).models[0], learned(spark, text, min_share=0.02).models[0]
    letters = " " + "".join(sorted({*text} - {" "}))
    for context in ("the", "tha", "zzz", "at ", " th", "n t"):
        grams = np.array([code(context + c) for c in letters], np.uint64)
        want = [plain_kneser_ney(text, context, c) for c in letters]
        assert np.allclose(whole.probability(grams), want)
        for model in (whole, pruned):  # what pruned n-grams held goes to the shorter ones
            assert 0.9 < model.probability(grams).sum() <= 1.0001
    assert len(pruned.grams[4][0]) < len(whole.grams[4][0])


def test_quality_of_held_out_documents(spark, documents, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = quality.score_quality(documents, labels.where("doc_id % 3 > 0"))
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good = [r.keep for r in rows if r.quality == 1]
    bad = [r.keep for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.35
    assert scored.count() == documents.count()


def test_views_teach_each_other(spark):
    rng = np.random.default_rng(0)
    y = rng.random(6000) < 0.5
    views = tuple((y[:, None] * 2.4 + rng.normal(size=(6000, 6)) * 2).astype(np.float32) for _ in range(2))
    pick = lambda s: tuple(v[s] for v in views)
    few, rest = slice(0, 60), slice(4000, None)
    rows = list(zip(range(60, 4000), *(quality.pack(v[60:4000]).to_pylist() for v in views)))
    pool = quality.Pool(spark.createDataFrame(rows, "row long, text binary, record binary"), confidence=0.9, per_round=500)
    taught = quality.QualityModel.cotrain(pick(few), y[few].astype(float), pool)
    alone = quality.QualityModel.cotrain(pick(few), y[few].astype(float), None)
    right = lambda m: np.mean((m.score(*pick(rest))[2] > 0.5) == y[rest])
    assert right(taught) > right(alone) - 0.005 and right(taught) > 0.9
    assert len(set(pool.given)) == len(pool.given) > 1000  # no document twice for one view


def test_all_unlabelled_documents_are_scored(spark):
    """Every document either view is sure about is found, and lessons keep the kinds' proportion."""
    rng = np.random.default_rng(1)
    values = rng.normal(size=(5000, 1)).astype(np.float16)
    rows = [(i, v, v) for i, v in enumerate(quality.pack(values).to_pylist())]
    pool = quality.Pool(spark.createDataFrame(rows, "row long, text binary, record binary"), confidence=0.7, per_round=100)
    view = quality.Logistic(np.array([1.0, 0.5]), np.zeros(1), np.ones(1))
    p = view.probability(values)
    assert {(r.row, r.learner, r.label) for r in pool.sure((view, view)).collect()} == {
        (i, v, int(x >= 0.7)) for i, x in enumerate(p) if x >= 0.7 or x <= 0.3 for v in (0, 1)
    }
    good, bad = (p >= 0.7).sum(), (p <= 0.3).sum()
    for x, labels in pool.lessons((view, view)):
        assert len(x) == len(labels) in (100, 101) and abs(labels.mean() - good / (good + bad)) < 0.02


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "x", "a", "b", 1)], "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(1, None), (1, 1)], "doc_id long, quality int")
    assert [r.keep for r in quality.score_quality(docs, labels).collect()] == [True, True]
    assert quality.keep_good(docs, labels).count() == 2 and quality.keep_good(docs.limit(0), labels).count() == 0


def test_fingerprints_and_edited_texts(spark, documents):
    rows = sorted(((r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()))
    got = {r.doc_id: r for r in imatch.compare_edited(documents.withColumnRenamed("lang", "term")).collect()}
    assert len(got) == len(rows)
    by_text = {}
    for i, (doc_id, text) in enumerate(rows):
        k, after = len(text) // 4, rows[(i + 1) % len(rows)][1]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
    long = [r for r in got.values() if r.n_chars > 500]
    assert np.mean([r.near_edited for r in long]) > 0.3 and np.mean([r.near_next for r in long]) < 0.1


def test_fingerprints_of_odd_rows(spark):
    docs = spark.createDataFrame([(3, "b c"), (3, "b c"), (1, None), (None, "𝒳é z" * 3), (9, "")], "doc_id long, text string")
    got = imatch.compare_edited(docs).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 3, 3, 12]
    assert [r.near_next for r in got if r.doc_id == 3].count(1.0) == 1
    assert imatch.compare_edited(docs.limit(0)).count() == 0


def test_edited_texts_of_a_large_copy_group(spark):
    rng = random.Random(5)
    copied = " ".join(f"copied{i}" for i in range(200))
    docs = [(i, copied if i % 3 == 0 else " ".join(f"w{rng.randrange(3000)}" for _ in range(200))) for i in range(300)]
    got = imatch.compare_edited(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id % 3 = 0").collect()
    assert len({r.fingerprint for r in got}) == 1
    assert min(r.near_edited for r in got) > 0.2 and max(r.near_next for r in got) < 0.1


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 4))) for _ in range(n)]


def test_edited_items_are_found(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (8, 15, 25, 40, 60) for _ in range(12)]
    docs, want = [], set()
    for k, item in enumerate(items):
        text = list(item)
        for _ in range(int(len(item) * 0.2)):  # replace words, up to the limit
            text[rng.randrange(len(text))] = "new"
        docs.append((k, " ".join(words(rng, 200) + text + words(rng, 200)).upper().replace(" ", ", ")))
        want.add((k, k))
        docs.append((1000 + k, " ".join(words(rng, 400))))
    docs += [(2000, None), (2001, ""), (None, " ".join(items[0]))]
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(98, "too short"), (99, None)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = decontaminate.find_items(table, bench, block_items=25).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= want | {(None, 0)} and len(found) >= 0.95 * (len(want) + 1)
    kept = decontaminate.without_items(table, bench)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} >= {1000 + k for k in range(len(items))} | {2000, 2001}
    assert kept.count() == len(docs) - len(found)
    assert decontaminate.find_items(table, bench.limit(0)).count() == 0 and decontaminate.without_items(table.limit(0), bench).count() == 0


def test_items_with_words_left_out_at_the_end_and_alone():
    rng = random.Random(6)
    items = [words(rng, n) for n in (5, 8, 15, 40, 60) for _ in range(20)]
    finder = decontaminate.Finder([(k, " ".join(x)) for k, x in enumerate(items)])
    for k, item in enumerate(items):
        left = sorted(rng.sample(range(len(item)), len(item) - len(item) // 5))
        part, before = [item[i] for i in left], words(rng, 90)
        for text in (part, before + part):
            found = [m for m in finder.find(" ".join(text)) if m[0] == k]
            assert len(found) == 1 and found[0][1] + found[0][2] <= len(text) and found[0][3] <= len(item) // 5


def test_long_items_are_found_among_many_short_ones():
    rng = random.Random(8)
    items = [words(rng, n) for n in [10] * 300 + [200, 500] * 10]
    finder = decontaminate.Finder([(k, " ".join(x)) for k, x in enumerate(items)])
    for k, item in list(enumerate(items))[300:]:
        left = sorted(rng.sample(range(len(item)), len(item) - len(item) // 5))
        text = words(rng, 50) + [item[i] for i in left] + words(rng, 50)
        assert [m[0] for m in finder.find(" ".join(text))] == [k]


def test_short_items_are_found_as_exact_copies_if_asked_for():
    items = [(1, "alpha beta"), (2, "gamma delta eps"), (3, "word")]
    finder = decontaminate.Finder(items, min_words=2)
    assert sorted(finder.find("x Alpha, beta gamma delta x eps gamma delta eps word")) == [(1, 1, 2, 0), (2, 7, 3, 0)]
    assert decontaminate.Finder(items).find("alpha beta") == []


def test_each_place_of_an_item_is_found():
    rng = random.Random(7)
    item = words(rng, 20)
    finder = decontaminate.Finder([(1, " ".join(item))])
    text = item * 2 + words(rng, 3) + item + words(rng, 5000) + item
    assert finder.find(" ".join(text)) == [(1, 0, 20, 0), (1, 20, 20, 0), (1, 43, 20, 0), (1, 5063, 20, 0)]


def test_closest_part():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 2, 8, 3, 4, 9])
    assert decontaminate.closest(item, text) == (1, 1, 6)


def plain_likeness(a: str, b: str) -> float:
    """Likeness by nothing but two fingerprints."""
    parts = [[x[i : i + 6] for i in range(0, len(x), 6)] for x in (a, b)]
    size = len(parts[0]) // 2  # hashes of lexicon terms, then those of all terms
    lexicon = imatch.EMPTY not in (parts[0][0], parts[1][0])
    parts = [p[:size] if lexicon else p[size:] for p in parts]
    best, start = float(parts[0][0] == parts[1][0]), 1
    for _, count in imatch.SUBSETS[1:]:
        pairs = [(x, y) for x, y in zip(parts[0][start : start + count], parts[1][start : start + count]) if (x, y) != (imatch.EMPTY,) * 2]
        if len(pairs) >= 4:
            best = max(best, sum(x == y for x, y in pairs) / len(pairs))
        start += count
    return best


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_likeness_follows_from_fingerprints(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = sorted(imatch.compare_edited(docs).collect(), key=lambda r: r["doc_id"])
    assert all(abs(plain_likeness(r["fingerprint"], r["edited_fingerprint"]) - r["near_edited"]) < 1e-9 for r in rows)
    if folder == "sf0.01":  # ids are distinct there, so the next document is known
        following = [*rows[1:], rows[0]]
        assert all(abs(plain_likeness(a["fingerprint"], b["fingerprint"]) - a["near_next"]) < 1e-9 for a, b in zip(rows, following))

"""Language identification by character language models with Kneser-Ney smoothing.

For every language an interpolated Kneser-Ney model predicts each letter from the three
characters before it. A text gets the language whose model has the lowest cross-entropy
per character. Four characters of 16 bits make a 64-bit code that serves as the n-gram's
hash; a model is a sorted array of such codes with their log-probabilities.

The n-grams are counted over all learning documents as a Spark aggregation, and discounts
are estimated from all of them. The model keeps those n-grams that make up at least
MIN_SHARE of their language's text, so it has at most 1 / MIN_SHARE entries per language
and length, however large the corpus is. What the others held goes to shorter n-grams.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.tables import stored

ORDER = 4
MIN_SHARE = 2.0**-20
UNKNOWN = "und"
SCORED = "doc_id long, learned boolean, lang string, lang_pred string, score double, cross_entropy double"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def codes(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text: lower-case letters, every run of others as one blank.

    Empty if the text has no letter. Letters beyond 16 bits are folded into them.
    """
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.uint64)
    chars = np.where(letter, chars & 0xFFFF, 0)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), chars[keep].astype(np.uint64)])
    n = len(padded) - ORDER + 1
    out = padded[:n].copy()
    for i in range(1, ORDER):
        out = (out << np.uint64(16)) | padded[i : i + n]
    return out


class LanguageModel:
    """Interpolated Kneser-Ney estimates of one language.

    tables: for each length, n-grams with their counts and the counts of all n-grams that
    share their context. seen: for each length, how many n-grams there are of count one, of
    count two, and at all. Totals and seen cover the language's whole text; n-grams missing
    from the tables leave their share to the shorter ones.
    """

    def __init__(self, tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], seen: dict[int, tuple[int, int, int]]):
        self.grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.backoff: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.floor = 1.0 / (seen[1][2] + 1)
        for o in range(1, ORDER + 1):
            keys, n, total = tables.get(o, (np.empty(0, np.uint64), np.empty(0), np.empty(0)))
            order = np.argsort(keys)
            keys, once, twice = keys[order], *seen[o][:2]
            discount = once / (once + 2 * twice) if once and twice else 0.5
            share = np.maximum(n[order] - discount, 0) / total[order]
            context, start = np.unique(keys >> np.uint64(16), return_index=True)
            rest = 1 - np.add.reduceat(share, start) if len(keys) else share
            self.backoff[o] = (context, rest)
            rest = np.repeat(rest, np.diff(np.append(start, len(keys))))
            self.grams[o] = (keys, share + rest * self.probability(keys & self._low(o - 1), o - 1))

    @staticmethod
    def _low(order: int) -> np.uint64:
        return np.uint64((1 << 16 * order) - 1)

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of the last character of each n-gram after those before it."""
        if order == 0:
            return np.full(len(grams), self.floor)
        keys, values = self.grams[order]
        if not len(keys):
            return self.probability(grams & self._low(order - 1), order - 1)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out, missing = values[at], keys[at] != grams
        if missing.any():
            rare = grams[missing]
            context, weight = self.backoff[order]
            at = np.minimum(np.searchsorted(context, rare >> np.uint64(16)), len(context) - 1)
            weight = np.where(context[at] == rare >> np.uint64(16), weight[at], 1.0)
            out[missing] = weight * self.probability(rare & self._low(order - 1), order - 1)
        return out


class Identifier:
    """All languages' models, merged into one sorted array for the n-grams any of them has seen."""

    def __init__(self, models: dict[str, LanguageModel]):
        self.languages = sorted(models)
        self.models = [models[x] for x in self.languages]
        if not self.models:
            return
        self.grams = np.unique(np.concatenate([m.grams[ORDER][0] for m in self.models]))
        self.log = np.stack([np.log(m.probability(self.grams)) for m in self.models], axis=1).astype(np.float32)

    def cross_entropy(self, grams: np.ndarray) -> np.ndarray:
        """Nats per character under each language's model."""
        grams = np.sort(grams)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        total = self.log[at[known]].sum(axis=0, dtype=np.float64)
        if not known.all():
            total += [np.log(m.probability(grams[~known])).sum() for m in self.models]
        return -total / len(grams)

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, its share of the evidence (0 to 1), and cross-entropy of a text."""
        grams = codes(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, None
        entropy = self.cross_entropy(grams)
        best = int(entropy.argmin())
        # Neighbouring characters aren't independent: the evidence counts as a quarter of its length.
        weight = np.exp(-(entropy - entropy[best]) * len(grams) / ORDER)
        return self.languages[best], float(1 / weight.sum()), float(entropy[best])


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows with a language; tasks count before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def merge(parts: list) -> list:
            keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return [(keys, np.bincount(back, np.concatenate([n for _, n in parts])).astype(np.int64))]

        for batch in batches:
            grams = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams[lang].append(codes(text.as_py()))
            for lang, parts in grams.items():
                held[lang] = merge([*held[lang], np.unique(np.concatenate(parts), return_counts=True)])
        for lang, parts in held.items():
            for keys, n in parts:
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def all_lengths(counts: DataFrame) -> DataFrame:
    """(lang, length, gram, n, total): n-grams of every length, from counts of the longest.

    The count of a shorter n-gram is the number of characters seen before it. total adds up
    the counts of all n-grams with the same context.
    """
    longest, tables = counts.select("lang", F.lit(ORDER).alias("length"), "gram", "n"), []
    for length in range(ORDER, 0, -1):
        tables.append(longest)
        end = F.col("gram").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        longest = longest.groupBy("lang", F.lit(length - 1).alias("length"), end.alias("gram")).agg(F.count("*").alias("n"))
    same_context = Window.partitionBy("lang", "length", F.shiftrightunsigned("gram", 16))  # a row per character at most
    return reduce(DataFrame.union, tables).withColumn("total", F.sum("n").over(same_context))


def train(docs: DataFrame, min_share: float = MIN_SHARE) -> Identifier:
    """Fit the models on all given rows (text, lang).

    Discounts and totals come from all n-grams; the models keep those n-grams that make up
    at least min_share of their language's counts.
    """
    counts = stored(all_lengths(stored(count_grams(docs), "char-grams")), "char-grams-by-length")
    seen = counts.groupBy("lang", "length").agg(
        F.sum("n").alias("sum"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"), F.count("*").alias("kinds")
    )
    seen = stored(seen, "char-gram-totals")  # a row per language and length
    kept = counts.join(F.broadcast(seen), ["lang", "length"]).where(F.col("n") >= F.col("sum") * min_share)
    table = kept.select("lang", "length", "gram", "n", "total").toArrow()
    lang, length = table["lang"].combine_chunks().dictionary_encode(), table["length"].to_numpy()
    index, names = lang.indices.to_numpy(zero_copy_only=False), lang.dictionary.to_pylist()
    gram, n, total = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy(), table["total"].to_numpy()
    tables, kinds = defaultdict(dict), defaultdict(dict)
    for r in seen.collect():
        at = (length == r["length"]) & (index == names.index(r["lang"])) if r["lang"] in names else np.zeros(len(gram), bool)
        tables[r["lang"]][r["length"]] = (gram[at], n[at], total[at])
        kinds[r["lang"]][r["length"]] = (r["once"], r["twice"], r["kinds"])
    return Identifier({x: LanguageModel(tables[x], kinds[x]) for x in tables})


def identify_languages(docs: DataFrame, learn: str, coverage: float = 0.999) -> DataFrame:
    """Learn from the rows that satisfy `learn`, then predict the language of every row.

    Returns doc_id, learned (the row satisfies learn), lang_pred, score, cross_entropy and
    accepted. lang_pred is a learned language, or `und` where the text is null or has no
    letter. accepted is false where the cross-entropy is above what a share `coverage` of the
    learning texts in that language stay below: the text is probably in none of them.
    Rows without lang are predicted but not learned from; other columns are ignored, and
    without any learning text all rows are `und`.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(learn), F.lit(False)).alias("learned"), "lang", "text")
    model = docs.sparkSession.sparkContext.broadcast(train(rows.where("learned")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(model.value.identify(t.as_py()) for t in batch.column(3)), strict=True)) or [(), (), ()]
            kinds = (pa.string(), pa.float64(), pa.float64())
            yield pa.record_batch([*batch.columns[:3], *(pa.array(x, k) for x, k in zip(found, kinds, strict=True))], names=[c.split()[0] for c in SCORED.split(", ")])

    scored = stored(rows.mapInArrow(run, SCORED), "languages")
    usual = (
        scored.where("learned and lang = lang_pred")
        .groupBy("lang_pred")
        .agg(F.percentile_approx("cross_entropy", F.lit(coverage), F.lit(10_000)).alias("usual"))
    )
    return scored.join(F.broadcast(usual), "lang_pred", "left").select(
        "doc_id", "learned", "lang_pred", "score", "cross_entropy", F.coalesce(F.col("cross_entropy") <= F.col("usual"), F.lit(False)).alias("accepted")
    )

"""Find benchmark items in documents, also with some words changed.

An edit spoils at most two of an item's pairs of neighbouring words, so a place that
holds the item has a known number of its pairs close together. An index from pairs to
items counts them for each stretch of a document. This leaves few items and places, and
rules out none that is near enough, whatever the item's length and the kind of edits.
An exact edit distance decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
MIN_WORDS = 5
#: Words of a document whose pairs are counted together, at least.
STRETCH = 1 << 11
MATCH = "doc_id long, item_id long, start_word long, n_words int, edits int"


def words(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANK).split()


def _distances(item: np.ndarray, text: np.ndarray, anywhere: bool) -> np.ndarray:
    """Word edit distance of item to the text before each place, from its start or from anywhere."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64) if anywhere else steps
    for word in item:
        best = np.empty_like(row)
        best[0] = row[0] + 1
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    return row


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the part of text with the smallest word edit distance to item."""
    ends = _distances(item, text, True)
    end = int(ends.argmin())
    back = _distances(item[::-1], text[:end][::-1], False)
    return int(ends[end]), end - int(back.argmin()), end


def places(item: np.ndarray, text: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """(edits, start, end) of the parts of text within `most` edits of item; they don't overlap."""
    ends, last = np.flatnonzero(_distances(item, text, True) <= most), 0
    while len(ends):
        first = max(last, int(ends[0]) - len(item) - most)
        edits, start, end = closest(item, text[first : int(ends[0]) + 2 * most])
        after = int(ends[0]) + 1
        if edits <= most:
            yield edits, first + start, first + end
            last = first + end
            after = max(after, last + len(item) - most)
        ends = ends[np.searchsorted(ends, after) :]


class Finder:
    """Finds items in texts. items: (item_id, text); those under min_words words, two at least, are left out."""

    def __init__(self, items: Iterable[tuple[int, str | None]], similarity: float = 0.8, min_words: int = MIN_WORDS):
        self.similarity = similarity
        split = [(i, w) for i, text in items if len(w := words(text)) >= max(2, min_words)]
        self.vocabulary = {w: k for k, w in enumerate(sorted({x for _, ws in split for x in ws}))}
        self.ids = [i for i, _ in split]
        self.items = [np.array([self.vocabulary[x] for x in ws], np.int64) for _, ws in split]
        lengths = np.array([len(x) for x in self.items], np.int64)
        #: Pairs of an item that any place near enough to it shares at least; an edit spoils two.
        self.shared = lengths - 1 - 2 * np.array([self.edits(n) for n in lengths], np.int64)
        self.longest = int(lengths.max(initial=0))
        pairs = np.concatenate([self._pairs(x) for x in self.items] or [np.empty(0, np.int64)])
        order = np.argsort(pairs, kind="stable")
        #: All pairs in order; holders[first[i] : first[i + 1]] are the items that hold pair i.
        self.pairs, first = np.unique(pairs[order], return_index=True)
        self.first = np.append(first, len(pairs))
        self.holders = np.repeat(np.arange(len(lengths)), lengths - 1)[order]

    def edits(self, length: int) -> int:
        return int((1 - self.similarity) * length + 1e-9)

    def _pairs(self, ids: np.ndarray) -> np.ndarray:
        return np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.vocabulary) + ids[1:], -1)

    def _candidates(self, pairs: np.ndarray) -> dict[int, list[slice]]:
        """Items that share enough pairs with a stretch of a document, and those stretches.

        Neighbouring stretches overlap by the longest place, so each place lies within one.
        """
        overlap = self.longest + self.edits(self.longest)
        step, out = max(STRETCH, 2 * overlap), {}
        for start in range(0, max(1, len(pairs) - overlap), step):
            stretch = slice(start, start + step + overlap)
            kinds = np.unique(pairs[stretch])
            kinds = kinds[kinds >= 0]
            low, count = self.first[kinds], self.first[kinds + 1] - self.first[kinds]
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            held = np.bincount(self.holders[entry], minlength=len(self.items))
            for k in np.flatnonzero(held >= self.shared).tolist():
                out.setdefault(k, []).append(stretch)
        return out

    def _regions(self, k: int, pairs: np.ndarray, stretches: list[slice]) -> Iterator[tuple[int, int]]:
        """Separate parts of a document, as (start, end) in words, that hold all places near enough to item k."""
        need, longest = int(self.shared[k]), len(self.items[k]) + self.edits(len(self.items[k]))
        if need < 1:
            yield 0, len(pairs) + 1
            return
        own = np.searchsorted(self.pairs, self._pairs(self.items[k]))
        at = np.unique(np.concatenate([s.start + np.flatnonzero(np.isin(pairs[s], own)) for s in stretches]))
        low, high = at[: len(at) - need + 1], at[need - 1 :]
        close = high - low <= longest - 2
        start, end = np.maximum(high[close] + 2 - longest, 0), low[close] + longest
        if len(start):
            cut = np.flatnonzero(start[1:] > end[:-1])
            yield from zip(start[np.append(0, cut + 1)].tolist(), end[np.append(cut, -1)].tolist(), strict=True)

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, start_word, n_words, edits) of each place of a text that holds an item."""
        if not self.items:
            return []
        number = self.vocabulary.get
        ids = np.array([number(w, -1) for w in words(text)], np.int64)
        if not len(ids):
            return []
        pairs = self._pairs(ids)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        pairs = np.where(self.pairs[at] == pairs, at, -1)
        out = []
        for k, stretches in self._candidates(pairs).items():
            item = self.items[k]
            for first, end in self._regions(k, pairs, stretches):
                found = places(item, ids[first:end], self.edits(len(item)))
                out += [(self.ids[k], first + a, b - a, edits) for edits, a, b in found]
        return out


def finders(benchmark: DataFrame, similarity: float, block_items: int, min_words: int) -> Iterator[Finder]:
    """Finders for all items, block by block, so that none outgrows a task's memory."""
    block = []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        block.append(tuple(row))
        if len(block) == block_items:
            yield Finder(block, similarity, min_words)
            block = []
    if block:
        yield Finder(block, similarity, min_words)


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_items: int = 20_000, min_words: int = MIN_WORDS) -> DataFrame:
    """Places in documents that hold a benchmark item with at most 1 - similarity of its words edited.

    Returns doc_id, item_id, start_word, n_words and edits, one row per place; documents
    without any give no row. Case and punctuation don't matter. Null and empty texts hold
    nothing. Items under min_words words are not searched, as everyday phrases would match;
    below five words only exact copies count. Repeated documents and items give repeated
    rows. Each block of items reads the documents once.
    """
    spark = docs.sparkSession
    rows, out = docs.select(F.col("doc_id").cast("long"), "text"), None
    for finder in finders(benchmark, similarity, block_items, min_words):
        shared = spark.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc.as_py(), *m) for doc, text in zip(*batch.columns, strict=True) for m in shared.value.find(text.as_py())]
                if found:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.record_batch(
                        [pa.array(x, k) for x, k in zip(zip(*found, strict=True), kinds, strict=True)], names=[c.split()[0] for c in MATCH.split(", ")]
                    )

        part = rows.mapInArrow(run, MATCH)
        out = part if out is None else out.union(part)
    return spark.createDataFrame([], MATCH) if out is None else out


def without_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_items: int = 20_000, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; no row is shuffled.

    Items are found as in find_items. Null and empty texts are kept, repeated rows are
    judged alike, an empty table stays empty, and any further columns are carried along.
    """
    at = docs.columns.index("text")
    for finder in finders(benchmark, similarity, block_items, min_words):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.find(t.as_py()) for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs

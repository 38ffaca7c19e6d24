"""Document quality by co-training two classifiers on separate views.

One classifier sees only a document's text, the other only its record: source, language
and stated length. In each round each of them labels the unlabelled documents it is most
sure about for the other one to learn from. Both are calibrated on labelled documents
they haven't learned from, and the calibrated views are combined into one score.

Every round scores all unlabelled documents in Spark and takes a bounded number of those
a view is sure about. The labelled documents to learn from are bounded as well
(MOST_LABELLED). Whole texts are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.tables import stored

TEXT_BINS, SOURCE_BINS, LANG_BINS = 512, 64, 16
MOST_LABELLED = 10_000
SURE = "row long, learner int, label int"


def text_view(text: str | None) -> np.ndarray:
    """Hashed frequencies of three-byte sequences, and how varied the words and sequences are."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(TEXT_BINS + 5, np.float32)
    words = raw.split()
    out[-1] = np.log1p(len(words))
    if len(raw) < 3:
        return out
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    slot = ((b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(23)
    share = np.bincount(slot, minlength=TEXT_BINS) / len(slot)
    out[:TEXT_BINS] = np.sqrt(share)
    out[-2] = np.log(len(set(words)) / max(1, len(words)) + 1e-3)
    out[-3] = share.max()
    out[-4] = np.sqrt((share**2).sum())
    out[-5] = len(raw) / (len(words) + 1) / 10
    return out


def record_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed source and language, and the stated length; nulls are values of their own."""
    out = np.zeros(SOURCE_BINS + LANG_BINS + 3, np.float32)
    out[zlib.crc32(repr(source).encode()) % SOURCE_BINS] = 1
    out[SOURCE_BINS + zlib.crc32(repr(lang).encode()) % LANG_BINS] = 1
    size = np.log1p(max(0, n_chars or 0))
    out[-3:] = (n_chars is None, size / 10, size**2 / 100)
    return out


@dataclass
class Logistic:
    """Ridge logistic regression on standardised columns, by Newton steps."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 3.0) -> Logistic:
        """Fit on all rows, of which only a block at a time is held in double precision."""
        blocks = [slice(i, i + 1000) for i in range(0, len(x), 1000)]
        mean = sum(x[b].sum(axis=0, dtype=np.float64) for b in blocks) / len(x)
        scale = np.sqrt(sum(((x[b] - mean) ** 2).sum(axis=0) for b in blocks) / len(x)) + 1e-6
        w = np.zeros(x.shape[1] + 1)
        penalty = np.full(len(w), ridge)
        penalty[-1] = 1e-6
        for _ in range(12):
            slope, curve = penalty * w, np.diag(penalty)
            for b in blocks:
                z = np.hstack([(x[b] - mean) / scale, np.ones((len(x[b]), 1))])
                p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
                slope += z.T @ (p - y[b])
                curve += (z.T * (p * (1 - p) + 1e-6)) @ z
            step = np.linalg.solve(curve, slope)
            w -= step
            if abs(step).max() < 1e-4:
                break
        return cls(w, mean, scale)

    def logit(self, x: np.ndarray) -> np.ndarray:
        weights = self.weights[:-1] / self.scale
        parts = [x[i : i + 1000] @ weights for i in range(0, len(x), 1000)]
        return np.clip(np.concatenate([*parts, []]) - self.mean @ weights + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


def pack(view: np.ndarray) -> pa.Array:
    """A view's rows in half precision, as bytes."""
    return pa.array([row.tobytes() for row in view.astype(np.float16)], pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float16)


@dataclass
class Pool:
    """Unlabelled documents for the views to label for each other.

    features: row (a distinct number), and both views packed as text and record.
    """

    features: DataFrame
    confidence: float = 0.97
    per_round: int = 1000
    #: (row, learner): what each view has learned from already, at most per_round more a round.
    given: list[tuple[int, int]] = field(default_factory=list)

    def sure(self, views: tuple[Logistic, Logistic]) -> DataFrame:
        """(row, learner, label) of all documents that one view is sure about, for the other to learn from."""
        shared, limit = self.features.sparkSession.sparkContext.broadcast(views), self.confidence

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for teacher, learner in ((0, 1), (1, 0)):
                    p = shared.value[teacher].probability(unpack(batch.column(1 + teacher)))
                    at = np.flatnonzero((p >= limit) | (p <= 1 - limit))
                    kinds = (pa.array(np.full(len(at), learner, np.int32)), pa.array((p[at] >= limit).astype(np.int32)))
                    yield pa.record_batch([batch.column(0).take(pa.array(at)), *kinds], names=["row", "learner", "label"])

        return self.features.select("row", "text", "record").mapInArrow(run, SURE)

    def lessons(self, views: tuple[Logistic, Logistic]) -> list[tuple[np.ndarray, np.ndarray]]:
        """New documents and labels for each view: both kinds in the proportion they occur, drawn by hash."""
        spark = self.features.sparkSession
        given = spark.createDataFrame(self.given, "row long, learner int")
        sure = stored(self.sure(views).join(F.broadcast(given), ["row", "learner"], "left_anti"), "sure-labels")
        found = {(r["learner"], r["label"]): r["count"] for r in sure.groupBy("learner", "label").count().collect()}
        picks = spark.createDataFrame([], SURE)
        for (learner, label), n in found.items():
            total = n + found.get((learner, 1 - label), 0)
            most = -(-n * self.per_round // max(total, self.per_round))
            kind = sure.where((F.col("learner") == learner) & (F.col("label") == label))
            picks = picks.union(kind.orderBy(F.xxhash64("row"), "row").limit(most))
        chosen = self.features.join(F.broadcast(picks), "row").toArrow().sort_by([("learner", "ascending"), ("row", "ascending")])
        self.given += zip(chosen["row"].to_pylist(), chosen["learner"].to_pylist(), strict=True)
        parts = [chosen.filter(pc.equal(chosen["learner"], view)) for view in (0, 1)]
        return [(unpack(part[name]), part["label"].to_numpy().astype(float)) for part, name in zip(parts, ("text", "record"), strict=True)]


@dataclass
class QualityModel:
    """Both views' classifiers, their calibration and the combination."""

    views: tuple[Logistic, Logistic]
    calibrated: tuple[Logistic, Logistic]
    combined: Logistic

    @classmethod
    def cotrain(cls, labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: Pool | None, rounds: int = 4) -> QualityModel:
        held = np.arange(len(y)) % 4 == 3
        x, known = [[v[~held]] for v in labelled], [[y[~held]], [y[~held]]]

        def fit() -> tuple[Logistic, Logistic]:
            return tuple(Logistic.fit(np.concatenate(x[v]), np.concatenate(known[v])) for v in (0, 1))

        views = fit()
        for _ in range(rounds if pool else 0):
            lessons = pool.lessons(views)
            if not any(len(labels) for _, labels in lessons):
                break
            for v, (rows, labels) in enumerate(lessons):
                if len(labels):
                    x[v].append(rows)
                    known[v].append(labels)
            views = fit()
        logits = [views[v].logit(labelled[v][held])[:, None] for v in (0, 1)]
        calibrated = tuple(Logistic.fit(z, y[held], 1.0) for z in logits)
        both = np.hstack([c.logit(z)[:, None] for c, z in zip(calibrated, logits, strict=True)])
        return cls(views, calibrated, Logistic.fit(both, y[held], 1.0))

    def score(self, text: np.ndarray, record: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by the text, by the record, and by both."""
        logits = [c.logit(v.logit(x)[:, None]) for c, v, x in zip(self.calibrated, self.views, (text, record), strict=True)]
        one = lambda z: 1 / (1 + np.exp(-z))
        return one(logits[0]), one(logits[1]), self.combined.probability(np.stack(logits, axis=1))


VIEWS = ("text", "source", "lang", "n_chars")


def _views(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    text, *record = columns
    return (
        np.stack([text_view(t.as_py()) for t in text]),
        np.stack([record_view(*r) for r in zip(*(c.to_pylist() for c in record), strict=True)]),
    )


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel | None:
    """Fit on the labelled documents with the smallest hashed ids, and on all others without their labels.

    labels: doc_id, quality (1 good, 0 bad); rows with a null are ignored, and a document
    with both labels counts as bad. None if there is nothing to tell apart.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.record_batch([*part.columns[:3], *map(pack, _views(part.columns[3:]))], names=["row", "doc_id", "good", "text", "record"])

    rows = docs.select("doc_id", *VIEWS).join(F.broadcast(known), "doc_id", "left")  # most_labelled ids at most
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "good", "text", "source", "lang", F.col("n_chars").cast("long"))
    features = stored(rows.mapInArrow(run, "row long, doc_id long, good int, text binary, record binary"), "quality-views")
    table = features.where("good is not null").orderBy(F.xxhash64("doc_id"), "row").limit(most_labelled).toArrow().sort_by("doc_id")
    y = table["good"].to_numpy() > 0
    if min(y.sum(), (~y).sum()) < 8:
        return None
    mixed = np.random.default_rng(11).permutation(len(y))
    views = tuple(unpack(table[name])[mixed] for name in ("text", "record"))
    del table
    pa.default_memory_pool().release_unused()
    return QualityModel.cotrain(views, y[mixed].astype(float), Pool(features.where("good is null").select("row", "text", "record")))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, text_score, record_score, score and keep (score of at least threshold) of every row.

    Scores are probabilities of good quality. Null texts count as empty. Without at least
    eight good and eight bad labelled documents nothing can be told apart: scores are null
    and all rows are kept. Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column(0), *_scores(shared.value, batch.columns[1:], threshold)], names=["doc_id", "text_score", "record_score", "score", "keep"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang", F.col("n_chars").cast("long"))
    return rows.mapInArrow(run, "doc_id long, text_score double, record_score double, score double, keep boolean")


def _scores(model: QualityModel | None, columns: list[pa.Array], threshold: float) -> list[pa.Array]:
    n = len(columns[0])
    if model is None:
        return [*(pa.nulls(n, pa.float64()) for _ in range(3)), pa.array([True] * n)]
    parts = [model.score(*_views([c[i : i + 1000] for c in columns])) for i in range(0, n, 1000)]
    scores = [np.concatenate(x).astype(np.float64) for x in zip(*parts, strict=True)]
    return [*map(pa.array, scores), pa.array(scores[2] >= threshold)]


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier doesn't reject, unchanged; no row is shuffled.

    Scores are those of score_quality: null texts count as empty, repeated rows are judged
    alike, and all rows are kept if there are too few labels. Other columns are carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    at = [docs.columns.index(c) for c in VIEWS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(_scores(shared.value, [batch.column(i) for i in at], threshold)[3])

    return docs.mapInArrow(run, docs.schema)

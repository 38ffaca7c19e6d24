"""Encoding whole texts into token ids and decoding them, with a lexicon of the corpus's frequent words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.files import new_file
from dimforge.llm.lexicon import Lexicon, compiled
from dimforge.llm.tables import stored
from dimforge.llm.tokens import Encoder, Ids, cut, gathered, load, read_definition, worker_tool
from dimforge.sources.workspace import work_dir

#: Words of the lexicon, which bounds its file; all others are merged.
WORDS = 1 << 16
#: Ids that a worker hands on or decodes at once, unless a single text has more.
AT_ONCE = 1 << 18


def frequent_words(docs: DataFrame, definition: Broadcast[str], words: int = WORDS) -> list[str]:
    """The most frequent plain words of all texts, up to a number, as they enter the merges.

    A word is counted where it occurs more than once in a batch of texts. This decides
    only which words the lexicon saves from merging, never the ids of a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tool(Encoder, definition.value)
        for batch in batches:
            codes, distinct, _ = cut(batch.column(0))
            places, found = encoder.plain_words(distinct)
            counts = np.bincount(codes, minlength=len(distinct))[places]
            yield pa.record_batch([found.filter(pa.array(counts > 1)), pa.array(counts[counts > 1])], names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # A histogram tells from which count on there are few enough words to fetch.
    counts = stored(counts.withColumn("level", F.floor(F.log2("n") * 16)), "word-counts")
    least, held = None, 0
    for level, n in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += n
        if held > words:
            break
        least = level
    return [r[0] for r in counts.where(F.col("level") >= F.lit(least)).select("word").collect()]


def ship_lexicon(docs: DataFrame, definition: Broadcast[str], words: int = WORDS) -> str:
    """Compile the corpus's lexicon and have Spark copy it to every executor; returns its name there."""
    spark = docs.sparkSession
    frequent = pa.array(sorted(frequent_words(docs, definition, words), key=str.encode), pa.string())
    flat, size = Encoder(definition.value).merges(frequent)
    ids = np.split(flat, np.cumsum(size)[:-1]) if len(size) else []
    uri = work_dir(spark, "lexicon")
    with new_file(uri) as out:
        out.write(compiled([w.encode() for w in frequent.to_pylist()], ids))
    spark.sparkContext.addFile(uri)
    return uri.rsplit("/", 1)[1]


class LexiconEncoder(Encoder):
    """An encoder that merges only the words its lexicon doesn't hold."""

    def __init__(self, definition: str, lexicon: Lexicon):
        super().__init__(definition)
        self.lexicon = lexicon

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        places = self.lexicon.find(words)
        known, new = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
        found, merged = self.lexicon.ids_of(places[known]), self.merges(words.take(pa.array(new)))
        both = Ids.put_together(len(words), [(known, *found), (new, *merged)])
        everything = np.arange(len(words))
        return next(gathered(everything, np.array([len(words)]), both)), both.length


@lru_cache(maxsize=1)
def _encoder(definition: str, name: str) -> LexiconEncoder:
    return LexiconEncoder(definition, Lexicon(SparkFiles.get(name)))


def encode(docs: DataFrame, tokenizer_path: str, words: int = WORDS) -> DataFrame:
    """doc_id and the ids of every text, equal to those of the tokenizers library.

    No special tokens are added; nothing is cut or padded. A null text is empty and has no
    ids. Repeated rows come back repeated; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    name = ship_lexicon(docs, definition, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value, name)
        for batch in batches:
            row, ids, held = 0, [], 0
            for upto, found in enumerate(encoder.encode_all(batch.column(1)), 1):
                ids.append(found)
                held += len(found)
                if held > AT_ONCE or upto == batch.num_rows:
                    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                    yield pa.record_batch([batch.column(0).slice(row, len(ids)), lists], names=["doc_id", "ids"])
                    row, ids, held = upto, [], 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and the text that the ids stand for; special tokens stay in it."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(definition.value)
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy()
            row = 0
            while row < batch.num_rows:
                upto = max(row + 1, int(np.searchsorted(ends, ends[row] + AT_ONCE, "right")) - 1)
                part = batch.slice(row, upto - row)
                texts = tokenizer.decode_batch(part.column(1).to_pylist(), skip_special_tokens=False)
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])
                row = upto

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of every text's ids, joined by spaces, and of the text decoded from them."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode(encode(docs, tokenizer_path), tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )

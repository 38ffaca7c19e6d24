"""Token ids in binary files, each document compressed alone with a shared dictionary.

A dataset is a folder of numbered files in ascending doc_id order and one dictionary,
trained on serialized id arrays and named by its SHA-256. A file holds the documents'
Zstandard frames, then an index of (doc_id, end of the frame, number of ids), and a
footer: rows in the index, bytes per id, the dictionary's hash. Any document can be
read by its index entry alone.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.files import compressor, decompressor, locate, new_file, train_dictionary
from dimforge.llm.tokens import Encoder, load, read_definition, worker_tool
from dimforge.sources.workspace import work_dir

INDEX = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("end", "<u8"), ("ids", "<u4")])
FOOTER = "<QB32s"
MANIFEST = "file int, path string, docs long, tokens long"
DIGEST = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _dictionary_path(folder: str, digest: str) -> str:
    return f"{folder}/dictionary-{digest}.zdict"


def _sample(docs: DataFrame, definition, count: int, most_ids: int) -> list[bytes]:
    """Serialized id arrays of the documents with the smallest hashed ids."""
    ids = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    wanted = [r[0] for r in ids.collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tool(Encoder, definition.value)
        for batch in batches:
            yield pa.record_batch([pa.array([ids[:most_ids].tobytes() for ids in encoder.encode_all(batch.column(0))], pa.binary())], names=["ids"])

    rows = docs.where(F.col("doc_id").isin(wanted)).select("text").limit(2 * count)
    return [bytes(r[0]) for r in rows.mapInArrow(run, "ids binary").collect()]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, sample_docs: int = 1000, sample_ids: int = 8192
) -> list[tuple[int, str, int, int]]:
    """Encode every text, add end_id, and write the ids in ascending doc_id order.

    Returns (file, path, docs, tokens) of each file, in order. A null text is empty and
    has only its end id. Rows without doc_id come first; repeated ids stand side by side.
    The dictionary is trained on up to sample_docs documents of up to sample_ids ids.
    """
    spark = docs.sparkSession
    text = read_definition(tokenizer_path)
    definition = spark.sparkContext.broadcast(text)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    width = 2 if max(end_id, load(text).get_vocab_size() - 1) < 1 << 16 else 4
    samples = [np.frombuffer(s, "<u4").astype(f"<u{width}").tobytes() for s in _sample(rows, definition, sample_docs, sample_ids)]
    dictionary = train_dictionary(samples)
    digest = hashlib.sha256(dictionary).hexdigest()
    with new_file(_dictionary_path(folder, digest)) as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = worker_tool(Encoder, definition.value), compressor(dictionary)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        number = TaskContext.get().partitionId()
        uri, end, parts, tokens = f"{folder}/tokens-{number:06d}.bin", 0, [], 0
        last = np.array([end_id], f"<u{width}")
        with new_file(uri) as out:
            batch = first
            while batch is not None:
                index = np.zeros(batch.num_rows, INDEX)
                for i, (doc, body) in enumerate(zip(batch.column(0), encoder.encode_all(batch.column(1)), strict=True)):
                    ids = np.append(body.astype(last.dtype), last)
                    end += out.write(pack.compress(ids.tobytes()))
                    tokens += len(ids)
                    index[i] = (doc.as_py() or 0, not doc.is_valid, end, len(ids))
                parts.append(index)
                batch = next(batches, None)
            index = np.concatenate(parts)
            out.write(index.tobytes())
            out.write(struct.pack(FOOTER, len(index), width, bytes.fromhex(digest)))
        yield pa.record_batch(
            [pa.array([number], pa.int32()), pa.array([uri]), pa.array([len(index)], pa.int64()), pa.array([tokens], pa.int64())],
            names=["file", "path", "docs", "tokens"],
        )

    # The row number only spreads copies of one document over several ranges.
    dealt = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return sorted(tuple(r) for r in dealt.select("doc_id", "text").mapInArrow(write, MANIFEST).collect())


class TokenFile:
    """Reads one file: its index, and any document's ids."""

    def __init__(self, uri: str):
        fs, path = locate(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        foot = struct.calcsize(FOOTER)
        rows, self.width, digest = struct.unpack(FOOTER, self.file.read_at(foot, size - foot))
        start = size - foot - rows * INDEX.itemsize
        self.index = np.frombuffer(self.file.read_at(rows * INDEX.itemsize, start), INDEX)
        with fs.open_input_file(locate(_dictionary_path(uri.rsplit("/", 1)[0], digest.hex()))[1]) as f:
            dictionary = f.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{uri} was written with another dictionary")
        self.unpack = decompressor(dictionary)

    def __len__(self) -> int:
        return len(self.index)

    def ids(self, i: int) -> np.ndarray:
        """Ids of the file's i-th document, as unsigned 32-bit integers."""
        start = int(self.index["end"][i - 1]) if i else 0
        frame = self.file.read_at(int(self.index["end"][i]) - start, start)
        ids = np.frombuffer(self.unpack.decompress(frame), f"<u{self.width}").astype("<u4")
        if len(ids) != self.index["ids"][i]:
            raise ValueError("a document's ids don't match the index")
        return ids


def read_digests(spark: SparkSession, files: list[tuple[int, str, int, int]]) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read from the files.

    start counts the ids of all documents before; ids_crc32 is the unsigned CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(uri)
                ids = file.index["ids"].astype(np.int64)
                crc = np.fromiter((zlib.crc32(file.ids(i)) for i in range(len(file))), np.int64, len(file))
                yield pa.record_batch(
                    [
                        pa.array(file.index["doc_id"], pa.int64(), mask=file.index["no_id"].copy()),
                        pa.array(start + np.cumsum(ids) - ids),
                        pa.array(ids),
                        pa.array(crc),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    if not files:
        return spark.createDataFrame([], DIGEST)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    table = spark.createDataFrame(files, MANIFEST).select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return table.repartition(len(files)).mapInArrow(read, DIGEST)


def tokenize_corpus(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the corpus as token files in the shared work folder and list them from there."""
    spark = docs.sparkSession
    return read_digests(spark, write_tokens(docs, work_dir(spark, "tokens"), tokenizer_path))

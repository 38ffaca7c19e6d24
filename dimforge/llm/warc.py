"""Dictionary-compressed web archives (.warc.zst).

An archive starts with a skippable frame that holds a Zstandard dictionary built from
the pages themselves. Each record follows as a frame of its own, so a reader can start
at any record. Pages with equal payloads are stored once: the one with the largest
page_id is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.files import compressor, decompressor, new_file, open_file, train_dictionary
from dimforge.sources.workspace import work_dir

DICTIONARY_FRAME = 0x184D2A5D
MANIFEST = "path string, records long, bytes long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload is stored with a later page."""
    html = F.coalesce(F.col("html"), F.lit(""))
    marks = pages.where(F.octet_length(html) >= min_bytes).select(F.col("page_id").cast("long").alias("page_id"), F.sha1(html).alias("digest"))
    last = marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return marks.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, but no payload."""
    name = "none" if page_id is None else str(page_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def read_archive(uri: str) -> Iterator[tuple]:
    """The records of an archive as tuples of the RECORD columns.

    A response whose payload doesn't have the digest in its header is an error. A revisit
    has no html.
    """
    with open_file(uri) as raw:
        start = raw.peek(8)[:8]
        dictionary = b""
        if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
            size = struct.unpack("<I", raw.read(8)[4:])[0]
            dictionary = raw.read(size)
        with decompressor(dictionary).stream_reader(raw, read_across_frames=True) as frames:
            stream = io.BufferedReader(frames, 1 << 20)
            while first := stream.readline():
                if not first.startswith(b"WARC/"):
                    raise ValueError(f"no WARC record where one should start in {uri}")
                lines = []
                while (line := stream.readline()) != b"\r\n":
                    lines.append(line)
                head = _fields(lines)
                block = stream.read(int(head["content-length"]))
                stream.read(4)
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = head["warc-payload-digest"].removeprefix("sha1:")
                page = lambda name: None if (x := head.get(name, "").strip("<>").rpartition(":")[2]) in ("", "none") else int(x)
                if head["warc-type"] == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record {head['warc-record-id']} in {uri}")
                length = int(_fields(http.split(b"\r\n")[1:])["content-length"])
                html = payload.decode() if head["warc-type"] == "response" else None
                yield page("warc-record-id"), length, digest, head["warc-type"], page("warc-refers-to"), head.get("warc-target-uri"), html


def _sample(pages: DataFrame, count: int, most_bytes: int) -> list[bytes]:
    """Records to build a dictionary from: the pages with the smallest hashed ids."""
    ids = pages.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(count)
    ids = [r[0] for r in ids.collect()]
    start = F.substring(F.coalesce("html", F.lit("")), 1, most_bytes)
    rows = pages.where(F.col("page_id").isin(ids)).select("page_id", "url", start.alias("html")).limit(2 * count)
    return [record(r["page_id"], r["url"], r["html"].encode(), None, "1970-01-01T00:00:00Z") for r in rows.collect()]


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_bytes: int = 0,
    sample_records: int = 500,
    sample_bytes: int = 16 << 10,
) -> list[tuple[str, int, int]]:
    """Write every page to archives below path; returns (path, records, bytes) of each archive.

    pages: page_id, url, html; other columns are ignored. A null html is an empty payload.
    Equal payloads of at least min_bytes are stored once. A page without page_id is
    always a response. Rows that repeat the stored page's id are responses too. date is
    when the pages were fetched. The dictionary is built from up to sample_records
    records with up to sample_bytes characters of payload each.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    dictionary = train_dictionary(_sample(rows, sample_records, sample_bytes))
    roles = revisits(rows, min_bytes)
    full = rows.withColumn("digest", F.sha1("html")).join(roles, ["page_id", "digest"], "left")
    full = full.select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        uri, count, size = f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst", 0, 0
        pack = compressor(dictionary)
        with new_file(uri) as out:
            if dictionary:
                size += out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            batch = first
            while batch is not None:
                for row in zip(*batch.columns, strict=True):
                    size += out.write(pack.compress(record(*(x.as_py() for x in row), date)))
                    count += 1
                batch = next(batches, None)
        yield pa.record_batch([[uri], [count], [size]], names=["path", "records", "bytes"])

    return [tuple(r) for r in full.mapInArrow(write, MANIFEST).collect()]


def read_archives(spark, archives: list[tuple[str, int, int]], with_html: bool = True) -> DataFrame:
    """The records of archives, one archive per task; columns as in RECORD."""
    schema = RECORD if with_html else RECORD.rpartition(",")[0]
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in read_archive(uri):
                    rows.append(row[: len(names)])
                    held += (len(row[6] or "") if with_html else 0) + 200
                    if held > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    if not archives:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(archives, MANIFEST).repartition(len(archives)).mapInArrow(read, schema)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.record_batch(
        [pa.array(v, kinds[kind]) for v, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], names=[n for n, _ in fields]
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared work folder and list the records read back."""
    spark = pages.sparkSession
    return read_archives(spark, write_archives(pages, work_dir(spark, "warc")), with_html=False)

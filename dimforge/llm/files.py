"""Binary files in shared storage, written by tasks, and Zstandard dictionaries for them."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow.fs as pafs
import zstandard


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of an absolute path or URI, as Spark spells them."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator[pafs.NativeFile]:
    """A file that appears under its name only once it is complete.

    A task that is run twice writes the same content twice; the later copy replaces the
    earlier one.
    """
    fs, path = locate(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(draft) as out:
        yield out
    fs.move(draft, path)


def open_file(uri: str) -> io.BufferedReader:
    fs, path = locate(uri)
    return io.BufferedReader(fs.open_input_file(path), 1 << 20)


def train_dictionary(samples: Sequence[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary for texts like the samples; empty if there is nothing to learn from.

    Too few samples for training give a dictionary of plain content.
    """
    samples = [s for s in samples if s]
    if not samples:
        return b""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def compressor(dictionary: bytes, level: int = 3) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=level)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=data)


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

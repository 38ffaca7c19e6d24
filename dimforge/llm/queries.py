"""Jobs over a folder of corpus tables: job(spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import bpe, decontaminate, imatch, langid, mixing, quality, sharding, simhash, tokencount, tokenfiles, warc
from dimforge.llm.tables import read_table

SHARDS = 16


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources lifted, one epoch long, in random order."""
    return mixing.mix(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to compressed web archives and read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 equal shards by their id."""
    shards = sharding.assign_shards(read_table(spark, folder, "documents"), [1.0] * SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back."""
    return tokenfiles.tokenize_corpus(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, up to 2 differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids, chosen by checksum, is never learned from."""
    part = "crc32(cast(cast(doc_id as string) as binary)) % 4"
    found = langid.identify_languages(read_table(spark, folder, "documents"), f"lang is not null and {part} != 2")
    held_out = F.expr(f"coalesce({part} = 2, false)")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return imatch.compare_edited(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 2,048."""
    return tokencount.count_tokens(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places in documents that hold a benchmark item, with up to a fifth of its words edited."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with a lexicon of their frequent words, and decoded again."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))

"""From crawled documents to a mixed, tokenized training corpus.

Each stage takes the documents its predecessor kept. run() writes every stage's result
as Parquet in the shared work folder and starts the next one from there.

Null and empty texts pass through all stages as documents without words, of which
near-duplicate removal keeps one. Repeated rows count as copies of each other. Columns of
the documents beyond the usual ones are carried along whatever their names, and an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.llm import decontaminate, mixing, quality, simhash, tokenfiles
from dimforge.llm.queries import tokenizer
from dimforge.llm.tables import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each near-duplicate group."""
    return simhash.keep_first(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.mix(docs, copy_column=None)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list their documents."""
    return tokenfiles.tokenize_corpus(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

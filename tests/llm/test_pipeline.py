"""The stages of the corpus pipeline in a row."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_a_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, folder)
        assert after.columns == docs.columns and after.exceptAll(before).count() == 0
        before = after
    assert 0.5 * docs.count() < before.count() < docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 0


def test_stages_with_odd_rows_and_clashing_names(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(5)).union(docs.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema]))
    named = docs.select("*", *[F.lit(f"own {c}").alias(c) for c in ("copy", "row", "key", "place", "score", "node")])
    for table in (named, named.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:4]:
            table = stage(spark, table, folder)
            assert table.columns == named.columns
            assert table.where("copy != 'own copy' or row != 'own row' or place != 'own place' or node != 'own node'").isEmpty()
        corpus_pipeline.token_ids(spark, table, folder).count()

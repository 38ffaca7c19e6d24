"""The delimited-text reader and the raw layer."""

from __future__ import annotations

import os

import pytest

from dimforge.sources.layers import LayerStore
from dimforge.sources.manifest import SourceSpec
from dimforge.sources.raw import read_csv_source


def test_csv_quotes_crlf_and_declared_types(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # Made-up rows: a quoted comma, doubled quotes, leading zeros, non-ASCII text, CRLF ends, no final newline.
    data = 'id,name,code\r\n1,"a,""b""",00123\r\n2,β,  7\r\n3,,"x\r\ny"'
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(data)
    rows = read_csv_source(spark, path, "id bigint, name string, code string", multi_line=True).orderBy("id").collect()
    # A line break inside a quoted field is read as a single newline.
    assert [tuple(r) for r in rows] == [(1, 'a,"b"', "00123"), (2, "β", "  7"), (3, None, "x\ny")]


def test_csv_malformed_row_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,amount\n1,2.5\nx,3\n")
    with pytest.raises(Exception):
        read_csv_source(spark, path, "id bigint, amount double").collect()


def test_layer_write_replaces_instead_of_appending(spark, scratch):
    store = LayerStore(spark, os.path.join(scratch, "wh"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert store.write("new_layer", "t", df) == 2
    assert store.write("new_layer", "t", df) == 2
    back = store.read("new_layer", "t")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_source_spec_paths():
    assert SourceSpec("customers", "customers.parquet").path("/data/") == "/data/customers.parquet"


def test_shuffle_sizing_from_source_bytes(spark, sf001):
    from dimforge.sources.sizing import MB, plan_shuffle_partitions, source_bytes

    total = source_bytes(spark, sf001)
    on_disk = sum(os.path.getsize(f"{sf001}/{n}.parquet") for n in (
        "customers", "providers", "raw_materials", "ingredients", "flavours", "recipes", "sales_transactions"))
    assert total == on_disk
    assert plan_shuffle_partitions(100 * 1024**4, target_bytes=256 * MB) == 819_200
    assert plan_shuffle_partitions(10 * 1024**3, target_bytes=256 * MB) == 80
    assert plan_shuffle_partitions(1024, minimum=8) == 8


def test_csv_type_inference_for_unknown_files(spark, scratch):
    path = os.path.join(scratch, "unknown.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,price,label\n1,2.5,a\n2,3.0,b\n")
    inferred = read_csv_source(spark, path, infer_types=True)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]
    as_text = read_csv_source(spark, path)
    assert {f.dataType.simpleString() for f in as_text.schema.fields} == {"string"}


def test_source_bytes_skips_missing_sources(spark, sf001):
    from dimforge.sources.manifest import csv_manifest
    from dimforge.sources.sizing import source_bytes

    assert source_bytes(spark, sf001, csv_manifest()) == 0

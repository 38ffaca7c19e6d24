"""Archives: an exact round trip, stored once per payload, readable record by record."""

from __future__ import annotations

import base64
import hashlib

import pytest

from dimforge.llm import warc

PAGES = [
    (1, "http://a.example/x y", "<p>same</p>"), (4, "http://b.example", "<p>same</p>"), (3, None, "<p>same</p>"), (2, "http://c.example", None),
    (5, "http://d.example", ""), (None, "http://e.example", "<p>same</p>"), (6, "é", "long é\r\n\r\n" * 40_000), (7, "http://f.example", "WARC/1.1\r\n\r\n"), (7, "http://f.example", "WARC/1.1\r\n\r\n"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'clash' as digest", "'clash' as refers_to")
    got = warc.read_archives(spark, warc.write_archives(pages, scratch)).collect()
    latest = {"<p>same</p>": 4, "": 5}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        html, row = html or "", next(r for r in got if r.page_id == page_id)
        assert row.payload_bytes == len(html.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        refers_to = latest.get(html) if page_id is not None and latest.get(html) != page_id else None
        assert (row.record_type, row.refers_to) == (("revisit", refers_to) if refers_to else ("response", None))
        assert row.html == (None if refers_to else html)


def test_small_payloads_are_not_shared(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = warc.read_archives(spark, warc.write_archives(pages, scratch, min_bytes=12), with_html=False)
    assert got.where("record_type = 'revisit'").count() == 0


def test_empty_table_and_damaged_record(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), scratch)).count() == 0
    bad = warc.record(1, None, b"payload", None, "2020-01-01T00:00:00Z").replace(b"payload", b"changed")
    with open(f"{scratch}/bad.warc.zst", "wb") as f:
        f.write(warc.compressor(b"").compress(bad))
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_archive(f"{scratch}/bad.warc.zst"))

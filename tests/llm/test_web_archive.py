from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io

import pytest

from riskledger.llm import web_archive as w

WHEN = dt.datetime(2025, 1, 2, 3, 4, 5)
PAGES = "page_id long, url string, html string, data string"


def test_records_come_back_whole(spark, scratch):
    long = "<p>ä€\r\n\r\nWARC/1.1</p>" * 60_000
    rows = [
        (1, "https://example.com/a b", "x" * 1000, "clash"), (2, None, "x" * 1000, None), (3, "u\r\nWARC-Type: no", "x" * 999, None),
        (4, "u", "x" * 999, None), (5, "", None, None), (6, "é", "", None), (7, "v", long, None), (8, "v", long, None), (None, "v", long, None),
        (None, "w", "short", None),
    ]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    archives = w.write_archives(pages, f"file:{scratch}/warc", WHEN)
    assert archives.groupBy().sum("records").first()[0] == len(rows)
    chunks = w.read_archives(archives).collect()
    texts, last = {}, {}
    for r in sorted(chunks, key=lambda r: (r["record_id"], r["chunk"])):
        if r["data"] is not None:
            assert len(r["data"]) <= w.CHUNK
            texts[r["record_id"]] = texts.get(r["record_id"], b"") + bytes(r["data"])
        if r["last"]:
            last.setdefault(r["record_id"], []).append((r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]))

    def page(number, html, holder=None):
        data = (html or "").encode()
        kind = "revisit" if holder else "response"
        return kind, f"urn:page:{holder}" if holder else None, len(data), hashlib.sha1(data).hexdigest()

    assert last["urn:page:1"] == [page(1, "x" * 1000, 2)] and last["urn:page:2"] == [page(2, "x" * 1000)]
    assert last["urn:page:3"] == last["urn:page:4"] == [page(3, "x" * 999)]
    assert last["urn:page:5"] == last["urn:page:6"] == [page(5, "")]
    assert last["urn:page:7"] == [page(7, long, 8)] and last["urn:page:8"] == [page(8, long)]
    assert sorted(last["urn:page:"]) == sorted([page(None, long, 8), page(None, "short")])
    assert texts["urn:page:8"].decode() == long and "urn:page:7" not in texts
    assert {r["uri"] for r in chunks if r["record_id"] == "urn:page:3"} == {"u%0D%0AWARC-Type:%20no"}


def test_no_pages_give_no_archives(spark, scratch):
    archives = w.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/warc", WHEN)
    assert w.read_archives(archives).count() == 0


def test_damaged_archives_are_reported(spark, scratch):
    page = spark.createDataFrame([(1, "u", "some text", None)], PAGES)
    path = w.write_archives(page, f"{scratch}/warc", WHEN).first()["archive"]
    with gzip.open(path) as f:
        content = f.read()
    assert [r["data"] for r in w.parse_archive(io.BytesIO(content), chunk=4)] == [b"some", b" tex", b"t"]
    with pytest.raises(ValueError, match="damaged"):
        list(w.parse_archive(io.BytesIO(content.replace(b"some", b"same"))))
    with pytest.raises(EOFError):
        list(w.parse_archive(io.BytesIO(content[:-8])))

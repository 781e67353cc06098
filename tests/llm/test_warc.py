"""Archives: exact round trips through real files, and faults found in damaged ones."""

from __future__ import annotations

import hashlib
import struct

import pytest
import zstandard

from wordcast.llm.warc import DICTIONARY_MAGIC, archive_records, parse_record, read_archives, record, write_archives

LONG = "<p>shared page</p>" * 20
PAGES = [(i, f"http://a.example/{i}", f"<html>page {i} " + "words and more words " * (i % 50)) for i in range(300)]
PAGES += [(1000 + i, "http://b.example/é x\r\ny", LONG) for i in range(5)]
PAGES += [(2000, None, None), (2001, "u", ""), (2002, "u", "short"), (2003, "u", "short"), (2004, "u", "ß\0\r\n\r\n")]
PAGES += [(None, "u", "no id"), (3000, "u", "again " * 40), (3000, "u", "again " * 40), (4000, "u", "x" * 3_000_000)]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3), folder)
    return folder


def test_every_page_comes_back(spark, archives):
    rows = read_archives(spark, archives).collect()
    assert len(rows) == len(PAGES) and not [r.fault for r in rows if r.fault]
    html = {f"<urn:page:{'' if p is None else p}>": (h or "").encode() for p, _, h in PAGES}
    for r in rows:
        assert r.payload_bytes == len(html[r.record_id])
        assert r.payload_digest == hashlib.sha256(html[r.record_id]).hexdigest()
        assert r.payload == (html[r.record_id] if r.record_type == "response" else None)
    revisits = {r.record_id: r.refers_to for r in rows if r.record_type == "revisit"}
    assert revisits == {f"<urn:page:{1000 + i}>": "<urn:page:1000>" for i in range(1, 5)}


def test_archives_start_with_their_dictionary(spark, archives):
    starts = [bytes(r.content[:4]) for r in spark.read.format("binaryFile").load(archives).collect()]
    assert struct.pack("<I", DICTIONARY_MAGIC) in starts


def test_damage_is_reported():
    good = record(1, "u", "payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert parse_record(good)["payload"] == b"payload"
    assert "Content-Length" in parse_record(good[:-1])["fault"]
    assert "digest" in parse_record(good.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))["fault"]
    assert "missing warc-date" in parse_record(good.replace(b"WARC-Date", b"X-Date"))["fault"]
    assert "no WARC header" in parse_record(b"")["fault"]
    frame = zstandard.ZstdCompressor().compress(good)
    assert [r.get("fault") for r in archive_records(memoryview(frame * 3))] == [None] * 3
    assert "cut short" in list(archive_records(memoryview(frame + frame[:-9])))[-1]["fault"]
    assert list(archive_records(memoryview(b"")))  == []


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0

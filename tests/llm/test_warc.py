"""Web archives: round trips of pages, and captures joined from their records."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest

from playmart.llm.warc import archived_pages, assemble_captures, parse_archive, read_archives, write_archives
from playmart.session import new_run_dir
from tests.conftest import data_dir

PAGES = "page_id long, url string, html string, digest string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages) -> list[tuple]:
    """page_id, payload bytes, digest, record type and page referred to."""
    last = {}
    for page_id, html in pages:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    rows = []
    for page_id, html in pages:
        stored = last[html or ""]
        kind = ("response", None) if stored == page_id else ("revisit", stored)
        rows.append((page_id, len((html or "").encode()), digest(html), *kind))
    return sorted(rows)


def test_payloads_survive(spark):
    awkward = ["", None, "\r\n\r\nWARC/1.1\r\n\r\n", "ü 漢 🙂\x00\n", "x" * 300_000, "a", "a", "a", " "]
    pages = [(k, f"http://example.org/{k}?q=a b\n", html) for k, html in enumerate(awkward)]
    path = new_run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([(*p, "x") for p in pages], PAGES), path)
    captures = {r["capture_id"]: r for r in assemble_captures(read_archives(spark, path)).collect()}
    assert len(captures) == len(pages)
    for page_id, _, html in pages:
        own = captures[f"<urn:page:{page_id}:{digest(html)}:response>"]
        assert own["capture"]["payload_digest"] == "sha1:" + digest(html)
        assert len(own["requests"]) == len(own["metadata"]) == 1
        if own["capture"]["record_type"] == "response":
            assert bytes(own["capture"]["payload"]).decode() == (html or "")
        else:
            stored = captures[own["capture"]["refers_to"]]
            assert bytes(stored["capture"]["payload"]).decode() == (html or "")


def test_smaller_payloads_are_all_stored(spark):
    path = new_run_dir(spark, "test-archives")
    pages = [(1, None, "ab", ""), (2, None, "ab", ""), (3, None, "abc", ""), (4, None, "abc", ""), (None, None, "abc", "")]
    write_archives(spark.createDataFrame(pages, PAGES), path, least_revisit=3)
    kinds = read_archives(spark, path).where("record_type IN ('response', 'revisit')").groupBy("record_type").count().collect()
    assert {r[0]: r[1] for r in kinds} == {"response": 4, "revisit": 1}


def test_records_without_a_capture_stay(spark):
    kind = "record_id string, record_type string, concurrent_to array<string>"
    rows = [("r", "response", []), ("q", "request", ["r"]), ("m", "metadata", ["q"]), ("lost", "metadata", ["gone"]), ("bare", "request", []), ("i", "warcinfo", []), ("alone", "resource", [])]
    found = {r["capture_id"]: r for r in assemble_captures(spark.createDataFrame(rows, kind)).collect()}
    assert set(found) == {"r", "lost", "bare", "alone"}
    assert [m["record_id"] for m in found["r"]["metadata"]] == ["m"] and [q["record_id"] for q in found["r"]["requests"]] == ["q"]
    assert found["lost"]["capture"] is None and found["alone"]["requests"] == []


def test_broken_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert len(list(parse_archive(record * 2))) == 2
    for broken in (record[:-6], b"junk" + record, record[:-4] + b"xxxx"):
        with pytest.raises(ValueError):
            list(parse_archive(broken))


def test_plain_and_gzip_archives_of_other_tools(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record) * 3)
    assert [bytes(r["payload"]) for r in read_archives(spark, str(tmp_path)).collect()] == [b"abc"] * 4


def test_an_empty_table(spark):
    path = new_run_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], PAGES), path)
    assert assemble_captures(read_archives(spark, path)).count() == 0


def test_whole_table(spark):
    pages = pq.read_table(f"{data_dir('sf0.01')}/pages.parquet", columns=["page_id", "html"]).to_pylist()
    rows = archived_pages(spark, data_dir("sf0.01")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, rows)) == expected([(p["page_id"], p["html"]) for p in pages])


def test_odd_page_ids(spark, tmp_path):
    pages = [(None, "u", "same", "x"), (-3, "u", "same", "x"), (7, "u", "same", "x"), (7, "u", "other", "x"), (2, "u", "other", "x"), (5, "u", "twice", "x"), (5, "u", "twice", "x"), (4, "u", "twice", "x")]
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    found = archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    full = lambda html: (len(html), digest(html))
    expected = [
        (None, *full("same"), "response", None),
        (-3, *full("same"), "revisit", 7),
        (7, *full("same"), "response", None),
        (7, *full("other"), "response", None),
        (2, *full("other"), "revisit", 7),
        (5, *full("twice"), "response", None),
        (5, *full("twice"), "response", None),
        (4, *full("twice"), "revisit", 5),
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_an_archive_of_many_members_is_read_in_one_pass(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) * 20_000)
    assert read_archives(spark, str(tmp_path)).count() == 20_000
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).count()

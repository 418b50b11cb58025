"""Web archives: write pages as WARC transactions, read archives, and join their records into captures.

A transaction is a request, the response to it (or a revisit record, where an
equal payload is stored elsewhere) and a metadata record, tied together by
WARC-Concurrent-To.  Archives are written by Spark's own writer, so any file
system Spark knows will do, and failed tasks leave no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.storage import saved
from playmart.session import new_run_dir

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_head string, payload binary"
)
PAGES_PER_FILE = 10_000
PIECE = 1 << 14  # bytes unzipped at once


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary or text column in upper-case base 32, as archives write it."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, name: Column, uri: Column, date: str, content_type: str, block: Column, *more: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), name),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        *more,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0, date: str | None = None) -> None:
    """Write a transaction of three records for every row of page_id, url and html.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest page_id is stored and the others revisit it.  A null html
    is an empty payload.  A page without an id is always stored, under a
    random name; a null url becomes the record's own name.  Records are named by
    page_id and payload, so several contents of one page_id are all kept, and a
    row that repeats both repeats its records.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    digests = pages.where("page_id IS NOT NULL").where(F.octet_length("html") >= least_revisit).select("page_id", "digest")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored_id"))
    revisits = digests.join(stored, "digest").where("page_id != stored_id").select("page_id", "digest", "stored_id").distinct()

    name = lambda page_id: F.concat_ws(":", page_id, "digest")
    named = pages.join(saved(revisits, "revisits"), ["page_id", "digest"], "left").withColumn(
        "name", F.when(F.col("page_id").isNotNull(), name("page_id")).otherwise(F.uuid())
    )
    urn = lambda name, part: F.concat(F.lit("<urn:page:"), name, F.lit(f":{part}>"))
    own = urn(F.col("name"), "response")
    named = named.withColumn("uri", F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), "name")), r"[\x00-\x20\x7F]", "%20"))
    uri, again = F.col("uri"), F.col("stored_id").isNotNull()
    together = F.concat(F.lit("WARC-Concurrent-To: "), own)
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    host = F.regexp_extract(uri, r"^[A-Za-z]+://([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), uri, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    records = [
        _record("request", urn(F.col("name"), "request"), uri, date, "application/http;msgtype=request", request, together),
        _record(
            F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
            own,
            uri,
            date,
            "application/http;msgtype=response",
            F.when(again, head).otherwise(F.concat(head, F.col("html"))),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), urn(name("stored_id"), "response"))),
        ),
        _record(
            "metadata",
            urn(F.col("name"), "metadata"),
            uri,
            date,
            "application/warc-fields",
            F.concat(F.lit("payload-length: "), F.octet_length("html").cast("string"), F.lit("\r\n")),
            together,
        ),
    ]
    # Two line ends close a record, so they separate records within a row and the writer adds them after it.
    writer = named.select(F.concat_ws(END, *records).alias("value")).write
    writer.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _unzipped(data: bytes) -> bytes:
    """The content of an archive, which may be a series of gzip members."""
    if data[:2] != b"\x1f\x8b":
        return data
    # Archives of many tools hold a member for each record, so the data is passed on in pieces, each one once.
    parts, view, at = [], memoryview(data), 0
    while data[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = view[at : at + PIECE]
            if not piece:
                raise ValueError("archive cut off within a gzip member")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return b"".join(parts)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive as tuples in the order of RECORD; a broken record raises ValueError."""
    at = 0
    while at < len(data):
        end = data.find(END.encode(), at)
        if end < 0 or data[at : at + 5] != b"WARC/":
            raise ValueError(f"no WARC record at byte {at}")
        lines = [line.partition(":")[::2] for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]]
        fields: dict[str, list[str]] = {}
        for name, value in lines:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        get = lambda name: fields.get(name, [None])[0]
        start = end + len(END)
        block = data[start : start + int(get("content-length"))]
        at = start + len(block) + len(END)
        if len(block) != int(get("content-length")) or data[at - len(END) : at] != END.encode():
            raise ValueError(f"WARC record cut off at byte {start}")
        head, payload = None, block
        if (get("content-type") or "").startswith("application/http"):
            head, _, payload = block.partition(END.encode())
            head = head.decode("utf-8", "replace")
        yield (
            get("warc-record-id"),
            get("warc-type"),
            get("warc-date"),
            get("warc-target-uri"),
            fields.get("warc-concurrent-to", []),
            get("warc-refers-to"),
            get("warc-payload-digest"),
            head,
            payload,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, plain or gzip, with the columns of RECORD.

    A task holds one archive at a time.
    """
    names = [part.split()[0] for part in RECORD.replace(", ", ",").split(",")]
    types = [pa.string()] * 4 + [pa.list_(pa.string())] + [pa.string()] * 3 + [pa.binary()]
    schema = pa.schema(list(zip(names, types)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for row in parse_archive(_unzipped(content.as_py())):
                    rows.append(row)
                    if len(rows) == 3000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, capture, requests, metadata.

    ``capture`` is the response, revisit or resource record with all columns
    of ``records``; ``requests`` and ``metadata`` are the records tied to it by
    concurrent-to, in either direction or, for metadata, through the request.
    A request or metadata record tied to no capture is a row of its own with a
    null ``capture``.  Other record types are left out.
    """
    row = F.struct(*records.columns)
    captures = records.where(F.col("record_type").isin("response", "revisit", "resource"))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    capture_ids = captures.select(F.col("record_id").alias("capture_id"))
    named = others.select("record_id", F.explode("concurrent_to").alias("other_id"))
    direct = named.join(capture_ids, named.other_id == capture_ids.capture_id).select("record_id", "capture_id")
    back = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("record_id"))
    ties = direct.unionByName(back).distinct()
    through = named.join(ties.withColumnRenamed("record_id", "other_id"), "other_id").select("record_id", "capture_id")
    ties = ties.unionByName(through).distinct()
    tied = others.select("record_id", "record_type", row.alias("row")).join(ties, "record_id", "left")
    listed = tied.groupBy(F.coalesce("capture_id", "record_id").alias("capture_id")).agg(
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "request", F.col("row")))).alias("requests"),
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "metadata", F.col("row")))).alias("metadata"),
    )
    whole = captures.select(F.col("record_id").alias("capture_id"), row.alias("capture"))
    return whole.join(listed, "capture_id", "full").select(
        "capture_id",
        "capture",
        *[F.coalesce(c, F.array().cast(listed.schema[c].dataType)).alias(c) for c in ("requests", "metadata")],
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all of ``pages`` to archives, read them back and list the captures.

    Returns page_id, payload_bytes and payload_digest of the full payload,
    record_type, refers_to (the page a revisit refers to) and the requested method line.
    """
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    # Payloads are measured where they are read, so the joins move none.
    records = (
        read_archives(spark, path)
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload_sha1", base32_sha1(F.col("payload")))
        .drop("payload", "payload_digest")
    )
    captures = assemble_captures(saved(records, "archive-records"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    one = captures.where("capture IS NOT NULL").select(
        "capture_id", "capture.*", F.get("requests.http_head", F.lit(0)).alias("request")
    )
    full = one.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_sha1").alias("full_sha1")
    ).distinct()
    return one.join(full, "refers_to", "left").select(
        page("capture_id").alias("page_id"),
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_sha1", "payload_sha1").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.substring_index("request", "\r\n", 1).alias("request"),
    )

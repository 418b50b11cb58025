"""Token ids of a corpus in compact binary files, in ascending document order.

A file is a row of segments.  A segment holds, as little-endian 64-bit
integers: the mark of the format, the numbers of documents, ids, blocks, words
and escapes, then the document ids, the number of ids of each document, the
word offset of each block, the Simple-8b words, the escapes and a closing
mark.  Spark's own writer commits the files, so lost or repeated tasks
leave no trace, and any file system Spark knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm import simple8b
from playmart.llm.encoding import encode_batches, id_lists, vocabulary_file
from playmart.session import new_run_dir

OPENING, CLOSING = b"S8BIDS01", b"S8BEND.\n"
HEAD = 6
SEGMENTS_PER_FILE = 200  # of about a megabyte of text each, or one longer text
NO_ID = -(2**63)  # stands for a null document id


def _segment(doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> bytes:
    words, blocks, escapes = simple8b.encode(ids)
    head = np.array([len(doc_ids), len(ids), len(blocks), len(words), len(escapes)], "<i8")
    parts = [head, doc_ids.astype("<i8"), np.diff(offsets).astype("<i8"), blocks.astype("<i8"), words.astype("<u8"), escapes.astype("<u8")]
    return OPENING + b"".join(p.tobytes() for p in parts)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None) -> None:
    """Encode ``text`` of every row and write the ids, ``end_id`` after each text, to ``path``.

    Rows are laid out by ascending ``doc_id`` over files in name order, those
    without an id first and rows of one id by their text.  A null text counts
    as empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets, ids in encode_batches(batches, vocabulary, end_id):
            if batch.num_rows:
                doc_ids = batch.column("doc_id").to_numpy()
                yield pa.record_batch({"segment": pa.array([_segment(doc_ids, offsets, ids)], pa.binary())})

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = ordered.mapInArrow(pack, "segment binary")
    # The text writer copies the bytes as they are and puts the closing mark after each segment.
    segments.select(F.col("segment").cast("string").alias("value")).write.option("lineSep", CLOSING.decode()).option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def _segments(content: bytes | memoryview) -> Iterator[tuple[np.ndarray, int]]:
    """(header counts, position of the body) of each segment of a file."""
    at = 0
    while at < len(content):
        if bytes(content[at : at + 8]) != OPENING:
            raise ValueError(f"no token segment at byte {at}")
        head = np.frombuffer(content, "<i8", HEAD - 1, at + 8)
        yield head, at + 8 * HEAD
        docs, _, blocks, words, escapes = map(int, head)
        at += 8 * (HEAD + 2 * docs + blocks + words + escapes + 1)


def _read_segment(content: bytes | memoryview, head: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, count, blocks, words, escapes = map(int, head)
    parts = []
    for size, kind in ((docs, "<i8"), (docs, "<i8"), (blocks, "<i8"), (words, "<u8"), (escapes, "<u8")):
        parts.append(np.frombuffer(content, kind, size, at))
        at += 8 * size
    return parts[0], parts[1], simple8b.decode(parts[3], parts[2], parts[4], count)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            data, before = content.as_buffer(), 0
            for head, at in _segments(memoryview(data)):
                doc_ids, lengths, ids = _read_segment(memoryview(data), head, at)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch(
                    {
                        "path": pa.repeat(path, len(doc_ids)),
                        "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                        "start": pa.array(before + offsets[:-1]),
                        "n_tokens": pa.array(lengths),
                        "ids": id_lists(offsets, ids).cast(pa.binary()),
                    }
                )
                before += int(head[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [sum(int(head[1]) for head, _ in _segments(memoryview(c.as_buffer()))) for c in batch.column("content")]
        yield pa.record_batch({"path": batch.column("path"), "n_ids": pa.array(totals, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it over all files; ``ids``
    are little-endian unsigned 32-bit integers.  Only the totals of files are
    put in one order, one row for each file, and sent to the tasks that read
    the files, so that ids are not shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # Spark numbers the files of a write by task, then within the task.
    number = lambda pattern: F.regexp_extract("path", pattern, 1).cast("int")
    earlier = Window.orderBy(number(r"/part-(\d+)-[^/]*$"), number(r"-c(\d+)\.[^/]*$")).rowsBetween(Window.unboundedPreceding, -1)
    totals = files.mapInArrow(_count, "path string, n_ids long").select(
        "path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")
    )
    rows = files.mapInArrow(_unpack, "path string, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(totals), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, root: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of ``documents`` to token files and index what the files hold.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of the ids of each document.
    """
    path = new_run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_files(docs, path, vocabulary or vocabulary_file("word_bpe_49k.json"), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

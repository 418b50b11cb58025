"""Line sources: every input arrives as (file_path, line_no, line) rows.

Load order is ``file_path`` (byte order), then ``line_no``; every later
"first wins" rule and every row numbering uses these two columns, so results
never depend on how Spark splits the input.
"""

from __future__ import annotations

import codecs
import io
import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_path", "line_no", "line"]

OPENING = 1 << 16  # opening a file takes about as long as reading so many bytes
TASK_BYTES = 64 << 20
BATCH_BYTES = 4 << 20


def write_compacted(lines: DataFrame, path: str, file_bytes: int = 64 << 20) -> None:
    """Write the non-empty lines, in load order, as at most one Parquet file and another for each full ``file_bytes`` of text.

    Each line keeps its original file and line number, and its text to the byte.
    """
    lines = lines.where(F.col("line") != "").select(*LINE_COLUMNS)
    text = lines.agg(F.sum(F.octet_length("line"))).collect()[0][0] or 0
    ordered = lines.repartitionByRange(1 + text // file_bytes, "file_path", "line_no").sortWithinPartitions("file_path", "line_no")
    ordered.write.parquet(path)


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds the folder ``root``, and the folder's path there."""
    parsed = urlparse(root)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(parsed.path if parsed.scheme else root)
    store, path = fs.FileSystem.from_uri("s3" + root[3:] if parsed.scheme == "s3a" else root)
    return store, path.rstrip("/")


def _tree_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Path below ``root`` and size of every file that ``read_json_tree`` reads.

    Tasks list the folders, one level of the tree after the other, so the driver
    holds no list of files.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [e for e in store.get_file_info(fs.FileSelector(f"{base}/{folder}")) if not e.base_name.startswith(("_", "."))]
                found = [e for e in found if e.type == fs.FileType.Directory or fnmatchcase(e.base_name, pattern)]
                paths = pa.array([folder + e.base_name + "/" * (e.type == fs.FileType.Directory) for e in found], pa.string())
                yield pa.RecordBatch.from_arrays([paths, pa.array([e.size for e in found], pa.int64())], ["path", "size"])

    folders, files = spark.createDataFrame([("",)], "path string"), None
    while not folders.isEmpty():
        dealt = folders.select("path").repartition(spark.sparkContext.defaultParallelism)
        level = dealt.mapInArrow(entries, "path string, size long").checkpoint()
        folders = level.where(F.col("path").endswith("/"))
        below = level.where(~F.col("path").endswith("/"))
        files = below if files is None else files.unionByName(below)
    return files


def read_json_tree(spark: SparkSession, root: str, pattern: str = "*.json", part_bytes: int = TASK_BYTES) -> DataFrame:
    """Every line of every file matching ``pattern`` at any depth under ``root``.

    Files and folders whose names start with '_' or '.' are skipped, as Spark's
    file listing does.  ``file_path`` is relative to ``root`` with '/'
    separators; ``line_no`` counts from 1; empty lines are kept.

    A task reads many small files, or a part of ``part_bytes`` of a large one.
    Only the lines of large files are counted first, part by part, so that each
    part knows the number of its first line.
    """

    def part_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, Iterator[bytes]]]:
        """Path, start and lines before of each part, and the lines that begin in it."""
        store, base = open_store(root)

        def lines(path: str, size: int, start: int) -> Iterator[bytes]:
            with io.BufferedReader(store.open_input_file(f"{base}/{path}"), min(size, 1 << 20)) as source:
                at = start
                if start:  # the line that runs up to here or beyond belongs to the part before
                    source.seek(start - 1)
                    at += len(source.readline()) - 1
                while at < start + part_bytes and (line := source.readline()):
                    yield line.removeprefix(codecs.BOM_UTF8) if at == 0 else line
                    at += len(line)

        for batch in batches:
            for part in batch.to_pylist():
                yield part["path"], part["start"], part["before"], lines(part["path"], part["size"], part["start"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, _, lines in part_lines(batches):
            yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "lines": sum(1 for _ in lines)}])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, numbers, texts, held = [], [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(numbers, pa.int32()), pa.array(texts, pa.binary())], LINE_COLUMNS)

        for path, _, before, lines in part_lines(batches):
            for number, line in enumerate(lines, before + 1):
                paths.append(path)
                numbers.append(number)
                texts.append(line.removesuffix(b"\n"))
                held += len(path) + len(line)
                if held >= BATCH_BYTES:
                    yield batch()
                    paths, numbers, texts, held = [], [], [], 0
        yield batch()

    files = _tree_files(spark, root, pattern).where("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_bytes).cast("long")))
    parts = files.select("path", "size", starts.alias("start"), F.lit(0).cast("long").alias("before"))
    work = parts.agg(F.sum(F.least(F.col("size") - F.col("start"), F.lit(part_bytes)) + OPENING)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 1 + work // TASK_BYTES)
    large = parts.where(F.col("size") > part_bytes)
    counted = large.repartition(tasks).mapInArrow(count, "path string, start long, lines long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("path", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    parts = parts.where(F.col("size") <= part_bytes).unionByName(large.drop("before").join(before, ["path", "start"]))
    lines = parts.repartition(tasks).mapInArrow(read, "file_path string, line_no int, line binary")
    return lines.withColumn("line", F.col("line").cast("string"))

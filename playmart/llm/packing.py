"""Pack the token ids of documents into sequences of one length with little padding.

Whole windows are cut from long documents first.  What remains is gathered
into groups of 128 windows and dealt out by multiway differencing (Karmarkar and
Karp): every piece starts as a partial partition of its own, and the two most
uneven partitions are merged again and again, the fullest parts of one with the
emptiest of the other.  The sums come out nearly equal, so a group filled close
to its capacity rarely needs another window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.encoding import encode_batches, id_lists, vocabulary_file

GROUP = 128  # windows packed together
PIECE = 512  # longest piece of a remainder; shorter ones balance better, longer ones keep more context
SPARE = 2  # tokens a window may stay short of its capacity, on average, in a full group


def difference(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part, 0 to parts-1, of each item, with nearly equal sums of sizes."""
    if parts == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    # An item's node points to the node it was merged into; 0 stands for an empty part.
    into = np.arange(len(sizes) + 1)
    heap = []
    for item, size in enumerate(sizes.tolist(), start=1):
        sums, nodes = np.zeros(parts, np.int64), np.zeros(parts, np.int64)
        sums[-1], nodes[-1] = size, item
        heap.append((-size, item, sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, turn, other, others = heap[0]
        sums, others = sums + other[::-1], others[::-1]
        both = (nodes > 0) & (others > 0)
        into[others[both]] = nodes[both]
        nodes = np.where(nodes > 0, nodes, others)
        order = np.argsort(sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), turn, sums - sums[0], nodes))
    while not np.array_equal(further := into[into], into):
        into = further
    part = np.zeros(len(sizes) + 1, np.int64)
    nodes = heap[0][3]
    part[nodes] = np.arange(parts)
    return part[into[1:]]


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item; there is one more window as long as any would overflow."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        part = difference(sizes, count)
        if np.bincount(part, weights=sizes, minlength=1).max(initial=0) <= capacity:
            return part
        count += 1


class _Packer:
    """Packs the documents of one task; keeps at most one group of remainders."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, doc_tokens, ids
        self.held = 0
        self.done: list[tuple] = []

    def _emit(self, doc_id, start, total, ids, offset, sequence) -> None:
        self.done.append((doc_id, start, total, ids, offset, sequence))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, size = len(ids), self.capacity
        whole = total - total % size
        for start in range(0, whole, size):
            self._emit(doc_id, start, total, ids[start : start + size], 0, self.sequence)
            self.sequence += 1
        full = GROUP * (size - min(SPARE, size - 1))
        start = whole
        while start < total:
            end = min(total, start + PIECE, start + full - self.held)
            self.waiting.append((doc_id, start, total, ids[start:end].copy()))
            self.held += end - start
            start = end
            if self.held == full:
                self.close()

    def close(self) -> None:
        """Pack what is waiting."""
        if not self.waiting:
            return
        sizes = np.array([len(w[3]) for w in self.waiting])
        part = windows(sizes, self.capacity)
        order = np.argsort(part, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        ordered = part[order]
        heads = before[np.searchsorted(ordered, ordered)]
        used, number = np.unique(ordered, return_inverse=True)
        for item, at, head, n in zip(order, before, heads, number):
            self._emit(*self.waiting[item], int(at - head), self.sequence + int(n))
        self.sequence += len(used)
        self.waiting, self.held = [], 0

    def take(self) -> pa.RecordBatch:
        """The finished pieces so far."""
        doc_ids, starts, totals, ids, offsets, sequences = zip(*self.done)
        self.done = []
        lengths = np.array([len(i) for i in ids], np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths),
                "doc_tokens": pa.array(totals, pa.int64()),
                "sequence_id": pa.array(sequences, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
                "ids": id_lists(ends, np.concatenate(ids)).cast(pa.binary()),
            }
        )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int | None, capacity: int = 2048) -> DataFrame:
    """Encode ``text`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: doc_id, start (ids of the document
    before the piece), length, doc_tokens (all ids of the document), sequence_id,
    offset (place in the sequence) and ids (little-endian unsigned 32-bit
    integers).  The pieces of a sequence follow one another without gaps.  A
    null text counts as empty; a document without any id yields no piece.

    Tasks pack their own rows: nothing is shuffled, and a task holds one batch
    and one group of remainders.  Its last group may leave part of a window empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch, offsets, ids in encode_batches(batches, vocabulary, end_id):
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                packer.add(doc_id, ids[offsets[i] : offsets[i + 1]])
            if packer.done:
                yield packer.take()
        packer.close()
        if packer.done:
            yield packer.take()

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, root: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack all of ``documents`` into sequences of at most 2,048 tokens.

    Returns the pieces with the checksum of their ids, ids_crc32, in place of the ids.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pack_documents(docs, vocabulary or vocabulary_file("byte_bpe_50k.json"), end_id)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

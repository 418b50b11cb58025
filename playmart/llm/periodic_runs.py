"""Stretches of a text that repeat themselves: where they stand, how long their period is, and the text without them.

Periods are found with string synchronising sets (Kempa and Kociumaka, 2019).
At every scale of a power of two, positions are selected by hashes of the words
that follow them, so equal contexts select equal positions.  In a stretch with a
period near that scale, a selected position returns after exactly one period,
and two neighbours of equal context propose it.  Places that repeat with a much
smaller period would be selected too densely; they are known from the smaller
scales and left out.  Periods of one to three words are found by plain comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import by_text_size
from playmart.llm.shingles import MIX, coded_words, mix

REPEATS = 4  # a run holds its period at least this often
LEAST = 6  # words in a run
FIRST_SCALE = 4  # smaller periods are compared directly
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
NEVER = np.uint64(2**64 - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _small_periods(line: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every stretch that repeats with a period below FIRST_SCALE."""
    found = []
    for period in range(1, FIRST_SCALE):
        same = np.concatenate([[False], line[period:] == line[:-period], [False]])
        turns = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = turns[::2], turns[1::2] + period
        long = ends - starts >= REPEATS * period
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            # A stretch this long with a smaller period repeats a single word.
            if period == 1 or (line[start : start + period] != line[start]).any():
                found.append((start, end, period))
    return found


def _agreeing(line: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words from ``one`` on equal those from ``other`` on; ``step`` is 1 or -1 for the direction."""
    done, size = 0, 64
    while True:
        a, b = one + step * done, other + step * done
        room = min(size, len(line) - max(a, b)) if step > 0 else min(size, min(a, b) + 1)
        if room <= 0:
            return done
        left = line[a : a + room] if step > 0 else line[a - room + 1 : a + 1][::-1]
        right = line[b : b + room] if step > 0 else line[b - room + 1 : b + 1][::-1]
        differ = np.flatnonzero(left != right)
        if len(differ):
            return done + int(differ[0])
        done += room
        size *= 2


def _synchronised(names: np.ndarray, scale: int, repetitive: np.ndarray) -> np.ndarray:
    """Positions selected by the words from them on to twice ``scale``."""
    order = np.where(repetitive, NEVER, names)
    least = _least(order, scale + 1)
    count = len(least)
    return np.flatnonzero((least != NEVER) & ((least == order[:count]) | (least == order[scale : scale + count])))


def repeated_stretches(line: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all longest stretches that hold their smallest period REPEATS times or more.

    ``line`` holds the words of all texts as numbers, each text followed by a
    number that occurs nowhere else; ``room`` is the length of each word's text.
    """
    found = _small_periods(line)
    at, names, scale = np.arange(len(line)), mix(line.astype(np.uint64) + MIX), 1
    longest = int(room.max(initial=0))
    while 2 * scale <= longest // REPEATS:
        names = mix(names[:-scale] * MIX + names[scale:])
        at = at[: len(names)]
        scale *= 2
        if scale < FIRST_SCALE:
            continue
        long = room[at] >= REPEATS * scale
        at, names = at[long], names[long]
        if len(at) <= 2 * scale:
            break
        steps = np.zeros(len(line) + 1, np.int64)
        for start, end, period in found:
            if REPEATS * period <= scale <= end - start:
                steps[start] += 1
                steps[end - scale + 1] -= 1
        chosen = _synchronised(names, scale, np.cumsum(steps)[at] > 0)
        context = mix(names[chosen] * MIX + names[chosen + scale])
        order = np.argsort(context, kind="stable")
        place, context = at[chosen[order]], context[order]
        period = place[1:] - place[:-1]
        near = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
        first, period = place[:-1][near], period[near]
        order = np.lexsort((first, period))
        first, period = first[order], period[order]
        # Proposals of one period whose contexts overlap belong to one stretch.
        new = np.ones(len(first), bool)
        new[1:] = (period[1:] != period[:-1]) | (first[1:] - first[:-1] > 2 * scale)
        stretches = set()
        for one, distance in zip(first[new].tolist(), period[new].tolist()):
            start = one - _agreeing(line, one - 1, one - 1 + distance, -1)
            end = one + distance + _agreeing(line, one, one + distance, 1)
            if end - start >= REPEATS * distance:
                stretches.add((start, end, distance))
        found += stretches
    return found


def find_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(runs, text without repeats) of each text, as ``periodic_runs`` returns them."""
    owner, codes, distinct = coded_words(texts)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count + np.arange(len(texts))  # of each text in the line
    line = np.empty(len(codes) + len(texts), np.int64)
    line[first + count] = -1 - np.arange(len(texts))
    words = np.arange(len(codes)) + owner
    line[words] = codes
    found = [r for r in repeated_stretches(line, np.repeat(count, count + 1)) if r[1] - r[0] >= LEAST]
    start, end, period = np.array(sorted(found), np.int64).reshape(-1, 3).T
    text = np.searchsorted(first, start, side="right") - 1

    order = np.lexsort((period, start, text))
    start, end, period, text = start[order], end[order], period[order], text[order]
    rows = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(end - start), pa.array(period)], fields=list(RUN))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    steps = np.zeros(len(line) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, end, -1)
    kept = np.cumsum(steps)[words] == 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
    remaining = pa.array(distinct, pa.string()).take(pa.array(codes[kept]))
    return runs, pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), remaining), " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``collapsed`` for every row of doc_id and text.

    A word is a run of characters other than ASCII white space.  A run is a
    longest stretch of six words or more that holds its smallest period at
    least four times; ``runs`` lists start (words from 0), length and period by
    start, then period.  ``collapsed`` is the text's words without those that
    only repeat a run's first period, joined by single spaces.  Null and empty
    texts have no runs and an empty ``collapsed``.  Rows of one doc_id are
    handled on their own, and other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            runs, collapsed = find_runs(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "runs": runs, "collapsed": collapsed})

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of runs of one length the first counts, then that of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

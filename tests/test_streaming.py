"""Streaming jobs equal their batch counterparts, for any batch sizes and across restarts.

The log lines of the smallest data folder are split, in load order, into
several Parquet files that arrive in a landing folder one after another.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playmart.operators.keyed import keep_first
from playmart.plans import star
from playmart.streaming import jobs
from playmart.streaming.batches import read_line_stream
from playmart.tables import RawTables
from tests.conftest import assert_same_bag, data_dir

CHUNKS = 4


@pytest.fixture(scope="module")
def lines(spark):
    return RawTables(spark, data_dir("sf0.001")).log_lines().cache()


@pytest.fixture(scope="module")
def chunks(lines):
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    size = -(-len(files) // CHUNKS)
    bounds = [files[i] for i in range(0, len(files), size)] + [None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = lines.where(F.col("file_path") >= lo)
        if hi is not None:
            part = part.where(F.col("file_path") < hi)
        out.append(part)
    return out


def _land(chunks, landing: str, upto: int | None = None, start: int = 0) -> None:
    """Write chunks start..upto-1 into the landing folder, one file each, in order."""
    for i, part in enumerate(chunks[start:upto], start=start):
        part.coalesce(1).write.parquet(f"{landing}/chunk={i:03d}")


def _landed(spark, chunks, upto=None):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(chunks, landing, upto)
    return landing


def _stream(spark, landing):
    return read_line_stream(spark, f"{landing}/*", files_per_batch=1)


def _run_dir():
    return tempfile.mkdtemp(prefix="stream-run-")


def test_hourly_windows_equal_batch_counts(spark, lines, chunks):
    landing = _landed(spark, chunks)
    actual = jobs.HourlyPlays(spark, _run_dir()).run(_stream(spark, landing)).collect()
    plays = star.plays(star.events(lines)).select("start_time", "user_id").collect()
    windows = defaultdict(list)
    for start, user in plays:
        windows[start.replace(minute=0, second=0, microsecond=0)].append(user)
    expected = [
        (w, w + timedelta(hours=1), len(users), len({u for u in users if u is not None}))
        for w, users in windows.items()
    ]
    assert_same_bag(actual, expected, "hourly windows")


def test_hourly_windows_survive_restart_and_replay(spark, lines, chunks):
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = _run_dir()
    _land(chunks, landing, upto=2)
    job = jobs.HourlyPlays(spark, run_dir)
    job.run(_stream(spark, landing))
    # A replay of an already committed batch rewrites the same output.
    replay = spark.read.parquet(f"{landing}/chunk=001")
    job.process(replay, 1)
    _land(chunks, landing, start=2)
    resumed = jobs.HourlyPlays(spark, run_dir).run(_stream(spark, landing))
    total = resumed.agg(F.sum("plays")).first()[0]
    assert total == star.plays(star.events(lines)).count()


def test_dedupe_keeps_first_copy_of_each_line(spark, lines, chunks):
    landing = _landed(spark, chunks)
    actual = jobs.DistinctLines(spark, _run_dir()).run(_stream(spark, landing)).collect()
    first = keep_first(lines.where(F.col("line") != ""), ["line"], ["file_path", "line_no"])
    expected = (
        star.events(first).select("file_path", "line_no", "ts", "userId", "page", "sessionId").collect()
    )
    assert_same_bag(actual, expected, "distinct lines")
    assert len(expected) < lines.where(F.col("line") != "").count()


def test_dedupe_drops_copies_arriving_in_a_later_batch(spark):
    # Made-up log lines for the test; the second file repeats a line of the first.
    row = '{"page":"Home","ts":1541106106796,"userId":"7","sessionId":3}'
    other = '{"page":"NextSong","ts":1541106106999,"userId":"8","sessionId":4}'
    landing = tempfile.mkdtemp(prefix="landing-")
    schema = "file_path string, line_no int, line string"
    spark.createDataFrame([("a.json", 1, row), ("a.json", 2, "")], schema).coalesce(1).write.parquet(f"{landing}/c=0")
    spark.createDataFrame([("b.json", 1, other), ("b.json", 2, row)], schema).coalesce(1).write.parquet(f"{landing}/c=1")
    rows = jobs.DistinctLines(spark, _run_dir()).run(_stream(spark, landing)).collect()
    assert sorted((r.file_path, r.line_no) for r in rows) == [("a.json", 1), ("b.json", 1)]


def test_users_stream_equals_users_table(spark, lines, chunks):
    landing = _landed(spark, chunks)
    actual = jobs.NewListeners(spark, _run_dir()).run(_stream(spark, landing)).collect()
    expected = star.users_table(star.plays(star.events(lines))).collect()
    assert_same_bag(actual, expected, "users")


def test_match_stream_equals_batch_match(spark, lines, chunks):
    landing = _landed(spark, chunks)
    raw = RawTables(spark, data_dir("sf0.001"))
    records = star.catalogue_records(raw.song_lines())
    lookup = star.song_artist_lookup(star.songs_table(records), star.artists_table(records)).cache()
    run_dir = _run_dir()
    actual = jobs.stream_matched_plays(spark, _stream(spark, landing), lookup, run_dir).collect()
    cols = ["file_path", "line_no", "song", "artist", "length", "song_id", "artist_id"]
    expected = star.match_plays(star.plays(star.events(lines)), lookup).select(*cols).collect()
    assert_same_bag(actual, expected, "matched plays")
    assert any(r.song_id is not None for r in expected)


def _sessions_brute_force(rows, gap=timedelta(minutes=30)):
    by_user = defaultdict(list)
    for user, start in rows:
        by_user[user].append(start)
    out = []
    for user, times in by_user.items():
        times.sort()
        first = last = times[0]
        n = 1
        for t in times[1:]:
            if t >= last + gap:
                out.append((user, first, last + gap, n))
                first, n = t, 0
            last = max(last, t)
            n += 1
        out.append((user, first, last + gap, n))
    return out


def test_sessions_stream_equals_gap_sessions(spark, lines, chunks):
    landing = _landed(spark, chunks)
    actual = jobs.ListeningSessions(spark, _run_dir()).run(_stream(spark, landing)).collect()
    plays = star.plays(star.events(lines)).where(F.col("user_id").isNotNull())
    expected = _sessions_brute_force([(r.user_id, r.start_time) for r in plays.collect()])
    assert_same_bag(actual, expected, "sessions")


def test_late_play_bridges_two_sessions(spark):
    # Made-up plays: plays 50 minutes apart (two sessions), then a late play between them.
    def play(minute, file_path):
        ts = 1541106000000 + minute * 60_000
        return (file_path, 1, f'{{"page":"NextSong","ts":{ts},"userId":"5","sessionId":1}}')

    schema = "file_path string, line_no int, line string"
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([play(0, "a"), play(50, "b")], schema).coalesce(1).write.parquet(f"{landing}/c=0")
    spark.createDataFrame([play(25, "c")], schema).coalesce(1).write.parquet(f"{landing}/c=1")
    rows = jobs.ListeningSessions(spark, _run_dir()).run(_stream(spark, landing)).collect()
    assert len(rows) == 1 and rows[0].plays == 3

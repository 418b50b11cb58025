"""Activity over time on small made-up rows, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from playmart.operators.sequence import smallest_reaching
from playmart.plans.activity import peak_concurrent, upgrade_steps
from playmart.session import new_run_dir
from playmart.sources.lines import write_compacted

START = 1_541_030_400_000  # 2018-11-01
DAY = 86_400_000


def most_at_once(plays):
    spans = [(ts * 1000, ts * 1000 + round(length * 1_000_000)) for ts, length in plays]
    peaks = {}
    for moment in sorted({s for s, _ in spans} | {s - s % (DAY * 1000) for s, _ in spans}):
        running = sum(s <= moment < e for s, e in spans)
        day = moment // (DAY * 1000)
        if running > peaks.get(day, (0,))[0]:
            peaks[day] = (running, moment)
    since = datetime(1970, 1, 1)
    return {((since + timedelta(days=d)).date(), n, since + timedelta(microseconds=m)) for d, (n, m) in peaks.items()}


def test_plays_at_one_instant_and_past_midnight(spark):
    plays = [
        (START + 1000, 2.0),
        (START + 3000, 1.0),  # starts when the first one ends
        (START + 3000, 0.0001),
        (START + DAY - 1000, 90.5),
        (START + DAY - 2000, 400_000.0),  # runs for days
        (START + DAY + 5, 1.0),
        (START + 4 * DAY, 3.0),
    ]
    assert set(map(tuple, peak_concurrent(spark.createDataFrame(plays, "ts long, length double")).collect())) == most_at_once(plays)


def test_random_plays(spark):
    pick = random.Random(4)
    plays = [(START + 500 * pick.randrange(600_000), pick.choice([0.5, 1.0, 60.0, 240.12345, 5000.0])) for _ in range(700)]
    plays += plays[:50]
    found = peak_concurrent(spark.createDataFrame(plays, "ts long, length double").repartition(5))
    assert set(map(tuple, found.collect())) == most_at_once(plays)
    assert peak_concurrent(spark.createDataFrame([], "ts long, length double")).count() == 0


def test_funnel_steps_follow_one_another(spark):
    rows = [
        ("1", "Upgrade", "free", 5), ("1", "Submit Upgrade", "free", 5), ("1", "Submit Upgrade", "free", 6), ("1", "NextSong", "paid", 7),
        ("2", "Submit Upgrade", "free", 1), ("2", "Upgrade", "free", 2), ("2", "NextSong", "paid", 3),
        ("3", "Upgrade", "free", 1), ("3", "Upgrade", "free", 8), ("3", "Submit Upgrade", "free", 3), ("3", "NextSong", "free", 9), ("3", "NextSong", "paid", 2),
        ("", "Upgrade", "free", 1), (None, "Upgrade", None, 1), ("4", "Upgrade", "free", None),
    ]  # made up
    events = spark.createDataFrame(rows, "userId string, page string, level string, ts long").repartition(4)
    assert list(map(tuple, upgrade_steps(events).collect())) == [(1, "Upgrade", 3), (2, "Submit Upgrade", 2), (3, "NextSong", 1)]
    assert [r.listeners for r in upgrade_steps(events.limit(0)).collect()] == [0, 0, 0]


def test_smallest_value_that_reaches_a_share(spark):
    pick = random.Random(6)
    for n in (1, 2, 5, 300):
        values = [pick.randrange(3000) for _ in range(n)]
        rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
        for percent in (50, 80, 100):
            expected = next(v for v in sorted(values) if 100 * sum(w <= v for w in values) >= percent * n)
            assert smallest_reaching(rows, "v", percent, (1000, 10, 1)) == expected
    assert smallest_reaching(rows.limit(0), "v", 50, (10, 1)) is None


def test_compacted_files(spark):
    rows = [(f"song_data/{k % 50:02d}.json", k // 50 + 1, "" if k % 7 == 0 else f'{{ "k": "\\u00e9 {k}\t" }}') for k in range(1000)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string").repartition(6)
    text = sum(len(r[2].encode()) for r in rows)
    for size in (1 << 20, 4000):
        path = new_run_dir(spark, "test-compacted")
        write_compacted(lines, path, size)
        back = spark.read.parquet(path)
        assert sorted(map(tuple, back.collect())) == sorted(r for r in rows if r[2])
        assert back.select(F.input_file_name()).distinct().count() <= 1 + text // size

"""Skips, feedback, daily snapshots and lost events on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from playmart.plans.habits import daily_snapshots, feedback_by_song, skip_rates
from playmart.plans.quality import lost_events

PLAYS = "user_id int, ts long, song string, artist string, length double, file_path string, line_no int"


def test_skips(spark):
    rows = [
        (1, 0, "a", "x", 240.123, "f", 1), (1, 240_123, "b", "x", 10.0, "f", 2),  # starts just as the first ends
        (1, 250_122, "b", "x", None, "f", 3), (1, 250_122, "a", "x", 5.0, "f", 4),  # one instant: the log's order counts
        (2, 0, None, None, 3.0, "f", 5), (2, 2_999, None, None, 3.0, "f", 6),
    ]
    found = {(r.song, r.artist): (r.plays, r.skips, r.skip_rate) for r in skip_rates(spark.createDataFrame(rows, PLAYS)).collect()}
    assert found == {("a", "x"): (2, 0, 0.0), ("b", "x"): (1, 1, 1.0), (None, None): (2, 1, 0.5)}
    assert skip_rates(spark.createDataFrame([], PLAYS)).count() == 0


def test_feedback_goes_to_the_play_before(spark):
    rows = [
        ("1", 7, 0, "Thumbs Up", None, 1),  # nothing played yet
        ("1", 7, 1, "NextSong", "a", 3), ("1", 7, 1, "NextSong", "b", 2), ("1", 7, 1, "Thumbs Down", None, 4),  # not after the play
        ("1", 7, 2, "Thumbs Up", None, 5), ("1", 7, 9, "Add to Playlist", None, 6),
        ("2", 7, 3, "Thumbs Up", None, 7), ("1", 8, 3, "Thumbs Up", None, 8),  # others' sessions
        ("2", 7, 4, "NextSong", None, 9), ("2", 7, 5, "Thumbs Down", None, 10), ("", 7, 1, "NextSong", "c", 11), ("2", None, 1, "NextSong", "c", 12),
    ]
    events = spark.createDataFrame(rows, "userId string, sessionId int, itemInSession int, page string, song string, line_no int")
    found = feedback_by_song(events.selectExpr("*", "'x' AS artist", "'f' AS file_path")).collect()
    assert {tuple(r) for r in found} == {("a", "x", 1, 1, 0, 1), ("b", "x", 1, 0, 0, 0), (None, "x", 1, 0, 1, 0)}


def test_snapshots_against_plain_python(spark):
    pick = random.Random(8)
    start = datetime(2018, 11, 1)
    plays = [
        (pick.choice([1, 1, 1, 2]), start + timedelta(days=pick.choice([0, 3, 9, 10, 37, 38, 66, 94]), seconds=pick.randrange(3)),
         pick.choice(["x", "y", "z", None]), pick.choice(["free", "paid", None]), "f", n)
        for n in range(40)
    ]
    plays.append((3, start + timedelta(days=94), None, "free", "f", 99))
    last = max(p[1].date() for p in plays)
    expected = set()
    for user in {p[0] for p in plays}:
        own = [p for p in plays if p[0] == user]
        day = min(p[1].date() for p in own)
        while day <= last:
            past = [(day - p[1].date()).days for p in own]
            month = [p for p, ago in zip(own, past) if 0 <= ago < 28]
            latest = max((p for p, ago in zip(own, past) if ago >= 0), key=lambda p: (p[1], p[5]))
            expected.add((
                user, day, sum(0 <= ago < 7 for ago in past), len({p[1].date() for p in month}), len({p[2] for p in month} - {None}),
                (day - latest[1].date()).days, latest[3],
            ))
            day += timedelta(days=1)
    schema = "user_id int, start_time timestamp_ntz, artist string, level string, file_path string, line_no int"
    found = [tuple(r) for r in daily_snapshots(spark.createDataFrame(plays, schema).repartition(5)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert max(r[1] for r in found) == date(2019, 2, 3)
    assert daily_snapshots(spark.createDataFrame([], schema)).count() == 0


def test_gaps_in_sessions(spark):
    rows = [(1, 2, 5), (1, 2, 9), (1, 3, 10), (1, 6, 30), (1, 6, 20), (2, 0, 1), (2, 1, 2), (3, 1, None), (None, 5, 1), (4, -1, 1), (4, 0, 1), (4, None, 1)]
    found = lost_events(spark.createDataFrame(rows, "sessionId int, itemInSession int, ts long")).collect()
    at = lambda ms: datetime(1970, 1, 1) + timedelta(milliseconds=ms)
    assert {tuple(r) for r in found} == {(1, 0, 1, None, at(5)), (1, 4, 5, at(10), at(20)), (3, 0, 0, None, None)}

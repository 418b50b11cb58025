"""Incremental load across stops, restarts and replays; models on held-out data."""

from __future__ import annotations

import random
import re
import tempfile
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from playmart.operators.keyed import anti_join_null_safe
from playmart.plans import models, star
from playmart.schemas import BUSINESS_COLUMNS
from playmart.warehouse import Warehouse
from tests.conftest import data_dir


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), database=f"inc_{uuid.uuid4().hex[:10]}")


def _whole_load_rows(spark, raw):
    fact = star.StarSchema(raw.song_lines(), raw.log_lines()).songplays
    return fact.select(*BUSINESS_COLUMNS).collect()


def test_stored_rows_are_not_broadcast(spark):
    warehouse = _warehouse(spark).create()
    users = spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "paid")], "user_id int, first_name string, last_name string, gender string, level string")
    warehouse.append("users", users)
    fresh = anti_join_null_safe(users.withColumn("user_id", F.col("user_id") + 1), warehouse.read("users"), ["user_id"])
    assert [r.user_id for r in fresh.collect()] == [3]
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()


DAY = 86_400_000


def _made_up_events(spark):
    # Made-up listeners for the test: a third upgrades, at any time within 60 days, after
    # two busy weeks of plays, thumbs and adverts; the others barely listen.
    rows = []
    event = lambda user, page, level, ts: rows.append((user, page, level, user, ts, "log_data/made-up.json", len(rows)))
    for user in range(1, 241):
        converts, day = user % 3 == 0, (user * 7) % 60
        for k in range(40 if converts else 8):
            at = day * DAY + k * DAY // 3 if converts else k * 8 * DAY
            event(user, "NextSong", "free", at + user)
            if converts:
                event(user, ("Thumbs Up", "Roll Advert")[k % 2], "free", at + user + 1)
        if converts:
            event(user, "NextSong", "paid", (day + 14) * DAY + user)
    return spark.createDataFrame(rows, "user_id int, page string, level string, sessionId int, ts long, file_path string, line_no int")


def test_upgrade_scores_rank_later_upgraders_first(spark):
    events = _made_up_events(spark)
    row = models.backtest_upgrades(events).first()
    assert row.listeners > 160 and row.upgraders >= 10
    assert row.auc > 0.85
    assert models.backtest_upgrades(events.limit(0)).first()[1:] == (0, 0, None, None)


def test_upgrade_scores_only_free_listeners(spark):
    scored = models.upgrade_scores(_made_up_events(spark), 80 * DAY).collect()
    assert {r.user_id for r in scored} == {u for u in range(1, 241) if u % 3 != 0}
    assert all(0.0 <= r.propensity <= 1.0 for r in scored)


def test_auc_equals_comparing_all_pairs(spark):
    pick = random.Random(3)
    rows = [(pick.randrange(9), pick.random() < 0.3) for _ in range(200)]
    up, down = ([s for s, y in rows if y == label] for label in (True, False))
    expected = sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down))
    assert models.ranking_auc(spark.createDataFrame(rows, "score int, label boolean"), "score", "label") == pytest.approx(expected)
    assert models.ranking_auc(spark.createDataFrame(rows, "score int, label boolean").where("label"), "score", "label") is None


def test_recommendations_recover_held_out_plays(spark):
    # Made-up plays: two groups of listeners, each with its own 20 songs; every
    # listener plays four songs of their group and the fourth is held out.
    train, held_out = [], {}
    for user in range(60):
        group = user % 2
        songs = [f"SO{group}{(7 * user + 5 * j) % 20:02d}" for j in range(4)]
        train.extend((user, song, j * DAY + user) for j, song in enumerate(songs[:3]))
        held_out[user] = songs[3]
    recs = models.recommend_songs(spark.createDataFrame(train, "user_id int, song_id string, at long"), k=10).collect()
    assert {r.user_id for r in recs} == set(range(60))
    assert all(1 <= r.rank <= 10 for r in recs)
    assert not {(r.user_id, r.song_id) for r in recs} & {(u, s) for u, s, _ in train}
    hits = sum(1 for r in recs if r.song_id == held_out[r.user_id])
    # Ten picks out of 40 songs by chance would hit about a quarter of the held-out songs.
    assert hits / len(held_out) > 0.5


def test_affinities_equal_counting_steps_and_shuffle_no_pairs(spark):
    # Made-up plays, some songs more often than others.
    pick = random.Random(5)
    rows = [(user, f"SO{int(30 * pick.random() ** 2):02d}", k * DAY // 9 + user) for user in range(25) for k in range(12)]
    heard, steps = defaultdict(set), defaultdict(Counter)
    for (user, song, _), (other, following, _) in zip(rows, rows[1:]):
        if user == other and song != following:
            steps[song][following] += 1
            steps[following][song] += 1
    for user, song, _ in rows:
        heard[user].add(song)
    expected = defaultdict(float)
    for user, songs in heard.items():
        for song in songs:
            for beside in steps[song].keys() - songs:
                expected[user, beside] += steps[song][beside] / steps[song].total() / len(songs)
    plays = spark.createDataFrame(rows, "user_id int, song_id string, at long")
    own = spark.createDataFrame([(u, s) for u, songs in heard.items() for s in songs], "user_id int, song_id string")
    popular = models.popular_songs(plays).persist()
    names = {r.place: r.song_id for r in popular.collect()}
    found = models.affinities(plays, own, popular)
    assert {(r.user_id, names[r.place]): r.affinity for r in found.collect()} == pytest.approx(dict(expected))
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert not [d for d in dealt if "user_id" in d and ("place" in d or "song_id" in d or "beside" in d)]
    asked = popular.where("place <= 3").crossJoin(own.select("user_id").distinct()).join(own, ["user_id", "song_id"], "left_anti")
    some = models.affinities(plays, own, popular, asked.select("user_id", "place", "share")).collect()
    wanted = {(u, names[p]): expected.get((u, names[p]), 0.0) for u in heard for p in (1, 2, 3) if names[p] not in heard[u]}
    assert {(r.user_id, names[r.place]): r.affinity for r in some} == pytest.approx(wanted)


def test_hits_of_the_most_played_songs(spark):
    plays = [(r.at, r.user_id, r.song_id) for r in models.song_plays(spark, data_dir("sf0.01")).collect()]
    instants = sorted(p[0] for p in plays)
    cutoff = instants[-(-len(plays) * 80 // 100) - 1]
    heard, later = defaultdict(set), defaultdict(set)
    for at, user, song in plays:
        (heard if at <= cutoff else later)[user].add(song)
    count = Counter(song for at, _, song in plays if at <= cutoff)
    order = sorted(count, key=lambda s: (-count[s], s))
    tested = [u for u in later if u in heard and later[u] - heard[u]]
    hits = sum(bool(later[u] & set([s for s in order if s not in heard[u]][:10])) for u in tested)
    row = models.recommendation_hit_rate(spark, data_dir("sf0.01")).first()
    assert (row.listeners, row.popular_hits, row.popular_hit_rate) == (len(tested), hits, hits / len(tested))
    assert row.cutoff == datetime(1970, 1, 1) + timedelta(milliseconds=cutoff)
    assert 0 < row.hits <= row.listeners and row.hit_rate == row.hits / row.listeners

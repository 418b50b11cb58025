"""Exports of plays without personal traits, and royalty statements."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.plans import sharing
from playmart.plans.reference_sql import over_star_views
from tests.conftest import assert_same_bag, data_dir, duck_over


def test_pseudonym_is_an_hmac(spark):
    for secret in (b"k", b"a longer made-up secret" * 5):
        found = spark.range(3).select(sharing.pseudonym(F.col("id"), secret)).collect()
        assert [r[0] for r in found] == [hmac.new(secret, str(n).encode(), hashlib.sha256).hexdigest() for n in range(3)]
    assert spark.sql("SELECT CAST(NULL AS INT) AS id").select(sharing.pseudonym(F.col("id"), b"k")).collect()[0][0] is None


@pytest.mark.parametrize("folder,k", [("sf0.01", 2), ("sf0.01", 5), ("odd", 2)])
def test_anonymous_plays(spark, folder, k):
    found = [tuple(r) for r in sharing.anonymous_plays(spark, data_dir(folder), k, b"made up").collect()]
    expected = duck_over(folder).execute(over_star_views(sharing.PLAYS_WITH_COMMON_TRAITS_SQL.replace("$k", str(k)))).fetchall()
    name = lambda user: None if user is None else hmac.new(b"made up", str(user).encode(), hashlib.sha256).hexdigest()
    assert_same_bag(found, [(name(r[0]), *r[1:]) for r in expected], folder)


def test_rare_traits_stay_hidden(spark):
    rows = [(1, "X", "s"), (1, "X", "s"), (2, "X", "s"), (3, "Y", "s"), (3, "Y", "s"), (4, None, "s"), (5, None, "s"), (None, "Y", "s")]  # made up
    plays = spark.createDataFrame(rows, "user_id int, location string, song_id string")
    plays = plays.selectExpr("*", "'a' AS artist_id", "'free' AS level", "TIMESTAMP_NTZ'2018-11-01 10:00:00' AS start_time")
    users = spark.createDataFrame([(n, None if n > 3 else "F") for n in range(1, 6)], "user_id int, gender string")
    shown = Counter((r.gender, r.location) for r in sharing.anonymised(plays, users, 2, b"k").collect())
    assert shown == {("F", "X"): 3, (None, None): 5}


def test_fees_are_paid_out_whole(spark):
    rows = [(1, "A", "paid"), (1, "A", "paid"), (1, None, "paid"), (2, "B", "paid"), (3, "A", "free"), (None, "A", "paid")]  # made up
    plays = spark.createDataFrame(rows, "user_id int, artist_id string, level string").withColumn("start_time", F.expr("TIMESTAMP_NTZ'2018-11-30 23:59:59'"))
    artists = spark.createDataFrame([("A", "Ann")], "artist_id string, name string")
    found = {r.artist_id: (str(r.month), r.name, r.plays, r.listeners, round(r.amount, 6)) for r in sharing.payouts(plays, artists, 900).collect()}
    day = "2018-11-01"
    assert found == {"A": (day, "Ann", 2, 1, 600.0), None: (day, None, 1, 1, 300.0), "B": (day, None, 1, 1, 900.0)}
    assert sharing.payouts(plays.limit(0), artists, 900).count() == 0

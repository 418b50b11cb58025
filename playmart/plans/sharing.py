"""Data for people outside: royalty statements, and plays without personal traits."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keyed import null_safe_condition
from playmart.plans import star
from playmart.session import new_run_dir
from playmart.tables import RawTables


def _schema(spark: SparkSession, root: str) -> star.StarSchema:
    raw = RawTables(spark, root)
    return star.StarSchema(raw.song_lines(), raw.log_lines())


def payouts(songplays: DataFrame, artists: DataFrame, fee: int) -> DataFrame:
    """What each artist gets of the monthly ``fee`` of every paying listener, shared equally among that listener's plays.

    Plays without a matched artist form a row of their own, so a month's amounts
    add up to the fees paid in it.  Plays are counted per listener and artist
    before anything is joined.
    """
    paid = songplays.where("level = 'paid' AND start_time IS NOT NULL AND user_id IS NOT NULL")
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    played = paid.groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    totals = played.groupBy("month", "user_id").agg(F.sum("n").alias("total"))
    shares = played.join(totals, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.lit(float(fee)) * F.col("n") / F.col("total")).alias("amount")
    )
    named = shares.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("month", "artist_id", "name", "plays", "listeners", "amount")


def artist_payouts(spark: SparkSession, root: str, fee: int = 999) -> DataFrame:
    """Monthly statement per artist; ``fee`` and amounts are in cents."""
    schema = _schema(spark, root)
    return payouts(schema.songplays_without_id, schema.artists, fee)


def pseudonym(value: Column, secret: bytes) -> Column:
    """The HMAC-SHA256 of a value's text, in hex: nobody can find the value from it, or it from the value, without the secret."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode(value.cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def anonymised(songplays: DataFrame, users: DataFrame, k: int, secret: bytes) -> DataFrame:
    """One row per play with a pseudonym for its listener and the date instead of the time.

    Gender and location are shown only where at least ``k`` listeners share the
    pair; else both are null.
    """
    plays = songplays.join(users.select("user_id", "gender"), "user_id", "left").select(
        "user_id", "level", "song_id", "artist_id", "gender", "location", F.to_date("start_time").alias("play_date")
    )
    traits = plays.select("gender", "location", "user_id").distinct().groupBy("gender", "location")
    common = traits.agg(F.count("user_id").alias("n")).where(F.col("n") >= k).select(
        F.col("gender").alias("shown_gender"), F.col("location").alias("shown_location")
    )
    same = null_safe_condition(plays, common, [("gender", "shown_gender"), ("location", "shown_location")])
    return plays.join(common, same, "left").select(
        pseudonym(F.col("user_id"), secret).alias("listener"),
        "play_date", "level", "song_id", "artist_id",
        F.col("shown_gender").alias("gender"), F.col("shown_location").alias("location"),
    )


def anonymous_plays(spark: SparkSession, root: str, k: int = 5, secret: bytes | None = None) -> DataFrame:
    """Write all plays without personal traits as Parquet files, and return them as written.

    Without a ``secret``, one is drawn and forgotten, so listeners of two exports
    can't be told to be the same.
    """
    schema, path = _schema(spark, root), new_run_dir(spark, "anonymous-plays")
    anonymised(schema.songplays_without_id, schema.users, k, secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB, after the star-schema views)

ARTIST_PAYOUTS_SQL = """
, parts AS (
  SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id,
         999e0 / count(*) OVER (PARTITION BY date_trunc('month', start_time), user_id) AS part
  FROM songplays WHERE level = 'paid' AND start_time IS NOT NULL AND user_id IS NOT NULL
)
SELECT month, p.artist_id, any_value(a.name) AS name, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(part) AS amount
FROM parts p LEFT JOIN artists a ON p.artist_id = a.artist_id GROUP BY month, p.artist_id
"""

# With the user_id itself in place of its pseudonym.
PLAYS_WITH_COMMON_TRAITS_SQL = """
, traits AS (
  SELECT s.*, u.gender FROM songplays s LEFT JOIN users u ON s.user_id = u.user_id
), common AS (
  SELECT gender, location FROM traits GROUP BY gender, location HAVING count(DISTINCT user_id) >= $k
)
SELECT t.user_id, CAST(start_time AS DATE) AS play_date, level, song_id, artist_id, c.gender, c.location
FROM traits t LEFT JOIN common c ON t.gender IS NOT DISTINCT FROM c.gender AND t.location IS NOT DISTINCT FROM c.location
"""

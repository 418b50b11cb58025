"""Listening-behaviour analytics over the songplays fact: co-listening, graphs, sketches.

Co-listening relates artists that occur in the same listening session, a
session being one (user_id, session_id) of the fact.  The approximate
reports use mergeable sketches (HyperLogLog++, KLL-style quantile digests,
frequent-items) built per partition and merged, so their cost is one scan
whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components, pagerank
from playmart.operators.sequence import with_previous
from playmart.plans import star
from playmart.tables import RawTables


def _fact(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return star.StarSchema(raw.song_lines(), raw.log_lines()).songplays


def _fact_without_id(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return star.StarSchema(raw.song_lines(), raw.log_lines()).songplays_without_id


def session_artists(fact: DataFrame) -> DataFrame:
    """Distinct (user_id, session_id, artist_id) of fact rows with all three known."""
    return (
        fact.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("artist_id").isNotNull())
        .select("user_id", "session_id", "artist_id")
        .distinct()
    )


def co_listened_pairs(fact: DataFrame, min_sessions: int = 2, tile: int = 256) -> DataFrame:
    """Unordered artist pairs sharing at least ``min_sessions`` sessions.

    Artists present in fewer than ``min_sessions`` sessions cannot be in a
    qualifying pair and are dropped before the session self-join, which
    shrinks the join that pairs artists of a session.

    A session's artists are split into ``ceil(k / tile)`` tiles by artist
    hash (k its distinct artists), and the self-join keys on the session
    and a pair of tiles: each artist pair of a session meets in exactly one
    tile pair, and a session with very many artists spreads over many join
    keys instead of one task.  A session of at most ``tile`` artists is one
    tile, and nothing is copied.  Pair counts are partially aggregated
    before their shuffle.
    """
    session = ["user_id", "session_id"]
    occurrences = session_artists(fact)
    frequent = (
        occurrences.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("_sessions"))
        .where(F.col("_sessions") >= min_sessions)
        .select("artist_id")
    )
    kept = occurrences.join(frequent, "artist_id", "left_semi")
    sizes = kept.groupBy(*session).agg(F.ceil(F.count(F.lit(1)) / F.lit(tile)).cast("int").alias("_tiles"))
    tiled = kept.join(sizes, session).withColumn("_tile", F.pmod(F.xxhash64("artist_id"), F.col("_tiles")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    a = tiled.select(*session, "artist_id", F.col("_tile").alias("_ta"), others.alias("_tb")).alias("a")
    b = tiled.select(*session, "artist_id", others.alias("_ta"), F.col("_tile").alias("_tb")).alias("b")
    same_block = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*session, "_ta", "_tb")]
    pairs = a.join(b, [*same_block, F.col("a.artist_id") < F.col("b.artist_id")]).select(
        F.col("a.artist_id").alias("artist_a"), F.col("b.artist_id").alias("artist_b")
    )
    return (
        pairs.groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )


def co_listened_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist pairs played in at least two common sessions, with how many."""
    return co_listened_pairs(_fact_without_id(spark, root))


def co_listen_components(fact: DataFrame) -> DataFrame:
    """Clusters of artists linked through shared sessions: (artist_id, component, size).

    A session links its artists as a star around its smallest artist id,
    which connects exactly the same artists as linking every pair but with
    one edge per artist and session.
    """
    artists = fact.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id"))
    occurrences = session_artists(fact)
    centres = occurrences.groupBy("user_id", "session_id").agg(F.min("artist_id").alias("_centre"))
    edges = occurrences.join(centres, ["user_id", "session_id"]).select(
        F.col("_centre").alias("src"), F.col("artist_id").alias("dst")
    )
    labelled = connected_components(artists, edges)
    return labelled.select(F.col("id").alias("artist_id"), "component", "size")


def artist_co_listen_components(spark: SparkSession, root: str) -> DataFrame:
    return co_listen_components(_fact_without_id(spark, root))


def song_transitions(fact: DataFrame) -> DataFrame:
    """Weighted edges song -> next song within each session, in (start_time, id) order.

    The previous row per session comes from a segmented scan, so one very
    long session is spread over several tasks.
    """
    rows = fact.where(
        F.col("song_id").isNotNull() & F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    ).select("user_id", "session_id", "start_time", "id", "song_id")
    linked = with_previous(rows, ["user_id", "session_id"], ["start_time", "id"], ["song_id"])
    return (
        linked.where(F.col("prev_song_id").isNotNull())
        .groupBy(F.col("prev_song_id").alias("src"), F.col("song_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def transition_pagerank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of songs over in-session transitions: (song_id, rank)."""
    songs = fact.where(
        F.col("song_id").isNotNull() & F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    ).select(F.col("song_id").alias("id"))
    ranked = pagerank(songs, song_transitions(fact), damping=damping)
    return ranked.select(F.col("id").alias("song_id"), "rank")


def song_transition_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return transition_pagerank(_fact(spark, root))


# ---------------------------------------------------------------- sketches


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return star.plays(star.events(RawTables(spark, root).log_lines()))


def approx_daily_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per UTC day estimated with HyperLogLog++ (relative std. error ``rsd``)."""
    plays = _plays(spark, root).where(F.col("user_id").isNotNull())
    return plays.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners")
    )


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of play length per level; rank error at most 1/accuracy."""
    plays = _plays(spark, root).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "level",
        "plays",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(
    items: DataFrame, column: str, share: float = 0.01, tracked: int = 16_384
) -> DataFrame:
    """Values of ``column`` holding about ``share`` of the rows or more, with estimated counts.

    One pass builds a frequent-items sketch per partition (at most
    ``tracked`` counters each) and merges them; counts are off by at most
    about 3.5 / ``tracked`` of all rows.  Values whose estimate reaches
    0.75 * ``share`` of the rows are reported, so every value at ``share``
    or above is in and none below half of it.  The sketch result is one row
    of at most 2 / ``share`` items.
    """
    k = int(2 / share)
    summary = items.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("_top"),
    )
    hits = summary.select("_n", F.explode("_top").alias("_hit")).select(
        "_n", F.col("_hit.item").alias(column), F.col("_hit.count").alias("est")
    )
    return hits.where(F.col("est") >= F.lit(0.75 * share) * F.col("_n")).select(column, "est")


def approx_heavy_hitter_songs(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Songs with about ``share`` of all matched plays or more, with estimated play counts."""
    matched = _fact_without_id(spark, root).where(F.col("song_id").isNotNull()).select("song_id")
    return heavy_hitters(matched, "song_id", share).select(
        "song_id", F.col("est").cast("long").alias("est_plays")
    )


CO_LISTENED_ARTISTS_SQL = """
, session_artists AS (
    SELECT DISTINCT user_id, session_id, artist_id FROM songplays
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
FROM session_artists a JOIN session_artists b
  ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

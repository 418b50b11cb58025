"""How listeners treat songs, and how active they are day by day.

A line that was delivered more than once counts once, where it first stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.sequence import running_max_before, with_previous
from playmart.plans import star
from playmart.schemas import PLAY_PAGE
from playmart.tables import RawTables

FEEDBACK = {"likes": "Thumbs Up", "dislikes": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def _dated_plays(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Plays with a listener and an instant, and where they stand in the log."""
    plays = star.distinct_plays(RawTables(spark, root).log_lines(), ["user_id", *columns], ordered=True)
    return plays.where(F.col("user_id").isNotNull() & F.col(columns[0]).isNotNull())


def skip_rates(plays: DataFrame) -> DataFrame:
    """Per song and artist: plays of known length, and how many the listener cut short by starting another play.

    ``plays`` has user_id, ts (milliseconds), song, artist, length (seconds) and its
    place in the log, which orders plays of one instant.  Each play looks back at the
    one before it, so a listener with very many plays spans many tasks.
    """
    before = with_previous(plays, ["user_id"], ["ts", *star.LOAD_ORDER], ["ts", "song", "artist", "length"])
    # Whole milliseconds over 1000 are the nearest double to the seconds, as lengths are.
    cut_short = (F.col("ts") - F.col("prev_ts")) / F.lit(1000.0) < F.col("prev_length")
    row = lambda song, artist, rated, skipped: F.struct(
        F.col(song).alias("song"), F.col(artist).alias("artist"), rated.cast("long").alias("rated"), skipped.cast("long").alias("skipped")
    )
    none = F.lit(0)
    counted = before.select(
        F.inline(F.array(row("song", "artist", F.col("length").isNotNull(), none), row("prev_song", "prev_artist", none, F.coalesce(cut_short, F.lit(False)))))
    ).where("rated + skipped > 0")
    songs = counted.groupBy("song", "artist").agg(F.sum("rated").alias("plays"), F.sum("skipped").alias("skips"))
    return songs.withColumn("skip_rate", F.col("skips") / F.col("plays"))


def song_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each song is cut short by the listener's next play."""
    return skip_rates(_dated_plays(spark, root, ["ts", "song", "artist", "length"]))


def feedback_by_song(events: DataFrame) -> DataFrame:
    """Per song and artist: plays, and the likes, dislikes and playlist additions that followed them.

    Feedback names no song.  It goes to the play with the largest item number
    below its own in the same listener's session, of several the last in the log;
    without such a play it counts nowhere.
    """
    known = events.where("userId <> '' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL")
    page = F.col("page")
    play = F.when(page == PLAY_PAGE, F.struct("itemInSession", *star.LOAD_ORDER, "song", "artist"))
    given = [F.count_if(page == name).alias(kind) for kind, name in FEEDBACK.items()]
    session = ["userId", "sessionId"]
    items = known.groupBy(*session, "itemInSession").agg(F.max(play).alias("play"), *given)
    credited = running_max_before(items, session, ["itemInSession"], "play", "heard")
    credited = credited.where(F.col("heard").isNotNull() & (sum(F.col(kind) for kind in FEEDBACK) > 0))
    credited = credited.select("heard.song", "heard.artist", F.lit(0).alias("plays"), *FEEDBACK)
    plays = known.where(page == PLAY_PAGE).select("song", "artist", F.lit(1).alias("plays"), *[F.lit(0).alias(kind) for kind in FEEDBACK])
    return plays.unionByName(credited).groupBy("song", "artist").agg(*[F.sum(c).alias(c) for c in ("plays", *FEEDBACK)])


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Likes, dislikes and playlist additions of each song."""
    columns = ["userId", "sessionId", "itemInSession", "page", "song", "artist"]
    wanted = F.col("page").isin(PLAY_PAGE, *FEEDBACK.values())
    return feedback_by_song(star.distinct_events(RawTables(spark, root).log_lines(), columns, wanted, ordered=True))


def daily_snapshots(plays: DataFrame) -> DataFrame:
    """Each listener's recent activity on every day from their first play to the last play of anyone.

    A play enters each count on its day and leaves it 7 or 28 days later, so the
    counts are running sums over days: no play is copied to the days it counts
    for.  An artist leaves when 28 days pass without another play of theirs.
    """
    place = F.struct("start_time", *star.LOAD_ORDER, "level")
    day = F.to_date("start_time").alias("day")
    heard = plays.groupBy("user_id", day, "artist").agg(F.count(F.lit(1)).alias("n"), F.max(place).alias("latest")).checkpoint()
    last_day = heard.agg(F.max("day")).scalar()

    def change(at, plays_7d=0, active=0, artists=0, latest=None):
        latest = F.lit(None).cast(heard.schema["latest"].dataType) if latest is None else latest
        amounts = {"plays_7d": plays_7d, "active_days_28d": active, "artists_28d": artists}
        columns = [(F.lit(v) if isinstance(v, int) else v).cast("long").alias(c) for c, v in amounts.items()]
        return F.struct(at.alias("snapshot_date"), *columns, latest.alias("latest"))

    at = F.col("day")
    days = heard.groupBy("user_id", "day").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    active = F.array(
        change(at, plays_7d=F.col("n"), active=1, latest=F.col("latest")), change(F.date_add(at, 7), plays_7d=-F.col("n")), change(F.date_add(at, 28), active=-1)
    )
    again = F.lead("day").over(Window.partitionBy("user_id", "artist").orderBy("day"))
    artists = heard.where("artist IS NOT NULL").withColumn("gone", F.least(again, F.date_add(at, 28)))
    spans = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    calendar = spans.select("user_id", F.explode(F.sequence("first_day", last_day)).alias("day"))
    changes = (
        days.select("user_id", F.inline(active))
        .unionByName(artists.select("user_id", F.inline(F.array(change(at, artists=1), change(F.col("gone"), artists=-1)))))
        .unionByName(calendar.select("user_id", F.inline(F.array(change(at)))))
        .where(F.col("snapshot_date") <= last_day)
    )
    counts = ["plays_7d", "active_days_28d", "artists_28d"]
    daily = changes.groupBy("user_id", "snapshot_date").agg(*[F.sum(c).alias(c) for c in counts], F.max("latest").alias("latest"))
    so_far = Window.partitionBy("user_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("user_id", "snapshot_date", *[F.sum(c).over(so_far).alias(c) for c in counts], F.max("latest").over(so_far).alias("latest"))
    silent = F.datediff("snapshot_date", F.to_date("latest.start_time")).alias("days_since_play")
    return running.select("user_id", "snapshot_date", *counts, silent, "latest.level")


def listener_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity of every listener, silent days included, to train churn and upgrade models on."""
    return daily_snapshots(_dated_plays(spark, root, ["start_time", "artist", "level"]))


# ---------------------------------------------------------------- reference SQL (DuckDB, after the star-schema views)

SONG_SKIP_RATES_SQL = """
, ordered AS (
  SELECT song, artist, length, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no) AS next_ts
  FROM distinct_play_lines WHERE ts IS NOT NULL
), counted AS (
  SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE (next_ts - ts) / 1e3 < length) AS skips
  FROM ordered WHERE length IS NOT NULL GROUP BY song, artist
)
SELECT song, artist, plays, skips, skips / plays AS skip_rate FROM counted
"""

SONG_FEEDBACK_SQL = """
, once AS (
  SELECT e.* FROM events e
  JOIN (SELECT file_path, line_no FROM log_lines WHERE line <> ''
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) = 1) f USING (file_path, line_no)
  WHERE userId <> '' AND sessionId IS NOT NULL AND itemInSession IS NOT NULL
), heard AS (
  SELECT * FROM once WHERE page = 'NextSong'
), credited AS (
  SELECT f.page, h.song, h.artist FROM once f
  JOIN heard h ON f.userId = h.userId AND f.sessionId = h.sessionId AND h.itemInSession < f.itemInSession
  WHERE f.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
  QUALIFY row_number() OVER (PARTITION BY f.file_path, f.line_no
                             ORDER BY h.itemInSession DESC, h.file_path DESC, h.line_no DESC) = 1
), counted AS (
  SELECT song, artist, page FROM heard UNION ALL SELECT song, artist, page FROM credited
)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS likes, count(*) FILTER (WHERE page = 'Thumbs Down') AS dislikes,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM counted GROUP BY song, artist
"""

LISTENER_SNAPSHOTS_SQL = """
, played AS (
  SELECT *, CAST(start_time AS DATE) AS day FROM distinct_play_lines WHERE start_time IS NOT NULL
), calendar AS (
  SELECT user_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM played), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM played GROUP BY user_id
)
SELECT c.user_id, c.snapshot_date,
       count(*) FILTER (WHERE p.day > c.snapshot_date - 7) AS plays_7d,
       count(DISTINCT p.day) FILTER (WHERE p.day > c.snapshot_date - 28) AS active_days_28d,
       count(DISTINCT p.artist) FILTER (WHERE p.day > c.snapshot_date - 28) AS artists_28d,
       CAST(c.snapshot_date - max(p.day) AS INTEGER) AS days_since_play,
       (max({'a': p.start_time, 'b': p.file_path, 'c': p.line_no, 'level': p.level})).level AS level
FROM calendar c JOIN played p ON p.user_id = c.user_id AND p.day <= c.snapshot_date
GROUP BY c.user_id, c.snapshot_date
"""

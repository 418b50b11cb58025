"""Reports over the star schema and the raw log.

Star reports read the songplays fact (the rows the whole load writes) and
the dimensions; log reports read parsed events.  Calendar parts of a fact
row are derived from its ``start_time`` directly: the time dimension holds
exactly those parts, so joining it would only add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.timeparts import epoch_ms_to_timestamp, micros_between, week_start
from playmart.operators.keyed import keep_first, null_safe_condition
from playmart.operators.sequence import running_count, sessionize, with_previous
from playmart.plans import star
from playmart.schemas import PLAY_PAGE
from playmart.tables import RawTables


def _schema(spark: SparkSession, root: str) -> star.StarSchema:
    raw = RawTables(spark, root)
    return star.StarSchema(raw.song_lines(), raw.log_lines())


def _listeners() -> F.Column:
    return F.countDistinct("user_id")


def _paid() -> F.Column:
    return F.count_if(F.col("level") == "paid")


def _top(counts: DataFrame, k: int, by: str, tie: str) -> DataFrame:
    """The ``k`` rows largest in ``by`` (ties: smallest ``tie``), numbered as ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k merged on the driver
    side of the plan, so only k rows per partition move.
    """
    top = counts.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)
    ranked = Window.orderBy(F.col(by).desc(), F.col(tie).asc())
    return top.withColumn("rank", F.row_number().over(ranked).cast("int"))


# ---------------------------------------------------------------- star reports


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    fact = _schema(spark, root).songplays_without_id
    return fact.groupBy(F.hour("start_time").cast("int").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    schema = _schema(spark, root)
    counts = schema.songplays_without_id.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    top = _top(counts, k, "plays", "song_id")
    songs = schema.songs.select("song_id", "title", "artist_id")
    artists = schema.artists.select("artist_id", "name")
    return (
        top.join(songs, "song_id", "left")
        .join(artists, "artist_id", "left")
        .select("rank", "song_id", "plays", "title", "artist_id", "name")
    )


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    schema = _schema(spark, root)
    counts = schema.songplays_without_id.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )
    top = _top(counts, k, "plays", "artist_id")
    return top.join(schema.artists.select("artist_id", "name"), "artist_id", "left").select(
        "rank", "artist_id", "name", "plays", "listeners"
    )


def daily_plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    fact = _schema(spark, root).songplays_without_id
    return fact.groupBy(F.to_date("start_time").alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )


def song_popularity(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema(spark, root)
    stats = schema.songplays_without_id.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"), F.max("start_time").alias("last_played")
    )
    return schema.songs.select("song_id", "title").join(stats, "song_id", "left").select(
        "song_id",
        "title",
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("listeners", F.lit(0)).alias("listeners"),
        "last_played",
    )


def plays_per_location(spark: SparkSession, root: str) -> DataFrame:
    fact = _schema(spark, root).songplays_without_id
    return fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners"), _paid().alias("paid_plays")
    )


def top_songs_per_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most played songs of each day.

    Counts are per (day, song), so the ranking window holds one row per song
    played that day; Spark's group limit keeps only k rows per day before
    the window's shuffle.
    """
    fact = _schema(spark, root).songplays_without_id.where(F.col("song_id").isNotNull())
    counts = fact.groupBy(F.to_date("start_time").alias("play_date"), "song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("play_date", "rank", "song_id", "plays")


def plays_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    fact = _schema(spark, root).songplays_without_id
    parts = fact.select(
        F.month("start_time").cast("int").alias("month"),
        F.weekday("start_time").cast("string").alias("weekday"),
        "user_id",
        "level",
    )
    rolled = parts.rollup("month", "weekday").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("plays"),
        _listeners().alias("listeners"),
        _paid().alias("paid_plays"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("grouping_level"), "month", "weekday", "plays", "listeners", "paid_plays")


def songs_by_decade(spark: SparkSession, root: str) -> DataFrame:
    songs = _schema(spark, root).songs
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return songs.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("songs"),
        F.countDistinct("artist_id").alias("artists"),
        F.avg("duration").alias("avg_duration"),
    )


# ---------------------------------------------------------------- log reports


def _distinct_play_lines(spark: SparkSession, root: str, columns: list[str], ordered: bool = False) -> DataFrame:
    """Plays with a user, each distinct line text once."""
    plays = star.distinct_plays(RawTables(spark, root).log_lines(), columns, ordered)
    return plays.where(F.col("user_id").isNotNull())


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    ev = star.events(RawTables(spark, root).log_lines())
    ev = ev.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return ev.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date")).agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("page") == PLAY_PAGE, F.col("userId"))).alias("listening_users"),
        F.count(F.lit(1)).alias("events"),
    )


def listening_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    plays = _distinct_play_lines(spark, root, ["user_id", "start_time", "length"])
    return plays.groupBy("user_id", F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.count_if(F.col("length").isNull()).alias("unknown_length"),
    )


def user_activity_span(spark: SparkSession, root: str) -> DataFrame:
    plays = _distinct_play_lines(spark, root, ["user_id", "start_time", "sessionId", "level"])
    return plays.groupBy("user_id").agg(
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.to_date("start_time")).alias("active_days"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct("level").alias("levels"),
    )


def _match_flags(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """``plays`` with ``matched``: at least one lookup row equal in title, name and duration."""
    keys = lookup.select("title", "name", "duration").distinct().withColumn("_hit", F.lit(True))
    cond = null_safe_condition(plays, keys, [("song", "title"), ("artist", "name"), ("length", "duration")])
    joined = plays.join(keys, cond, "left")
    return joined.select(*[plays[c] for c in plays.columns], F.col("_hit").isNotNull().alias("matched"))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    plays = _distinct_play_lines(spark, root, ["user_id", "start_time", "sessionId", "song", "artist", "length"])
    flagged = _match_flags(plays, _schema(spark, root).lookup)
    song_key = F.when(F.col("song").isNotNull(), F.struct("song", "artist", "length"))
    stats = flagged.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(song_key).alias("songs"),
        F.count_if("matched").alias("matched"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    minutes = micros_between(F.col("first_play"), F.col("last_play")) / F.lit(60_000_000.0)
    return stats.withColumn("minutes", minutes.cast("double"))


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema(spark, root)
    flagged = _match_flags(schema.plays, schema.lookup)
    daily = flagged.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("matched").alias("matched")
    )
    return daily.withColumn("match_rate", (F.col("matched") / F.col("plays")).cast("double"))


def unmatched_songs(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema(spark, root)
    unmatched = schema.matched.where(F.col("song_id").isNull())
    stats = unmatched.groupBy("song", "artist", "length").agg(
        F.count(F.lit(1)).alias("plays"), _listeners().alias("listeners")
    )
    titles = schema.songs.select(F.col("title")).where(F.col("title").isNotNull()).distinct()
    titles = titles.withColumn("_known", F.lit(True))
    joined = stats.join(titles, stats["song"] == titles["title"], "left")
    return joined.select(
        "song", "artist", "length", "plays", "listeners", F.col("_known").isNotNull().alias("title_known")
    )


def _fold(c: str) -> F.Column:
    """Text without outer white space, each letter in its simple lower case."""
    # lower() turns the first of these letters into two, and the second into another form at the end of a word.
    text = F.translate(F.col(c), "İΣ", "iσ")
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def near_miss_plays(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Unmatched plays that match a catalogue song up to case, outer spaces and ``tolerance`` seconds."""
    schema = _schema(spark, root)
    unmatched = schema.matched.where(F.col("song_id").isNull()).select(
        "file_path", "line_no", "song", "artist", "length", _fold("song").alias("_s"), _fold("artist").alias("_a")
    )
    lk = schema.lookup.select(
        "song_id", "title", "name", "duration", _fold("title").alias("_t"), _fold("name").alias("_n")
    )
    cond = (
        (unmatched["_s"] == lk["_t"])
        & (unmatched["_a"] == lk["_n"])
        & (F.abs(lk["duration"] - unmatched["length"]) <= F.lit(tolerance))
    )
    return unmatched.join(lk, cond, "inner").select(
        "file_path", "line_no", "song", "artist", "length", "song_id", "title", "name", "duration"
    )


def catalogue_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Songs sharing title, artist name and duration, with the plays each such group gets."""
    schema = _schema(spark, root)
    groups = (
        schema.lookup.groupBy("title", "name", "duration")
        .agg(F.sort_array(F.collect_list("song_id")).alias("song_ids"), F.count(F.lit(1)).alias("songs"))
        .where(F.col("songs") >= 2)
    )
    probes = schema.plays.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    cond = null_safe_condition(groups, probes, [("title", "song"), ("name", "artist"), ("duration", "length")])
    joined = groups.join(probes, cond, "left")
    return joined.select(
        "title", "name", "duration", "song_ids", "songs", F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )


def artist_conflicts(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema(spark, root)
    candidates = star.artist_candidates(schema.records)
    stats = candidates.groupBy("artist_id").agg(
        F.countDistinct(F.struct("name", "location", "latitude", "longitude")).alias("variants"),
        F.count(F.lit(1)).alias("records"),
    )
    kept = schema.artists
    return stats.where(F.col("variants") > 1).join(kept, "artist_id", "inner").select(
        "artist_id", "variants", "records", "name", "location", "latitude", "longitude"
    )


def song_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    schema = _schema(spark, root)
    candidates = star.song_candidates(schema.records)
    stats = candidates.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(F.struct("title", "artist_id", "year", "duration")).alias("variants"),
        F.sort_array(F.collect_list("file_path")).alias("files"),
        F.min("file_path").alias("kept_file"),
    )
    return stats.where(F.col("records") > 1).select("song_id", "records", "variants", "files", "kept_file")


def replayed_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = RawTables(spark, root).log_lines().where(F.col("line") != "")
    pos = F.struct("file_path", "line_no")
    stats = lines.groupBy(F.unhex(F.sha2("line", 256)).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(pos).alias("_first"), F.max(pos).alias("_last")
    )
    return stats.where(F.col("copies") > 1).select(
        F.col("_first.file_path").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        "copies",
        F.col("_last.file_path").alias("last_file"),
    )


def _file_date() -> F.Column:
    return F.to_date(F.regexp_extract(F.col("file_path"), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def late_event_rows(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("ts").isNotNull()).select(
        "file_path",
        "line_no",
        F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date"),
        _file_date().alias("file_date"),
    )
    ev = ev.where(F.col("file_date").isNotNull() & (F.col("event_date") != F.col("file_date")))
    return ev.withColumn("days_late", F.datediff("file_date", "event_date").cast("int"))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return late_event_rows(star.events(RawTables(spark, root).log_lines()))


def page_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    ev = star.events(RawTables(spark, root).log_lines())
    known = F.col("userId").isNotNull() & (F.col("userId") != "")
    return ev.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date"), "page", "auth").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.when(known, F.col("userId"))).alias("users"),
        F.count_if(~known).alias("anonymous"),
    )


# ---------------------------------------------------------------- listener histories


def _ordered_plays(spark: SparkSession, root: str, distinct_lines: bool) -> DataFrame:
    if distinct_lines:
        plays = _distinct_play_lines(spark, root, ["user_id", "start_time", "level"], ordered=True)
    else:
        plays = star.plays(star.events(RawTables(spark, root).log_lines()))
    return plays.where(F.col("user_id").isNotNull() & F.col("level").isNotNull()).select(
        "user_id", "start_time", "file_path", "line_no", "level"
    )


PLAY_ORDER = ["start_time", "file_path", "line_no"]


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of each listener's level: maximal runs of plays at one level."""
    plays = _ordered_plays(spark, root, distinct_lines=True)
    prev = with_previous(plays, ["user_id"], PLAY_ORDER, ["level"])
    starts = prev.withColumn("_start", F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    numbered = running_count(starts, ["user_id"], PLAY_ORDER, "_start", "period_no")
    periods = numbered.groupBy("user_id", "period_no").agg(
        F.first("level").alias("level"),
        F.min("start_time").alias("valid_from"),
        F.count(F.lit(1)).alias("plays"),
    )
    nxt = periods.select(
        "user_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to")
    )
    return periods.join(nxt, ["user_id", "period_no"], "left").select(
        "user_id",
        F.col("period_no").cast("int").alias("period_no"),
        "level",
        "valid_from",
        "valid_to",
        "plays",
    )


def paid_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Listeners whose first free play is followed by a paid play."""
    plays = _ordered_plays(spark, root, distinct_lines=False)
    pos = F.struct(*PLAY_ORDER)
    first_free = (
        plays.where(F.col("level") == "free")
        .groupBy("user_id")
        .agg(F.min(pos).alias("_free"))
    )
    paid = plays.where(F.col("level") == "paid").select("user_id", pos.alias("_pos"))
    after = paid.join(first_free, "user_id", "inner").where(F.col("_pos") > F.col("_free"))
    conv = after.groupBy("user_id").agg(F.min("_pos").alias("_paid"), F.first("_free").alias("_free"))
    hours = micros_between(F.col("_free.start_time"), F.col("_paid.start_time")) / F.lit(3.6e9)
    return conv.select(
        "user_id",
        F.col("_free.start_time").alias("first_free"),
        F.col("_paid.start_time").alias("converted_at"),
        hours.cast("double").alias("hours_to_convert"),
    )


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts by first play, and how many of each come back in later weeks."""
    plays = star.plays(star.events(RawTables(spark, root).log_lines())).where(F.col("user_id").isNotNull())
    weeks = plays.select("user_id", week_start(F.col("start_time")).alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "user_id")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")




# ---------------------------------------------------------------- reference SQL (DuckDB)

def gap_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Listening sessions cut by inactivity gap, in one batch over the whole log.

    The logged sessionId plays no part: per listener, plays sorted by
    start_time open a new session when they come ``gap`` or more after the
    previous play.  Plays sharing an instant are counted together first, so
    a replayed line adds to a session's plays without reordering it.  This is
    the result the streaming sessionisation reaches once the log has streamed,
    and the ordered scans are segmented, so a listener with a large share of
    all plays still spreads over many tasks.
    """
    plays = star.plays(star.events(RawTables(spark, root).log_lines())).where(F.col("user_id").isNotNull())
    points = plays.groupBy("user_id", F.col("start_time").alias("first")).agg(F.count(F.lit(1)).alias("plays"))
    items = points.select("user_id", "first", F.col("first").alias("last"), "plays")
    return sessionize(items, gap).select(
        "user_id",
        F.col("first").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
        "plays",
    )


PLAYS_PER_HOUR_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY ALL
"""

TOP_SONGS_SQL = """
, counts AS (SELECT song_id, count(*) AS plays FROM songplays WHERE song_id IS NOT NULL GROUP BY song_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id, r.plays, s.title, s.artist_id, a.name
FROM ranked r LEFT JOIN songs s USING (song_id) LEFT JOIN artists a ON a.artist_id = s.artist_id
WHERE r.rank <= 10
"""

TOP_ARTISTS_SQL = """
, counts AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
             FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_id) AS rank FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.artist_id, a.name, r.plays, r.listeners
FROM ranked r LEFT JOIN artists a USING (artist_id) WHERE r.rank <= 10
"""

DAILY_PLAYS_BY_LEVEL_SQL = """
SELECT CAST(start_time AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS listening_users, count(*) AS events
FROM events WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1
"""

SONG_POPULARITY_SQL = """
, stats AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, max(start_time) AS last_played
            FROM songplays WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT s.song_id, s.title, coalesce(t.plays, 0) AS plays, coalesce(t.listeners, 0) AS listeners, t.last_played
FROM songs s LEFT JOIN stats t USING (song_id)
"""

PLAYS_PER_LOCATION_SQL = """
SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM songplays GROUP BY location
"""

SONGS_BY_DECADE_SQL = """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS songs, count(DISTINCT artist_id) AS artists,
       avg(duration) AS avg_duration
FROM songs GROUP BY 1
"""

LISTENING_TIME_PER_USER_SQL = """
SELECT user_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays, sum(length) AS seconds,
       count(*) FILTER (WHERE length IS NULL) AS unknown_length
FROM distinct_play_lines GROUP BY ALL
"""

USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, min(start_time) AS first_play, max(start_time) AS last_play, count(*) AS plays,
       count(DISTINCT CAST(start_time AS DATE)) AS active_days, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT level) AS levels
FROM distinct_play_lines GROUP BY user_id
"""

TOP_SONGS_PER_DAY_SQL = """
, counts AS (SELECT CAST(start_time AS DATE) AS play_date, song_id, count(*) AS plays
             FROM songplays WHERE song_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id) AS rank FROM counts)
SELECT play_date, CAST(rank AS INTEGER) AS rank, song_id, plays FROM ranked WHERE rank <= 3
"""

RETENTION_COHORTS_SQL = """
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week
            FROM plays WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users,
       any_value(s.cohort_size) AS cohort_size
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2
"""

PLAYS_CALENDAR_ROLLUP_SQL = """
, parts AS (SELECT p.user_id, p.level, t.month, t.weekday FROM songplays p JOIN time_dim t USING (start_time))
SELECT CAST(CASE grouping(month, weekday) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS grouping_level,
       month, weekday, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM parts GROUP BY ROLLUP (month, weekday)
"""

_MATCH_KEYS_SQL = """
, match_keys AS (SELECT DISTINCT title, name, duration FROM lookup),
flagged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM match_keys k WHERE p.song IS NOT DISTINCT FROM k.title
                      AND p.artist IS NOT DISTINCT FROM k.name AND p.length IS NOT DISTINCT FROM k.duration) AS matched
  FROM {plays} p
)
"""

SESSION_STATS_SQL = _MATCH_KEYS_SQL.format(plays="distinct_play_lines") + """
SELECT user_id, sessionId AS session_id, count(*) AS plays,
       count(DISTINCT CASE WHEN song IS NOT NULL THEN (song, artist, length) END) AS songs,
       count(*) FILTER (WHERE matched) AS matched, min(start_time) AS first_play, max(start_time) AS last_play,
       epoch_us(max(start_time) - min(start_time)) / 60000000.0 AS minutes
FROM flagged GROUP BY 1, 2
"""

MATCH_RATE_BY_DAY_SQL = _MATCH_KEYS_SQL.format(plays="plays") + """
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched,
       (count(*) FILTER (WHERE matched)) / count(*) AS match_rate
FROM flagged GROUP BY 1
"""

UNMATCHED_SONGS_SQL = """
SELECT song, artist, length, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(bool_or(song IN (SELECT title FROM songs WHERE title IS NOT NULL)), false) AS title_known
FROM matched WHERE song_id IS NULL GROUP BY song, artist, length
"""

NEAR_MISS_PLAYS_SQL = """
SELECT m.file_path, m.line_no, m.song, m.artist, m.length, l.song_id, l.title, l.name, l.duration
FROM matched m JOIN lookup l
  ON lower(trim(m.song, ' \t\n\r' || chr(11) || chr(12))) = lower(trim(l.title, ' \t\n\r' || chr(11) || chr(12)))
 AND lower(trim(m.artist, ' \t\n\r' || chr(11) || chr(12))) = lower(trim(l.name, ' \t\n\r' || chr(11) || chr(12)))
 AND abs(l.duration - m.length) <= 0.01
WHERE m.song_id IS NULL
"""

CATALOGUE_FANOUT_SQL = """
, groups AS (SELECT title, name, duration, list_sort(list(song_id)) AS song_ids, count(*) AS songs
             FROM lookup GROUP BY title, name, duration HAVING count(*) >= 2)
SELECT g.title, g.name, g.duration, g.song_ids, g.songs,
       (SELECT count(*) FROM plays p WHERE p.song IS NOT DISTINCT FROM g.title AND p.artist IS NOT DISTINCT FROM g.name
          AND p.length IS NOT DISTINCT FROM g.duration) AS plays
FROM groups g
"""

ARTIST_CONFLICTS_SQL = """
, stats AS (SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
                   count(*) AS records FROM gated WHERE accepted_artist GROUP BY artist_id)
SELECT s.artist_id, s.variants, s.records, a.name, a.location, a.latitude, a.longitude
FROM stats s JOIN artists a USING (artist_id) WHERE s.variants > 1
"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, count(*) AS records, count(DISTINCT (title, artist_id, year, duration)) AS variants,
       list_sort(list(file_path)) AS files, min(file_path) AS kept_file
FROM gated WHERE accepted_song GROUP BY song_id HAVING count(*) > 1
"""

REPLAYED_LINES_SQL = """
SELECT arg_min(file_path, (file_path, line_no)) AS first_file, arg_min(line_no, (file_path, line_no)) AS first_line_no,
       count(*) AS copies, arg_max(file_path, (file_path, line_no)) AS last_file
FROM log_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1
"""

LATE_EVENTS_SQL = """
, dated AS (SELECT file_path, line_no, CAST(epoch_ms(ts) AS DATE) AS event_date,
                   CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS file_date
            FROM events WHERE ts IS NOT NULL)
SELECT file_path, line_no, event_date, file_date, CAST(file_date - event_date AS INTEGER) AS days_late
FROM dated WHERE event_date <> file_date
"""

PAGE_COUNTS_BY_DAY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, page, auth, count(*) AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       count(*) FILTER (WHERE userId IS NULL OR userId = '') AS anonymous
FROM events GROUP BY 1, 2, 3
"""

USER_LEVEL_HISTORY_SQL = """
, ordered AS (
  SELECT user_id, start_time, level,
         lag(level) OVER (PARTITION BY user_id ORDER BY start_time, file_path, line_no) AS prev_level,
         file_path, line_no
  FROM distinct_play_lines WHERE level IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY start_time, file_path, line_no) AS period_no
  FROM ordered
), periods AS (
  SELECT user_id, CAST(period_no AS INTEGER) AS period_no, any_value(level) AS level, min(start_time) AS valid_from,
         count(*) AS plays
  FROM numbered GROUP BY 1, 2
)
SELECT user_id, period_no, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to, plays
FROM periods
"""

PAID_CONVERSIONS_SQL = """
, ordered AS (
  SELECT user_id, start_time, level, row_number() OVER (PARTITION BY user_id ORDER BY start_time, file_path, line_no) AS seq
  FROM plays WHERE user_id IS NOT NULL AND level IS NOT NULL
), first_free AS (
  SELECT user_id, min(seq) AS free_seq FROM ordered WHERE level = 'free' GROUP BY user_id
), conv AS (
  SELECT o.user_id, min(o.seq) AS paid_seq, any_value(f.free_seq) AS free_seq
  FROM ordered o JOIN first_free f ON o.user_id = f.user_id AND o.seq > f.free_seq
  WHERE o.level = 'paid' GROUP BY o.user_id
)
SELECT c.user_id, f.start_time AS first_free, p.start_time AS converted_at,
       epoch_us(p.start_time - f.start_time) / 3600000000.0 AS hours_to_convert
FROM conv c JOIN ordered f ON f.user_id = c.user_id AND f.seq = c.free_seq
JOIN ordered p ON p.user_id = c.user_id AND p.seq = c.paid_seq
"""

# Sessions by a 30-minute inactivity gap: gaps and islands over each listener's play instants.
GAP_SESSIONS_SQL = """
, gap_points AS (
    SELECT user_id, start_time, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY user_id, start_time
), gap_flagged AS (
    SELECT *, CASE WHEN start_time >= lag(start_time) OVER w + INTERVAL 30 MINUTE
                     OR lag(start_time) OVER w IS NULL THEN 1 ELSE 0 END AS opens
    FROM gap_points WINDOW w AS (PARTITION BY user_id ORDER BY start_time)
), gap_numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS session_no
    FROM gap_flagged
)
SELECT user_id, min(start_time) AS session_start, max(start_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(sum(n) AS BIGINT) AS plays
FROM gap_numbered GROUP BY user_id, session_no
"""

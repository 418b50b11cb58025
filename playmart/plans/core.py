"""Jobs over the raw tables of a data folder: parsing, dimensions, matching, identity.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.conform import bounded_text, strict_int
from playmart.functions.timeparts import epoch_ms_to_timestamp, time_parts
from playmart.operators.identity import assign_identity
from playmart.plans import star
from playmart.plans.loads import conformed
from playmart.sources.records import first_record_per_file, parse_logs, parse_songs, require_fields
from playmart.tables import RawTables


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def scan_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty catalogue line as a typed record with the keys it carries."""
    return parse_songs(_raw(spark, root).song_lines())


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty log line as a typed event."""
    return parse_logs(_raw(spark, root).log_lines())


def filter_plays(spark: SparkSession, root: str) -> DataFrame:
    """Song plays with their instant and numeric user id."""
    return star.plays(parse_logs(_raw(spark, root).log_lines()))


def first_record(spark: SparkSession, root: str) -> DataFrame:
    """The first non-empty line of every catalogue file, as raw text."""
    return first_record_per_file(_raw(spark, root).song_lines())


def gate_first_records(spark: SparkSession, root: str) -> DataFrame:
    """Each file's first record, accepted or rejected for songs and artists."""
    first = first_record_per_file(parse_songs(_raw(spark, root).song_lines()))
    return require_fields(first).select(
        "file_path", "line_no", "accepted_song", "accepted_artist", "missing_keys"
    )


def conform_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays coerced to warehouse types; any value that does not fit fails the job.

    The catalogue ids are checked eagerly first, so a bad id fails before the
    plays are used.
    """
    raw = _raw(spark, root)
    records = star.catalogue_records(raw.song_lines())
    songs = conformed("songs", star.songs_table(records)).select("song_id", "artist_id")
    artists = conformed("artists", star.artists_table(records)).select("artist_id")
    songs.unionByName(artists.withColumn("song_id", F.lit(None).cast("string"))).write.format("noop").mode(
        "overwrite"
    ).save()
    events = parse_logs(raw.log_lines()).where(F.col("page") == "NextSong")
    return events.select(
        "file_path",
        "line_no",
        strict_int("userId", "user_id").alias("user_id"),
        bounded_text("level", "level", 4).alias("level"),
        F.col("sessionId").cast("int").alias("session_id"),
    )


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Event instants as zone-less UTC timestamps."""
    ev = parse_logs(_raw(spark, root).log_lines())
    return ev.select("file_path", "line_no", "ts", epoch_ms_to_timestamp("ts").alias("start_time"))


def event_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every event instant."""
    ev = parse_logs(_raw(spark, root).log_lines()).where(F.col("ts").isNotNull())
    ev = ev.select("file_path", "line_no", epoch_ms_to_timestamp("ts").alias("start_time"))
    return ev.select("file_path", "line_no", "start_time", *time_parts("start_time"))


def _schema(spark: SparkSession, root: str, first_per_file: bool = True) -> star.StarSchema:
    raw = _raw(spark, root)
    return star.StarSchema(raw.song_lines(), raw.log_lines(), first_per_file)


def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _schema(spark, root).songs


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _schema(spark, root).artists


def users_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _schema(spark, root).users


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _schema(spark, root).time


def lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every song with its artist's id and name."""
    return _schema(spark, root).lookup


def matched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched exactly to catalogue songs, unmatched plays kept."""
    return _schema(spark, root).matched.select(
        "file_path", "line_no", "song", "artist", "length", "song_id", "artist_id"
    )


def find_song(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist ids for each distinct (song, artist, length) the plays probe.

    Plain equality: a NULL on either side never matches.
    """
    schema = _schema(spark, root)
    probes = schema.plays.select("song", "artist", "length").distinct()
    lk = schema.lookup
    return probes.join(
        lk,
        (probes["song"] == lk["title"]) & (probes["artist"] == lk["name"]) & (probes["length"] == lk["duration"]),
        "inner",
    ).select(probes["song"], probes["artist"], probes["length"], lk["song_id"], lk["artist_id"])


def nullify_song_year(spark: SparkSession, root: str) -> DataFrame:
    """Each song's year before and after nulling years below 1000."""
    songs = star.first_songs(_schema(spark, root).records)
    return songs.select(
        "song_id",
        F.col("year").alias("year_before"),
        F.when(F.col("year") >= 1000, F.col("year")).alias("year"),
        (F.col("year").isNotNull() & (F.col("year") < 1000)).alias("changed"),
    )


def number_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every log line numbered 1..N in load order, gap-free."""
    lines = _raw(spark, root).log_lines().select("file_path", "line_no")
    return assign_identity(lines, ["file_path", "line_no"], name="row_id")


def staged_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows before de-duplication, with their load-order ids."""
    return _schema(spark, root).staged


def songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """The songplays fact, computed without writing any table."""
    return _schema(spark, root).songplays


def compacted_songs(spark: SparkSession, root: str) -> DataFrame:
    """The songs dimension when every record of a file counts."""
    return _schema(spark, root, first_per_file=False).songs


# ---------------------------------------------------------------- reference SQL (DuckDB)

def project_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song columns of every accepted first record, before de-duplication."""
    return star.song_candidates(_schema(spark, root).records).select(*star.SONG_COLUMNS)


def project_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist columns, without their prefix, of every accepted first record."""
    return star.artist_candidates(_schema(spark, root).records).drop(*star.LOAD_ORDER)


def project_time(spark: SparkSession, root: str) -> DataFrame:
    """One time row per play: the instant and its calendar parts, repeats kept."""
    return star.time_rows(_schema(spark, root).plays)


def project_users(spark: SparkSession, root: str) -> DataFrame:
    """One users row per play, repeats kept."""
    return star.user_rows(_schema(spark, root).plays)


def project_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The eight business columns of every matched play row, before ids and de-duplication."""
    matched = _schema(spark, root).matched
    return matched.select(
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def dedupe_time(spark: SparkSession, root: str) -> DataFrame:
    """Per-play time rows reduced to one per instant (the time dimension)."""
    return star.time_rows(_schema(spark, root).plays).dropDuplicates(["start_time"])


def dedupe_users(spark: SparkSession, root: str) -> DataFrame:
    """Per-play users rows reduced to the first per listener (the users dimension)."""
    return _schema(spark, root).users


def _event_instants(spark: SparkSession, root: str) -> DataFrame:
    ev = parse_logs(_raw(spark, root).log_lines()).where(F.col("ts").isNotNull())
    return ev.select("file_path", "line_no", epoch_ms_to_timestamp("ts").alias("start_time"))


def _one_part(spark: SparkSession, root: str, part: str) -> DataFrame:
    ev = _event_instants(spark, root)
    parts = dict(zip(["hour", "day", "week", "month", "weekday"], time_parts("start_time")))
    return ev.select("file_path", "line_no", "start_time", parts[part])


def time_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hour of day, 0 to 23, of every event instant."""
    return _one_part(spark, root, "hour")


def time_day(spark: SparkSession, root: str) -> DataFrame:
    """Day of the month of every event instant."""
    return _one_part(spark, root, "day")


def time_iso_week(spark: SparkSession, root: str) -> DataFrame:
    """ISO-8601 week, 1 to 53, of every event instant."""
    return _one_part(spark, root, "week")


def time_month(spark: SparkSession, root: str) -> DataFrame:
    """Month, 1 to 12, of every event instant."""
    return _one_part(spark, root, "month")


def time_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Weekday as text, Monday '0' to Sunday '6', of every event instant."""
    return _one_part(spark, root, "weekday")


SCAN_SONGS_SQL = "SELECT file_path, line_no, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration, year, present_keys FROM song_records"

SCAN_LOGS_SQL = "SELECT * FROM events"

FILTER_PLAYS_SQL = "SELECT * FROM plays"

FIRST_RECORD_SQL = """
SELECT file_path, line_no, line FROM song_lines WHERE line <> ''
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
"""

GATE_FIRST_RECORDS_SQL = """
SELECT file_path, line_no, accepted_song, accepted_artist,
       list_filter(['song_id', 'title', 'artist_id', 'year', 'duration', 'artist_name', 'artist_location',
                    'artist_latitude', 'artist_longitude'], lambda k: NOT list_contains(present_keys, k)) AS missing_keys
FROM gated
"""

CONFORM_PLAYS_SQL = "SELECT file_path, line_no, user_id, level, sessionId AS session_id FROM plays"

EPOCH_TO_TIMESTAMP_SQL = "SELECT file_path, line_no, ts, epoch_ms(ts) AS start_time FROM events"

EVENT_TIME_PARTS_SQL = """
SELECT file_path, line_no, epoch_ms(ts) AS start_time, hour(epoch_ms(ts)) AS hour, day(epoch_ms(ts)) AS day,
       weekofyear(epoch_ms(ts)) AS week, month(epoch_ms(ts)) AS month,
       CAST(isodow(epoch_ms(ts)) - 1 AS VARCHAR) AS weekday
FROM events WHERE ts IS NOT NULL
"""

SONGS_DIMENSION_SQL = "SELECT * FROM songs"
ARTISTS_DIMENSION_SQL = "SELECT * FROM artists"
USERS_DIMENSION_SQL = "SELECT * FROM users"
TIME_DIMENSION_SQL = "SELECT * FROM time_dim"
LOOKUP_SQL = "SELECT * FROM lookup"
MATCHED_PLAYS_SQL = "SELECT file_path, line_no, song, artist, length, song_id, artist_id FROM matched"

FIND_SONG_SQL = """
SELECT p.song, p.artist, p.length, l.song_id, l.artist_id
FROM (SELECT DISTINCT song, artist, length FROM plays) p
JOIN lookup l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration
"""

NULLIFY_SONG_YEAR_SQL = """
SELECT song_id, year AS year_before, CASE WHEN year >= 1000 THEN year END AS year,
       coalesce(year < 1000, false) AS changed
FROM songs_raw
"""

NUMBER_LOG_LINES_SQL = """
SELECT file_path, line_no, CAST(row_number() OVER (ORDER BY file_path, line_no) AS BIGINT) AS row_id FROM log_lines
"""

COMPACTED_SONGS_SQL = """
, compacted AS (
  SELECT song_id, title, artist_id, year, duration FROM song_records
  WHERE list_has_all(present_keys, ['song_id', 'title', 'artist_id', 'year', 'duration'])
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
)
SELECT song_id, title, artist_id, CASE WHEN year >= 1000 THEN year END AS year, duration FROM compacted
"""

PROJECT_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM gated WHERE accepted_song"

PROJECT_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM gated WHERE accepted_artist
"""

PROJECT_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday
FROM plays
"""

PROJECT_USERS_SQL = "SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays"

PROJECT_SONGPLAYS_SQL = """
SELECT start_time, user_id, level, song_id, artist_id, sessionId AS session_id, location,
       userAgent AS user_agent
FROM matched
"""

DEDUPE_TIME_SQL = "SELECT * FROM time_dim"

DEDUPE_USERS_SQL = "SELECT * FROM users"

_ONE_PART_SQL = "SELECT file_path, line_no, epoch_ms(ts) AS start_time, {expr} AS {name} FROM events WHERE ts IS NOT NULL"
TIME_HOUR_SQL = _ONE_PART_SQL.format(expr="hour(epoch_ms(ts))", name="hour")
TIME_DAY_SQL = _ONE_PART_SQL.format(expr="day(epoch_ms(ts))", name="day")
TIME_ISO_WEEK_SQL = _ONE_PART_SQL.format(expr="weekofyear(epoch_ms(ts))", name="week")
TIME_MONTH_SQL = _ONE_PART_SQL.format(expr="month(epoch_ms(ts))", name="month")
TIME_WEEKDAY_SQL = _ONE_PART_SQL.format(expr="CAST(isodow(epoch_ms(ts)) - 1 AS VARCHAR)", name="weekday")

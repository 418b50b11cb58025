"""Validation counts over the raw inputs, taken before anything is loaded.

Each report is a (check, value) frame with one row per check.  Unlike the
load, the reports never fail on a bad line: a line that is not a JSON object
is counted, and its fields read as NULL.  Every count comes out of one or two
aggregations over the line table, so the work is one scan plus the shuffles
of the distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.timeparts import epoch_ms_to_timestamp
from playmart.operators.sequence import with_previous
from playmart.plans.reports import late_event_rows
from playmart.schemas import ARTIST_KEYS, LOG_SCHEMA, PLAY_PAGE, SONG_KEYS, SONG_SCHEMA
from playmart.sources.records import is_json_object
from playmart.tables import RawTables


def _as_checks(counts: DataFrame, order: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (check, value) rows."""
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in order]).unpivot(
        [], order, "check", "value"
    )


def log_quality(log_lines: DataFrame) -> DataFrame:
    """Counts over the raw listening log: lines, parse failures, plays, gaps and repeats."""
    lines = log_lines.select(
        "file_path",
        "line_no",
        "line",
        (F.col("line") == "").alias("_empty"),
        is_json_object(F.col("line")).alias("_object"),
    )
    events = lines.where(F.col("_object")).select(
        "file_path", "line_no", "line", F.from_json("line", LOG_SCHEMA).alias("e")
    )
    events = events.select("file_path", "line_no", "line", "e.*")
    play = F.col("page") == PLAY_PAGE
    per_line = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_empty").alias("empty_lines"),
        F.count_if(~F.col("_empty") & ~F.col("_object")).alias("not_json"),
    )
    per_event = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_if(play & (F.col("userId").isNull() | (F.col("userId") == ""))).alias("plays_without_user"),
        F.count_if(
            play & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull())
        ).alias("plays_without_song"),
        F.count_if(~F.coalesce(F.col("level").isin("free", "paid"), F.lit(False))).alias("bad_level"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        (F.count(F.lit(1)) - F.countDistinct(F.sha2("line", 256))).alias("repeated_lines"),
    )
    late = late_event_rows(events).agg(F.count(F.lit(1)).alias("late_events"))
    return (
        _as_checks(per_line, ["lines", "empty_lines", "not_json"])
        .unionByName(
            _as_checks(
                per_event,
                ["events", "plays", "plays_without_user", "plays_without_song", "bad_level", "null_ts", "repeated_lines"],
            )
        )
        .unionByName(_as_checks(late, ["late_events"]))
    )


def catalogue_quality(song_lines: DataFrame) -> DataFrame:
    """Counts over every catalogue record, not only the first of each file."""
    lines = song_lines.select(
        "file_path",
        "line",
        (F.col("line") == "").alias("_empty"),
        is_json_object(F.col("line")).alias("_object"),
    )
    per_file = lines.groupBy("file_path").agg(F.count_if("_object").alias("_records"))
    files = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_records") >= 2).alias("multi_record_files"),
    )
    per_line = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_empty").alias("empty_lines"),
        F.count_if(~F.col("_empty") & ~F.col("_object")).alias("not_json"),
    )
    records = lines.where("_object").select(
        F.from_json("line", SONG_SCHEMA).alias("r"), F.json_object_keys("line").alias("keys")
    )

    def lacks(keys: list[str]) -> Column:
        return F.exists(F.array(*[F.lit(k) for k in keys]), lambda k: ~F.array_contains(F.col("keys"), k))

    def has(key: str) -> Column:
        return F.array_contains(F.col("keys"), key)

    per_record = records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lacks(SONG_KEYS)).alias("missing_song_key"),
        F.count_if(~lacks(SONG_KEYS) & lacks(ARTIST_KEYS)).alias("missing_artist_key"),
        F.count_if(has("title") & F.col("r.title").isNull()).alias("null_title"),
        F.count_if(F.col("r.year") == 0).alias("zero_year"),
        F.count_if(F.col("r.year") < 1000).alias("year_below_1000"),
        F.count_if(F.col("r.artist_latitude").isNull() | F.col("r.artist_longitude").isNull()).alias(
            "no_coordinates"
        ),
        F.count_if(F.col("r.artist_location") == "").alias("empty_location"),
        (F.count("r.song_id") - F.countDistinct("r.song_id")).alias("repeated_song_ids"),
    )
    return (
        _as_checks(per_line, ["lines", "empty_lines", "not_json"])
        .unionByName(_as_checks(per_record, ["records"]))
        .unionByName(_as_checks(files, ["files", "multi_record_files"]))
        .unionByName(
            _as_checks(
                per_record,
                [
                    "missing_song_key",
                    "missing_artist_key",
                    "null_title",
                    "zero_year",
                    "year_below_1000",
                    "no_coordinates",
                    "empty_location",
                    "repeated_song_ids",
                ],
            )
        )
    )


def lost_events(events: DataFrame) -> DataFrame:
    """Runs of item numbers that no event of a session has, though a later one arrived, with the instants around them.

    A session numbers its events 0, 1, 2, ...  Events lost at its end leave no
    trace.  Copies of an event change nothing.  ``seen_before`` is null for a run
    that starts at 0.
    """
    known = events.where("sessionId IS NOT NULL AND itemInSession >= 0")
    items = known.groupBy(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item")).agg(
        F.min("ts").alias("earliest"), F.max("ts").alias("latest")
    )
    arrived = with_previous(items, ["session_id"], ["item"], ["item", "latest"])
    gaps = arrived.withColumn("first_missing", F.coalesce(F.col("prev_item") + 1, F.lit(0))).where("first_missing < item")
    return gaps.select(
        "session_id",
        "first_missing",
        (F.col("item") - 1).alias("last_missing"),
        epoch_ms_to_timestamp("prev_latest").alias("seen_before"),
        epoch_ms_to_timestamp("earliest").alias("seen_after"),
    )


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts over the listening log of ``root``."""
    return log_quality(RawTables(spark, root).log_lines())


def catalogue_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts over the song catalogue of ``root``."""
    return catalogue_quality(RawTables(spark, root).song_lines())


# What the two reports return, in SQL over the raw line tables.
LOG_QUALITY_REPORT_SQL = """
, flagged AS (
  SELECT line, line = '' AS is_empty,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM log_lines
), counted AS (
  SELECT count(*) AS lines,
         count(*) FILTER (WHERE is_empty) AS empty_lines,
         count(*) FILTER (WHERE NOT is_empty AND NOT is_object) AS not_json
  FROM flagged
), event_counts AS (
  SELECT count(*) AS events,
         count(*) FILTER (WHERE page = 'NextSong') AS plays,
         count(*) FILTER (WHERE page = 'NextSong' AND (userId IS NULL OR userId = '')) AS plays_without_user,
         count(*) FILTER (WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)) AS plays_without_song,
         count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS bad_level,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts
  FROM events
), repeats AS (
  SELECT count(*) - count(DISTINCT line) AS repeated_lines FROM log_lines WHERE line <> ''
), late AS (
  SELECT count(*) AS late_events FROM events
  WHERE ts IS NOT NULL
    AND CAST(epoch_ms(ts) AS DATE) <> CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE)
)
SELECT 'lines' AS "check", lines AS value FROM counted
UNION ALL SELECT 'empty_lines', empty_lines FROM counted
UNION ALL SELECT 'not_json', not_json FROM counted
UNION ALL SELECT 'events', events FROM event_counts
UNION ALL SELECT 'plays', plays FROM event_counts
UNION ALL SELECT 'plays_without_user', plays_without_user FROM event_counts
UNION ALL SELECT 'plays_without_song', plays_without_song FROM event_counts
UNION ALL SELECT 'bad_level', bad_level FROM event_counts
UNION ALL SELECT 'null_ts', null_ts FROM event_counts
UNION ALL SELECT 'repeated_lines', repeated_lines FROM repeats
UNION ALL SELECT 'late_events', late_events FROM late
"""

CATALOGUE_QUALITY_REPORT_SQL = """
, flagged AS (
  SELECT file_path, line, line = '' AS is_empty,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM song_lines
), counted AS (
  SELECT count(*) AS lines,
         count(*) FILTER (WHERE is_empty) AS empty_lines,
         count(*) FILTER (WHERE NOT is_empty AND NOT is_object) AS not_json
  FROM flagged
), per_file AS (
  SELECT file_path, count(*) FILTER (WHERE is_object) AS n FROM flagged GROUP BY file_path
), file_counts AS (
  SELECT count(*) AS files, count(*) FILTER (WHERE n >= 2) AS multi_record_files FROM per_file
), rec AS (
  SELECT *,
         NOT list_has_all(present_keys, ['song_id', 'title', 'artist_id', 'year', 'duration']) AS lacks_song,
         NOT list_has_all(present_keys, ['artist_name', 'artist_location', 'artist_latitude', 'artist_longitude']) AS lacks_artist
  FROM song_records
), record_counts AS (
  SELECT count(*) AS records,
         count(*) FILTER (WHERE lacks_song) AS missing_song_key,
         count(*) FILTER (WHERE NOT lacks_song AND lacks_artist) AS missing_artist_key,
         count(*) FILTER (WHERE list_contains(present_keys, 'title') AND title IS NULL) AS null_title,
         count(*) FILTER (WHERE year = 0) AS zero_year,
         count(*) FILTER (WHERE year < 1000) AS year_below_1000,
         count(*) FILTER (WHERE artist_latitude IS NULL OR artist_longitude IS NULL) AS no_coordinates,
         count(*) FILTER (WHERE artist_location = '') AS empty_location,
         count(song_id) - count(DISTINCT song_id) AS repeated_song_ids
  FROM rec
)
SELECT 'lines' AS "check", lines AS value FROM counted
UNION ALL SELECT 'empty_lines', empty_lines FROM counted
UNION ALL SELECT 'not_json', not_json FROM counted
UNION ALL SELECT 'records', records FROM record_counts
UNION ALL SELECT 'files', files FROM file_counts
UNION ALL SELECT 'multi_record_files', multi_record_files FROM file_counts
UNION ALL SELECT 'missing_song_key', missing_song_key FROM record_counts
UNION ALL SELECT 'missing_artist_key', missing_artist_key FROM record_counts
UNION ALL SELECT 'null_title', null_title FROM record_counts
UNION ALL SELECT 'zero_year', zero_year FROM record_counts
UNION ALL SELECT 'year_below_1000', year_below_1000 FROM record_counts
UNION ALL SELECT 'no_coordinates', no_coordinates FROM record_counts
UNION ALL SELECT 'empty_location', empty_location FROM record_counts
UNION ALL SELECT 'repeated_song_ids', repeated_song_ids FROM record_counts
"""

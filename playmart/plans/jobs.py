"""Jobs that load or change warehouse tables.

Each job gets a fresh warehouse under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), writes its tables there and returns what it
wrote, read back from the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.timeparts import millis_text, time_parts
from playmart.operators.identity import assign_identity
from playmart.operators.keyed import (
    anti_join_null_safe,
    delete_by_id,
    keep_first,
    keep_last,
    null_safe_condition,
)
from playmart.plans import corrections, incremental, loads, star
from playmart.schemas import BUSINESS_COLUMNS
from playmart.session import new_run_dir, shared_dir
from playmart.sources.lines import read_json_tree, write_compacted
from playmart.tables import RawTables
from playmart.warehouse import Warehouse, insert_new

# The fact table of an earlier load, as stored.
LOADED_SONGPLAYS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)
LOADED_SONGPLAYS_COLUMNS = [f.name for f in LOADED_SONGPLAYS_SCHEMA]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse for one run of a job."""
    location = new_run_dir(spark, purpose)
    return Warehouse(spark, location, database=f"playmart_{purpose}_{uuid.uuid4().hex[:12]}")


def main_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that whole loads keep up to date, at one place in the shared folder."""
    return Warehouse(spark, f"{shared_dir(spark)}/playmart/warehouse")


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def loaded_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The earlier load's fact table with its declared names and types."""
    return spark.read.schema(LOADED_SONGPLAYS_SCHEMA).parquet(_raw(spark, root).path("loaded_songplays"))


# ---------------------------------------------------------------- whole loads


def run_star_schema_etl(spark: SparkSession, root: str) -> DataFrame:
    """Build all five tables and replace those of the last load; return the songplays fact as written."""
    raw = _raw(spark, root)
    return loads.star_schema_etl(raw.song_lines(), raw.log_lines(), main_warehouse(spark))


def late_catalogue_backfill(spark: SparkSession, root: str, boundary: str = "song_data/N") -> DataFrame:
    """Load the log with the song files before ``boundary``, then the others, and bring the fact up to date.

    Returns the fact; ``repaired`` marks the rows that the late files added.
    """
    raw, warehouse = _raw(spark, root), fresh_warehouse(spark, "backfill")
    songs, late = raw.song_lines(), F.col("file_path") >= boundary
    loads.star_schema_etl(songs.where(~late), raw.log_lines(), warehouse)
    last_id = corrections.backfill_catalogue(songs.where(late), star.plays(star.events(raw.log_lines())), warehouse)
    return warehouse.read("songplays").withColumn("repaired", F.col("id") > last_id)


def reset_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fill songplays and users from an earlier load, reset the warehouse, and describe its tables."""
    raw, warehouse = _raw(spark, root), fresh_warehouse(spark, "reset").create()
    to_int = F.col("user_id").cast("int")
    warehouse.overwrite("songplays", loaded_songplays(spark, root).withColumn("user_id", to_int))
    warehouse.overwrite("users", raw.loaded_users().withColumn("user_id", to_int))
    return warehouse.reset().describe()


def erase_listeners(spark: SparkSession, root: str, user_ids: Sequence[int] = (26, 15)) -> DataFrame:
    """Write the raw log and the loaded tables without the given listeners; count the rows removed and kept."""
    raw = _raw(spark, root)
    tables = {"loaded_songplays": raw.loaded_songplays(), "loaded_users": raw.loaded_users()}
    return corrections.erase_listeners(spark, raw.log_lines(), tables, user_ids, fresh_warehouse(spark, "erasure"))


def load_compacted_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Load songs and artists counting every record of each file; return songs."""
    raw = _raw(spark, root)
    result = loads.catalogue_load(raw.song_lines(), fresh_warehouse(spark, "compacted"), first_per_file=False)
    return result.songs


def run_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the catalogue, then the log half before keys; return the staged fact."""
    raw = _raw(spark, root)
    warehouse = fresh_warehouse(spark, "logload")
    loads.catalogue_load(raw.song_lines(), warehouse)
    return loads.log_load(raw.log_lines(), warehouse)


# ---------------------------------------------------------------- checks and counts


def _key_text(column: str, kind: str) -> F.Column:
    if kind == "timestamp":
        return millis_text(F.col(column))
    return F.col(column).cast("string")


def primary_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are NULL or repeated in the staged and loaded tables."""
    raw = _raw(spark, root)
    schema = star.StarSchema(raw.song_lines(), raw.log_lines())
    keyed = [
        ("time", schema.plays.select(_key_text("start_time", "timestamp").alias("key_value"))),
        ("users", schema.plays.select(_key_text("user_id", "number").alias("key_value"))),
        ("songs", star.song_candidates(schema.records).select(F.col("song_id").alias("key_value"))),
        ("artists", star.artist_candidates(schema.records).select(F.col("artist_id").alias("key_value"))),
        ("loaded_songplays", raw.loaded_songplays().select(_key_text("id", "number").alias("key_value"))),
        ("loaded_users", raw.loaded_users().select(_key_text("user_id", "number").alias("key_value"))),
    ]
    union = None
    for name, df in keyed:
        df = df.select(F.lit(name).alias("table_name"), "key_value")
        union = df if union is None else union.unionByName(df)
    counted = union.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | F.col("key_value").isNull())


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The counts a full load reports, as (table_name, metric, value) rows."""
    raw = _raw(spark, root)
    schema = star.StarSchema(raw.song_lines(), raw.log_lines())
    # Every count below starts from these, so the lines are parsed once.
    first = schema.records = schema.records.checkpoint()
    schema.plays = schema.plays.checkpoint()

    def metric(table: str, name: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("metric"), value.alias("value"))

    songs_raw = star.first_songs(first)
    parts = [
        raw.song_lines().agg(F.array(metric("song_files", "files_found", F.countDistinct("file_path"))).alias("m")),
        raw.log_lines().agg(F.array(metric("log_files", "files_found", F.countDistinct("file_path"))).alias("m")),
        first.agg(
            F.array(
                metric("songs", "records_skipped", F.count_if(~F.col("accepted_song"))),
                metric("artists", "records_skipped", F.count_if(F.col("accepted_song") & ~F.col("accepted_artist"))),
            ).alias("m")
        ),
        songs_raw.agg(
            F.array(
                metric("songs", "years_nulled", F.count_if(F.col("year") < 1000)),
                metric("songs", "rows", F.count(F.lit(1))),
            ).alias("m")
        ),
        schema.artists.agg(F.array(metric("artists", "rows", F.count(F.lit(1)))).alias("m")),
    ]
    offered = schema.plays.agg(F.count(F.lit(1)).alias("plays"))
    time_rows = schema.time.agg(F.count(F.lit(1)).alias("rows"))
    user_rows = schema.users.agg(F.count(F.lit(1)).alias("rows"))
    staged_n = schema.matched.agg(F.count(F.lit(1)).alias("staged"))
    fact_n = schema.songplays_without_id.agg(F.count(F.lit(1)).alias("rows"))
    plays_n = offered.collect()[0]["plays"]
    for table, rows_df in (("time", time_rows), ("users", user_rows)):
        parts.append(
            rows_df.agg(
                F.array(
                    metric(table, "rows_offered", F.lit(plays_n).cast("long")),
                    metric(table, "duplicates_removed", F.lit(plays_n) - F.first("rows")),
                    metric(table, "rows", F.first("rows")),
                ).alias("m")
            )
        )
    staged_count = staged_n.collect()[0]["staged"]
    parts.append(
        fact_n.agg(
            F.array(
                metric("songplays", "rows_offered", F.lit(staged_count).cast("long")),
                metric("songplays", "duplicates_removed", F.lit(staged_count) - F.first("rows")),
                metric("songplays", "rows", F.first("rows")),
            ).alias("m")
        )
    )
    union = None
    for p in parts:
        rows = p.select(F.inline("m")).select("table_name", "metric", F.col("value").cast("long"))
        union = rows if union is None else union.unionByName(rows)
    return union


# ---------------------------------------------------------------- keyed inserts


def _existing_half(candidates: DataFrame, boundary: str) -> DataFrame:
    return candidates.where(F.col("file_path") >= F.lit(boundary))


def insert_songs(spark: SparkSession, root: str, boundary: str = "song_data/N") -> DataFrame:
    """Insert new songs into a songs table loaded from the files at or after ``boundary``."""
    raw = _raw(spark, root)
    records = star.catalogue_records(raw.song_lines()).persist(StorageLevel.MEMORY_AND_DISK)
    candidates = star.song_candidates(records)
    warehouse = fresh_warehouse(spark, "insertsongs").create()
    existing = keep_first(_existing_half(candidates, boundary), ["song_id"], star.LOAD_ORDER)
    warehouse.overwrite("songs", existing)
    insert_new(warehouse, "songs", keep_first(candidates, ["song_id"], star.LOAD_ORDER), ["song_id"])
    records.unpersist()
    return warehouse.read("songs")


def insert_artists(spark: SparkSession, root: str, boundary: str = "song_data/N") -> DataFrame:
    """Insert new artists into an artists table loaded from the files at or after ``boundary``."""
    raw = _raw(spark, root)
    records = star.catalogue_records(raw.song_lines()).persist(StorageLevel.MEMORY_AND_DISK)
    candidates = star.artist_candidates(records)
    warehouse = fresh_warehouse(spark, "insertartists").create()
    existing = keep_first(_existing_half(candidates, boundary), ["artist_id"], star.LOAD_ORDER)
    warehouse.overwrite("artists", existing)
    insert_new(warehouse, "artists", keep_first(candidates, ["artist_id"], star.LOAD_ORDER), ["artist_id"])
    records.unpersist()
    return warehouse.read("artists")


def insert_users(spark: SparkSession, root: str) -> DataFrame:
    """Add listeners of the new plays to the loaded users table where the id is new."""
    raw = _raw(spark, root)
    warehouse = fresh_warehouse(spark, "insertusers").create()
    warehouse.save_new("loaded_users", raw.loaded_users().select(*USER_COLUMNS))
    users = star.StarSchema(raw.song_lines(), raw.log_lines()).users
    insert_new(warehouse, "loaded_users", users.withColumn("user_id", F.col("user_id").cast("long")), ["user_id"])
    return warehouse.read("loaded_users")


def insert_time(spark: SparkSession, root: str) -> DataFrame:
    """Add instants of the new plays to a time table built from the earlier load."""
    raw = _raw(spark, root)
    warehouse = fresh_warehouse(spark, "inserttime").create()
    earlier = loaded_songplays(spark, root).where(F.col("start_time").isNotNull())
    earlier = earlier.select("start_time").distinct().select("start_time", *time_parts("start_time"))
    warehouse.overwrite("time", earlier)
    incoming = star.time_table(star.plays(star.events(raw.log_lines())))
    insert_new(warehouse, "time", incoming, ["start_time"])
    return warehouse.read("time")


def new_fact_rows(existing: DataFrame, staged: DataFrame, first_id: int) -> DataFrame:
    """Staged rows that duplicate no existing or earlier staged row, numbered from ``first_id``.

    Business columns compare with NULLs equal; the user id compares as a number.
    """
    staged = staged.withColumn("user_id", F.col("user_id").cast("long"))
    first = staged.groupBy(*BUSINESS_COLUMNS).agg(F.min("id").alias("id"))
    fresh = anti_join_null_safe(first, existing, BUSINESS_COLUMNS)
    return assign_identity(fresh.withColumnRenamed("id", "staged_id"), ["staged_id"], name="id", start=first_id)


def insert_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Append new staged fact rows to the loaded fact, continuing its ids."""
    raw = _raw(spark, root)
    warehouse = fresh_warehouse(spark, "insertplays").create()
    warehouse.save_new("songplays_loaded", loaded_songplays(spark, root))
    table = warehouse.read("songplays_loaded")
    top = table.agg(F.max("id").alias("m")).collect()[0]["m"] or 0
    staged = star.StarSchema(raw.song_lines(), raw.log_lines()).staged
    fresh = new_fact_rows(table, staged, top + 1)
    warehouse.append("songplays_loaded", fresh.select(*LOADED_SONGPLAYS_COLUMNS))
    return warehouse.read("songplays_loaded")


def bulk_append(spark: SparkSession, root: str) -> DataFrame:
    """Append one users row per play to a table holding the loaded users."""
    raw = _raw(spark, root)
    warehouse = fresh_warehouse(spark, "bulkappend").create()
    warehouse.save_new("users_log", raw.loaded_users().select(*USER_COLUMNS))
    rows = star.user_rows(star.plays(star.events(raw.log_lines())))
    warehouse.append("users_log", rows.withColumn("user_id", F.col("user_id").cast("long")))
    return warehouse.read("users_log")


def merge_user_levels(spark: SparkSession, root: str) -> DataFrame:
    """Upsert listeners: refresh each known user's level to the latest played one, add new users."""
    raw = _raw(spark, root)
    loaded = raw.loaded_users().select(*USER_COLUMNS)
    play_rows = star.plays(star.events(raw.log_lines()))
    latest = keep_last(
        play_rows.where(F.col("user_id").isNotNull() & F.col("level").isNotNull()).select(
            F.col("user_id").cast("long").alias("user_id"), "start_time", "file_path", "line_no", "level"
        ),
        ["user_id"],
        ["start_time", "file_path", "line_no"],
    ).select("user_id", F.col("level").alias("latest_level"))
    first = star.users_table(play_rows).withColumn("user_id", F.col("user_id").cast("long"))
    known = loaded.where(F.col("user_id").isNotNull()).withColumn("_known", F.lit(True)).alias("k")
    merged = known.join(first.alias("n"), "user_id", "full_outer").join(latest, "user_id", "left")
    from_loaded = F.col("_known").isNotNull()
    result = merged.select(
        "user_id",
        F.when(from_loaded, F.col("k.first_name")).otherwise(F.col("n.first_name")).alias("first_name"),
        F.when(from_loaded, F.col("k.last_name")).otherwise(F.col("n.last_name")).alias("last_name"),
        F.when(from_loaded, F.col("k.gender")).otherwise(F.col("n.gender")).alias("gender"),
        F.coalesce(
            F.col("latest_level"), F.when(from_loaded, F.col("k.level")).otherwise(F.col("n.level"))
        ).alias("level"),
    )
    result = result.unionByName(loaded.where(F.col("user_id").isNull()))
    warehouse = fresh_warehouse(spark, "mergeusers").create()
    warehouse.save_new("users_merged", result)
    return warehouse.read("users_merged")


# ---------------------------------------------------------------- the loaded fact


def fact_duplicates(loaded: DataFrame) -> DataFrame:
    """Ids of rows that repeat an earlier (smaller-id) row in all business columns."""
    known = loaded.where(F.col("id").isNotNull())
    # Only rows that occur more than once are looked up again.
    repeated = known.groupBy(*BUSINESS_COLUMNS).agg(F.min("id").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = known.join(repeated, null_safe_condition(known, repeated, [(c, c) for c in BUSINESS_COLUMNS]))
    return copies.where(F.col("id") != F.col("keep")).select("id")


def delete_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """The loaded fact without the later copies of duplicate rows, which are kept in the table songplays_removed."""
    loaded = loaded_songplays(spark, root)
    kept, removed = delete_by_id(loaded, fact_duplicates(loaded).persist(StorageLevel.MEMORY_AND_DISK))
    warehouse = fresh_warehouse(spark, "deletions")
    warehouse.publish({name: df.select(*LOADED_SONGPLAYS_COLUMNS) for name, df in (("songplays_kept", kept), ("songplays_removed", removed))})
    return warehouse.read("songplays_kept")


def dedupe_loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    """Collapse repeated rows of the loaded fact, keeping the smallest id; write the result."""
    loaded = loaded_songplays(spark, root)
    deduped = loaded.groupBy(*BUSINESS_COLUMNS).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", *BUSINESS_COLUMNS, "copies")
    warehouse = fresh_warehouse(spark, "dedupe").create()
    warehouse.save_new("songplays_deduped", deduped)
    return warehouse.read("songplays_deduped")


def scan_loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    """The loaded fact table read with its own names and types."""
    return loaded_songplays(spark, root)


def reconcile_replays(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of loaded and newly loaded fact rows that are equal in all business columns."""
    raw = _raw(spark, root)
    loaded = loaded_songplays(spark, root)
    new = star.StarSchema(raw.song_lines(), raw.log_lines()).songplays
    new = new.withColumn("user_id", F.col("user_id").cast("long")).alias("n")
    old = loaded.alias("o")
    cond = null_safe_condition(old, new, [(c, c) for c in BUSINESS_COLUMNS])
    return old.join(new, cond, "inner").select(F.col("o.id").alias("loaded_id"), F.col("n.id").alias("new_id"))


# ---------------------------------------------------------------- delimited text


DELIMITED_OPTIONS = {
    "sep": "|",
    "header": "false",
    "nullValue": "null",
    "quote": "'",
    "escape": "'",
    "emptyValue": "''",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quoteAll": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Headerless pipe-delimited text; a missing value is written as null."""
    df.write.options(**DELIMITED_OPTIONS).mode("errorifexists").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Pipe-delimited text read back with a fixed schema."""
    return (
        spark.read.options(**DELIMITED_OPTIONS | {"emptyValue": ""})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def delimited_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the loaded fact as pipe-delimited text and load it back."""
    path = new_run_dir(spark, "delimited")
    write_delimited(loaded_songplays(spark, root), path)
    return read_delimited(spark, path, LOADED_SONGPLAYS_SCHEMA)



# ---------------------------------------------------------------- reference SQL (DuckDB)

STAR_SCHEMA_ETL_SQL = "SELECT * FROM songplays"

LOG_LOAD_SQL = "SELECT * FROM staged"

LOAD_AUDIT_SQL = """
SELECT 'song_files' AS table_name, 'files_found' AS metric, count(DISTINCT file_path) AS value FROM song_lines
UNION ALL SELECT 'log_files', 'files_found', count(DISTINCT file_path) FROM log_lines
UNION ALL SELECT 'songs', 'records_skipped', count(*) FILTER (WHERE NOT accepted_song) FROM gated
UNION ALL SELECT 'songs', 'years_nulled', count(*) FILTER (WHERE year < 1000) FROM songs_raw
UNION ALL SELECT 'songs', 'rows', count(*) FROM songs
UNION ALL SELECT 'artists', 'records_skipped', count(*) FILTER (WHERE accepted_song AND NOT accepted_artist) FROM gated
UNION ALL SELECT 'artists', 'rows', count(*) FROM artists
UNION ALL SELECT 'time', 'rows_offered', count(*) FROM plays
UNION ALL SELECT 'time', 'duplicates_removed', (SELECT count(*) FROM plays) - count(*) FROM time_dim
UNION ALL SELECT 'time', 'rows', count(*) FROM time_dim
UNION ALL SELECT 'users', 'rows_offered', count(*) FROM plays
UNION ALL SELECT 'users', 'duplicates_removed', (SELECT count(*) FROM plays) - count(*) FROM users
UNION ALL SELECT 'users', 'rows', count(*) FROM users
UNION ALL SELECT 'songplays', 'rows_offered', count(*) FROM staged
UNION ALL SELECT 'songplays', 'duplicates_removed', (SELECT count(*) FROM staged) - count(*) FROM songplays
UNION ALL SELECT 'songplays', 'rows', count(*) FROM songplays
"""

PRIMARY_KEY_REPORT_SQL = """
, keyed AS (
  SELECT 'time' AS table_name, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS key_value FROM plays
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR) FROM plays
  UNION ALL SELECT 'songs', song_id FROM gated WHERE accepted_song
  UNION ALL SELECT 'artists', artist_id FROM gated WHERE accepted_artist
  UNION ALL SELECT 'loaded_songplays', CAST(id AS VARCHAR) FROM loaded_songplays
  UNION ALL SELECT 'loaded_users', CAST(user_id AS VARCHAR) FROM loaded_users
)
SELECT table_name, key_value, count(*) AS occurrences FROM keyed
GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL
"""

_SONG_CANDIDATES_SQL = """
, song_candidates AS (
  SELECT file_path, line_no, song_id, title, artist_id, year, duration FROM gated WHERE accepted_song
), existing AS (
  SELECT song_id, title, artist_id, year, duration FROM song_candidates WHERE file_path >= 'song_data/N'
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
)
"""
INSERT_SONGS_SQL = _SONG_CANDIDATES_SQL + """
SELECT * FROM existing
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM songs_raw WHERE song_id NOT IN (SELECT song_id FROM existing)
"""

INSERT_ARTISTS_SQL = """
, existing AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude
  FROM gated WHERE accepted_artist AND file_path >= 'song_data/N'
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) = 1
)
SELECT * FROM existing
UNION ALL
SELECT * FROM artists WHERE artist_id NOT IN (SELECT artist_id FROM existing)
"""

INSERT_USERS_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM loaded_users
UNION ALL
SELECT CAST(user_id AS BIGINT), first_name, last_name, gender, level FROM users
WHERE user_id NOT IN (SELECT user_id FROM loaded_users WHERE user_id IS NOT NULL)
"""

INSERT_TIME_SQL = """
, earlier AS (SELECT DISTINCT start_time FROM loaded_songplays WHERE start_time IS NOT NULL),
all_instants AS (SELECT start_time FROM earlier UNION SELECT start_time FROM time_dim)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(isodow(start_time) - 1 AS VARCHAR) AS weekday
FROM all_instants
"""

INSERT_SONGPLAYS_SQL = """
, firsts AS (
  SELECT start_time, CAST(user_id AS BIGINT) AS user_id, level, song_id, artist_id, session_id, location,
         user_agent, min(id) AS staged_id
  FROM staged GROUP BY ALL
), fresh AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM loaded_songplays o
    WHERE o.start_time IS NOT DISTINCT FROM f.start_time AND o.user_id IS NOT DISTINCT FROM f.user_id
      AND o.level IS NOT DISTINCT FROM f.level AND o.song_id IS NOT DISTINCT FROM f.song_id
      AND o.artist_id IS NOT DISTINCT FROM f.artist_id AND o.session_id IS NOT DISTINCT FROM f.session_id
      AND o.location IS NOT DISTINCT FROM f.location AND o.user_agent IS NOT DISTINCT FROM f.user_agent)
)
SELECT * FROM loaded_songplays
UNION ALL
SELECT (SELECT max(id) FROM loaded_songplays) + row_number() OVER (ORDER BY staged_id) AS id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fresh
"""

BULK_APPEND_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM loaded_users
UNION ALL
SELECT CAST(user_id AS BIGINT), firstName, lastName, gender, level FROM plays
"""

MERGE_USER_LEVELS_SQL = """
, latest AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, level FROM plays WHERE user_id IS NOT NULL AND level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, file_path DESC, line_no DESC) = 1
), known AS (SELECT * FROM loaded_users WHERE user_id IS NOT NULL)
SELECT coalesce(k.user_id, CAST(n.user_id AS BIGINT)) AS user_id,
       CASE WHEN k.user_id IS NOT NULL THEN k.first_name ELSE n.first_name END AS first_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.last_name ELSE n.last_name END AS last_name,
       CASE WHEN k.user_id IS NOT NULL THEN k.gender ELSE n.gender END AS gender,
       coalesce(l.level, CASE WHEN k.user_id IS NOT NULL THEN k.level ELSE n.level END) AS level
FROM known k FULL OUTER JOIN users n ON k.user_id = n.user_id
LEFT JOIN latest l ON l.user_id = coalesce(k.user_id, CAST(n.user_id AS BIGINT))
UNION ALL SELECT * FROM loaded_users WHERE user_id IS NULL
"""

_FACT_GROUPS_SQL = """
, fact_groups AS (
  SELECT *, min(id) OVER (PARTITION BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent) AS keep
  FROM loaded_songplays
)
"""
DELETE_DUPLICATE_IDS_SQL = _FACT_GROUPS_SQL + """
SELECT id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact_groups WHERE id = keep OR id IS NULL
"""

DEDUPE_LOADED_FACT_SQL = """
SELECT min(id) AS id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       count(*) AS copies
FROM loaded_songplays
GROUP BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
"""

SCAN_LOADED_FACT_SQL = "SELECT * FROM loaded_songplays"

DELIMITED_ROUNDTRIP_SQL = """
SELECT id, start_time, user_id, NULLIF(level, 'null') AS level, NULLIF(song_id, 'null') AS song_id,
       NULLIF(artist_id, 'null') AS artist_id, session_id, NULLIF(location, 'null') AS location,
       NULLIF(user_agent, 'null') AS user_agent
FROM loaded_songplays
"""

RECONCILE_REPLAYS_SQL = """
SELECT o.id AS loaded_id, n.id AS new_id
FROM loaded_songplays o JOIN songplays n
  ON o.start_time IS NOT DISTINCT FROM n.start_time AND o.user_id IS NOT DISTINCT FROM n.user_id
 AND o.level IS NOT DISTINCT FROM n.level AND o.song_id IS NOT DISTINCT FROM n.song_id
 AND o.artist_id IS NOT DISTINCT FROM n.artist_id AND o.session_id IS NOT DISTINCT FROM n.session_id
 AND o.location IS NOT DISTINCT FROM n.location AND o.user_agent IS NOT DISTINCT FROM n.user_agent
"""


# ---------------------------------------------------------------- file trees and incremental loads


def scan_json_tree(spark: SparkSession, tree_root: str) -> DataFrame:
    """Every line of every .json file under ``tree_root``, with its relative path and line number."""
    return read_json_tree(spark, tree_root)


def compact_song_files(spark: SparkSession, song_root: str) -> DataFrame:
    """Rewrite the song files under ``song_root`` as few large files; returns the lines read back from these.

    The original files stay as they are.
    """
    path = new_run_dir(spark, "compacted-files")
    # Kept while they are measured, put in order and written, so that each file is opened once.
    lines = read_json_tree(spark, song_root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_compacted(lines, path)
    finally:
        lines.unpersist()
    return spark.read.parquet(path)


def load_catalogue_files(spark: SparkSession, song_root: str) -> loads.CatalogueLoad:
    """Load songs and artists from the song files under ``song_root``.

    Returns the tables written, the records skipped with the keys they lack,
    and how many years were nulled.
    """
    return loads.catalogue_load(read_json_tree(spark, song_root), fresh_warehouse(spark, "catalogue"))


def run_incremental_load(spark: SparkSession, root: str, files_per_batch: int = 16) -> DataFrame:
    """Load the catalogue, then the log a batch of files at a time; returns songplays."""
    raw = _raw(spark, root)
    job = incremental.start_incremental_load(
        raw.song_lines(), raw.log_lines(), fresh_warehouse(spark, "incremental"), files_per_batch
    )
    return job.run()


# ---------------------------------------------------------------- reference SQL of corrections (DuckDB)

ERASE_LISTENERS_SQL = """
SELECT 'log_lines' AS table_name, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_kept
FROM (SELECT line <> '' AND coalesce(json_extract_string(nullif(line, ''), '$.userId') IN ('26', '15'), false) AS gone FROM log_lines)
UNION ALL
SELECT 'loaded_songplays', count(*) FILTER (WHERE coalesce(user_id IN (26, 15), false)),
       count(*) FILTER (WHERE NOT coalesce(user_id IN (26, 15), false)) FROM loaded_songplays
UNION ALL
SELECT 'loaded_users', count(*) FILTER (WHERE coalesce(user_id IN (26, 15), false)),
       count(*) FILTER (WHERE NOT coalesce(user_id IN (26, 15), false)) FROM loaded_users
"""

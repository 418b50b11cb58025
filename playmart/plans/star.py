r"""The star schema as DataFrame transforms.

::

    song lines -> records -> first per file -> key gate -> first per song_id -> years < 1000 to NULL -> songs
                                                        \-> first per artist_id -> artists
    log lines  -> events -> page = 'NextSong' -> start_time, user_id -> plays
    plays -> one per start_time + calendar parts -> time
    plays -> first per user_id -> users
    plays left join (songs left join artists) on title, name, duration (NULLs equal)
          -> id by load order -> one per business columns, smallest id -> songplays

Load order is (file_path, line_no) everywhere; "first" means smallest in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.conform import strict_int
from playmart.functions.timeparts import epoch_ms_to_timestamp, time_parts
from playmart.operators.identity import assign_identity
from playmart.operators.keyed import keep_first, null_safe_condition
from playmart.schemas import BUSINESS_COLUMNS, PLAY_PAGE, table_columns
from playmart.sources.records import first_record_per_file, parse_logs, parse_songs, require_fields

LOAD_ORDER = ["file_path", "line_no"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_RENAMES = [
    ("artist_id", "artist_id"),
    ("artist_name", "name"),
    ("artist_location", "location"),
    ("artist_latitude", "latitude"),
    ("artist_longitude", "longitude"),
]
PLAY_COLUMNS = [
    "file_path", "line_no", "artist", "firstName", "gender", "lastName", "length", "level",
    "location", "page", "sessionId", "song", "ts", "userAgent", "userId",
]


def fail_on_null(df: DataFrame, column: str, table: str) -> DataFrame:
    """Fail the query when ``column`` is NULL in any row (a filter, never pruned)."""
    return df.where(
        F.when(
            F.col(column).isNull(), F.raise_error(F.lit(f"table {table}: {column} is null"))
        ).otherwise(F.lit(True))
    )


# ---------------------------------------------------------------- catalogue


def catalogue_records(song_lines: DataFrame, first_per_file: bool = True) -> DataFrame:
    """Parsed song records with their key gates.

    With ``first_per_file`` only the first record of each file counts, as the
    catalogue's one-song-per-file layout expects; switch it off for compacted
    files holding many songs.  Every non-empty line is parsed either way, so a
    bad line anywhere fails the load.
    """
    return gated_records(parse_songs(song_lines), first_per_file)


def gated_records(records: DataFrame, first_per_file: bool = True) -> DataFrame:
    """Parsed song records, by default the first of each file, with their key gates."""
    if first_per_file:
        records = first_record_per_file(records)
    return require_fields(records)


def song_candidates(records: DataFrame) -> DataFrame:
    """Records that may load a song: every song key present."""
    return records.where("accepted_song").select(*LOAD_ORDER, *SONG_COLUMNS)


def artist_candidates(records: DataFrame) -> DataFrame:
    """Records that may load an artist: every song and artist key present."""
    return records.where("accepted_artist").select(
        *LOAD_ORDER, *[F.col(src).alias(dst) for src, dst in ARTIST_RENAMES]
    )


def first_songs(records: DataFrame) -> DataFrame:
    """One song per song_id, the first candidate in load order, year as read."""
    songs = keep_first(song_candidates(records), ["song_id"], LOAD_ORDER)
    return fail_on_null(songs, "song_id", "songs")


def nullify_year(songs: DataFrame, column: str = "year", floor: int = 1000) -> DataFrame:
    """Set years below ``floor`` to NULL; ``floor`` itself stays."""
    return songs.withColumn(column, F.when(F.col(column) >= floor, F.col(column)))


def songs_table(records: DataFrame) -> DataFrame:
    """The songs dimension."""
    return nullify_year(first_songs(records)).select(*table_columns("songs"))


def artists_table(records: DataFrame) -> DataFrame:
    """The artists dimension: first candidate per artist_id in load order."""
    artists = keep_first(artist_candidates(records), ["artist_id"], LOAD_ORDER)
    return fail_on_null(artists, "artist_id", "artists").select(*table_columns("artists"))


def song_artist_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every song with the id and name of its artist row (NULL when there is none).

    The artist id comes from the artists side, so a song whose artist is
    missing shows NULL.  Songs sharing title, name and duration stay separate.
    """
    s = songs.alias("s")
    a = artists.alias("a")
    return s.join(a, F.col("s.artist_id") == F.col("a.artist_id"), "left").select(
        F.col("s.song_id"), F.col("s.title"), F.col("a.artist_id"), F.col("a.name"), F.col("s.duration")
    )


# ---------------------------------------------------------------- log


def events(log_lines: DataFrame) -> DataFrame:
    """Every non-empty log line as a typed event."""
    return parse_logs(log_lines)


def plays(events_df: DataFrame) -> DataFrame:
    """Song-play events with ``start_time`` and a numeric ``user_id``."""
    picked = events_df.where(F.col("page") == PLAY_PAGE).select(*PLAY_COLUMNS)
    return picked.withColumns(
        {
            "start_time": epoch_ms_to_timestamp("ts"),
            "user_id": strict_int("userId", "user_id"),
        }
    )


def distinct_events(log_lines: DataFrame, columns: list[str], where: Column | None = None, ordered: bool = False) -> DataFrame:
    """``columns`` of the events that meet ``where``, lines of one text once; ``ordered`` adds where the first of them stands.

    Events have start_time and user_id besides their fields.  Lines are told apart
    by a digest, so only the columns asked for are shuffled.
    """
    hashed = log_lines.withColumn("digest", F.unhex(F.sha2("line", 256)))
    rows = parse_logs(hashed, keep=["digest"])
    rows = rows if where is None else rows.where(where)
    rows = rows.withColumns({"start_time": epoch_ms_to_timestamp("ts"), "user_id": strict_int("userId", "user_id")})
    if not ordered:
        return rows.select("digest", *columns).distinct().drop("digest")
    first = rows.groupBy("digest", *columns).agg(F.min(F.struct(*LOAD_ORDER)).alias("first"))
    return first.select(*columns, *[F.col("first").getField(c).alias(c) for c in LOAD_ORDER])


def distinct_plays(log_lines: DataFrame, columns: list[str], ordered: bool = False) -> DataFrame:
    """``distinct_events`` of the plays."""
    return distinct_events(log_lines, columns, F.col("page") == PLAY_PAGE, ordered)


def users_table(plays_df: DataFrame) -> DataFrame:
    """The users dimension: each listener's first play in load order."""
    users = plays_df.select(
        *LOAD_ORDER,
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    users = fail_on_null(users, "user_id", "users")
    return keep_first(users, ["user_id"], LOAD_ORDER).select(*table_columns("users"))


def time_table(plays_df: DataFrame) -> DataFrame:
    """The time dimension: one row per distinct play instant and its parts."""
    instants = plays_df.select("start_time").distinct()
    return instants.select("start_time", *time_parts("start_time"))


def time_rows(plays_df: DataFrame) -> DataFrame:
    """One time row per play, duplicates kept (what a log load stages)."""
    return plays_df.select("start_time", *time_parts("start_time"))


def user_rows(plays_df: DataFrame) -> DataFrame:
    """One users row per play, duplicates kept (what a log load stages)."""
    return plays_df.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


# ---------------------------------------------------------------- matching and the fact


def match_plays(plays_df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each play with every lookup row equal in title, name and duration.

    Exact comparison with two NULLs equal; an unmatched play keeps one row
    with NULL ids.  Spark chooses broadcast or sort-merge by the lookup's
    size; adaptive skew handling splits the partitions of hot songs.
    """
    p = plays_df.alias("p")
    lk = lookup.alias("l")
    cond = null_safe_condition(p, lk, [("song", "title"), ("artist", "name"), ("length", "duration")])
    return p.join(lk, cond, "left").select(
        *[F.col(f"p.{c}") for c in plays_df.columns], F.col("l.song_id"), F.col("l.artist_id")
    )


def staged_songplays(matched: DataFrame) -> DataFrame:
    """Fact rows before de-duplication, numbered 1..N by play load order, then song_id."""
    staged = matched.select(
        *LOAD_ORDER,
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    numbered = assign_identity(staged, ["file_path", "line_no", "song_id"], name="id")
    return numbered.select(*table_columns("songplays"))


def fact_rows(matched: DataFrame) -> DataFrame:
    """The distinct fact rows of matched plays, without ids."""
    renamed = {"sessionId": "session_id", "userAgent": "user_agent"}
    return matched.withColumnsRenamed(renamed).select(*BUSINESS_COLUMNS).distinct()


def dedupe_songplays(staged: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per distinct business columns (NULLs equal), keeping the smallest id."""
    aggs = [F.min("id").alias("id")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    return staged.groupBy(*BUSINESS_COLUMNS).agg(*aggs)


def songplays_table(staged: DataFrame) -> DataFrame:
    """The songplays fact."""
    return dedupe_songplays(staged).select(*table_columns("songplays"))


class StarSchema:
    """The five tables built from catalogue and log lines, sharing one parse of each."""

    def __init__(self, song_lines: DataFrame, log_lines: DataFrame, first_per_file: bool = True):
        self._build(catalogue_records(song_lines, first_per_file), events(log_lines))

    @classmethod
    def of_records(cls, records: DataFrame, events_df: DataFrame) -> "StarSchema":
        """The tables built from gated song records and typed events."""
        schema = cls.__new__(cls)
        schema._build(records, events_df)
        return schema

    def _build(self, records: DataFrame, events_df: DataFrame) -> None:
        self.records, self.events, self.plays = records, events_df, plays(events_df)

    @property
    def songs(self) -> DataFrame:
        return songs_table(self.records)

    @property
    def artists(self) -> DataFrame:
        return artists_table(self.records)

    @property
    def lookup(self) -> DataFrame:
        return song_artist_lookup(self.songs, self.artists)

    @property
    def users(self) -> DataFrame:
        return users_table(self.plays)

    @property
    def time(self) -> DataFrame:
        return time_table(self.plays)

    @property
    def matched(self) -> DataFrame:
        return match_plays(self.plays, self.lookup)

    @property
    def staged(self) -> DataFrame:
        return staged_songplays(self.matched)

    @property
    def songplays(self) -> DataFrame:
        return songplays_table(self.staged)

    @property
    def songplays_without_id(self) -> DataFrame:
        """The rows of ``songplays`` without their ids, which take a sort of all plays to number."""
        return fact_rows(self.matched)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "songs": self.songs,
            "artists": self.artists,
            "users": self.users,
            "time": self.time,
            "songplays": self.songplays,
        }

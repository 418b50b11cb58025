"""Input record schemas and the typed layout of the five warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# One catalogue record: a JSON object per line of a song file.
SONG_SCHEMA = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# One listening-log event.  userId is text in the log ('' when logged out).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# Keys a catalogue record must carry (present, possibly null) to load a song,
# and the further keys it needs to load its artist.
SONG_KEYS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_KEYS = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]

# Log fields the warehouse uses.
USED_LOG_FIELDS = [
    "artist", "firstName", "gender", "lastName", "length", "level", "location",
    "page", "sessionId", "song", "ts", "userAgent", "userId",
]

# The page value that marks a song play.
PLAY_PAGE = "NextSong"

# Columns that identify a fact row; two rows equal in all of them are copies.
BUSINESS_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent",
]

# Warehouse tables: column name -> SQL type, in table order, and the key.
TABLES: dict[str, dict] = {
    "songplays": {
        "columns": [
            ("start_time", "TIMESTAMP_NTZ"),
            ("user_id", "INT"),
            ("level", "VARCHAR(4)"),
            ("song_id", "VARCHAR(18)"),
            ("artist_id", "VARCHAR(18)"),
            ("session_id", "INT"),
            ("location", "STRING"),
            ("user_agent", "STRING"),
            ("id", "BIGINT"),
        ],
        "key": ["id"],
    },
    "users": {
        "columns": [
            ("user_id", "INT"),
            ("first_name", "STRING"),
            ("last_name", "STRING"),
            ("gender", "STRING"),
            ("level", "VARCHAR(4)"),
        ],
        "key": ["user_id"],
    },
    "songs": {
        "columns": [
            ("song_id", "VARCHAR(18)"),
            ("title", "STRING"),
            ("artist_id", "VARCHAR(18)"),
            ("year", "INT"),
            ("duration", "DOUBLE"),
        ],
        "key": ["song_id"],
    },
    "artists": {
        "columns": [
            ("artist_id", "VARCHAR(18)"),
            ("name", "STRING"),
            ("location", "STRING"),
            ("latitude", "DOUBLE"),
            ("longitude", "DOUBLE"),
        ],
        "key": ["artist_id"],
    },
    "time": {
        "columns": [
            ("start_time", "TIMESTAMP_NTZ"),
            ("hour", "INT"),
            ("day", "INT"),
            ("week", "INT"),
            ("month", "INT"),
            ("weekday", "STRING"),
        ],
        "key": ["start_time"],
    },
}

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]


def table_columns(name: str) -> list[str]:
    """Column names of a warehouse table, in table order."""
    return [c for c, _ in TABLES[name]["columns"]]


def table_key(name: str) -> list[str]:
    return list(TABLES[name]["key"])


def table_ddl_columns(name: str, without: Sequence[str] = ()) -> str:
    """The column list of a table as DDL text."""
    return ", ".join(f"`{c}` {t}" for c, t in TABLES[name]["columns"] if c not in without)

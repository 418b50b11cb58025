"""Corrections to loaded tables: a late part of the catalogue, replaced log files, and erased listeners.

A correction finds the instants whose plays it touches, builds their fact rows
anew and compares them with those in the table.  All other rows, and rows that
come out the same, keep their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.identity import assign_identity
from playmart.operators.keyed import anti_join_null_safe, null_safe_condition
from playmart.plans import star
from playmart.schemas import BUSINESS_COLUMNS
from playmart.sources.records import lines_with_user
from playmart.warehouse import Warehouse


def _at(rows: DataFrame, instants: DataFrame) -> DataFrame:
    """The rows of the given instants (a null instant counts as one)."""
    return rows.join(instants, null_safe_condition(rows, instants, [("start_time", "start_time")]), "left_semi")


def refreshed_fact(fact: DataFrame, play_rows: DataFrame, lookup: DataFrame, instants: DataFrame, last_id: int) -> DataFrame:
    """``fact`` with the rows of ``instants`` as ``play_rows`` and ``lookup`` give them now.

    New rows are numbered from ``last_id`` + 1; rows that are there already keep their ids.
    """
    fresh = star.fact_rows(star.match_plays(_at(play_rows, instants), lookup))
    old = _at(fact, instants)
    withdrawn = anti_join_null_safe(old, fresh, BUSINESS_COLUMNS).select("id")
    added = anti_join_null_safe(fresh, old, BUSINESS_COLUMNS)
    numbered = assign_identity(added, BUSINESS_COLUMNS, name="id", start=last_id + 1)
    return fact.join(withdrawn, "id", "left_anti").select(*BUSINESS_COLUMNS, "id").unionByName(numbered)


def _with_new(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``table`` and those of ``rows`` whose key it lacks."""
    return table.unionByName(rows.join(table.select(key), key, "left_anti"))


def backfill_catalogue(song_lines: DataFrame, play_rows: DataFrame, warehouse: Warehouse) -> int:
    """Load a part of the catalogue that arrives after the plays, and bring the fact up to date.

    Songs and artists with new ids are added.  Fact rows that no play gives any
    longer, such as unmatched rows of plays that match now, are withdrawn, and
    the rows that these plays give are added.  Returns the last id used before,
    so higher ids mark the added rows.  The same part again changes nothing.
    """
    songs, artists, fact = (warehouse.read(t) for t in ("songs", "artists", "songplays"))
    records = star.catalogue_records(song_lines).persist(StorageLevel.MEMORY_AND_DISK)
    all_songs = _with_new(songs, star.songs_table(records), "song_id")
    all_artists = _with_new(artists, star.artists_table(records), "artist_id")
    before, after = star.song_artist_lookup(songs, artists), star.song_artist_lookup(all_songs, all_artists)
    # Only names that a song gained or lost can change what a play matches.
    signed = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
    changed = signed.groupBy(*before.columns).agg(F.sum("n").alias("n")).where("n != 0").select("title", "name", "duration")
    names = null_safe_condition(play_rows, changed, [("song", "title"), ("artist", "name"), ("length", "duration")])
    instants = play_rows.join(changed, names, "left_semi").select("start_time").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last_id = warehouse.last_id("songplays")
        corrected = refreshed_fact(fact, play_rows, after, instants, last_id)
        warehouse.publish({"songs": all_songs, "artists": all_artists, "songplays": corrected})
        warehouse.keep_last_id("songplays", last_id)
    finally:
        instants.unpersist()
        records.unpersist()
    return last_id


def replace_log_files(log_lines: DataFrame, replaced: DataFrame, corrected: DataFrame, warehouse: Warehouse) -> int:
    """Bring fact, users and time up to date after some log files were delivered anew.

    ``log_lines`` is the log as loaded, ``replaced`` its lines in the faulty files
    and ``corrected`` the new versions of all these files.  A row that another
    file also gives stays.  Returns the last id used before.  A broken line in a
    corrected file fails the job before anything is written.
    """
    fact, users, time = (warehouse.read(t) for t in ("songplays", "users", "time"))
    lookup = star.song_artist_lookup(warehouse.read("songs"), warehouse.read("artists"))
    old, new = (star.plays(star.events(lines)).persist(StorageLevel.MEMORY_AND_DISK) for lines in (replaced, corrected))
    files = replaced.select("file_path").union(corrected.select("file_path")).distinct()
    play_rows = star.plays(star.events(log_lines.join(files, "file_path", "left_anti"))).unionByName(new)
    touched = old.unionByName(new)
    instants = touched.select("start_time").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    listeners = touched.select("user_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last_id = warehouse.last_id("songplays")
        warehouse.publish(
            {
                "songplays": refreshed_fact(fact, play_rows, lookup, instants, last_id),
                "users": users.join(listeners, "user_id", "left_anti").unionByName(
                    star.users_table(play_rows.join(listeners, play_rows.user_id.eqNullSafe(listeners.user_id), "left_semi"))
                ),
                "time": time.join(instants, "start_time", "left_anti").unionByName(star.time_table(_at(play_rows, instants))),
            }
        )
        warehouse.keep_last_id("songplays", last_id)
    finally:
        for df in (old, new, instants, listeners):
            df.unpersist()
    return last_id


ERASURE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
    ]
)


def erase_listeners(spark: SparkSession, log_lines: DataFrame, tables: dict[str, DataFrame], user_ids: Sequence[int], warehouse: Warehouse) -> DataFrame:
    """Write the raw log and ``tables`` (each with a user_id) to ``warehouse`` without the given listeners.

    A log line goes if its userId is the decimal text of one of them, whatever
    its page.  Everything else stays as it is, with empty lines and rows without a
    listener.  The tables are replaced together; a line that is not a JSON object
    fails the job before.  Earlier versions of the files are for the storage to expire.
    Returns rows_removed and rows_kept of every table.
    """
    given = {"log_lines": log_lines} | tables
    user = F.col("userId").isin([str(u) for u in user_ids])
    kept = {"log_lines": lines_with_user(log_lines).where(~F.coalesce(user, F.lit(False))).select(*log_lines.columns)}
    for name, df in tables.items():
        kept[name] = df.where(~F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False)))
    before = {name: df.count() for name, df in given.items()}
    warehouse.publish(kept)
    after = {name: warehouse.read(name).count() for name in given}
    return spark.createDataFrame([(name, before[name] - after[name], after[name]) for name in given], ERASURE)

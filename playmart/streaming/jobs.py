"""Streaming jobs over the listening log read as a stream of raw lines.

Each job consumes a stream of (file_path, line_no, line) rows, runs it to
completion with a checkpoint in a run folder, and returns its final result
as a batch DataFrame read back from what the stream wrote.  Rows arrive in
load order across micro-batches; inside one micro-batch "first" is decided
by (file_path, line_no), never by arrival, so the result is the same for any
batch sizes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.keyed import keep_first
from playmart.operators.pruning import same_days_epoch_ms
from playmart.operators.sequence import sessionize
from playmart.plans import star
from playmart.session import new_run_dir
from playmart.sources.records import parse_logs
from playmart.streaming.batches import BatchDataset, read_line_stream, run_to_completion
from playmart.tables import RawTables

LOAD_ORDER = ["file_path", "line_no"]


def _plays(lines: DataFrame) -> DataFrame:
    return star.plays(star.events(lines))


# ---------------------------------------------------------------- hourly windows


class HourlyPlays:
    """Plays and distinct listeners per one-hour event-time window.

    Each batch stores its plays per (window, listener); the result merges
    those partial counts.  Partial counts are additive and the distinct
    listeners of a window are the distinct listener keys among its
    partials, so no play is ever dropped for arriving late, however late.
    """

    PARTIAL = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("plays", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, run_dir: str, window: str = "1 hour"):
        self.window = window
        self.partials = BatchDataset(spark, f"{run_dir}/partials", self.PARTIAL).ensure()
        self.checkpoint = f"{run_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        plays = _plays(batch)
        partial = plays.groupBy(F.window("start_time", self.window).start.alias("window_start"), "user_id").agg(
            F.count(F.lit(1)).alias("plays")
        )
        self.partials.write(batch_id, partial)

    def run(self, lines: DataFrame) -> DataFrame:
        run_to_completion(lines, self.process, self.checkpoint, "hourly_plays")
        return self.result()

    def result(self) -> DataFrame:
        per_listener = self.partials.read().groupBy("window_start", "user_id").agg(F.sum("plays").alias("plays"))
        windows = per_listener.groupBy("window_start").agg(
            F.sum("plays").cast("long").alias("plays"), F.count("user_id").alias("listeners")
        )
        return windows.select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {self.window}")).alias("window_end"),
            "plays",
            "listeners",
        )


# ---------------------------------------------------------------- replayed lines


class DistinctLines:
    """Each distinct non-empty line once, from its first occurrence in load order.

    Lines are keyed by their SHA-256 digest (32 bytes, whatever the line
    length); the digests of lines already emitted are the job's state, kept
    in its output.  A copy of a line repeats its ``ts``, so a batch is only
    compared with emitted lines of the UTC days it holds, which Parquet
    statistics skip to; the lookup does not grow with the whole history.
    """

    EMITTED = T.StructType(
        [
            T.StructField("digest", T.BinaryType()),
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("ts", T.LongType()),
            T.StructField("userId", T.StringType()),
            T.StructField("page", T.StringType()),
            T.StructField("sessionId", T.IntegerType()),
        ]
    )

    def __init__(self, spark: SparkSession, run_dir: str):
        self.emitted = BatchDataset(spark, f"{run_dir}/emitted", self.EMITTED).ensure()
        self.checkpoint = f"{run_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("line") != "").withColumn("digest", F.unhex(F.sha2("line", 256)))
        first = keep_first(lines.select("digest", *LOAD_ORDER, "line"), ["digest"], LOAD_ORDER)
        parsed = parse_logs(first, keep=["digest"]).select(*self.EMITTED.names).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen = self.emitted.read(before=batch_id).where(same_days_epoch_ms(parsed, "ts")).select("digest")
            self.emitted.write(batch_id, parsed.join(seen, "digest", "left_anti"))
        finally:
            parsed.unpersist()

    def run(self, lines: DataFrame) -> DataFrame:
        run_to_completion(lines, self.process, self.checkpoint, "distinct_lines")
        return self.result()

    def result(self) -> DataFrame:
        return self.emitted.read().select(*LOAD_ORDER, "ts", "userId", "page", "sessionId")


# ---------------------------------------------------------------- users dimension


class NewListeners:
    """The users dimension kept by a stream: a listener is appended once, from their first play."""

    USERS = T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("level", T.StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, run_dir: str):
        self.users = BatchDataset(spark, f"{run_dir}/users", self.USERS).ensure()
        self.checkpoint = f"{run_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = star.fail_on_null(_plays(batch), "user_id", "users").select(
            *LOAD_ORDER,
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        first = keep_first(rows, ["user_id"], LOAD_ORDER)
        known = self.users.read(before=batch_id).select("user_id")
        self.users.write(batch_id, first.join(known, "user_id", "left_anti"))

    def run(self, lines: DataFrame) -> DataFrame:
        run_to_completion(lines, self.process, self.checkpoint, "new_listeners")
        return self.result()

    def result(self) -> DataFrame:
        return self.users.read().select(*self.USERS.fieldNames())


# ---------------------------------------------------------------- matching


def stream_matched_plays(
    spark: SparkSession, lines: DataFrame, lookup: DataFrame, run_dir: str
) -> DataFrame:
    """Match arriving plays to a static catalogue lookup; append rows to a Parquet table.

    A stream-static left join: the lookup is read once per batch and never
    changes.  Spark's file sink commits each batch in its metadata log and
    its checkpoint records progress, so a restart neither loses nor repeats
    rows.  Returns the table as committed.
    """
    out = f"{run_dir}/matched"
    matched = star.match_plays(_plays(lines), lookup).select(
        *LOAD_ORDER, "song", "artist", "length", "song_id", "artist_id"
    )
    query = (
        matched.writeStream.queryName("matched_plays")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


# ---------------------------------------------------------------- sessions


class ListeningSessions:
    """Sessions of each listener by inactivity gap, maintained across batches.

    A batch merges its plays with the stored sessions they can touch: those
    of the same listener that start before the batch's last play plus the
    gap and end after its first play minus the gap.  Merged sessions are
    written under the batch's id, and the sessions they replace are recorded
    as retired, so a late play can extend a session, or bridge two, however
    late it arrives, while each batch rewrites only the sessions near its
    plays.  Stored sessions and retirements are first cut to the batch's
    whole time span (a range on ``first`` and ``last`` that Parquet
    statistics skip to), so older history is not read.
    """

    SESSIONS = T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("first", T.TimestampNTZType()),
            T.StructField("last", T.TimestampNTZType()),
            T.StructField("plays", T.LongType()),
        ]
    )
    RETIRED = T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("first", T.TimestampNTZType()),
            T.StructField("last", T.TimestampNTZType()),
            T.StructField("written_in", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, run_dir: str, gap: str = "30 minutes"):
        self.gap = gap
        self.sessions = BatchDataset(spark, f"{run_dir}/sessions", self.SESSIONS).ensure()
        self.retired = BatchDataset(spark, f"{run_dir}/retired", self.RETIRED).ensure()
        self.checkpoint = f"{run_dir}/checkpoint"

    def _live(self, before: int | None = None, near: Column | None = None) -> DataFrame:
        """Stored sessions not replaced by a later batch, with the batch that wrote them.

        ``near`` restricts both sessions and retirements; a retirement carries
        the first and last of the session it retires, so the restriction
        keeps exactly the live sessions that satisfy it.
        """
        sessions, retired = self.sessions.read(before), self.retired.read(before)
        if near is not None:
            sessions, retired = sessions.where(near), retired.where(near)
        retired = retired.select("user_id", "first", F.col("written_in").alias("batch_id"))
        return sessions.join(retired, ["user_id", "first", "batch_id"], "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        plays = _plays(batch).where(F.col("user_id").isNotNull())
        points = (
            plays.groupBy("user_id", F.col("start_time").alias("first"))
            .agg(F.count(F.lit(1)).alias("plays"))
            .select("user_id", "first", F.col("first").alias("last"), "plays")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            gap = F.expr(f"INTERVAL {self.gap}")
            lo, hi = points.agg(F.min("first"), F.max("first")).first()
            near = F.lit(False)
            if lo is not None:
                near = (F.col("first") < _ntz(hi) + gap) & (F.col("last") + gap > _ntz(lo))
            span = points.groupBy("user_id").agg(F.min("first").alias("_lo"), F.max("first").alias("_hi"))
            touched = (
                self._live(batch_id, near)
                .join(span, "user_id")
                .where((F.col("first") < F.col("_hi") + gap) & (F.col("last") + gap > F.col("_lo")))
            )
            items = touched.select("user_id", "first", "last", "plays").unionByName(points)
            self.sessions.write(batch_id, sessionize(items, self.gap))
            self.retired.write(
                batch_id, touched.select("user_id", "first", "last", F.col("batch_id").alias("written_in"))
            )
        finally:
            points.unpersist()

    def run(self, lines: DataFrame) -> DataFrame:
        run_to_completion(lines, self.process, self.checkpoint, "listening_sessions")
        return self.result()

    def result(self) -> DataFrame:
        return self._live().select(
            "user_id",
            F.col("first").alias("session_start"),
            (F.col("last") + F.expr(f"INTERVAL {self.gap}")).alias("session_end"),
            "plays",
        )


def _ntz(value) -> Column:
    """A zone-less timestamp literal (a Python datetime would be read in the session zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------- jobs over a data folder


def _log_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_line_stream(spark, RawTables(spark, root).path("log_lines"))


def stream_plays_per_hour_window(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log and count plays and listeners per one-hour window."""
    return HourlyPlays(spark, new_run_dir(spark, "hourly-plays")).run(_log_stream(spark, root))


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log and keep each distinct line once."""
    return DistinctLines(spark, new_run_dir(spark, "distinct-lines")).run(_log_stream(spark, root))


def stream_users_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log and append each new listener from their first play."""
    return NewListeners(spark, new_run_dir(spark, "new-listeners")).run(_log_stream(spark, root))


def stream_match_plays(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log and match plays to the catalogue loaded before the stream starts."""
    run_dir = new_run_dir(spark, "matched-plays")
    raw = RawTables(spark, root)
    records = star.catalogue_records(raw.song_lines())
    lookup_path = f"{run_dir}/lookup"
    star.song_artist_lookup(star.songs_table(records), star.artists_table(records)).write.parquet(lookup_path)
    return stream_matched_plays(spark, _log_stream(spark, root), spark.read.parquet(lookup_path), run_dir)


def stream_session_windows(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Stream the log and cut each listener's plays into sessions by inactivity gap."""
    return ListeningSessions(spark, new_run_dir(spark, "sessions"), gap).run(_log_stream(spark, root))


# Reference SQL (DuckDB, over the star-schema views) for the streams' final results.
STREAM_DEDUPE_EVENTS_SQL = """
SELECT e.file_path, e.line_no, e.ts, e.userId, e.page, e.sessionId
FROM events e
JOIN (SELECT file_path, line_no FROM log_lines WHERE line <> ''
      QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) = 1) f
  USING (file_path, line_no)
"""

STREAM_PLAYS_PER_HOUR_WINDOW_SQL = """
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1
"""

STREAM_MATCH_PLAYS_SQL = "SELECT file_path, line_no, song, artist, length, song_id, artist_id FROM matched"

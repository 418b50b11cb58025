"""What listeners do over time: songs playing at once, and the way from free to paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.timeparts import EPOCH_TEXT
from playmart.plans import star
from playmart.schemas import PLAY_PAGE
from playmart.tables import RawTables

MINUTE, DAY = 60_000_000, 86_400_000_000  # microseconds


def _instant(micros: F.Column) -> F.Column:
    """Microseconds since 1970 as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))


def peak_concurrent(plays: DataFrame) -> DataFrame:
    """The most plays running at one instant of each day that a play starts on, and the first such instant.

    ``plays`` has ts (milliseconds since 1970) and length (seconds).  A play that
    ends at an instant no longer runs at it.  Starts and ends are summed up by
    instant, then counted up within each minute, from minute to minute within a
    day, and from day to day, so no task holds more than the instants of a minute.
    """
    start = F.col("ts") * 1000
    end = start + F.round(F.col("length") * 1_000_000).cast("long")
    event = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    # Midnight changes nothing, but plays from the day before may run at it.
    midnight = start - F.pmod(start, F.lit(DAY))
    events = plays.select(F.inline(F.array(event(start, 1, 1), event(end, -1, 0), event(midnight, 0, 0))))
    instants = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    instants = instants.withColumns({"minute": F.floor(F.col("at") / MINUTE), "day": F.floor(F.col("at") / DAY)})

    before = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = instants.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change")).select("day", before(Window.orderBy("day")).alias("at_midnight"))
    minutes = minutes.withColumn("since_midnight", before(Window.partitionBy("day").orderBy("minute"))).join(days, "day")
    minutes = minutes.select("minute", (F.col("at_midnight") + F.col("since_midnight")).alias("running"))

    upto = F.sum("change").over(Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    counted = instants.withColumn("upto", upto).join(minutes, "minute")
    top = F.max(F.struct((F.col("upto") + F.col("running")).alias("peak"), (-F.col("at")).alias("before")))
    peaks = counted.groupBy("day").agg(top.alias("top"), F.sum("starts").alias("starts")).where("starts > 0")
    return peaks.select(
        F.to_date(_instant(F.col("day") * DAY)).alias("play_date"),
        F.col("top.peak").alias("peak"),
        _instant(-F.col("top.before")).alias("peak_at"),
    )


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Songs playing at the same moment, at most, on each day; lines of one text count once."""
    plays = star.distinct_plays(RawTables(spark, root).log_lines(), ["ts", "length"])
    return peak_concurrent(plays.where("ts IS NOT NULL AND length > 0"))


FUNNEL = ["Upgrade", "Submit Upgrade", PLAY_PAGE]


def upgrade_steps(events: DataFrame) -> DataFrame:
    """How many users open the upgrade page, later submit an upgrade, and later still play a song as paid listeners.

    Each step counts from the earliest event after the step before, by ts.
    """
    known = events.where(F.col("ts").isNotNull() & (F.col("userId") != ""))
    page, paid = F.col("page"), F.col("level") == "paid"
    step = F.when(page == FUNNEL[0], 1).when(page == FUNNEL[1], 2).when((page == FUNNEL[2]) & paid, 3)
    moves = known.select("userId", "ts", step.alias("step")).where("step IS NOT NULL")
    reached = moves.where("step = 1").groupBy("userId").agg(F.min("ts").alias("ts1"))
    for k in (2, 3):
        later = moves.where(F.col("step") == k).join(reached, "userId").where(F.col("ts") > F.col(f"ts{k - 1}"))
        reached = reached.join(later.groupBy("userId").agg(F.min("ts").alias(f"ts{k}")), "userId", "left")
    counts = reached.agg(*[F.count(f"ts{k}").alias(f"n{k}") for k in (1, 2, 3)])
    rows = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("page"), F.col(f"n{k}").alias("listeners")) for k, name in enumerate(FUNNEL, start=1)]
    return counts.select(F.inline(F.array(*rows)))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The three steps from the upgrade page to paid listening, with the listeners who reached each."""
    return upgrade_steps(star.events(RawTables(spark, root).log_lines()))


# ---------------------------------------------------------------- reference SQL (DuckDB, after the star-schema views)

PEAK_CONCURRENT_PLAYS_SQL = """
, once AS (
  SELECT DISTINCT line FROM log_lines WHERE line <> ''
), spans AS (
  SELECT make_timestamp(CAST(line->>'$.ts' AS BIGINT) * 1000) AS s,
         make_timestamp(CAST(line->>'$.ts' AS BIGINT) * 1000 + CAST(round(CAST(line->>'$.length' AS DOUBLE) * 1000000) AS BIGINT)) AS e
  FROM once WHERE line->>'$.page' = 'NextSong' AND CAST(line->>'$.length' AS DOUBLE) > 0 AND line->>'$.ts' IS NOT NULL
), changes AS (
  SELECT s AS moment, 1 AS change FROM spans UNION ALL SELECT e, -1 FROM spans
  UNION ALL SELECT DISTINCT date_trunc('day', s), 0 FROM spans
), summed AS (
  SELECT moment, sum(change) AS change FROM changes GROUP BY moment
), running AS (
  SELECT moment, CAST(moment AS DATE) AS play_date, sum(change) OVER (ORDER BY moment) AS n FROM summed
)
SELECT play_date, CAST(max(n) AS BIGINT) AS peak, min(moment) FILTER (WHERE n = top) AS peak_at
FROM (SELECT *, max(n) OVER (PARTITION BY play_date) AS top FROM running)
WHERE play_date IN (SELECT CAST(s AS DATE) FROM spans)
GROUP BY play_date
"""

UPGRADE_FUNNEL_SQL = """
, known AS (
  SELECT userId, page, level, ts FROM events WHERE ts IS NOT NULL AND userId <> ''
), one AS (
  SELECT userId, min(ts) AS t FROM known WHERE page = 'Upgrade' GROUP BY userId
), two AS (
  SELECT k.userId, min(k.ts) AS t FROM known k JOIN one o ON k.userId = o.userId AND k.ts > o.t
  WHERE page = 'Submit Upgrade' GROUP BY k.userId
), three AS (
  SELECT k.userId, min(k.ts) AS t FROM known k JOIN two o ON k.userId = o.userId AND k.ts > o.t
  WHERE page = 'NextSong' AND level = 'paid' GROUP BY k.userId
)
SELECT 1 AS step, 'Upgrade' AS page, count(*) AS listeners FROM one
UNION ALL SELECT 2, 'Submit Upgrade', count(*) FROM two
UNION ALL SELECT 3, 'NextSong', count(*) FROM three
"""

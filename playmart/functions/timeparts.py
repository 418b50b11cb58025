"""Calendar functions over zone-less UTC timestamps.

Epoch milliseconds become ``TIMESTAMP_NTZ`` by adding them to the zone-less
epoch, so the session time zone never shifts a value and daylight-saving gaps
do not exist.  All parts are read from that wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less timestamp, keeping the milliseconds."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less timestamp to a later one, whatever the session's time zone."""
    gap = end - start
    minutes = (F.extract(F.lit("DAY"), gap) * 24 + F.extract(F.lit("HOUR"), gap)) * 60 + F.extract(F.lit("MINUTE"), gap)
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def millis_text(ts: Column) -> Column:
    """A zone-less timestamp as text with three digits of milliseconds."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start Monday)."""
    return F.weekofyear(ts).cast("int")


def weekday_text(ts: Column) -> Column:
    """Weekday as text, Monday '0' through Sunday '6'."""
    return F.weekday(ts).cast("string")


def week_start(ts: Column) -> Column:
    """Monday of the ISO week holding ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def time_parts(ts: Column | str = "start_time") -> list[Column]:
    """hour, day, week, month and weekday columns of the time dimension."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        iso_week(ts).alias("week"),
        F.month(ts).cast("int").alias("month"),
        weekday_text(ts).alias("weekday"),
    ]

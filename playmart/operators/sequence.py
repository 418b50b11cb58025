"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key into one
task.  These operators instead range-partition on (key, order), so a hot key
spans many partitions ("segments").  Each segment is scanned locally with a
window over (segment, key), and segment boundaries are stitched with a small
table holding one row per (segment, key): at most segments + keys rows.

The segmented rows are checkpointed once to the shared checkpoint folder so
that every branch sees the same segment of each row.

Keys must not be NULL; ``order`` must be a total order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (keys, order), tagged with their segment ``_seg``."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(partitions, *_cols(keys), *_cols(order))
        .withColumn("_seg", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` = value of ``c`` in the previous row of the same key (NULL for the first)."""
    keys, order, columns = list(keys), list(order), list(columns)
    seg = segment(df, keys, order, partitions)
    local = Window.partitionBy("_seg", *keys).orderBy(*order)
    tagged = seg.select(
        "*",
        *[F.lag(c).over(local).alias(f"_lag_{c}") for c in columns],
        (F.row_number().over(local) == 1).alias("_head"),
    )
    ends = seg.groupBy("_seg", *keys).agg(
        F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *columns)).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_seg")
    ends = ends.select("_seg", *keys, F.lag("_last").over(earlier).alias("_before"))
    joined = tagged.join(ends, ["_seg", *keys], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_head"), F.col("_before").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in columns
        ],
    )
    return out


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true up to and including each row, per key.

    A whole-number ``flag`` is summed instead.
    """
    keys, order = list(keys), list(order)
    seg = segment(df, keys, order, partitions)
    hit = F.col(flag).cast("long")
    local = Window.partitionBy("_seg", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tagged = seg.withColumn("_local", F.sum(hit).over(local))
    totals = seg.groupBy("_seg", *keys).agg(F.sum(hit).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_seg", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = tagged.join(totals, ["_seg", *keys], "left")
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name))


def smallest_reaching(df: DataFrame, column: str, percent: int, widths: Sequence[int]) -> int | None:
    """The smallest value of a whole-number column with ``percent`` % of the rows at or below it; NULLs don't count.

    Rows are counted in bins of the first width, then those of the bin that holds
    the value in bins of the next, down to 1.  So an exact answer takes no sort,
    and only bin counts are put in order.
    """
    value = F.col(column)
    rows = df.where(value.isNotNull()).select(value)
    missing, low, previous = None, 0, None
    for width in widths:
        within = rows if previous is None else rows.where((value >= low) & (value < low + previous))
        bins = within.groupBy(F.floor(value / width).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        if missing is None:
            total = bins.agg(F.sum("n")).collect()[0][0]
            if not total:
                return None
            missing = -(-total * percent // 100)
        running = bins.withColumn("upto", F.sum("n").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)))
        found = running.where(F.col("upto") >= missing).orderBy("bin").limit(1).collect()[0]
        missing -= found["upto"] - found["n"]
        low, previous = found["bin"] * width, width
    return low


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = largest ``column`` among the strictly earlier rows of the key (NULL for the first)."""
    keys, order = list(keys), list(order)
    seg = segment(df, keys, order, partitions)
    local = Window.partitionBy("_seg", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tagged = seg.withColumn("_local", F.max(column).over(local))
    tops = seg.groupBy("_seg", *keys).agg(F.max(column).alias("_top"))
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("_seg", *keys, F.max("_top").over(earlier).alias("_before"))
    joined = tagged.join(tops, ["_seg", *keys], "left")
    return joined.select(*df.columns, F.greatest("_local", "_before").alias(name))


def sessionize(items: DataFrame, gap: str) -> DataFrame:
    """Merge (user_id, first, last, plays) items into sessions split by inactivity ``gap``.

    Items sorted by ``first`` open a new session when they start ``gap`` or
    more after the latest ``last`` of all earlier items of the user; the
    ordered scans are segmented, so a very active user spans many tasks.
    """
    order = ["first", "last", "plays"]
    prev = running_max_before(items, ["user_id"], order, "last", "_prev_last")
    flagged = prev.withColumn(
        "_opens", F.col("_prev_last").isNull() | (F.col("first") >= F.col("_prev_last") + F.expr(f"INTERVAL {gap}"))
    )
    numbered = running_count(flagged, ["user_id"], order, "_opens", "_session")
    return numbered.groupBy("user_id", "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").cast("long").alias("plays")
    ).drop("_session")

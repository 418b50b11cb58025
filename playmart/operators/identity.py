"""Row identity: number rows 1..N in a given order without a single-partition sort.

A global ``row_number()`` window moves every row into one task.  Instead the
rows are range-partitioned on the order, sorted inside each partition, and
numbered by their position in the partition plus the row count of all earlier
partitions.  Only the per-partition count table (one row per partition, a size
the caller fixes) is ordered globally and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_identity(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, gap-free.

    ``order`` must be a total order over the rows (no ties) for the numbering
    to be deterministic; then it does not depend on the input partitioning.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    ranged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first")).cast("long") + start_col
    )
    return numbered.select(*columns, name)

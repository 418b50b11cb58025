"""Running a stream to completion with exactly-once, batch-keyed outputs.

Jobs here process each micro-batch in ``foreachBatch`` and write what it
produces to ``<dataset>/batch_id=<n>`` under a run folder in the shared
checkpoint location.  Spark's checkpoint replays an uncommitted batch with
the same id and the same rows, and the write replaces that batch's folder,
so a restart neither loses nor repeats output.  State a batch needs from
earlier batches is read back from those datasets with ``batch_id < n``,
which also makes a replayed batch see exactly the state it saw before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet (file_path, line_no, line) files as a stream, oldest file first.

    ``path`` is a folder that files arrive in, or a single Parquet file.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source takes a non-glob path as a folder; a one-file glob names the file.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    return reader.parquet(path)


class BatchDataset:
    """A Parquet dataset written one micro-batch at a time, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def ensure(self) -> "BatchDataset":
        """Create the dataset (an empty seed partition) so reads work before the first batch."""
        seed = self.spark.createDataFrame([], self.schema)
        seed.write.mode("append").parquet(f"{self.path}/batch_id=-1")
        return self

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Replace the output of ``batch_id`` with ``df`` (idempotent for replays)."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those before ``before``; includes ``batch_id``."""
        stored = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        df = self.spark.read.schema(stored).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df


def run_to_completion(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything the source holds now, batch by batch, then stop.

    Running again later resumes after the last committed batch and picks up
    only files that arrived since.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(lambda df, batch_id: process(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

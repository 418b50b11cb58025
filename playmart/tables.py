"""Access to the raw input tables of a data folder.

A data folder holds one Parquet table per input: ``song_lines`` and
``log_lines`` (raw JSON lines with their file and line number),
``loaded_songplays`` and ``loaded_users`` (an earlier load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """Reads the input tables under ``root`` (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def song_lines(self) -> DataFrame:
        return self.read("song_lines").select("file_path", "line_no", "line")

    def log_lines(self) -> DataFrame:
        return self.read("log_lines").select("file_path", "line_no", "line")

    def loaded_songplays(self) -> DataFrame:
        return self.read("loaded_songplays")

    def loaded_users(self) -> DataFrame:
        return self.read("loaded_users")

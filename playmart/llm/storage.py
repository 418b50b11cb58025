"""Intermediate tables in the shared folder, where they outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.session import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

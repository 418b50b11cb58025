"""Where jobs keep intermediate and output data.

Jobs that write tables, checkpoints or stream state put them in the shared
folder the cluster names in ``spark.checkpoint.dir``; every executor can reach
it, so lineage cut there survives lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/playmart/{purpose}-{uuid.uuid4().hex}"

"""Session-level settings the jobs read, never set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and lineage cuts all live below it,
    so that they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Used where several branches of one job consume the same expensive
    intermediate (decoded log records): the work runs once, the lineage is
    cut, and a lost executor does not force it to be redone.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)

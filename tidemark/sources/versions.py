"""Folders that are written once: versions of a table and the outputs of micro-batches.

Spark marks a folder with ``_SUCCESS`` when its write job has committed.
Readers of versions trust marked folders only, and a retried batch leaves a
marked folder as it is, so jobs that follow it get no row twice.  Only a driver
lost while finished files are moved into place can leave files to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if the folder does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def write_once(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write ``df`` to ``folder`` unless that is complete already."""
    if not _matching(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)


def publish_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write the rows of one micro-batch; a retry of a finished one changes nothing."""
    write_once(df, f"{path}/batch_id={batch_id}", *partition_by)


def publish_version(df: DataFrame, base: str, version: int, bucket_by: str | None = None,
                    buckets: int = 0) -> None:
    """Write ``df`` as version ``version``, unless that is complete already.

    With ``bucket_by`` the rows are hash-partitioned and sorted by the key
    into ``buckets`` files, so lookups and merges touch one bucket per key.
    """
    out = df
    if bucket_by and buckets:
        out = df.repartition(buckets, bucket_by).sortWithinPartitions(bucket_by)
    write_once(out, f"{base}/version={version}")


def complete_versions(spark: SparkSession, base: str, before: int | None = None) -> list[int]:
    """Numbers of the complete versions (below ``before``), in order."""
    numbers = (int(path.split("/")[-2].split("=")[1]) for path in _matching(spark, f"{base}/version=*/_SUCCESS"))
    return sorted(n for n in numbers if before is None or n < before)


def current_version(spark: SparkSession, base: str) -> int | None:
    """The greatest complete version number."""
    return max(complete_versions(spark, base), default=None)


def read_version(spark: SparkSession, base: str, version: int | None = None) -> DataFrame | None:
    """Rows of one version (the current one by default)."""
    v = current_version(spark, base) if version is None else version
    if v is None:
        return None
    return spark.read.parquet(f"{base}/version={v}")

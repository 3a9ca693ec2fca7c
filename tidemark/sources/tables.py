"""Raw tables of the warehouse, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files, with the batch table's schema.

    New files dropped beside the existing ones arrive as later micro-batches,
    as records appended to a topic would.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A glob lets the file source watch a single-file table as well as a folder of files.
    return reader.parquet(table_path(base_dir, name) + "*")

"""JDBC sources and sinks for the dimension store and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snake_to_camel(name: str) -> str:
    """``sku_name`` → ``skuName``."""
    head, *rest = name.lower().split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              camel_case: bool = False, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Load a query result, read in parallel ranges of ``partition_column`` when given,
    optionally renaming ``snake_case`` columns to ``camelCase``."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return df.toDF(*[snake_to_camel(c) for c in df.columns]) if camel_case else df


def write_jdbc_batch(df: DataFrame, batch_id: int, url: str, table: str, exclude=(),
                     properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append one micro-batch of summary rows, skipping ``exclude`` columns.

    Rows carry their ``batch_id`` so that a retried batch can be recognised
    and replaced by the table's owner; JDBC appends are at-least-once.
    """
    (df.drop(*exclude).withColumn("batch_id", F.lit(batch_id))
     .write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).mode("append").save())


def start_jdbc_sink(stream: DataFrame, checkpoint: str, url: str, table: str, exclude=(),
                    properties: dict | None = None):
    """Write a summary stream to a JDBC table through ``foreachBatch``."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: write_jdbc_batch(df, bid, url, table, exclude, properties))
            .start())

"""Topic sources and sinks: Kafka when its connector is on the classpath, folders otherwise.

A topic record is ``key``/``value`` text.  Folder topics hold Parquet or
JSON files that arrive over time; a streaming file source reads new files
as new offsets, and the file sink's commit log gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                     starting_timestamp_ms: int | None = None) -> DataFrame:
    """Stream a Kafka topic as ``key``/``value`` text with its position metadata.

    ``starting_timestamp_ms`` starts every partition at its first offset at
    or after that time (0 or None keeps ``starting``).
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp_ms:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    else:
        reader = reader.option("startingOffsets", starting)
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.struct(F.col("offset").cast("bigint").alias("offset"), F.col("topic"),
                 F.col("partition").cast("int").alias("partition")).alias("metadata"))


def sql_view(df: DataFrame, name: str, schema: str, time_ms, delay: str = "1 millisecond",
             value: str = "value") -> DataFrame:
    """Declare a JSON topic as a SQL table with a computed event time and watermark.

    ``time_ms`` (SQL text or a Column over the decoded fields) gives epoch ms.
    A zero delay would drop rows whose time equals the watermark in
    stream-stream joins, so the default is one millisecond.
    """
    decoded = df.select(F.from_json(F.col(value), schema).alias("_r")).select("_r.*")
    ms = F.expr(time_ms) if isinstance(time_ms, str) else time_ms
    timed = decoded.withColumn("event_time", F.timestamp_millis(ms))
    if df.isStreaming:
        timed = timed.withWatermark("event_time", delay)
    timed.createOrReplaceTempView(name)
    return timed


def encode_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as topic records: JSON text of all columns (nulls omitted), optional key."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_topic_stream(df: DataFrame, target: str, checkpoint: str, kafka_servers: str | None = None,
                       topic_column: str | None = None):
    """Start writing a stream of ``value`` records to a topic.

    With ``kafka_servers`` the Kafka sink is used (at-least-once); a
    ``topic`` column routes each row.  Otherwise ``target`` is a folder and
    the file sink writes each micro-batch exactly once, one sub-folder per
    topic when ``topic_column`` is given.
    """
    if kafka_servers:
        w = df.writeStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        if not topic_column:
            w = w.option("topic", target)
        return w.option("checkpointLocation", checkpoint).start()
    w = df.writeStream.format("json").option("path", target).option("checkpointLocation", checkpoint)
    if topic_column:
        w = w.partitionBy(topic_column)
    return w.start()


def _framed(line) -> F.Column:
    """A line of text without line breaks; backslashes are doubled, so that ``read_archive`` can tell them apart."""
    for character, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(character), F.lit(written))
    return line


def archive_lines(lines: DataFrame, path: str, checkpoint: str | None = None):
    """Keep raw lines as text, one record per line and one folder per ``ingest_date``.

    Appends only: a finished day's files are never rewritten.  A stream is
    written through the file sink (exactly once), a batch with append mode.
    """
    out = lines.select(_framed(F.col("line")).alias("line"), "ingest_date")
    if lines.isStreaming:
        return (out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
                .partitionBy("ingest_date").trigger(availableNow=True).start())
    out.write.mode("append").partitionBy("ingest_date").text(path)
    return None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines, byte for byte as they came, with their ``ingest_date``."""
    # Between doubled backslashes a single one can only begin a line break.
    parts = F.transform(F.split("value", r"\\\\"), lambda p: F.replace(F.replace(
        p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    rows = spark.read.schema("value string, ingest_date string").text(path)
    return rows.select(F.array_join(parts, "\\").alias("line"), "ingest_date")

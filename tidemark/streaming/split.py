"""Live log split: quarantine, three outputs, and new-visitor correction in arrival order.

The split itself keeps nothing between micro-batches.  Claims to be a new visitor
go to an output of their own; a second query keeps the earliest arrival of each
device in Spark's state store and writes it whenever it changes.  A record counts
as new if it is its device's earliest claim, so a claim that arrived earlier but
is read later corrects the one that held its place, and results do not depend on
how the log is cut into files or in which order they are read.

A finished output folder is never written again, so a retried batch adds nothing,
here or in the jobs that follow the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import applog
from tidemark.sources.versions import publish_batch

# The page topic read by the live summaries: page records with their common fields.
PAGE_LOG_COLUMNS = ["record_id", "mid", "ts", "vc", "ch", "ar", "claimed", "page_id", "last_page_id", "item",
                    "item_type", "during_time"]


def split_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Process one micro-batch of raw app log rows."""
    spark = batch.sparkSession
    # Only bad lines are needed again; without the others far less has to be cached.
    bad = F.when(~F.col("is_record"), F.col("line"))
    decoded = (applog.decode_lines(batch, applog.SPLIT_FIELDS).withColumn("line", bad)
               .withColumnRenamed("shown", "displays").persist())
    try:
        publish_batch(decoded.filter(~F.col("is_record")).select("record_id", "line"),
                         f"{out_dir}/quarantine", batch_id)
        # Operational counters of this batch, from the cached decode.
        publish_batch(applog.stage_counts_of(decoded), f"{out_dir}/counters", batch_id)
        recs = decoded.filter(F.col("is_record")).drop("is_record")
        claims = recs.filter(F.col("claimed") == "1").select("mid", "arrived_at", "record_id")
        publish_batch(claims, f"{out_dir}/claims", batch_id)
        publish_batch(applog.pages(recs).select(*PAGE_LOG_COLUMNS), f"{out_dir}/page_log", batch_id)
        publish_batch(applog.split_records(recs.withColumn("is_new", F.col("claimed"))), f"{out_dir}/split", batch_id,
                      "kind")
    finally:
        decoded.unpersist()


def start_split(raw_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the live split over a stream of raw app log rows."""
    writer = (raw_stream.writeStream
              .foreachBatch(lambda df, bid: split_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_claims(spark: SparkSession, out_dir: str, checkpoint: str, available_now: bool = True):
    """Follow the claims of a split and write each device's earliest one when it is found or changes."""
    schema = spark.read.parquet(f"{out_dir}/claims").schema
    claims = spark.readStream.schema(schema).parquet(f"{out_dir}/claims")
    first = claims.groupBy("mid").agg(F.min(F.struct("arrived_at", "record_id")).alias("first"))
    writer = (first.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: publish_batch(df, f"{out_dir}/first_claims", bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def corrected(spark: SparkSession, rows: DataFrame, out_dir: str, claimed: str = "claimed") -> DataFrame:
    """``rows`` of a split output with ``is_new`` by the earliest claims known now."""
    schema = "mid string, first struct<arrived_at:timestamp,record_id:bigint>"
    first = spark.read.schema(schema).parquet(f"{out_dir}/first_claims").groupBy("mid").agg(F.min("first").alias("first"))
    # One row a record, and known to be so: Spark leaves the join out of jobs that don't use is_new.
    first = first.select("first.record_id").distinct().withColumn("_first", F.lit("1"))
    found = rows.join(first, "record_id", "left")
    is_new = F.when(F.col(claimed) == "1", F.coalesce("_first", F.lit("0"))).otherwise(F.col(claimed))
    return found.withColumn("is_new", is_new).drop("_first")


def read_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """The split outputs written so far, as one tagged table."""
    return corrected(spark, spark.read.parquet(f"{out_dir}/split"), out_dir, "is_new").select(*applog.SPLIT_COLUMNS)

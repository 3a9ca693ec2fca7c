"""Which records an event-time watermark would drop, replayed in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import window_start
from tidemark.settings import SUMMARY_WINDOW_MS


def late_records(recs: DataFrame, delay_ms: int, size_ms: int = SUMMARY_WINDOW_MS,
                 arrival_bucket_ms: int = 1000, buckets_per_span: int = 3600) -> DataFrame:
    """Records whose window had closed when they arrived.

    In arrival order ``(arrived_at, record_id)`` the watermark before a record
    is the greatest ``ts`` of all earlier arrivals minus ``delay_ms``; a record
    is late when the end of its ``size_ms`` window is at or below it.

    The running maximum is a prefix scan over the whole log.  It runs per
    arrival-time bucket (one second by default), then over the bucket maxima of
    each span of buckets (an hour), and then over the span maxima, so that no
    task sees more than one bucket, one span, or a row per hour of the log.
    """
    data = recs.withColumn("_ab", F.floor(F.unix_millis("arrived_at") / F.lit(arrival_bucket_ms)).cast("bigint"))
    w = (Window.partitionBy("_ab").orderBy("arrived_at", "record_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    data = data.withColumn("_inner", F.max("ts").over(w))
    buckets = data.groupBy("_ab").agg(F.max("ts").alias("_bmax"))
    buckets = buckets.withColumn("_span", F.floor(F.col("_ab") / F.lit(buckets_per_span)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    spans = buckets.groupBy("_span").agg(F.max("_bmax").alias("_smax")).select(
        "_span", F.max("_smax").over(before(Window.orderBy("_span"))).alias("_earlier"))
    prior = buckets.join(spans, "_span").select("_ab", F.greatest(
        "_earlier", F.max("_bmax").over(before(Window.partitionBy("_span").orderBy("_ab")))).alias("_prior"))
    seen = data.join(prior, "_ab", "left")
    high = F.greatest(F.col("_inner"), F.col("_prior"))
    mark = (seen.withColumn("watermark", high - F.lit(delay_ms))
            .withColumn("_end", window_start("ts", size_ms) + F.lit(size_ms)))
    return (mark.filter(F.col("watermark").isNotNull() & (F.col("_end") <= F.col("watermark")))
            .select("record_id", "mid", "ts", "arrived_at", "watermark"))

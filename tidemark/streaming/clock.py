"""Moves event time on when a source falls silent, so that its last windows close.

A watermark only follows the rows that arrive.  A clock is a small folder read
beside a source: each row in it is a time up to which the source is known to be
complete.  It passes the watermark and is then dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SEEN = "seen_until_"
_SCHEMA = "event_time timestamp, _tick boolean"


def tick(spark: SparkSession, clock: str, until: datetime) -> None:
    """Declare that no row before ``until`` is still to come."""
    spark.createDataFrame([(until, True)], _SCHEMA).coalesce(1).write.mode("append").parquet(clock)


def watermarked(stream: DataFrame, delay: str, clock: str) -> DataFrame:
    """``stream`` with a watermark on ``event_time`` that also follows the clock in folder ``clock``."""
    ticks = stream.sparkSession.readStream.schema(_SCHEMA).parquet(clock)
    timed = stream.unionByName(ticks, allowMissingColumns=True).withWatermark("event_time", delay)
    # Observing the greatest time also keeps Spark from moving later filters, which would drop the ticks, below here.
    seen = timed.observe(f"{_SEEN}{uuid.uuid4().hex}", F.max(F.unix_millis("event_time")).alias("last"))
    return seen.where(F.col("_tick").isNull()).drop("_tick")


def run_to_end(spark: SparkSession, clock: str, start: Callable, margin: timedelta = timedelta(minutes=1)) -> None:
    """Run a query over all that is there, then once more with the clock moved past its last event.

    ``start`` starts the query with its checkpoint; ``margin`` exceeds its delay and window.
    """
    last = None
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if last is None:
            last = max((int(row["last"]) for p in query.recentProgress for name, row in p.observedMetrics.items()
                        if name.startswith(_SEEN) and row["last"] is not None), default=None)
            if last is None:
                break
            tick(spark, clock, datetime.fromtimestamp(last / 1000, timezone.utc) + margin)


def new_clock(spark: SparkSession, clock: str) -> str:
    """A clock that has not moved yet."""
    tick(spark, clock, datetime(1970, 1, 2, tzinfo=timezone.utc))
    return clock

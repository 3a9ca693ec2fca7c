"""Operational meters per host: gauge, histogram and event rate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import decimal_text_to_double
from tidemark.operators.alerts import HOST, with_host
from tidemark.settings import GAUGE_FIELDS, HISTOGRAM_QUANTILE, HISTOGRAM_SIZE, METER_TICK_MS, METER_WINDOW_S


def gauge_value() -> F.Column:
    """The value a metric reports: the field configured for its name."""
    value = None
    for name, field in GAUGE_FIELDS.items():
        v = decimal_text_to_double(F.try_element_at(F.col("fields"), F.lit(field)))
        value = F.when(F.col("name") == name, v) if value is None else value.when(F.col("name") == name, v)
    return value


def latest_gauge(metrics: DataFrame) -> DataFrame:
    """Rows seen and the latest value per host and metric name.

    Two partial aggregations: per ``(host, name, timestamp)`` the greatest
    value, then per ``(host, name)`` the value at the greatest timestamp.
    """
    per_time = (with_host(metrics).withColumn("_v", gauge_value())
                .groupBy(*HOST, "name", "timestamp")
                .agg(F.count(F.lit(1)).alias("_n"), F.max("_v").alias("_v")))
    return (per_time.groupBy(*HOST, "name")
            .agg(F.sum("_n").cast("bigint").alias("rows_seen"), F.max("timestamp").alias("last_timestamp"),
                 F.max_by("_v", "timestamp").alias("last_value")))


def quantile_of_sorted(values, q: float) -> F.Column:
    """Quantile of an ascending array at 1-based position ``q * (n + 1)``, clamped to the ends."""
    v = F.col(values) if isinstance(values, str) else values
    n = F.size(v)
    p = F.lit(q) * (n + 1)
    lo = F.floor(p).cast("int")
    below = F.element_at(v, F.greatest(lo, F.lit(1)))
    above = F.element_at(v, F.least(lo + 1, n))
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(p < 1, F.element_at(v, 1))
            .when(p >= n, F.element_at(v, n))
            .otherwise(below + (p - lo) * (above - below)))


def reading_histogram(readings: DataFrame, value: str, size: int = HISTOGRAM_SIZE,
                      q: float = HISTOGRAM_QUANTILE) -> DataFrame:
    """Lifetime count plus min, max, mean and quantile of each host's last ``size`` values.

    ``row_number() <= size`` lets Spark keep only the top ``size`` rows per
    host in every task before the shuffle, so the per-host sort is bounded.
    """
    counts = readings.groupBy(*HOST).agg(F.count(F.lit(1)).alias("reading_count"))
    w = Window.partitionBy(*HOST).orderBy(F.col("timestamp").desc(), F.col(value).desc())
    last = readings.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= size)
    stats = (last.groupBy(*HOST)
             .agg(F.min(value).alias("min_used"), F.max(value).alias("max_used"),
                  F.avg(value).alias("mean_used"), F.array_sort(F.collect_list(value)).alias("_vals")))
    return (counts.join(stats, HOST)
            .select(*HOST, "reading_count", "min_used", "max_used", "mean_used",
                    quantile_of_sorted("_vals", q).alias("p75_used")))


# Ticks per block of the rate scan; exp(block / ticks-per-window) must stay finite.
_BLOCK_TICKS = 4096


def meter_rate(metrics: DataFrame, tick_ms: int = METER_TICK_MS, window_s: float = METER_WINDOW_S) -> DataFrame:
    """Events per tick and their exponentially weighted rate per second, per host.

    ``rate_0 = c_0 / s``, ``rate_i = rate_(i-1) + a (c_i / s - rate_(i-1))`` over
    every tick from the host's first, with ``a = 1 - exp(-s / window)``.  The
    closed form ``rate_j = sum_i w_i c_i / s (1 - a)^(k_j - k_i)`` needs rows
    only for ticks with events.  It is evaluated per ``(host, block)`` of
    4096 ticks with exponents relative to the block start, plus a carry from
    the two previous blocks (older blocks weigh less than 1e-290).
    """
    s = tick_ms / 1000.0
    a = 1.0 - math.exp(-s / window_s)
    decay = s / window_s  # -ln(1 - a) per tick
    ticks = (with_host(metrics).withColumn("_k", F.floor(F.col("timestamp") / F.lit(tick_ms)).cast("bigint"))
             .groupBy(*HOST, "_k").agg(F.count(F.lit(1)).alias("event_count")))
    first = ticks.groupBy(*HOST).agg(F.min("_k").alias("_k0"))
    t = (ticks.join(first, HOST)
         .withColumn("_b", F.floor(F.col("_k") / F.lit(_BLOCK_TICKS)).cast("bigint"))
         .withColumn("_off", (F.col("_k") - F.col("_b") * _BLOCK_TICKS).cast("double"))
         .withColumn("_w", F.when(F.col("_k") == F.col("_k0"), F.lit(1.0)).otherwise(F.lit(a)))
         .withColumn("_term", F.col("_w") * F.col("event_count") / F.lit(s) * F.exp(F.col("_off") * decay)))
    wi = (Window.partitionBy(*HOST, "_b").orderBy("_k")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = t.withColumn("_cum", F.sum("_term").over(wi))
    blocks = t.groupBy(*HOST, "_b").agg(F.sum("_term").alias("_total"))
    wb = Window.partitionBy(*HOST).orderBy("_b")
    carry = F.lit(0.0)
    for lag in (1, 2):
        prev_b = F.lag("_b", lag).over(wb)
        prev_t = F.lag("_total", lag).over(wb)
        carry = carry + F.coalesce(prev_t * F.exp(-(F.col("_b") - prev_b).cast("double")
                                                  * (_BLOCK_TICKS * decay)), F.lit(0.0))
    carried = blocks.select(*HOST, "_b", carry.alias("_carry"))
    out = t.join(carried, HOST + ["_b"])
    rate = F.exp(-F.col("_off") * decay) * (F.col("_carry") + F.col("_cum"))
    return out.select(*HOST, (F.col("_k") * F.lit(tick_ms)).alias("tick_start"), "event_count",
                      rate.alias("rate_per_sec"))


def observe_counts(df: DataFrame, name: str, **conditions):
    """Attach row counters to ``df`` without an extra job: total rows plus one count per condition.

    Returns the observed DataFrame and the ``Observation`` whose ``get`` holds
    the counts once an action on that DataFrame has run.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(cond).alias(key) for key, cond in conditions.items()]
    return df.observe(obs, *metrics), obs

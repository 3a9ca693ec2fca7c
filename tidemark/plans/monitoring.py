"""Host alerting and metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank, mentions
from tidemark.functions.times import PATTERNS, TEXT_PATTERN, format_local, parse_local, window_start
from tidemark.operators import alerts, meters
from tidemark.session import materialize
from tidemark.settings import SUMMARY_WINDOW_MS
from tidemark.sources.tables import read_table


def _metrics(spark, base_dir):
    return read_table(spark, base_dir, "host_metrics")


def _horizon(metrics: DataFrame) -> F.Column:
    """Greatest metric time, as a scalar subquery evaluated once by Spark."""
    return metrics.select(F.max("timestamp")).scalar()


def host_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host heartbeats with CPU, memory, swap and load readings."""
    return alerts.heartbeats(_metrics(spark, base_dir))


def outage_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outage alerts for each ten seconds of host silence."""
    m = _metrics(spark, base_dir)
    return alerts.outage_firings(alerts.host_times(alerts.heartbeats(m)), _horizon(m))


def outage_recoveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One recovery per silence that alerted."""
    return alerts.outage_recoveries(alerts.host_times(alerts.heartbeats(_metrics(spark, base_dir))))


def cluster_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When hosts of a cluster were down, how many, and for how long all of them."""
    m = _metrics(spark, base_dir)
    times = materialize(alerts.host_times(alerts.heartbeats(m)).select(*alerts.HOST, "timestamp"), "host-times")
    return alerts.cluster_outages(times, _horizon(m))


def host_last_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known readings per host at every heartbeat time."""
    return alerts.last_readings(alerts.host_times(alerts.heartbeats(_metrics(spark, base_dir))))


def host_outage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outage alerts with last readings plus recoveries."""
    m = _metrics(spark, base_dir)
    return alerts.outage_events(alerts.host_times(alerts.heartbeats(m)), _horizon(m))


def threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics above their first rule's threshold."""
    return alerts.threshold_alerts(_metrics(spark, base_dir), read_table(spark, base_dir, "alert_rules"))


def dynamic_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics above the threshold of the rule version in force at their time."""
    return alerts.dynamic_threshold_alerts(_metrics(spark, base_dir), read_table(spark, base_dir, "alert_rules"))


def alert_rule_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rule per metric name."""
    return alerts.rule_snapshot(read_table(spark, base_dir, "alert_rules"))


def error_log_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service log events at level error."""
    return alerts.error_logs(read_table(spark, base_dir, "service_logs"))


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of all kinds, gathered into incidents per type and host."""
    return alerts.incidents(alerts.all_alerts(threshold_alerts(spark, base_dir), host_outage_alerts(spark, base_dir),
                                              error_log_alerts(spark, base_dir)))


def blank_text_filter(spark: SparkSession, base_dir: str, word: str = "timeout") -> DataFrame:
    """Service log events flagged blank and mentioning ``word``."""
    logs = read_table(spark, base_dir, "service_logs")
    return logs.select("type", "timestamp", "level", "message", is_blank("message").alias("blank"),
                       mentions("message", word).alias(f"mentions_{word}"))


def window_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local text labels of each distinct metric time."""
    ts = _metrics(spark, base_dir).select("timestamp").distinct()
    start = window_start("timestamp", SUMMARY_WINDOW_MS)
    return ts.select("timestamp",
                     format_local("timestamp", TEXT_PATTERN).alias("local_time"),
                     format_local("timestamp", "yyyy-MM-dd HH:mm:ss.SSS").alias("local_ms"),
                     format_local(start, TEXT_PATTERN).alias("window_stt"),
                     format_local(start + F.lit(SUMMARY_WINDOW_MS), TEXT_PATTERN).alias("window_edt"),
                     format_local("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", offset_ms=0).alias("utc_iso"))


def latest_gauge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows seen and latest value per host and metric."""
    return meters.latest_gauge(_metrics(spark, base_dir))


def cpu_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and statistics of each host's last 500 CPU readings."""
    beats = alerts.heartbeats(_metrics(spark, base_dir)).filter(F.col("cpu_used").isNotNull())
    return meters.reading_histogram(beats, "cpu_used")


def metric_meter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per five-second tick and their one-minute weighted rate per host."""
    return meters.meter_rate(_metrics(spark, base_dir))


def time_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metric time in each supported text pattern, and read back from it."""
    times = read_table(spark, base_dir, "host_metrics").select("timestamp").distinct()
    shown = [F.struct(F.lit(p).alias("pattern"), format_local("timestamp", p).alias("formatted")) for p in PATTERNS]
    read = F.coalesce(*(F.when(F.col("pattern") == p, parse_local("formatted", p)) for p in PATTERNS))
    return times.select("timestamp", F.inline(F.array(*shown))).withColumn("parsed_ms", read)

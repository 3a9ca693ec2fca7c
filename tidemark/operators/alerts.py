"""Host alerting: heartbeats, outages, thresholds and error logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import decimal_text_to_double
from tidemark.operators.sequence import carry_forward, running_sums, with_next
from tidemark.settings import HEARTBEAT_FIELDS, OUTAGE_DELAY_MS, OUTAGE_LIMIT

HOST = ["cluster_name", "host_ip"]
READINGS = ["cpu_used", "mem_used", "swap_used", "load5"]
_READING_OF = {"cpu": "cpu_used", "mem": "mem_used", "swap": "swap_used", "load": "load5"}
# Bucket width for per-host sequence steps; a host reports every few seconds.
_HOST_BUCKET_MS = 600_000


def tag(name: str) -> F.Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


def with_host(metrics: DataFrame) -> DataFrame:
    """Metric rows that name their host (both tags present), with host columns."""
    return (metrics.withColumn("cluster_name", tag("cluster_name")).withColumn("host_ip", tag("host_ip"))
            .filter(F.col("cluster_name").isNotNull() & F.col("host_ip").isNotNull()))


def heartbeats(metrics: DataFrame) -> DataFrame:
    """CPU, memory, swap and load metrics as host heartbeats with one reading each.

    A missing or unreadable value still counts as a heartbeat.
    """
    hosts = with_host(metrics).filter(F.col("name").isin(list(HEARTBEAT_FIELDS)))
    cols = []
    for metric, reading in _READING_OF.items():
        value = decimal_text_to_double(F.try_element_at(F.col("fields"), F.lit(HEARTBEAT_FIELDS[metric])))
        cols.append(F.when(F.col("name") == metric, value).alias(reading))
    return hosts.select(*HOST, "timestamp", "name", *cols)


def host_times(beats: DataFrame) -> DataFrame:
    """One row per host and heartbeat time, each reading the greatest non-null value."""
    return beats.groupBy(*HOST, "timestamp").agg(*[F.max(r).alias(r) for r in READINGS])


def _with_next_time(times: DataFrame) -> DataFrame:
    return with_next(times, HOST, "timestamp", ["timestamp"], ["timestamp"], _HOST_BUCKET_MS)


def outage_firings(times: DataFrame, horizon, delay_ms: int = OUTAGE_DELAY_MS,
                   limit: int = OUTAGE_LIMIT) -> DataFrame:
    """Alerts for each ``delay_ms`` a host stays silent, at most ``limit + 1`` per silence.

    For a heartbeat at ``t`` followed by ``u``: ``N = (u - t - 1) div delay``;
    after a host's last heartbeat ``N = (horizon - t) div delay``.  Alert
    ``n`` fires at ``t + n * delay`` for ``n = 1 .. min(limit + 1, N)``.
    """
    seq = _with_next_time(times.select(*HOST, "timestamp"))
    gap = F.when(F.col("next_timestamp").isNotNull(), F.col("next_timestamp") - F.col("timestamp") - 1) \
           .otherwise(horizon - F.col("timestamp"))
    n = F.floor(gap / F.lit(delay_ms)).cast("int")
    return (seq.withColumn("_n", F.least(n, F.lit(limit + 1))).filter(F.col("_n") >= 1)
            .select(*HOST, F.col("timestamp").alias("trigger_time"),
                    F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("alert_no"))
            .withColumn("fired_at", F.col("trigger_time") + F.col("alert_no").cast("bigint") * F.lit(delay_ms)))


def cluster_outages(times: DataFrame, horizon, delay_ms: int = OUTAGE_DELAY_MS) -> DataFrame:
    """Unbroken periods in which at least one host of a cluster was down, with how many were.

    A host is down from ``delay_ms`` after a heartbeat until its next one.
    ``ended_at`` is null while a host is still down at ``horizon``.  During
    ``all_down_ms`` every host that had reported by then was down.

    All hosts may belong to one cluster, so the number of hosts down is summed
    over its changes, time bucket by time bucket.
    """
    cluster = ["cluster_name"]
    down = (_with_next_time(times.select(*HOST, "timestamp"))
            .select(*HOST, (F.col("timestamp") + F.lit(delay_ms)).alias("ts"), F.col("next_timestamp").alias("until"))
            .where(F.col("ts") < F.coalesce("until", horizon + 1)))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    known = times.groupBy(*HOST).agg(F.min("timestamp").alias("ts"))
    changes = (known.select(*cluster, "ts", zero.alias("down"), one.alias("hosts"))
               .unionByName(down.select(*cluster, "ts", one.alias("down"), zero.alias("hosts")))
               .unionByName(down.where("until is not null").select(*cluster, F.col("until").alias("ts"), (-one).alias("down"),
                                                                   zero.alias("hosts")))
               .groupBy(*cluster, "ts").agg(F.sum("down").alias("down"), F.sum("hosts").alias("hosts")))
    states = running_sums(changes, cluster, "ts", ["down", "hosts"], _HOST_BUCKET_MS)
    # A period begins where nothing was down just before.
    begins = (F.col("total_down") > 0) & (F.col("total_down") == F.col("down"))
    states = carry_forward(states.withColumn("started_at", F.when(begins, F.col("ts"))), cluster, "ts", ["started_at"],
                           _HOST_BUCKET_MS)
    states = with_next(states, cluster, "ts", ["ts"], ["ts"], _HOST_BUCKET_MS).where("total_down > 0")
    lasted = F.coalesce("next_ts", horizon) - F.col("ts")
    periods = states.groupBy(*cluster, "started_at").agg(
        F.when(F.count("next_ts") == F.count("*"), F.max("next_ts")).alias("ended_at"),
        F.max("total_down").alias("max_down"),
        F.sum(F.when(F.col("total_down") == F.col("total_hosts"), lasted).otherwise(0)).alias("all_down_ms"))
    hit = (down.join(states.select(*cluster, "ts", "started_at"), [*cluster, "ts"])
           .select(*HOST, "started_at").distinct().groupBy(*cluster, "started_at").agg(F.count("*").alias("hosts_hit")))
    return periods.join(hit, [*cluster, "started_at"]).select(
        *cluster, "started_at", "ended_at", "hosts_hit", "max_down", "all_down_ms")


def outage_recoveries(times: DataFrame, delay_ms: int = OUTAGE_DELAY_MS) -> DataFrame:
    """One recovery per silence longer than ``delay_ms``, at the next heartbeat."""
    seq = _with_next_time(times.select(*HOST, "timestamp"))
    return (seq.filter(F.col("next_timestamp") - F.col("timestamp") > F.lit(delay_ms))
            .select(*HOST, F.col("timestamp").alias("trigger_time"),
                    F.col("next_timestamp").alias("recover_time")))


def last_readings(times: DataFrame) -> DataFrame:
    """Each host's latest non-null readings carried forward to every heartbeat time."""
    return carry_forward(times.select(*HOST, "timestamp", *READINGS), HOST, "timestamp", READINGS,
                         _HOST_BUCKET_MS)


_EVENTS = ("array<struct<alert_no:int,fired_at:bigint,recover:boolean,recover_time:bigint,cpu_used:double,"
           "mem_used:double,swap_used:double,load5:double>>")


def outage_events(times: DataFrame, horizon, delay_ms: int = OUTAGE_DELAY_MS,
                  limit: int = OUTAGE_LIMIT) -> DataFrame:
    """Outage alerts with the host's last readings, plus one recovery event per silence.

    One pass: readings are carried forward and the next heartbeat found on
    the same ``(host, bucket)`` partitioning, then each heartbeat row expands
    into its alerts and, after a long enough silence, its recovery.
    """
    carried = last_readings(times)
    seq = with_next(carried, HOST, "timestamp", ["timestamp"], ["timestamp"], _HOST_BUCKET_MS)
    t, u = F.col("timestamp"), F.col("next_timestamp")
    gap = F.when(u.isNotNull(), u - t - 1).otherwise(horizon - t)
    # The owed count is its own column: the horizon may be a scalar subquery,
    # which may not appear inside the higher-order functions below.
    seq = seq.withColumn("_owed", F.least(F.floor(gap / F.lit(delay_ms)).cast("int"), F.lit(limit + 1)))
    n = F.col("_owed")
    nul = F.lit(None).cast("double")

    def alert(k):
        return F.struct(k.alias("alert_no"), (t + k.cast("bigint") * F.lit(delay_ms)).alias("fired_at"),
                        F.lit(False).alias("recover"), F.lit(None).cast("bigint").alias("recover_time"),
                        *[F.col(c).alias(c) for c in READINGS])

    recovery = F.struct(F.lit(0).alias("alert_no"), u.alias("fired_at"), F.lit(True).alias("recover"),
                        u.alias("recover_time"), *[nul.alias(c) for c in READINGS])
    none = F.array().cast(_EVENTS)
    alerts_of = F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), alert)).otherwise(none)
    events = F.concat(alerts_of, F.when(u - t > F.lit(delay_ms), F.array(recovery)).otherwise(none))
    return (seq.select(*HOST, t.alias("trigger_time"), F.explode(events).alias("_e"))
            .select(F.lit("outage").alias("type"), *HOST, "trigger_time", "_e.alert_no", "_e.fired_at",
                    "_e.recover", "_e.recover_time", *[F.col("_e." + c) for c in READINGS]))


ALERT_COLUMNS = ["type", "timestamp", "rule_id", "value", "threshold", "fields", "tags", "recover",
                 "trigger_time", "recover_time"]


def _threshold_test(joined: DataFrame) -> DataFrame:
    value = decimal_text_to_double(F.col("fields")[F.col("measurement")])
    threshold = decimal_text_to_double("thresholds")
    recover = F.coalesce(F.lower(tag("recover")) == "true", F.lit(False))
    return (joined.withColumn("value", value).withColumn("threshold", threshold)
            .filter(F.col("value") > F.col("threshold"))
            .select(F.col("name").alias("type"), "timestamp", "rule_id", "value", "threshold", "fields", "tags",
                    recover.alias("recover"), F.col("timestamp").alias("trigger_time"),
                    F.when(recover, F.col("timestamp")).alias("recover_time")))


def first_rules(rules: DataFrame) -> DataFrame:
    """The lowest-id rule per metric name."""
    return (rules.groupBy("name")
            .agg(F.min_by(F.struct("id", "measurement", "thresholds"), "id").alias("_r"))
            .select(F.col("name").alias("_rule_name"), F.col("_r.id").alias("rule_id"),
                    "_r.measurement", "_r.thresholds"))


def threshold_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Metrics whose measured field is strictly above their first rule's threshold.

    The rule table is small and fixed, so it is broadcast.
    """
    r = F.broadcast(first_rules(rules))
    joined = metrics.join(r, metrics["name"] == r["_rule_name"]).drop("_rule_name")
    return _threshold_test(joined)


def rule_versions(rules: DataFrame) -> DataFrame:
    """Validity ranges ``[valid_from, valid_to)`` of each rule version per name (epoch µs).

    Versions at one time collapse to the greatest id; a version holds until
    the next one of its name.
    """
    at = rules.withColumn("_from", F.unix_micros("updated_at"))
    one = (at.groupBy("name", "_from")
           .agg(F.max_by(F.struct("id", "measurement", "thresholds"), "id").alias("_r")))
    w = Window.partitionBy("name").orderBy("_from")
    return one.select(F.col("name").alias("_rule_name"), F.col("_from").alias("valid_from"),
                      F.lead("_from").over(w).alias("valid_to"), F.col("_r.id").alias("rule_id"),
                      "_r.measurement", "_r.thresholds")


def dynamic_threshold_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """The threshold test against the rule version in force at each metric's time.

    An as-of join: an equi-join on the name with a range condition against
    the (small, broadcast) table of rule validity ranges.
    """
    v = F.broadcast(rule_versions(rules))
    at = metrics["timestamp"] * 1000
    cond = ((metrics["name"] == v["_rule_name"]) & (at >= v["valid_from"])
            & (v["valid_to"].isNull() | (at < v["valid_to"])))
    return _threshold_test(metrics.join(v, cond).drop("_rule_name", "valid_from", "valid_to"))


def rule_snapshot(rules: DataFrame) -> DataFrame:
    """The current rule per name: greatest ``(updated_at, id)``."""
    return (rules.groupBy("name")
            .agg(F.max_by(F.struct("id", "measurement", "thresholds", "updated_at"),
                          F.struct("updated_at", "id")).alias("_r"))
            .select("name", "_r.id", "_r.measurement", "_r.thresholds", "_r.updated_at"))


def error_logs(logs: DataFrame) -> DataFrame:
    """Service log events whose level is exactly ``error``."""
    return logs.filter(F.col("level") == "error").select("type", "timestamp", "level", "message", "tags")


INCIDENT_KEYS = ["type", *HOST]
INCIDENT_GAP_MS = 60_000
_INCIDENT_BUCKET_MS = 3_600_000


def all_alerts(thresholds: DataFrame, outages: DataFrame, errors: DataFrame) -> DataFrame:
    """Threshold, outage and error-log alerts as one feed: type, host and time ``at``.

    Recoveries and alerts that do not name their host are left out.
    """
    parts = [(thresholds.filter(~F.col("recover")), F.col("type"), "trigger_time"),
             (errors, F.lit("error"), "timestamp")]
    tagged = [df.select(kind.alias("type"), tag("cluster_name").alias("cluster_name"), tag("host_ip").alias("host_ip"),
                        F.col(at).alias("at")) for df, kind, at in parts]
    outage = outages.filter(~F.col("recover")).select(F.lit("outage").alias("type"), *HOST, F.col("fired_at").alias("at"))
    return (tagged[0].unionByName(tagged[1]).unionByName(outage)
            .filter(F.col("cluster_name").isNotNull() & F.col("host_ip").isNotNull()))


def _joined(rows: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Join stretches of time of equal ``keys`` that lie at most ``gap_ms`` apart."""
    w = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = rows.withColumn("_new", F.when(F.col("started_at") - before <= gap_ms, 0).otherwise(1))
    numbered = first.withColumn("_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_no").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                              F.sum("alert_ct").alias("alert_ct")).drop("_no")


def incidents(alerts: DataFrame, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """Alerts of one type and host that follow each other within ``gap_ms``, as one incident each.

    First within hours, where a busy host's alerts spread over as many tasks, then
    across their borders; the second step sees no more than the incidents found.
    """
    counted = alerts.groupBy(*INCIDENT_KEYS, F.col("at").alias("started_at")).agg(F.count("*").alias("alert_ct"))
    hour = F.floor(F.col("started_at") / _INCIDENT_BUCKET_MS).alias("_hour")
    return merge_incidents(_joined(counted.select("*", F.col("started_at").alias("ended_at"), hour),
                                   [*INCIDENT_KEYS, "_hour"], gap_ms).drop("_hour"), gap_ms)


def merge_incidents(found: DataFrame, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """Incidents from parts of them, in any order; a late part may join two into one."""
    return _joined(found, INCIDENT_KEYS, gap_ms).select(*INCIDENT_KEYS, "started_at", "ended_at", "alert_ct")

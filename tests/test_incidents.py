"""Incidents: alerts grouped by gaps, in any order of arrival."""

from __future__ import annotations

import random
from collections import defaultdict

from compare import assert_same
from tidemark.operators import alerts
from tidemark.plans import monitoring
from tidemark.streaming import jobs

ALERT = "type string, cluster_name string, host_ip string, at bigint"


def grouped(rows, gap=60_000):
    times = defaultdict(list)
    for *key, at in rows:
        times[tuple(key)].append(at)
    for key, ats in times.items():
        start = last = count = None
        for at in sorted(ats):
            if last is not None and at - last <= gap:
                last, count = at, count + 1
                continue
            if last is not None:
                yield (*key, start, last, count)
            start, last, count = at, at, 1
        yield (*key, start, last, count)


def test_incidents_of_the_tables(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rows = []
    for r in monitoring.threshold_alerts(spark, base).collect() + monitoring.error_log_alerts(spark, base).collect():
        host = r.tags.get("cluster_name"), r.tags.get("host_ip")
        if None not in host and not getattr(r, "recover", False):
            rows.append(("error", *host, r.timestamp) if "level" in r.__fields__ else (r.type, *host, r.trigger_time))
    rows += [("outage", r.cluster_name, r.host_ip, r.fired_at)
             for r in monitoring.host_outage_alerts(spark, base).collect() if not r.recover]
    want = list(grouped(rows))
    assert len({w[0] for w in want}) > 2
    assert_same(monitoring.alert_incidents(spark, base).collect(), want)


def made_up_alerts():
    rng = random.Random(1)
    rows = [("cpu", "c", f"h{rng.randrange(3)}", 3_600_000 + rng.randrange(200) * 20_000) for _ in range(150)]
    # A gap of exactly a minute across the hour continues an incident, a millisecond more begins another.
    return rows + [("mem", "c", "h", t) for t in (3_590_000, 3_650_000, 3_650_000, 3_710_001)]


def test_gaps(spark):
    rows = made_up_alerts()
    got = alerts.incidents(spark.createDataFrame(rows, ALERT)).collect()
    assert_same(got, list(grouped(rows)))
    assert sorted(tuple(r)[3:] for r in got if r.type == "mem") == [(3_590_000, 3_650_000, 3), (3_710_001, 3_710_001, 1)]


def test_late_alerts_join_incidents(spark, tmp_path):
    rows = made_up_alerts()
    random.Random(2).shuffle(rows)
    store, feed = jobs.incident_store(spark, str(tmp_path / "incidents")), str(tmp_path / "alerts")
    for batch_id in range(4):
        part = spark.createDataFrame(rows[batch_id::4], ALERT)
        for _ in range(1 + batch_id % 2):  # a retried batch counts once
            jobs.gather_incidents(part, batch_id, store, feed)
    assert_same(store.read().drop("bucket", "bucket_version").collect(), list(grouped(rows)))
    assert spark.read.parquet(feed).count() == len(rows)


def test_live_incidents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    live, batch = ({tuple(r) for r in df.collect() if r.type != "outage"}
                   for df in (jobs.alert_incident_stream(spark, base), monitoring.alert_incidents(spark, base)))
    assert live == batch

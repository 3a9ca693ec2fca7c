"""Alerting and meter jobs against the models, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import models as M
from compare import assert_same
from tidemark.operators import alerts, meters
from tidemark.plans import monitoring as MO

METRIC = "name string, timestamp long, fields map<string,string>, tags map<string,string>"
RULE = "id int, name string, measurement string, thresholds string, updated_at timestamp"
HOST = {"cluster_name": "c1", "host_ip": "10.0.0.1"}


@pytest.fixture(scope="module")
def sf(data_dir):
    # The sf0.1 tables hold several hosts and real outages.
    return f"{data_dir}/sf0.1"


@pytest.mark.parametrize("name,model", [
    ("host_heartbeats", M.heartbeats),
    ("outage_firings", M.outage_firings),
    ("outage_recoveries", M.outage_recoveries),
    ("host_last_readings", M.host_last_readings),
    ("host_outage_alerts", M.host_outage_alerts),
    ("latest_gauge", M.latest_gauge),
    ("cpu_histogram", M.cpu_histogram),
    ("metric_meter_rate", M.metric_meter_rate),
])
def test_against_model(spark, sf, name, model):
    assert_same(getattr(MO, name)(spark, sf).collect(), model(sf))


@pytest.mark.parametrize("name,model", [("threshold_alerts", M.threshold_alerts),
                                        ("dynamic_threshold_alerts", M.dynamic_threshold_alerts)])
def test_thresholds_against_model(spark, sf, name, model):
    cols = ["type", "timestamp", "rule_id", "value", "threshold", "trigger_time", "recover", "recover_time"]
    assert_same(getattr(MO, name)(spark, sf).select(*cols).collect(), model(sf))


def _beats(spark, times, name="cpu", value="50"):
    rows = [(name, t, {"usedPercent": value}, HOST) for t in times]
    return alerts.host_times(alerts.heartbeats(spark.createDataFrame(rows, METRIC)))


def test_outage_edges(spark):
    quiet = _beats(spark, [0, 10_000])
    assert alerts.outage_firings(quiet, F.lit(10_000)).count() == 0
    assert alerts.outage_recoveries(quiet).count() == 0
    gap = _beats(spark, [0, 35_000])
    fired = sorted(r.fired_at for r in alerts.outage_firings(gap, F.lit(35_000)).collect())
    assert fired == [10_000, 20_000, 30_000]
    assert [(r.trigger_time, r.recover_time) for r in alerts.outage_recoveries(gap).collect()] == [(0, 35_000)]
    long_gap = _beats(spark, [0, 1_000_000])
    assert alerts.outage_firings(long_gap, F.lit(1_000_000)).count() == 61


def test_unreadable_values_still_beat(spark):
    rows = [("cpu", 0, {"usedPercent": "NaN"}, HOST), ("cpu", 1, {"usedPercent": " 91.5"}, HOST),
            ("mem", 2, {}, HOST), ("disk", 3, {"usedPercent": "1"}, HOST),
            ("cpu", 4, {"usedPercent": "1"}, {"cluster_name": "c1"})]
    beats = alerts.heartbeats(spark.createDataFrame(rows, METRIC)).orderBy("timestamp").collect()
    assert [(r.timestamp, r.cpu_used, r.mem_used) for r in beats] == [(0, None, None), (1, 91.5, None), (2, None, None)]


def test_threshold_edges(spark):
    at = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)
    rules = spark.createDataFrame([(1, "cpu", "usedPercent", " 80 ", at), (2, "cpu", "usedPercent", "10", at)], RULE)
    rows = [("cpu", 1, {"usedPercent": v}, {**HOST, "recover": "TRUE"}) for v in ["80", "80.01", "NaN", "x"]]
    rows.append(("cpu", 2, {}, HOST))
    out = alerts.threshold_alerts(spark.createDataFrame(rows, METRIC), rules).collect()
    assert [(r.value, r.rule_id, r.recover, r.recover_time) for r in out] == [(80.01, 1, True, 1)]


def test_rule_versions_apply_to_later_metrics(spark):
    t1 = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)
    t2 = t1 + dt.timedelta(hours=1)
    rules = spark.createDataFrame([(1, "cpu", "usedPercent", "80", t1), (5, "cpu", "usedPercent", "40", t2),
                                   (3, "cpu", "usedPercent", "60", t2)], RULE)
    ms1, ms2 = int(t1.timestamp() * 1000), int(t2.timestamp() * 1000)
    rows = [("cpu", ms1 - 1, {"usedPercent": "99"}, HOST), ("cpu", ms1, {"usedPercent": "50"}, HOST),
            ("cpu", ms2, {"usedPercent": "50"}, HOST), ("cpu", ms2 + 5, {"usedPercent": "90"}, HOST)]
    out = alerts.dynamic_threshold_alerts(spark.createDataFrame(rows, METRIC), rules).collect()
    assert sorted((r.timestamp - ms1, r.rule_id) for r in out) == [(ms2 - ms1, 5), (ms2 - ms1 + 5, 5)]


def test_p75_interpolates(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],)], "v array<double>")
    assert df.select(meters.quantile_of_sorted("v", 0.75)).first()[0] == pytest.approx(3.75)


def test_meter_rate_over_gaps(spark):
    # Events in ticks 0, 1 and 40 (a long silence), and one far beyond a block of ticks.
    times = [0, 100, 5_000, 200_000, 200_001, 5_000 * 9000]
    rows = [("cpu", t, {}, HOST) for t in times]
    got = {r.tick_start: r.rate_per_sec for r in meters.meter_rate(spark.createDataFrame(rows, METRIC)).collect()}
    a = 1 - math.exp(-5 / 60)
    counts = {0: 2, 1: 1, 40: 2, 9000: 1}
    rate, expected = None, {}
    for k in range(0, 9001):
        c = counts.get(k, 0)
        rate = c / 5 if rate is None else rate + a * (c / 5 - rate)
        if c:
            expected[k * 5_000] = rate
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_error_level_is_exact(spark):
    logs = spark.createDataFrame([("app", 1, lvl, "m", {}) for lvl in ["error", "ERROR", " error", None]],
                                 "type string, timestamp long, level string, message string, tags map<string,string>")
    assert [r.level for r in alerts.error_logs(logs).collect()] == ["error"]


def test_decode_and_encode_events(spark):
    from tidemark.functions.events import decode_events, encode_events
    # Made-up metric and shop records, one with a quoted number and one malformed.
    lines = spark.createDataFrame([('{"name":"cpu","timestamp":"5","fields":{"usedPercent":"1"},"tags":{}}',),
                                   ("{bad",)], "value string")
    (m,) = decode_events(lines, "metric").collect()
    assert (m.name, m.timestamp, m.fields) == ("cpu", 5, {"usedPercent": "1"})
    shop = decode_events(spark.createDataFrame([('{"id":3}',)], "value string"), "shop").first()
    assert (shop.id, shop.status, shop.name) == (3, 0, None)
    assert encode_events(spark.createDataFrame([(1, None)], "a long, b string")).first().value == b'{"a":1}'


def test_text_filter_and_times(spark):
    from tidemark.operators.columns import filter_text, format_times, parse_times
    df = spark.createDataFrame([(" \t",), ("a timeout",), (None,), ("ok",)], "m string")
    assert filter_text(df, "m", blank=True).count() == 2
    assert [r.m for r in filter_text(df, "m", contains="timeout").collect()] == ["a timeout"]
    t = spark.createDataFrame([(1781712000000, "20260618000000")], "ms long, txt string")
    row = parse_times(format_times(t, "ms"), "txt", "yyyyMMddHHmmss").first()
    assert row.ms_text == "2026-06-18 00:00:00" and row.txt_ms == 1781712000000 and row.txt_ms_valid


def test_times_are_cut_out_of_their_text(spark):
    """Parts of a time are taken from their places; what isn't wholly a real time of the pattern is null."""
    from tidemark.functions.times import PATTERNS, format_local, parse_local
    day, minute, second, ms = 1781712000000, 1781758980000, 1781759022000, 1781759022345
    right = dict(zip(PATTERNS, [day, day, second, minute, second, second, ms, ms, second]))
    times = spark.createDataFrame([(ms,), (None,)], "ms long").select(
        *(format_local("ms", p).alias(str(i)) for i, p in enumerate(PATTERNS)))
    parsed = times.select(*(parse_local(f"`{i}`", p).alias(p.replace(".", "_")) for i, p in enumerate(PATTERNS)))
    assert [list(row) for row in parsed.collect()] == [list(right.values()), [None] * len(PATTERNS)]
    assert "regexp_replace" not in parsed._jdf.queryExecution().toString()
    odd = ["", " ", "2026-06-18", "2026-02-30 10:00:00", "2026-06-18 24:00:00", "2026-06-18 10:00:0x",
           "x2026-06-18 10:00:00", "2026-06-18 10:00:00\n", "2026/06/18 10:00:00", "20260618100000", "ab-cd"]
    rows = spark.createDataFrame([(text,) for text in odd], "t string").select(parse_local("t").alias("ms"))
    assert [row.ms for row in rows.collect()] == [None] * len(odd)
    assert rows.where("ms is not null").count() == 0


def test_observed_counters(spark):
    observed, obs = meters.observe_counts(spark.range(10), "ids", even=F.col("id") % 2 == 0)
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 10, "even": 5}

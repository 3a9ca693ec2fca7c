"""Live jobs: arrival-order correction, restart without loss or repeats, plan checks."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import models as M
from pyspark.sql import functions as F

from compare import as_bag, assert_same
from tidemark.operators import applog
from tidemark.plans import clickstream as C
from tidemark.plans import monitoring
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs, split

RAW = "record_id long, log_partition int, log_offset long, arrived_at timestamp, line string"


def _arrival_model(base):
    recs = sorted(M.records(base), key=lambda r: (r["arrived_at"], r["record_id"]))
    claimed = set()
    out = {}
    for r in recs:
        is_new = r["claimed"]
        if r["claimed"] == "1":
            is_new = "0" if r["mid"] in claimed else "1"
            claimed.add(r["mid"])
        out[r["record_id"]] = is_new
    return out


def test_split_stream_follows_arrival_order(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = jobs.app_log_split_stream(spark, base).collect()
    expected_flags = _arrival_model(base)
    expected = [(k, rid, pos, mid, expected_flags[rid], *rest) for k, rid, pos, mid, _, *rest in M.app_log_split(base)]
    assert_same(got, expected)


def test_log_fields_are_read_in_one_walk(spark):
    # Made-up log line; a look-up by path for each field takes most of the time of the split.
    raw = spark.createDataFrame([(1, '{"common": {"mid": "d"}, "ts": 5}')], "record_id long, line string")
    decoded = applog.decode_lines(raw)
    assert "$.common" not in decoded._jdf.queryExecution().optimizedPlan().toString()
    assert decoded.select("is_record", "mid", "ts", "vc", "has_start").collect() == [(True, "d", 5, None, False)]


def test_new_visitors_are_joined_only_where_used(spark, tmp_path):
    pages = spark.createDataFrame([(1, "d", "1"), (2, "d", "1"), (3, "e", "0")],
                                  "record_id long, mid string, claimed string")
    pages.filter("record_id = 1").selectExpr(
        "mid", "struct(timestamp'2026-06-17' AS arrived_at, record_id) AS first").write.parquet(
            str(tmp_path / "first_claims"))
    rows = split.corrected(spark, pages, str(tmp_path))
    assert "Join" not in rows.select("mid")._jdf.queryExecution().optimizedPlan().toString()
    assert_same(rows.select("record_id", "is_new").collect(), [(1, "1"), (2, "0"), (3, "0")])


def test_split_restart_and_retry(spark, tmp_path):
    # Made-up log lines arriving in two files, with one device claiming twice.
    src = tmp_path / "app_log.parquet"
    at = dt.datetime(2026, 6, 17, 15, 30)

    def line(mid, ts, new):
        return json.dumps({"common": {"mid": mid, "is_new": new}, "page": {"page_id": "home"}, "ts": ts})

    first = spark.createDataFrame([(1, 0, 0, at, line("d", 5, "1")), (2, 0, 1, at, "not json")], RAW)
    first.coalesce(1).write.mode("append").parquet(str(src))
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    base = str(tmp_path)

    def run():
        split.start_split(stream_table(spark, base, "app_log"), out, ckpt).awaitTermination()
        split.start_claims(spark, out, f"{ckpt}-claims").awaitTermination()

    run()
    second = spark.createDataFrame([(3, 0, 2, at, line("d", 1, "1"))], RAW)
    second.coalesce(1).write.mode("append").parquet(str(src))
    run()
    run()  # nothing new: a restart must not repeat rows
    rows = split.read_split(spark, out).collect()
    assert sorted((r.record_id, r.is_new) for r in rows) == [(1, "1"), (3, "0")]
    # A job that follows the page output gets each row once, also when a finished batch is retried.
    follow = str(tmp_path / "followed")

    def follow_pages():
        pages = jobs._page_stream(spark, out).select("record_id")
        jobs._run(jobs._to_folder(pages, follow, f"{follow}-state"))
        return sorted(r.record_id for r in spark.read.parquet(follow).collect())

    assert follow_pages() == [1, 3]
    split.split_batch(first, 0, out)
    assert follow_pages() == [1, 3]
    assert split.read_split(spark, out).count() == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    counters = spark.read.parquet(f"{out}/counters").groupBy("stage").sum("row_count").collect()
    assert {r[0]: r[1] for r in counters} == {"lines": 3, "bad": 1, "start": 0, "page": 2, "display": 0}


def test_new_visitors_do_not_depend_on_files(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/app_log.parquet")
    flags = _arrival_model(f"{data_dir}/sf0.001")
    middle = raw.agg(F.percentile("record_id", 0.5)).first()[0]
    for part in (F.col("record_id") > middle, F.col("record_id") <= middle):  # later arrivals first
        raw.filter(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "app_log.parquet"))
    rows = jobs.app_log_split_stream(spark, str(tmp_path)).collect()
    assert {(r.record_id, r.is_new) for r in rows} == {(i, new) for i, new in flags.items()}


def test_waiting_log_files_are_split_together(spark, tmp_path):
    """Files that wait share one micro-batch, so that all cores parse them and each output is written once."""
    line = F.format_string('{"common": {"mid": "m%d", "is_new": "1"}, "page": {"page_id": "home"}, "ts": %d}', "id", "id")
    raw = spark.range(0, 60, 1, 6).select(F.col("id").alias("record_id"), F.lit(0).alias("log_partition"), F.col("id").alias(
        "log_offset"), F.timestamp_seconds("id").alias("arrived_at"), line.alias("line"))  # made-up lines in six files
    raw.write.parquet(str(tmp_path / "app_log.parquet"))
    out = jobs._split(spark, str(tmp_path), str(tmp_path / "run"))
    pages = spark.read.parquet(f"{out}/page_log")
    assert pages.count() == 60
    assert pages.select("batch_id").distinct().count() == 1


def test_live_keywords_are_batch_keywords(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    batch = C.keyword_summary(spark, base)
    assert_same(jobs.keyword_summary_stream(spark, base).select(*batch.columns).collect(), batch.collect())


def test_live_visitor_measures(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    measures = ["pv_ct", "sv_ct", "dur_sum"]

    def windows(summary):  # over all visitors: new ones are told by arrival in the live job, by time in the other
        return as_bag(summary.groupBy("stt").agg(*[F.sum(m).alias(m) for m in measures]).collect())

    assert windows(jobs.visitor_summary_stream(spark, base)) == windows(C.visitor_summary(spark, base))


@pytest.mark.parametrize("live,batch", [("first_rule_alert_stream", monitoring.threshold_alerts),
                                        ("error_log_alert_stream", monitoring.error_log_alerts)])
def test_live_alerts_match_batch(spark, data_dir, live, batch):
    base = f"{data_dir}/sf0.01"
    want = batch(spark, base).collect()
    assert want
    assert_same(getattr(jobs, live)(spark, base).collect(), want)


def test_live_visits_match_batch(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    live = jobs.unique_visit_stream(spark, base).select("mid", "visit_date", "record_id")
    batch = C.daily_unique_visits(spark, base).select("mid", "visit_date", "record_id")
    assert_same(live.collect(), batch.collect())


def test_live_province_and_payments_match_batch(spark, data_dir):
    from tidemark.plans import warehouse
    base = f"{data_dir}/sf0.01"
    assert_same(jobs.province_summary_stream(spark, base).collect(), warehouse.province_summary(spark, base).collect())
    paid = jobs.payment_wide_stream(spark, base)
    assert paid.count() == warehouse.payment_wide(spark, base).count()


def test_live_outages_are_batch_outages(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    cols = ["type", "cluster_name", "host_ip", "trigger_time", "alert_no", "fired_at", "recover", "recover_time",
            "cpu_used", "mem_used", "swap_used", "load5"]
    live = as_bag(jobs.outage_alert_stream(spark, base).select(*cols).collect())
    batch = as_bag(monitoring.host_outage_alerts(spark, base).select(*cols).collect())
    assert live and not live - batch
    # Only alerts after each host's last heartbeat stay unfired: the watermark never passes them.
    last = {}
    for row in batch:
        last[row[1:3]] = max(last.get(row[1:3], 0), row[3])
    assert all(row[3] == last[row[1:3]] for row in batch - live)


def test_live_products_are_batch_products(spark, data_dir):
    from tidemark.plans import warehouse
    base = f"{data_dir}/sf0.01"
    assert_same(jobs.product_summary_stream(spark, base).collect(), warehouse.product_summary(spark, base).collect())


def test_live_join_with_changing_users(spark, data_dir):
    from tidemark.plans import warehouse
    base = f"{data_dir}/sf0.01"
    readable = warehouse.order_time_parts(spark, base).filter("create_ts IS NOT NULL").select("id")
    want = warehouse.dim_join_changing(spark, base).join(readable, "id").select("id", "user_gender").collect()
    assert len({r.user_gender for r in want}) > 2
    assert_same(jobs.dim_join_changing_stream(spark, base).collect(), want)

"""Sinks and sources: archive, topic folders, versions, live routing replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same
from tidemark.plans import changes as CH
from tidemark.plans import clickstream
from tidemark.sources import jdbc, topics, versions
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs, routing


def test_archive_appends_per_day(spark, tmp_path):
    lines = spark.createDataFrame([("a", "2026-06-17"), ("", "2026-06-18"), ("b ", "2026-06-18")],
                                  "line string, ingest_date string")
    path = str(tmp_path / "archive")
    topics.archive_lines(lines, path)
    topics.archive_lines(lines.filter(F.col("ingest_date") == "2026-06-18"), path)
    got = spark.read.text(path).groupBy("ingest_date").count().orderBy("ingest_date").collect()
    assert [(str(r.ingest_date), r["count"]) for r in got] == [("2026-06-17", 1), ("2026-06-18", 4)]
    assert sorted(r.value for r in spark.read.text(f"{path}/ingest_date=2026-06-17").collect()) == ["a"]


def test_archive_keeps_every_byte(spark, data_dir, tmp_path):
    odd = ["two\nlines", "a\\n", "\\\n\r\\", "", "\\", "\\\\n", "tab\t é\u2028x"]
    topics.archive_lines(spark.createDataFrame([(t, "2026-06-17") for t in odd], "line string, ingest_date string"),
                         str(tmp_path / "archive"))
    got = topics.read_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted(r.line for r in got) == sorted(odd) and {r.ingest_date for r in got} == {"2026-06-17"}
    base = f"{data_dir}/sf0.01"
    batch = clickstream.raw_log_archive(spark, base).select("line", "ingest_date")
    assert_same(jobs.raw_log_archive_stream(spark, base).collect(), batch.collect())


def test_topic_folder_sink_routes_by_topic(spark, tmp_path, data_dir):
    src = str(tmp_path / "src")
    spark.createDataFrame([("t1", "x"), ("t2", "y")], "topic string, value string").write.parquet(src)
    stream = spark.readStream.schema("topic string, value string").parquet(src)
    q = topics.write_topic_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"), topic_column="topic")
    q.processAllAvailable()
    q.stop()
    got = spark.read.json(str(tmp_path / "out")).collect()
    assert sorted((r.topic, r.value) for r in got) == [("t1", "x"), ("t2", "y")]


def test_encode_records_omits_nulls(spark):
    df = spark.createDataFrame([(1, None, "é")], "a long, b string, c string")
    assert topics.encode_records(df, "a").first().value == '{"a":1,"c":"é"}'


def test_sql_view_declares_event_time(spark):
    df = spark.createDataFrame([('{"w":"x","ts":1000}',)], "value string")
    topics.sql_view(df, "words_view", "w string, ts long", "ts")
    assert spark.sql("SELECT w, unix_millis(event_time) AS t FROM words_view").first() == ("x", 1000)


def test_versions_publish_and_read(spark, tmp_path):
    base = str(tmp_path / "dim")
    assert versions.read_version(spark, base) is None
    versions.publish_version(spark.createDataFrame([("1",)], "id string"), base, 0)
    versions.publish_version(spark.createDataFrame([("1",), ("2",)], "id string"), base, 3, "id", 2)
    assert versions.current_version(spark, base) == 3
    assert versions.read_version(spark, base).count() == 2
    # A version without its mark was never finished: readers pass over it and a retry replaces it.
    unfinished = spark.createDataFrame([("9",)], "id string")
    unfinished.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/version=4")
    assert versions.current_version(spark, base) == 3
    versions.publish_version(spark.createDataFrame([("5",)], "id string"), base, 4)
    assert [r.id for r in versions.read_version(spark, base).collect()] == ["5"]


def test_live_routing_matches_batch_and_replays(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    facts = jobs.routed_fact_topics_stream(spark, base)
    assert_same(facts.collect(), CH.routed_fact_topics(spark, base).collect())
    out = str(tmp_path / "route")
    batch = spark.read.parquet(f"{base}/db_changes.parquet")
    rules = spark.read.parquet(f"{base}/table_routes.parquet")
    routing.seed_store(spark.read.parquet(f"{base}/dim_rows.parquet"), out)
    routing.route_batch(batch, 0, rules, out)
    first = routing.read_store(spark, out).collect()
    routing.route_batch(batch, 0, rules, out)
    assert_same(routing.read_store(spark, out).collect(), first)
    assert routing.read_facts(spark, out).count() == facts.count()
    assert_same(first, CH.dim_store_refresh(spark, base).collect())


def test_live_thresholds_match_batch(spark, data_dir):
    from tidemark.plans import monitoring
    base = f"{data_dir}/sf0.01"
    assert_same(jobs.threshold_alert_stream(spark, base).collect(),
                monitoring.dynamic_threshold_alerts(spark, base).collect())


def test_camel_case_names():
    assert jdbc.snake_to_camel("CATEGORY3_ID") == "category3Id"
    assert jdbc.snake_to_camel("sku_name") == "skuName"


def test_empty_poll_keeps_rules(spark, tmp_path):
    at = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)
    schema = "id int, name string, measurement string, thresholds string, updated_at timestamp"
    base = str(tmp_path / "rules")
    first = spark.createDataFrame([(1, "cpu", "usedPercent", "80", at)], schema)
    assert jobs.poll_rules(spark, first, base, 0).count() == 1
    empty = spark.createDataFrame([], schema)
    assert [r.id for r in jobs.poll_rules(spark, empty, base, 1).collect()] == [1]
    newer = spark.createDataFrame([(2, "mem", "usedPercent", "85", at)], schema)
    assert sorted(r.id for r in jobs.poll_rules(spark, newer, base, 2).collect()) == [1, 2]
    # A retried batch 1 sees the rules as they were after batch 0.
    assert [r.id for r in jobs.poll_rules(spark, empty, base, 1).collect()] == [1]


def test_redelivered_changes_route_once(spark, tmp_path):
    # Made-up change records: record 1 is delivered again in a later file.
    at = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)
    schema = "change_id long, topic string, op string, before string, after string, captured_at timestamp"
    rules = spark.createDataFrame([("o", "insert", "kafka", "dwd_o", "id", None, None, at)],
                                  "source_table string, operate_type string, sink_type string, sink_table string, "
                                  "sink_columns string, sink_pk string, sink_extend string, updated_at timestamp")
    src = tmp_path / "db_changes.parquet"
    first = spark.createDataFrame([(1, "s.d.o", "CREATE", None, '{"id":1}', at)], schema)
    first.write.mode("append").parquet(str(src))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")

    routing.seed_store(spark.createDataFrame([], "dim_table string, id string, attrs map<string,string>"), out)

    def run():
        routing.start_routing(stream_table(spark, str(tmp_path), "db_changes"), lambda: rules, out, ckpt) \
            .awaitTermination()

    run()
    again = spark.createDataFrame([(1, "s.d.o", "CREATE", None, '{"id":1}', at),
                                   (2, "s.d.o", "CREATE", None, '{"id":2}', at)], schema)
    again.write.mode("append").parquet(str(src))
    run()
    assert sorted(r.change_id for r in routing.read_facts(spark, out).collect()) == [1, 2]

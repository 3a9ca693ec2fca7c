"""Odd inputs whose exact handling is easy to lose."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.functions.jsonvalues import exact_text_map, json_integer, parse_json_object
from tidemark.functions.numbers import decimal_text_to_double
from tidemark.functions.times import PATTERNS, format_local, parse_local
from tidemark.operators import alerts, applog, lateness
from tidemark.streaming import routing


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column).collect()]


def test_a_record_is_the_whole_line(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}{"b":2}', '{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}',
             '{"a":1},2', '[{"a":1}]', '{"a":', "", None]
    assert values(spark, texts, parse_json_object("t").isNotNull()) == [True, True] + [False] * 10


def test_no_text_after_numbers_and_times(spark):
    assert values(spark, ["91.5", " 91.5 ", "91.5\n"], decimal_text_to_double("t")) == [91.5, 91.5, None]
    quoted = json_integer(parse_json_object("t"), "$.n")
    assert values(spark, ['{"n":"12"}', '{"n":"12\\n"}'], quoted) == [12, None]
    assert values(spark, ["1970-01-01 08:00:01", "1970-01-01 08:00:01\n"], parse_local("t")) == [1000, None]


def test_numbers_as_written(spark):
    got = values(spark, ['{"o":{"price":1.10},"price":2.50,"zero":-0,"n":10000000.00}'], exact_text_map("t"))[0]
    assert (got["price"], got["zero"], got["n"]) == ("2.50", "-0", "10000000.00")
    same = ['{"o":{"price":1.1},"price":1.10}', '{"o":[{"x":["}",{"price":1.1}]}],"t":"{\\"price\\":1.1","price":1.10}']
    assert [m["price"] for m in values(spark, same, exact_text_map("t"))] == ["1.10", "1.10"]


def test_records_may_repeat_a_key(spark):
    raw = spark.createDataFrame([(1, '{"common":{"mid":"a","mid":"b"},"ts":1,"ts":5}')], "record_id bigint, line string")
    assert [tuple(r) for r in applog.records(raw, ["mid", "ts"]).select("mid", "ts").collect()] == [("b", 5)]


def test_every_pattern_reads_back(spark):
    ms = 1_600_000_012_345
    shown = {p: values(spark, ["x"], format_local(F.lit(ms), p))[0] for p in PATTERNS}
    assert shown["yyyy-MM-dd HH:mm:ss.SSSZ"] == "2020-09-13 20:26:52.345+0800"
    assert shown["yyyy-MM-dd HH:mm:ss.0"] == "2020-09-13 20:26:52.0" and shown["yyyy-MM-dd HH:mm"] == "2020-09-13 20:26"
    read = {p: values(spark, [text], parse_local("t", p))[0] for p, text in shown.items()}
    day = ms - (ms + 8 * 3_600_000) % 86_400_000
    second = ms // 1000 * 1000
    assert read == {p: ms if "SSS" in p else second if "ss" in p else ms // 60_000 * 60_000 if "mm" in p else day
                    for p in PATTERNS}


def test_rules_apply_from_their_exact_time(spark):
    at = datetime(2024, 1, 1)
    rules = spark.createDataFrame([(1, "cpu", "usedPercent", "10", at + timedelta(microseconds=400))],
                                  "id int, name string, measurement string, thresholds string, updated_at timestamp")
    ms = int((at - datetime(1970, 1, 1)).total_seconds() * 1000)
    metrics = spark.createDataFrame([("cpu", ms + i, {"usedPercent": "90"}, {}) for i in (0, 1)],
                                    "name string, timestamp bigint, fields map<string,string>, tags map<string,string>")
    assert [r.timestamp for r in alerts.dynamic_threshold_alerts(metrics, rules).collect()] == [ms + 1]


def test_arrival_order_below_a_millisecond(spark):
    at = datetime(2024, 1, 1)
    rows = [(2, "a", 100_000, at), (1, "a", 0, at + timedelta(microseconds=1)), (3, "a", 0, at + timedelta(hours=3))]
    recs = spark.createDataFrame(rows, "record_id bigint, mid string, ts bigint, arrived_at timestamp")
    late = lateness.late_records(recs, 10_000)
    assert sorted((r.record_id, r.watermark) for r in late.collect()) == [(1, 90_000), (3, 90_000)]


def test_late_changes_are_routed_once(spark, tmp_path):
    """A change captured hours before the newest one counts, its later copy doesn't, also after a restart."""
    schema = "change_id bigint, topic string, op string, before string, after string, captured_at timestamp"
    rules = spark.createDataFrame(
        [("cart_info", "insert", "kafka", "dwd_cart", "id", "id", None, datetime(2024, 1, 1))],
        "source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
        "sink_pk string, sink_extend string, updated_at timestamp")
    change = lambda i, hour: (i, "s.shop.cart_info", "CREATE", None, f'{{"id":{i}}}', datetime(2024, 1, 2, hour))
    for rows in ([change(1, 9), change(3, 12)], [change(2, 10)], [change(2, 10), change(4, 23)], [change(1, 9)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        routing.start_routing(stream, lambda: rules, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert sorted(r.change_id for r in routing.read_facts(spark, f"{tmp_path}/out").collect()) == [1, 2, 3, 4]

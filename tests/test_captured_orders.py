"""Wide orders from captured changes: each sees the dimensions of its own time."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

import models as M
from compare import assert_same
from tidemark.operators import cdc, dimensions, orders
from tidemark.plans import warehouse
from tidemark.streaming import jobs

CHANGE = "change_id long, topic string, op string, before string, after string, captured_at timestamp"
ROUTE = ("source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
         "sink_pk string, sink_extend string, updated_at timestamp")
START = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_equals_a_replay(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    want = M.captured_order_wide(base)
    assert len(want) > 50
    assert_same(warehouse.captured_order_wide(spark, base).collect(), want)


def test_live_job_equals_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    assert_same(jobs.captured_order_wide_stream(spark, base).collect(), M.captured_order_wide(base))


def changes(spark, rows, seed=None):
    """Records of (seconds after the start, table, image), delivered in any order and partly twice."""
    records = [(i + 1, f"srv.shopdb.{table}", "CREATE", None, json.dumps(image), START + dt.timedelta(seconds=s))
               for i, (s, table, image) in enumerate(rows)]
    records += records[::2]
    random.Random(seed).shuffle(records)
    return spark.createDataFrame(records, CHANGE).repartition(3)


def test_a_changed_user_shows_from_the_next_order_on(spark):
    routes = spark.createDataFrame(
        [("user_info", "insert", "hbase", "dim_user_info", "id,gender,birthday", None, None, START),
         ("order_info", "insert", "kafka", "dwd_order_info", "id,user_id,create_time", None, None, START),
         ("order_detail", "insert", "kafka", "dwd_order_detail", "id,order_id,create_time", None, None, START)], ROUTE)
    stored = spark.createDataFrame([("DIM_USER_INFO", "7", {"GENDER": "F", "BIRTHDAY": "2000-01-01"})],
                                   "dim_table string, id string, attrs map<string,string>")
    when = "2026-06-17 20:00:00"
    rows = []
    for n, s in enumerate([0, 10, 20, 30, 40]):
        rows += [(s, "order_info", {"id": n, "user_id": "7", "create_time": when}),
                 (s + 2, "order_detail", {"id": 100 + n, "order_id": n, "create_time": when})]
    rows += [(12, "user_info", {"id": 7, "gender": "M"}),  # at the very time of the second pair
             (25, "user_info", {"id": 7, "gender": None, "birthday": "1990-01-01"}),
             (35, "user_info", {"id": "7", "gender": "X"}), (35, "user_info", {"id": 7, "gender": "F"})]
    for seed in range(3):
        routed = cdc.routing(changes(spark, rows, seed), routes, "insert", ["captured_at"])
        pairs = orders.captured_pairs(cdc.routed_facts(routed, ["captured_at"]))
        history = dimensions.store_history(stored, dimensions.dimension_changes(routed))
        got = orders.enrich_as_of(pairs, history).orderBy("order_id").collect()
        assert [(r.user_gender, r.user_age) for r in got] == [("F", 26), ("M", 26), ("M", 26), ("M", 36), ("F", 36)]
        assert all(r.province_name is r.spu_name is r.total_amount is None for r in got)

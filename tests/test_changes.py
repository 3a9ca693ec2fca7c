"""Change-data jobs against the models, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

import models as M
from compare import assert_same
from tidemark.operators import cdc, dimensions
from tidemark.plans import changes as CH

CHANGE = "change_id long, topic string, op string, before string, after string, captured_at timestamp"
ROUTE = ("source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
         "sink_pk string, sink_extend string, updated_at timestamp")
AT = dt.datetime(2026, 6, 17, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name,model", [
    ("cdc_normalize", M.cdc_normalize),
    ("cdc_routing", M.cdc_routing),
    ("dim_upsert", M.dim_upsert),
    ("cdc_current_tables", M.cdc_current_tables),
])
def test_against_model(spark, sf, name, model):
    assert_same(getattr(CH, name)(spark, sf).collect(), model(sf))


def _changes(spark, rows):
    return spark.createDataFrame([(i + 1, *r, AT) for i, r in enumerate(rows)], CHANGE)


def test_numbers_keep_their_text(spark):
    after = '{"id":7,"price":10000000.00,"rate":1.50,"note":"1.0E7","gone":null,"tags":[1,2]}'
    out = cdc.normalize(_changes(spark, [("srv.shop.sku", "CREATE", None, after)])).first()
    assert out.data == {"id": "7", "price": "10000000.00", "rate": "1.50", "note": "1.0E7", "gone": None,
                        "tags": "[1,2]"}
    assert out.before == {} and out.type == "insert" and out.database == "shop"


def test_routing_rules(spark):
    routes = spark.createDataFrame([
        ("t", "insert", "hbase", "dim_t", "id,a, b", None, None, AT),
        ("t", "insert", "hbase", "dim_old", "id", None, None, AT - dt.timedelta(hours=1)),
        ("u", "insert", "clickhouse", "u", "id", None, None, AT)], ROUTE)
    changes = _changes(spark, [("s.d.t", "CREATE", None, '{"id":1,"a":"x","b":"y"}'),
                               ("s.d.u", "CREATE", None, '{"id":2}'),
                               ("s.d.v", "CREATE", None, '{"id":3}'),
                               ("s.d.t", "READ", None, '{"id":4}')])
    out = cdc.routing(changes, routes).collect()
    assert [(r.sink_table, r.data) for r in out] == [("dim_t", {"id": "1", "a": "x"})]


def test_upsert_keeps_unset_fields(spark):
    routes = spark.createDataFrame([("t", "insert", "hbase", "dim_t", "id,a,b", "id", None, AT),
                                    ("t", "update", "hbase", "dim_t", "id,a,b", "id", None, AT)], ROUTE)
    changes = _changes(spark, [("s.d.t", "CREATE", None, '{"id":1,"a":"x","b":"y"}'),
                               ("s.d.t", "UPDATE", '{"id":1}', '{"id":1,"a":"z","b":null}'),
                               ("s.d.t", "DELETE", '{"id":1}', None)])
    rows = dimensions.upsert_rows(cdc.routing(changes, routes)).collect()
    assert [(r.id, r.attrs) for r in rows] == [("1", {"a": "z", "b": "y", "id": "1"})]


def test_retractions(spark):
    changes = _changes(spark, [("s.d.t", "CREATE", None, '{"id":1,"a":"x"}'),
                               ("s.d.t", "UPDATE", '{"id":1,"a":"x"}', '{"id":1,"a":"y"}'),
                               ("s.d.t", "DELETE", '{"id":1,"a":"y"}', None)])
    out = cdc.retractions(changes).orderBy("change_id", "step").collect()
    assert [(r.is_add, r.row["a"]) for r in out] == [(True, "x"), (False, "x"), (True, "y"), (False, "y")]


def test_current_tables_honour_deletes(spark):
    changes = _changes(spark, [("s.shopdb.t", "READ", None, '{"id":1,"a":"x"}'),
                               ("s.shopdb.t", "READ", None, '{"id":2,"a":"x"}'),
                               ("s.shopdb.t", "UPDATE", '{"id":2}', '{"id":2,"a":"y"}'),
                               ("s.shopdb.t", "DELETE", '{"id":1,"a":"x"}', None),
                               ("s.other.t", "READ", None, '{"id":3}')])
    out = cdc.current_tables(changes, "shopdb").collect()
    assert [(r.id, r.row["a"]) for r in out] == [("2", "y")]


def test_store_refresh(spark):
    stored = spark.createDataFrame([("DIM_T", "1", {"A": "x", "B": None}), ("DIM_T", "2", {"A": "q"})],
                                   "dim_table string, id string, attrs map<string,string>")
    updates = spark.createDataFrame([("dim_t", "1", {"a": "z", "id": "1"}), ("dim_t", "3", {"id": "3"})],
                                    "sink_table string, id string, attrs map<string,string>")
    out = {r.id: r.attrs for r in dimensions.refresh_store(stored, updates).collect()}
    assert out == {"1": {"A": "z", "B": None, "ID": "1"}, "2": {"A": "q"}, "3": {"ID": "3"}}


def test_provision_layout(spark):
    routes = spark.createDataFrame([("t", "update", "hbase", "dim_t", "id, a ,,b", None, "x", AT),
                                    ("t", "insert", "hbase", "dim_t", "id", None, None, AT + dt.timedelta(1))],
                                   ROUTE)
    out = dimensions.provision_layout(routes).orderBy("column_pos").collect()
    assert [(r.column_pos, r.column_name, r.is_key, r.extend) for r in out] == [
        (1, "id", True, "x"), (2, "a", False, "x"), (3, "b", False, "x")]


@pytest.mark.parametrize("name,model", [("dim_store_refresh", M.dim_store_refresh),
                                        ("cdc_retractions", M.cdc_retractions)])
def test_store_and_retractions_against_model(spark, sf, name, model):
    assert_same(getattr(CH, name)(spark, sf).collect(), model(sf))

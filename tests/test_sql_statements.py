"""Jobs against their plain-SQL statements, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same
from tidemark.plans import changes, clickstream, monitoring, sales, sql_statements, warehouse

TABLES = ["app_log", "order_info", "order_detail", "payment_info", "dim_rows", "host_metrics", "service_logs",
          "alert_rules", "db_changes", "table_routes", "sku_actions", "trade_changes"]
STATEMENTS = sql_statements()


def _job(name):
    for module in (clickstream, changes, warehouse, monitoring, sales):
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


def _normalize(value):
    if isinstance(value, dict) and set(value) == {"key", "value"}:
        return dict(zip(value["key"], value["value"]))
    return value


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, duck, name):
    expected = [tuple(_normalize(v) for v in row) for row in duck.execute(STATEMENTS[name]).fetchall()]
    got = _job(name)(spark, f"{data_dir}/sf0.01").collect()
    assert_same(got, expected)


HOST_JOBS = ["outage_firings", "outage_recoveries", "host_outage_alerts", "host_last_readings", "cpu_histogram",
             "metric_meter_rate", "latest_gauge"]


@pytest.fixture(scope="module")
def duck_hosts(data_dir):
    # The sf0.1 tables hold several hosts and real outages.
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW host_metrics AS SELECT * FROM read_parquet('{data_dir}/sf0.1/host_metrics.parquet')")
    return con


@pytest.mark.parametrize("name", HOST_JOBS)
def test_host_jobs_match_sql_with_outages(spark, data_dir, duck_hosts, name):
    expected = [tuple(_normalize(v) for v in row) for row in duck_hosts.execute(STATEMENTS[name]).fetchall()]
    assert expected
    assert_same(_job(name)(spark, f"{data_dir}/sf0.1").collect(), expected)

"""Physical plans: no Cartesian products, no Python in batch plans, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from tidemark.plans import changes, clickstream, monitoring, warehouse

JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn)
        for m in (clickstream, changes, warehouse, monitoring)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_batch_plan_shape(spark, data_dir, module, name, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(monitoring.error_log_alerts(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(level), EqualTo(level,error)]" in plan
    assert "ReadSchema: struct<type:string,timestamp:bigint,level:string,message:string,tags:map<string,string>>" in plan
    plan = _plan(clickstream.device_page_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("job", [clickstream.visitor_summary, clickstream.raw_log_archive, clickstream.replay_from_time,
                                 warehouse.order_time_parts, warehouse.day_bounds, warehouse.dim_join_changing,
                                 monitoring.window_labels, monitoring.dynamic_threshold_alerts])
def test_results_do_not_depend_on_session_zone(spark, data_dir, job):
    def instants(rows):
        return sorted(tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in r) for r in rows)

    base = f"{data_dir}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = instants(job(spark, base).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        second = instants(job(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == second

"""Clickstream jobs against the row-at-a-time models, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import models as M
from compare import assert_same
from tidemark.operators import applog, keywords, visitors
from tidemark.plans import clickstream as C

RAW = "record_id long, log_partition int, log_offset long, arrived_at timestamp, line string"
T0 = 1781710200000  # 2026-06-17 23:30:00 at UTC+8


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def _line(mid, ts, is_new="0", page=None, start=None, displays=None, **extra):
    o = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "web", "ar": "1"}, "ts": ts}
    if page is not None:
        o["page"] = page
    if start is not None:
        o["start"] = start
    if displays is not None:
        o["displays"] = displays
    o.update(extra)
    return json.dumps(o)


def _raw(spark, lines):
    at = dt.datetime(2026, 6, 17, 15, 30)
    return spark.createDataFrame(
        [(i + 1, 0, i, at + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)], RAW)


@pytest.mark.parametrize("name,model", [
    ("log_quarantine", M.quarantine),
    ("new_visitor_correction", M.new_visitor_correction),
    ("app_log_split", M.app_log_split),
    ("display_rows", M.display_rows),
    ("visitor_summary", M.visitor_summary),
    ("search_phrases", M.search_phrases),
    ("search_keyword_tokens", M.search_keyword_tokens),
    ("keyword_summary", M.keyword_summary),
    ("stage_row_counts", M.stage_row_counts),
])
def test_against_model(spark, sf, name, model):
    assert_same(getattr(C, name)(spark, sf).collect(), model(sf))


def test_visits_and_bounces_against_model(spark, sf):
    visits = [(r["mid"], k[1], r["record_id"], r["ts"], r["vc"], r["ch"], r["ar"])
              for k, r in M.daily_unique_visits(sf).items()]
    assert_same(C.daily_unique_visits(spark, sf).collect(), visits)
    bounced = [(r["record_id"], r["mid"], r["ts"], r["page_id"]) for r in M.bounces(sf)]
    assert_same(C.bounce_visits(spark, sf).collect(), bounced)


def test_late_records_against_model(spark, sf):
    assert_same(C.late_page_records(spark, sf).drop("arrived_at").collect(), M.late_page_records(sf))


def test_bad_lines_are_quarantined(spark):
    # Made-up log lines: cut-short JSON, an array, a scalar, an empty line,
    # records without a device or time, and a fractional time.
    bad = ['{"common":{"mid":"a"', "[1]", '"text"', "", '{"ts":5}', '{"common":{"mid":""},"ts":5}',
           '{"common":{"mid":"a"},"ts":1.5}', '{"common":{"mid":"a"},"ts":"12x"}', '{"common":{"mid":7},"ts":5}']
    good = ['{"common":{"mid":"a"},"ts":"12"}', ' {"common":{"mid":"b"},"ts":3}']
    raw = _raw(spark, bad + good)
    assert sorted(r.line for r in applog.quarantine(raw).collect()) == sorted(bad)
    assert sorted((r.mid, r.ts) for r in applog.records(raw).collect()) == [("a", 12), ("b", 3)]


def test_new_visitor_claims(spark):
    lines = [_line("d", T0, "0", page={"page_id": "home"}),
             _line("d", T0 + 1000, "1", start={"entry": "icon"}),
             _line("d", T0 + 2000, "1", page={"page_id": "home"}),
             _line("e", T0, " 1", page={"page_id": "home"})]
    out = applog.correct_new_visitors(applog.records(_raw(spark, lines))).orderBy("record_id").collect()
    assert [r.is_new for r in out] == ["0", "1", "0", " 1"]


def test_unique_visits_cross_midnight(spark):
    midnight = 1781712000000  # 2026-06-18 00:00:00 at UTC+8
    lines = [_line("d", midnight - 2000, page={"page_id": "home"}),
             _line("d", midnight - 1000, page={"page_id": "home", "last_page_id": ""}),
             _line("d", midnight, page={"page_id": "home"})]
    pages = applog.pages(applog.records(_raw(spark, lines)))
    got = sorted((r.visit_date, r.ts) for r in visitors.daily_unique_visits(pages).collect())
    assert got == [("2026-06-17", midnight - 2000), ("2026-06-18", midnight)]


def test_bounce_boundaries(spark):
    lines = [_line("a", T0, page={"page_id": "home"}),
             _line("a", T0 + 9_999, page={"page_id": "x", "last_page_id": "home"}),
             _line("b", T0, page={"page_id": "home"}),
             _line("b", T0 + 10_000, page={"page_id": "x", "last_page_id": "home"}),
             _line("c", T0, page={"page_id": "home"}),
             _line("c", T0 + 1_000, page={"page_id": "home"}),
             # A long gap crossing several time buckets, then a non-entry page.
             _line("e", T0, page={"page_id": "home", "last_page_id": "x"}),
             _line("e", T0 + 95_000, page={"page_id": "home"}),
             _line("e", T0 + 95_001, page={"page_id": "y", "last_page_id": "home"})]
    pages = applog.pages(applog.records(_raw(spark, lines)))
    got = sorted((r.mid, r.ts - T0) for r in visitors.bounces(pages).collect())
    assert got == [("b", 0), ("c", 0), ("c", 1000)]


def test_session_needs_null_last_page(spark):
    lines = [_line("d", T0, page={"page_id": "home", "last_page_id": ""})]
    recs = applog.correct_new_visitors(applog.records(_raw(spark, lines)))
    pages = applog.pages(recs)
    summary = visitors.visitor_summary(visitors.visitor_measures(
        pages, visitors.daily_unique_visits(pages, extra=visitors.DIMS),
        visitors.bounces(pages, keep=visitors.DIMS))).collect()
    assert [(r.uv_ct, r.pv_ct, r.sv_ct, r.uj_ct) for r in summary] == [(1, 1, 0, 1)]


def test_displays_keep_numbers_as_text(spark):
    lines = [_line("d", T0, page={"page_id": "home"},
                   displays=[{"item": 7, "item_type": "sku_id", "pos_id": 1.5},
                             {"item": "8", "item_type": "sku_id", "pos_id": 2}]),
             _line("d", T0, page={"page_id": "home"}, displays=[]),
             _line("d", T0, start={}, displays=None)]
    shown = applog.display_rows(applog.pages(applog.records(_raw(spark, lines))))
    got = sorted((r.display_pos, r.display_item, r.pos_id) for r in shown.collect())
    assert got == [(1, "7", None), (2, "8", 2)]


def test_keyword_tokens(spark):
    # Made-up search phrases mixing Han, Latin, digits, tabs and an emoji.
    df = spark.createDataFrame([(1, 0, "  Laptop\tBAG laptop "), (2, 0, "手机Case 😀 x2"), (3, 0, " \t ")],
                               "record_id long, ts long, phrase string")
    got = sorted((r.record_id, r.token_pos, r.keyword) for r in keywords.split_keywords(df).collect())
    assert got == [(1, 1, "laptop"), (1, 2, "bag"), (1, 3, "laptop"),
                   (2, 1, "手机"), (2, 2, "case"), (2, 3, "x2")]


def test_replay_from_time(spark):
    at = dt.datetime(2026, 6, 17, 15, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(1, 0, 0, at + dt.timedelta(seconds=5), "a"), (2, 0, 1, at + dt.timedelta(seconds=20), "b"),
            (3, 0, 2, at + dt.timedelta(seconds=8), "c"), (4, 1, 0, at, "d")]
    raw = spark.createDataFrame(rows, RAW)
    got = sorted(r.log_offset for r in applog.replay_from(raw, 1781712000000).collect())
    assert got == [1, 2]


def test_decode_against_model(spark, sf):
    assert_same(C.decode_app_log(spark, sf).collect(), M.decode_app_log(sf))


def test_approx_devices_within_five_percent(spark, sf):
    exact = {}
    for r in M.pages(sf):
        stt = M.win(r["ts"])[0]
        e = exact.setdefault(stt, [set(), 0])
        e[0].add(r["mid"])
        e[1] += 1
    got = C.approx_window_devices(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        devices, pages = exact[r.stt]
        assert r.exact_pages == pages
        assert abs(r.approx_devices - len(devices)) <= 0.05 * len(devices)

"""Jobs on whole visits, persons, lost trade rows and cluster outages against row-at-a-time models."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import models
from compare import assert_same
from tidemark.operators import alerts, orders, visits
from tidemark.operators.keywords import dictionary_words, phrase_dictionary
from tidemark.plans import clickstream, monitoring, sales

SIZES = ["sf0.001", "sf0.01"]


def _records(base):
    """Records with session and actions; equal lines as one, under their least id."""
    least = {}
    for r in models.rows(base, "app_log"):
        if models.decode(r["line"]):
            least[r["line"]] = min(r["record_id"], least.get(r["line"], r["record_id"]))
    out = []
    for line, record_id in least.items():
        raw = json.loads(line)
        actions = raw.get("actions") if isinstance(raw.get("actions"), list) else []
        out.append(models.decode(line) | {
            "record_id": record_id, "sid": models._text(raw["common"].get("sid")),
            "carted": any(isinstance(a, dict) and a.get("action_id") == "cart_add" for a in actions)})
    return out


def _visits(records):
    found = defaultdict(list)
    for r in records:
        if not r["has_start"]:
            found[r["mid"], r["sid"]].append(r)
    return [sorted(v, key=lambda r: (r["ts"], r["record_id"])) for v in found.values()]


def _visit_sales(records, order_rows):
    every = _visits(records)
    sold = defaultdict(list)
    for o in {o["id"]: o for o in order_rows}.values():
        at = models.parse_local(o["create_time"])
        led = [(v[0]["ts"], v[0]["record_id"]) for v in every if at is not None and v[0]["ts"] <= at
               and any(models._int(r["uid"]) == o["user_id"] for r in v)]
        sold[max(led)[1] if led else None].append(o["total_amount"])
    rows = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for v in every:
        amounts, row = sold.get(v[0]["record_id"], []), rows[True, v[0]["ch"], v[0]["page_id"]]
        row[:] = row[0] + 1, row[1] + bool(amounts), row[2] + len(amounts), row[3] + sum(amounts)
    if sold[None]:
        rows[False, None, None] = [0, 0, len(sold[None]), sum(sold[None])]
    return [(*k, *v) for k, v in rows.items()]


@pytest.mark.parametrize("size", SIZES)
def test_visit_sales(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    expected = _visit_sales(_records(base), models.rows(base, "order_info"))
    assert_same(sales.visit_sales(spark, base).collect(), expected)


def _page(record_id, mid, sid, ts, uid=None, page_id="home", phrase=None, actions=()):
    return (record_id, mid, sid, ts, uid, "store", page_id, "search" if phrase else None, "keyword" if phrase else None,
            phrase, list(actions))


PAGE = ("record_id long, mid string, sid string, ts long, uid string, ch string, page_id string, last_page_id string, "
        "item_type string, item string, action_ids array<string>")
SIX_PM = 1781776800000  # 2026-06-18 18:00:00 at UTC+8


def test_an_order_goes_to_the_latest_visit_of_its_buyer(spark):
    page_recs = visits.with_session(spark.createDataFrame([
        _page(1, "a", "s", SIX_PM - 9_000_000_000, "7", "old"), _page(2, "a", None, SIX_PM, "7", "first"),
        _page(3, "b", "s", SIX_PM, "7", "second"), _page(4, "b", "s", SIX_PM + 1, "8"),
        _page(5, "c", "s", SIX_PM + 1000, "7", "later"), _page(6, "d", "", SIX_PM, "x7", "nobody")], PAGE))
    bought = spark.createDataFrame(
        [(1, 7, "2026-06-18 18:00:00", Decimal(5)), (2, 8, "2026-06-18 18:00:01", Decimal(6)),
         (3, 7, "2026-06-18 17:59:59", Decimal(7)), (4, 7, "soon", Decimal(8)), (5, 9, "2026-06-18 18:00:00", Decimal(9))],
        "id long, user_id long, create_time string, total_amount decimal(16,2)")
    assert_same(visits.visit_sales(page_recs, bought).collect(), [
        (True, "store", "old", 1, 1, 1, Decimal(7)), (True, "store", "first", 1, 0, 0, Decimal(0)),
        (True, "store", "second", 1, 1, 2, Decimal(11)), (True, "store", "later", 1, 0, 0, Decimal(0)),
        (True, "store", "nobody", 1, 0, 0, Decimal(0)), (False, None, None, 0, 0, 2, Decimal(17))])
    assert visits.visit_sales(page_recs.limit(0), bought.limit(0)).count() == 0


def test_what_follows_a_search_ends_with_the_next(spark):
    page_recs = visits.with_session(spark.createDataFrame([
        _page(1, "a", None, 5, page_id="good_detail"), _page(2, "a", None, 5, page_id="good_detail", phrase="red shoe"),
        _page(3, "a", None, 700_000, phrase="Shoe shoe"), _page(5, "a", None, 1_900_000, page_id="good_detail"),
        _page(4, "a", None, 1_900_000, actions=["cart_add", None]), _page(6, "a", "", 6, phrase="red"),
        _page(7, "b", None, 6, phrase="!"), _page(8, "b", None, 7)], PAGE))
    found = visits.searches(page_recs)
    assert_same(found.select("search", "phrase", "viewed", "carted", "ended").collect(), [
        (2, "red shoe", False, False, False), (3, "Shoe shoe", True, True, False), (6, "red", False, False, True),
        (7, "!", False, False, False)])
    assert_same(visits.search_outcomes(found).collect(), [("red", 2, 0, 0, 1), ("shoe", 2, 1, 1, 0)])


@pytest.mark.parametrize("size", SIZES)
def test_search_outcomes(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    rows = []
    for v in _visits(_records(base)):
        at = [i for i, r in enumerate(v) if r["last_page_id"] == "search" and r["item_type"] == "keyword"
              and r["item"] is not None]
        for i, stop in zip(at, [*at[1:], len(v)]):
            after = v[i + 1:stop]
            rows.append((v[i]["record_id"], v[i]["item"], any(r["page_id"] == "good_detail" for r in after),
                         any(r["carted"] for r in after), i == len(v) - 1))
    phrases = spark.createDataFrame([r[:2] for r in rows], "search long, phrase string")
    named = defaultdict(set)
    for r in dictionary_words(phrases, phrase_dictionary(phrases)).collect():
        named[r["keyword"]].add(r["search"])
    outcome = {r[0]: r[2:] for r in rows}
    expected = [(word, len(found), *map(sum, zip(*[outcome[s] for s in found]))) for word, found in named.items()]
    assert expected
    assert_same(clickstream.search_outcomes(spark, base).collect(), expected)


def _persons(pairs):
    """Merges groups one link at a time."""
    group = {("d", mid): {("d", mid)} for mid, _ in pairs}
    for mid, uid in pairs:
        if uid:
            both = group[("d", mid)] | group.get(("u", uid), {("u", uid)})
            group.update({node: both for node in both})
    return [(mid, min(group["d", mid])[1], sum(k == "d" for k, _ in group["d", mid]), sum(k == "u" for k, _ in group["d", mid]))
            for mid in {mid for mid, _ in pairs}]


@pytest.mark.parametrize("size", SIZES)
def test_visitor_identities(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    expected = _persons([(r["mid"], r["uid"]) for r in models.records(base)])
    assert_same(clickstream.visitor_identities(spark, base).collect(), expected)


def test_persons_over_long_chains(spark):
    chain = [(f"m{i:02}", str(i + step)) for i in range(40) for step in (0, 1)]
    pairs = chain + [("5", "x"), ("x", "y"), ("alone", None), ("alone", ""), ("m00", "0"), ("\U0001f600", "z"), ("￮", "z")]
    random.Random(3).shuffle(pairs)
    recs = spark.createDataFrame(pairs, "mid string, uid string")
    got = visits.visitor_identities(recs).collect()
    assert_same(got, _persons(pairs))
    assert ("m39", "m00", 40, 41) in [tuple(r) for r in got]
    assert visits.visitor_identities(recs.where("uid is null")).collect() == [("alone", "alone", 1, 0)]


@pytest.mark.parametrize("size", SIZES)
def test_lost_rows_are_all_that_the_wide_tables_lack(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    lost = sales.lost_trade_rows(spark, base).collect()
    order = {o["id"]: models.parse_local(o["create_time"]) for o in models.rows(base, "order_info")}
    wide = {line["id"] for line, _ in models.order_wide_keys(base)}
    lines = {d["id"]: d for d in models.rows(base, "order_detail")}
    with_line = {lines[i]["order_id"] for i in wide}
    expected = []
    for kind, table, amount, low, high in [("line", lines, "split_total_amount", -5, 5),
                                           ("payment", {p["id"]: p for p in models.rows(base, "payment_info")}, "total_amount", -5, 900)]:
        for r in table.values():
            at, of = models.parse_local(r["create_time"]), order.get(r["order_id"])
            lag = None if at is None or of is None else (at - of) // 1000
            reason = ("no_order" if r["order_id"] not in order else "bad_time" if lag is None
                      else "out_of_range" if not low <= lag <= high
                      else "no_line" if r["order_id"] not in with_line else None)
            assert kind == "payment" or (reason is None) == (r["id"] in wide)
            if reason:
                expected.append((kind, r["id"], r["order_id"], r[amount], reason, lag))
    assert_same(lost, expected)


def test_reasons_of_lost_rows(spark):
    at = "2026-06-18 18:{}".format
    ordered = spark.createDataFrame([(1, at("00:00")), (2, "?"), (3, at("00:00"))], "id long, create_time string")
    line = "id long, order_id long, create_time string, {} decimal(16,2)"
    lines = spark.createDataFrame([(1, 1, at("00:05"), None), (2, 1, at("00:06"), Decimal(1)), (3, 2, at("00:00"), None),
                                   (4, 9, "?", None), (5, 3, "?", None)], line.format("split_total_amount"))
    paid = spark.createDataFrame([(1, 1, at("15:00"), None), (2, 1, at("15:01"), None), (3, 3, at("01:00"), Decimal(2)),
                                  (4, 3, "2026-06-18 17:59:54", None)], line.format("total_amount"))
    assert_same(orders.lost_trade_rows(ordered, lines, paid).collect(), [
        ("line", 2, 1, Decimal(1), "out_of_range", 6), ("line", 3, 2, None, "bad_time", None),
        ("line", 4, 9, None, "no_order", None), ("line", 5, 3, None, "bad_time", None),
        ("payment", 2, 1, None, "out_of_range", 901), ("payment", 3, 3, Decimal(2), "no_line", 60),
        ("payment", 4, 3, None, "out_of_range", -6)])


def _cluster_outages(beats, horizon, delay):
    """Looks at every millisecond."""
    hosts = defaultdict(lambda: defaultdict(set))
    for cluster, host, at in beats:
        hosts[cluster][host].add(at)
    out = []
    for cluster, of in hosts.items():
        period = None
        for ms in range(min(map(min, of.values())), horizon + 1):
            seen = {h: max(t for t in times if t <= ms) for h, times in of.items() if min(times) <= ms}
            down = {h for h, last in seen.items() if ms - last >= delay}
            if down and period is None:
                period = [ms, None, set(), 0, 0]
            if down:
                period[2] |= down
                period[3] = max(period[3], len(down))
                period[4] += len(down) == len(seen) and ms < horizon
            elif period:
                out.append((cluster, period[0], ms, len(period[2]), *period[3:]))
                period = None
        if period:
            out.append((cluster, period[0], None, len(period[2]), *period[3:]))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_cluster_outages(spark, monkeypatch, seed):
    monkeypatch.setattr(alerts, "_HOST_BUCKET_MS", 25)
    draw = random.Random(seed)
    beats = [(c, h, draw.randrange(200)) for c, hosts in [("a", "123"), ("b", "1"), ("c", "12")] for h in hosts for _ in range(14)]
    beats += [("d", "1", 0), ("d", "2", 0), ("d", "2", 10), ("d", "1", 20), ("d", "2", 30), ("d", "1", 200)]
    times = spark.createDataFrame(beats, "cluster_name string, host_ip string, timestamp long").distinct()
    assert_same(alerts.cluster_outages(times, F.lit(205).cast("bigint"), delay_ms=10).collect(),
                _cluster_outages(beats, 205, 10))


def test_cluster_outages_begin_with_the_first_alerts(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    periods = monitoring.cluster_outages(spark, base).collect()
    fired = [r for r in monitoring.outage_firings(spark, base).collect() if r["alert_no"] == 1]
    assert periods and fired
    for f in fired:
        assert sum(p["cluster_name"] == f["cluster_name"] and p["started_at"] <= f["fired_at"]
                   and (p["ended_at"] is None or f["fired_at"] < p["ended_at"]) for p in periods) == 1
    assert {(p["cluster_name"], p["started_at"]) for p in periods} <= {(f["cluster_name"], f["fired_at"]) for f in fired}

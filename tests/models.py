"""Row-at-a-time Python models of the jobs, written from their definitions.

They are deliberately simple (loops over rows, no Spark) and serve as the
expected results the Spark jobs are compared with.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import regex

OFFSET = dt.timedelta(hours=8)
EPOCH = dt.datetime(1970, 1, 1)


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def local_text(ms: int, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    return (EPOCH + dt.timedelta(milliseconds=ms) + OFFSET).strftime(fmt)


def parse_local(text):
    if text is None or not regex.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int((t - OFFSET - EPOCH) / dt.timedelta(milliseconds=1))


def win(ms: int, size: int = 10_000):
    s = ms - ms % size
    return local_text(s), local_text(s + size), s


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and regex.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def decode(line):
    try:
        o = json.loads(line)
    except Exception:
        return None
    if not isinstance(o, dict):
        return None
    common = o.get("common")
    mid = common.get("mid") if isinstance(common, dict) else None
    ts = _int(o.get("ts"))
    if not isinstance(mid, str) or mid == "" or ts is None:
        return None
    common = common or {}
    page = o.get("page") if isinstance(o.get("page"), dict) else {}
    start = o.get("start")
    displays = o.get("displays") if isinstance(o.get("displays"), list) else []
    return {
        "mid": mid, "ts": ts, "claimed": _text(common.get("is_new")), "vc": _text(common.get("vc")),
        "ch": _text(common.get("ch")), "ar": _text(common.get("ar")), "uid": _text(common.get("uid")),
        "has_start": isinstance(start, dict) and len(start) > 0,
        "page_id": _text(page.get("page_id")), "last_page_id": _text(page.get("last_page_id")),
        "item": _text(page.get("item")), "item_type": _text(page.get("item_type")),
        "during_time": _int(page.get("during_time")), "displays": displays,
    }


def records(base):
    out = []
    for r in rows(base, "app_log"):
        d = decode(r["line"])
        if d is not None:
            d.update(record_id=r["record_id"], arrived_at=r["arrived_at"])
            out.append(d)
    return out


def quarantine(base):
    return [(r["record_id"], r["line"]) for r in rows(base, "app_log") if decode(r["line"]) is None]


def corrected(base):
    recs = sorted(records(base), key=lambda r: (r["ts"], r["record_id"]))
    claimed = set()
    for r in recs:
        r["is_new"] = r["claimed"]
        if r["claimed"] == "1":
            if r["mid"] in claimed:
                r["is_new"] = "0"
            claimed.add(r["mid"])
    return recs


def new_visitor_correction(base):
    return [(r["record_id"], r["mid"], r["ts"], r["claimed"], r["is_new"]) for r in corrected(base)]


def pages(base, recs=None):
    return [r for r in (recs if recs is not None else corrected(base)) if not r["has_start"]]


def app_log_split(base):
    out = []
    for r in corrected(base):
        if r["has_start"]:
            out.append(("start", r["record_id"], 0, r["mid"], r["is_new"], r["ts"], None, None, None, None, None))
            continue
        out.append(("page", r["record_id"], 0, r["mid"], r["is_new"], r["ts"], r["page_id"], r["last_page_id"],
                    r["item"], r["item_type"], r["during_time"]))
        for i, e in enumerate(r["displays"], 1):
            e = e if isinstance(e, dict) else {}
            out.append(("display", r["record_id"], i, r["mid"], r["is_new"], r["ts"], r["page_id"], None,
                        _text(e.get("item")), _text(e.get("item_type")), None))
    return out


def display_rows(base):
    out = []
    for r in pages(base):
        for i, e in enumerate(r["displays"], 1):
            e = e if isinstance(e, dict) else {}
            out.append((r["record_id"], i, r["mid"], r["ts"], r["page_id"], _text(e.get("item")),
                        _text(e.get("item_type")), _text(e.get("display_type")), _int(e.get("pos_id"))))
    return out


def is_entry(r):
    return r["last_page_id"] in (None, "")


def daily_unique_visits(base, recs=None):
    best = {}
    for r in pages(base, recs):
        if not is_entry(r):
            continue
        k = (r["mid"], local_text(r["ts"], "%Y-%m-%d"))
        if k not in best or (r["ts"], r["record_id"]) < (best[k]["ts"], best[k]["record_id"]):
            best[k] = r
    return best


def bounces(base, recs=None):
    by = defaultdict(list)
    for r in pages(base, recs):
        by[r["mid"]].append(r)
    out = []
    for rs in by.values():
        rs.sort(key=lambda r: (r["ts"], r["record_id"]))
        for i, r in enumerate(rs):
            if not is_entry(r):
                continue
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            if nxt is None or nxt["ts"] - r["ts"] >= 10_000 or is_entry(nxt):
                out.append(r)
    return out


def visitor_summary(base):
    recs = corrected(base)
    acc = {}

    def add(r, **m):
        stt, edt, _ = win(r["ts"])
        k = (stt, edt, r["vc"], r["ch"], r["ar"], r["is_new"])
        a = acc.setdefault(k, {"uv": 0, "pv": 0, "sv": 0, "uj": 0, "dur": 0, "ts": r["ts"]})
        for n, v in m.items():
            a[n] += v
        a["ts"] = max(a["ts"], r["ts"])

    for r in pages(base, recs):
        add(r, pv=1, sv=1 if r["last_page_id"] is None else 0, dur=r["during_time"] or 0)
    for r in daily_unique_visits(base, recs).values():
        add(r, uv=1)
    for r in bounces(base, recs):
        add(r, uj=1)
    return [(*k, a["uv"], a["pv"], a["sv"], a["uj"], a["dur"], a["ts"]) for k, a in acc.items()]


TOKEN = regex.compile(r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def search_phrases(base):
    return [(r["record_id"], r["mid"], r["ts"], r["item"]) for r in pages(base)
            if r["last_page_id"] == "search" and r["item_type"] == "keyword" and r["item"] is not None]


def search_keyword_tokens(base):
    out = []
    for rid, _, ts, phrase in search_phrases(base):
        for i, t in enumerate(TOKEN.findall(phrase.lower()), 1):
            out.append((rid, i, ts, t))
    return out


def keyword_summary(base):
    acc = {}
    for _, _, ts, kw in search_keyword_tokens(base):
        stt, edt, _ = win(ts)
        a = acc.setdefault((kw, stt, edt), [0, ts])
        a[0] += 1
        a[1] = max(a[1], ts)
    return [(kw, ct, "SEARCH", stt, edt, ts) for (kw, stt, edt), (ct, ts) in acc.items()]


def late_page_records(base):
    ps = sorted(pages(base), key=lambda r: (r["arrived_at"], r["record_id"]))
    out, high = [], None
    for r in ps:
        if high is not None:
            wm = high - 10_000
            end = r["ts"] - r["ts"] % 10_000 + 10_000
            if end <= wm:
                out.append((r["record_id"], r["mid"], r["ts"], wm))
        high = r["ts"] if high is None else max(high, r["ts"])
    return out


def stage_row_counts(base):
    lines = rows(base, "app_log")
    recs = records(base)
    starts = sum(1 for r in recs if r["has_start"])
    ps = [r for r in recs if not r["has_start"]]
    return [("lines", len(lines)), ("bad", len(lines) - len(recs)), ("start", starts), ("page", len(ps)),
            ("display", sum(len(r["displays"]) for r in ps))]


# --- monitoring ---------------------------------------------------------------

def num(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


READ = {"cpu": ("usedPercent", 0), "mem": ("usedPercent", 1), "swap": ("usedPercent", 2), "load": ("load5", 3)}


def heartbeats(base):
    out = []
    for r in rows(base, "host_metrics"):
        tags = dict(r["tags"] or [])
        fields = dict(r["fields"] or [])
        c, h = tags.get("cluster_name"), tags.get("host_ip")
        if c is None or h is None or r["name"] not in READ:
            continue
        field, i = READ[r["name"]]
        vals = [None] * 4
        vals[i] = num(fields.get(field))
        out.append((c, h, r["timestamp"], r["name"], *vals))
    return out


def host_times(base):
    by = defaultdict(dict)
    for c, h, t, _, *vals in heartbeats(base):
        cur = by[(c, h)].setdefault(t, [None] * 4)
        for i, v in enumerate(vals):
            if v is not None and (cur[i] is None or v > cur[i]):
                cur[i] = v
    return by


def outage_firings(base, delay=10_000, limit=60):
    horizon = max(r["timestamp"] for r in rows(base, "host_metrics"))
    out = []
    for (c, h), times in host_times(base).items():
        ts = sorted(times)
        for i, t in enumerate(ts):
            n = (ts[i + 1] - t - 1) // delay if i + 1 < len(ts) else (horizon - t) // delay
            for a in range(1, min(limit + 1, n) + 1):
                out.append((c, h, t, a, t + a * delay))
    return out


def outage_recoveries(base, delay=10_000):
    out = []
    for (c, h), times in host_times(base).items():
        ts = sorted(times)
        for t, u in zip(ts, ts[1:]):
            if u - t > delay:
                out.append((c, h, t, u))
    return out


def host_last_readings(base):
    out = []
    for (c, h), times in host_times(base).items():
        last = [None] * 4
        for t in sorted(times):
            last = [v if v is not None else p for v, p in zip(times[t], last)]
            out.append((c, h, t, *last))
    return out


def _alert(r, rule_id, value, threshold):
    tags = dict(r["tags"] or [])
    rec = (tags.get("recover") or "").lower() == "true"
    return (r["name"], r["timestamp"], rule_id, value, threshold, r["timestamp"], rec,
            r["timestamp"] if rec else None)


def threshold_alerts(base):
    rules = {}
    for ru in rows(base, "alert_rules"):
        if ru["name"] not in rules or ru["id"] < rules[ru["name"]]["id"]:
            rules[ru["name"]] = ru
    out = []
    for r in rows(base, "host_metrics"):
        ru = rules.get(r["name"])
        if ru is None:
            continue
        v, th = num(dict(r["fields"] or []).get(ru["measurement"])), num(ru["thresholds"])
        if v is not None and th is not None and v > th:
            out.append(_alert(r, ru["id"], v, th))
    return out


def dynamic_threshold_alerts(base):
    rules = rows(base, "alert_rules")
    out = []
    for r in rows(base, "host_metrics"):
        cands = [ru for ru in rules if ru["name"] == r["name"]
                 and ru["updated_at"].timestamp() * 1000 <= r["timestamp"]]
        if not cands:
            continue
        ru = max(cands, key=lambda x: (x["updated_at"], x["id"]))
        v, th = num(dict(r["fields"] or []).get(ru["measurement"])), num(ru["thresholds"])
        if v is not None and th is not None and v > th:
            out.append(_alert(r, ru["id"], v, th))
    return out


def cpu_histogram(base, size=500):
    by = defaultdict(list)
    for c, h, t, _, cpu, *_ in heartbeats(base):
        if cpu is not None:
            by[(c, h)].append((t, cpu))
    out = []
    for (c, h), vals in by.items():
        last = sorted(vals, key=lambda x: (x[0], x[1]), reverse=True)[:size]
        xs = sorted(v for _, v in last)
        n = len(xs)
        p = 0.75 * (n + 1)
        if p < 1:
            q = xs[0]
        elif p >= n:
            q = xs[-1]
        else:
            f = math.floor(p)
            q = xs[f - 1] + (p - f) * (xs[f] - xs[f - 1])
        out.append((c, h, len(vals), min(xs), max(xs), sum(xs) / n, q))
    return out


def metric_meter_rate(base, tick=5_000):
    by = defaultdict(lambda: defaultdict(int))
    for r in rows(base, "host_metrics"):
        tags = dict(r["tags"] or [])
        c, h = tags.get("cluster_name"), tags.get("host_ip")
        if c is None or h is None:
            continue
        by[(c, h)][r["timestamp"] // tick] += 1
    a = 1 - math.exp(-5 / 60)
    out = []
    for (c, h), ticks in by.items():
        k0, k1 = min(ticks), max(ticks)
        rate = None
        for k in range(k0, k1 + 1):
            cnt = ticks.get(k, 0)
            rate = cnt / 5 if rate is None else rate + a * (cnt / 5 - rate)
            if cnt:
                out.append((c, h, k * tick, cnt, rate))
    return out


# --- orders -------------------------------------------------------------------

def dims(base):
    out = defaultdict(dict)
    for r in rows(base, "dim_rows"):
        out[r["dim_table"]][r["id"]] = dict(r["attrs"] or [])
    return out


def order_wide_keys(base):
    orders = rows(base, "order_info")
    by = defaultdict(list)
    for o in orders:
        by[o["id"]].append(o)
    out = []
    for d in rows(base, "order_detail"):
        lt = parse_local(d["create_time"])
        for o in by.get(d["order_id"], []):
            ot = parse_local(o["create_time"])
            if lt is not None and ot is not None and ot - 5000 <= lt <= ot + 5000:
                out.append((d, o))
    return out


def province_summary(base):
    dm = dims(base)["DIM_BASE_PROVINCE"]
    acc = {}
    for d, o in order_wide_keys(base):
        p = dm.get(str(o["province_id"])) if o["province_id"] is not None else None
        p = p or {}
        ot = parse_local(o["create_time"])
        stt, edt, _ = win(ot)
        k = (stt, edt, o["province_id"], p.get("NAME"), p.get("AREA_CODE"), p.get("ISO_CODE"), p.get("ISO_3166_2"))
        a = acc.setdefault(k, [Decimal("0"), set(), ot])
        a[0] += o["total_amount"]
        a[1].add(o["id"])
        a[2] = max(a[2], ot)
    return [(*k, a[0], len(a[1]), a[2]) for k, a in acc.items()]


def payment_wide_count(base):
    wide = order_wide_keys(base)
    by = defaultdict(list)
    for d, o in wide:
        by[o["id"]].append(o)
    n = 0
    for p in rows(base, "payment_info"):
        pt = parse_local(p["create_time"])
        for o in by.get(p["order_id"], []):
            ot = parse_local(o["create_time"])
            if pt is not None and pt - 900_000 <= ot <= pt + 5000:
                n += 1
    return n


# --- change data --------------------------------------------------------------

def image(text):
    if text is None:
        return {}
    try:
        o = json.loads(text, parse_float=str, parse_int=str)
    except Exception:
        return {}
    if not isinstance(o, dict):
        return {}
    return {k: (None if v is None else v if isinstance(v, str) else
                ("true" if v is True else "false") if isinstance(v, bool) else json.dumps(v))
            for k, v in o.items()}


def cdc_normalize(base, changes="db_changes", read="read"):
    seen = {}
    for r in rows(base, changes):
        seen[r["change_id"]] = r
    out = []
    for cid, r in seen.items():
        parts = r["topic"].split(".")
        op = r["op"].lower()
        out.append((cid, parts[1] if len(parts) > 1 else None, parts[2] if len(parts) > 2 else None,
                    {"create": "insert", "read": read}.get(op, op), image(r["after"]), image(r["before"])))
    return out


def cdc_routing(base, changes="db_changes", routes="table_routes", read="read"):
    rules = {}
    for ru in rows(base, routes):
        k = (ru["source_table"], ru["operate_type"])
        if k not in rules or (ru["updated_at"], ru["sink_table"], ru["sink_columns"]) > (
                rules[k]["updated_at"], rules[k]["sink_table"], rules[k]["sink_columns"]):
            rules[k] = ru
    out = []
    for cid, db, table, typ, data, before in cdc_normalize(base, changes, read):
        if not data:
            continue
        ru = rules.get((table, typ))
        if ru is None or ru["sink_type"] not in ("hbase", "kafka"):
            continue
        keep = set(ru["sink_columns"].split(","))
        out.append((cid, table, typ, ru["sink_type"], ru["sink_table"], ru["sink_pk"],
                    {k: v for k, v in data.items() if k in keep}))
    return out


def dim_upsert(base):
    state = {}
    for cid, table, typ, st, sink, pk, data in sorted(cdc_routing(base), key=lambda x: x[0]):
        if st != "hbase":
            continue
        key = data.get(pk if pk is not None else "id")
        if key is None:
            continue
        cur = state.setdefault((sink, key), {})
        for k, v in data.items():
            if v is not None:
                cur[k] = v
    return [(s, k, attrs) for (s, k), attrs in state.items()]


def cdc_current_tables(base):
    last = {}
    for r in sorted({r["change_id"]: r for r in rows(base, "db_changes")}.values(), key=lambda r: r["change_id"]):
        parts = r["topic"].split(".")
        if len(parts) < 3 or parts[1] != "shopdb":
            continue
        after, before = image(r["after"]), image(r["before"])
        key = after.get("id") if after.get("id") is not None else before.get("id")
        if key is None:
            continue
        last[(parts[2], key)] = None if r["op"].upper() == "DELETE" else after
    return [(t, k, row) for (t, k), row in last.items() if row is not None]


def host_outage_alerts(base):
    readings = {(c, h, t): rest for c, h, t, *rest in host_last_readings(base)}
    out = [("outage", c, h, t, a, f, False, None, *readings[(c, h, t)]) for c, h, t, a, f in outage_firings(base)]
    out += [("outage", c, h, t, 0, u, True, u, None, None, None, None) for c, h, t, u in outage_recoveries(base)]
    return out


# --- wide rows and summaries ---------------------------------------------------

def _age(birthday):
    if birthday is None or not regex.fullmatch(r"\d{4}-\d{2}-\d{2}", birthday):
        return None
    try:
        b = dt.date.fromisoformat(birthday)
    except ValueError:
        return None
    return (dt.date(2026, 6, 18) - b).days // 365


def _big(text):
    return int(text) if text is not None and regex.fullmatch(r"\s*-?[0-9]+\s*", text) else None


def order_wide(base):
    return order_wide_rows(order_wide_keys(base), dims(base))


def order_wide_rows(pairs, dm):
    out = []
    for d, o in pairs:
        u = dm["DIM_USER_INFO"].get(str(o["user_id"])) if o["user_id"] is not None else None
        p = dm["DIM_BASE_PROVINCE"].get(str(o["province_id"])) if o["province_id"] is not None else None
        s = dm["DIM_SKU_INFO"].get(str(d["sku_id"])) if d["sku_id"] is not None else None
        u, p, s = u or {}, p or {}, s or {}
        spu, tm, c3 = _big(s.get("SPU_ID")), _big(s.get("TM_ID")), _big(s.get("CATEGORY3_ID"))
        t = dt.datetime.strptime(o["create_time"], "%Y-%m-%d %H:%M:%S")
        out.append((d["id"], d["order_id"], d["sku_id"], d["order_price"], d["sku_num"], d["sku_name"],
                    o["province_id"], o["order_status"], o["user_id"], o["total_amount"],
                    o["activity_reduce_amount"], o["coupon_reduce_amount"], o["original_total_amount"],
                    o["feight_fee"], None, d["split_activity_amount"], d["split_coupon_amount"],
                    d["split_total_amount"], o["expire_time"], o["create_time"], o["operate_time"],
                    t.strftime("%Y-%m-%d"), t.strftime("%H"), p.get("NAME"), p.get("AREA_CODE"), p.get("ISO_CODE"),
                    p.get("ISO_3166_2"), _age(u.get("BIRTHDAY")), u.get("GENDER"), spu, tm, c3,
                    dm["DIM_SPU_INFO"].get(str(spu), {}).get("SPU_NAME") if spu is not None else None,
                    dm["DIM_BASE_TRADEMARK"].get(str(tm), {}).get("TM_NAME") if tm is not None else None,
                    dm["DIM_BASE_CATEGORY3"].get(str(c3), {}).get("NAME") if c3 is not None else None))
    return out


def captured_order_wide(base):
    """Replays the dimension changes up to each pair's time."""
    captured = {r["change_id"]: r["captured_at"] for r in rows(base, "trade_changes")}
    types = {t: pq.read_schema(f"{base}/{t}.parquet") for t in ("order_info", "order_detail")}

    def value(text, kind):
        if text is None or str(kind) == "string":
            return text
        return int(text) if str(kind) == "int64" else Decimal(text).quantize(Decimal("0.01"))

    facts, updates = {"dwd_order_info": [], "dwd_order_detail": []}, []
    for cid, _, _, sink, target, pk, data in cdc_routing(base, "trade_changes", "trade_routes", "insert"):
        if sink == "hbase" and data.get(pk or "id") is not None:
            updates.append((captured[cid], cid, target.upper(), data[pk or "id"], data))
        elif target in facts:
            schema = types[target.removeprefix("dwd_")]
            facts[target].append({"_cid": cid} | {f.name: value(data.get(f.name), f.type) for f in schema})
    updates.sort(key=lambda u: u[:2])
    by = defaultdict(list)
    for o in facts["dwd_order_info"]:
        by[o["id"]].append(o)
    pairs = []
    for d in facts["dwd_order_detail"]:
        for o in by[d["order_id"]]:
            lt, ot = parse_local(d["create_time"]), parse_local(o["create_time"])
            if lt is not None and ot is not None and abs(lt - ot) <= 5000:
                pairs.append((max(captured[d["_cid"]], captured[o["_cid"]]), o["_cid"], d["_cid"], d, o))
    dm, done, out = dims(base), 0, []
    for at, o_cid, d_cid, d, o in sorted(pairs, key=lambda p: p[:3]):
        while done < len(updates) and updates[done][0] <= at:
            _, _, table, key, data = updates[done]
            dm[table].setdefault(key, {}).update({k.upper(): v for k, v in data.items() if v is not None})
            done += 1
        out.append((o_cid, d_cid, *order_wide_rows([(d, o)], dm)[0]))
    return out


def payment_wide(base):
    by = defaultdict(list)
    for w in order_wide(base):
        by[w[1]].append(w)
    out = []
    for p in rows(base, "payment_info"):
        pt = parse_local(p["create_time"])
        if pt is None:
            continue
        for w in by.get(p["order_id"], []):
            ot = parse_local(w[19])
            if pt - 900_000 <= ot <= pt + 5000:
                out.append((p["id"], p["subject"], p["payment_type"], p["create_time"], p["callback_time"],
                            *w[:8], p["user_id"], p["total_amount"], *w[10:18], w[19], *w[23:]))
    return out


def product_summary(base):
    dm = dims(base)
    acc = {}
    zero = Decimal("0")

    def add(sku, ms, **m):
        stt, edt, _ = win(ms)
        a = acc.setdefault((stt, edt, sku), {"n": defaultdict(int), "amt": defaultdict(lambda: zero),
                                             "ids": defaultdict(set), "ts": ms})
        for k, v in m.items():
            if k.endswith("_oid"):
                a["ids"][k].add(v)
            elif isinstance(v, Decimal):
                a["amt"][k] += v
            else:
                a["n"][k] += v
        a["ts"] = max(a["ts"], ms)

    for r in pages(base):
        if r["page_id"] == "good_detail" and r["item_type"] == "sku_id" and _big(r["item"]) is not None \
                and regex.fullmatch(r"-?[0-9]+", r["item"]):
            add(int(r["item"]), r["ts"], click_ct=1)
        for e in r["displays"]:
            e = e if isinstance(e, dict) else {}
            item = _text(e.get("item"))
            if _text(e.get("item_type")) == "sku_id" and item is not None and regex.fullmatch(r"-?[0-9]+", item):
                add(int(item), r["ts"], display_ct=1)
    for a in rows(base, "sku_actions"):
        ms = parse_local(a["create_time"])
        if ms is None:
            continue
        k = a["kind"]
        if k == "favor":
            add(a["sku_id"], ms, favor_ct=1)
        elif k == "cart":
            add(a["sku_id"], ms, cart_ct=1)
        elif k == "comment":
            add(a["sku_id"], ms, comment_ct=1, good_comment_ct=1 if a["appraise"] == "1201" else 0)
        elif k == "refund":
            m = {"refund_amount": a["refund_amount"] or zero}
            if a["order_id"] is not None:
                m["refund_oid"] = a["order_id"]
            add(a["sku_id"], ms, **m)
    for w in order_wide(base):
        add(w[2], parse_local(w[19]), order_sku_num=w[4] or 0, order_amount=w[9] or zero, order_oid=w[1])
    for p in payment_wide(base):
        add(p[7], parse_local(p[3]), payment_amount=p[14] or zero, paid_oid=p[6])
    out = []
    for (stt, edt, sku), a in acc.items():
        s = dm["DIM_SKU_INFO"].get(str(sku), {})
        spu, tm, c3 = _big(s.get("SPU_ID")), _big(s.get("TM_ID")), _big(s.get("CATEGORY3_ID"))
        try:
            price = Decimal(s["PRICE"]).quantize(Decimal("0.01")) if s.get("PRICE") is not None else None
        except Exception:
            price = None
        n, amt, ids = a["n"], a["amt"], a["ids"]
        out.append((stt, edt, sku, s.get("SKU_NAME"), price, spu,
                    dm["DIM_SPU_INFO"].get(str(spu), {}).get("SPU_NAME") if spu is not None else None, tm,
                    dm["DIM_BASE_TRADEMARK"].get(str(tm), {}).get("TM_NAME") if tm is not None else None, c3,
                    dm["DIM_BASE_CATEGORY3"].get(str(c3), {}).get("NAME") if c3 is not None else None,
                    n["display_ct"], n["click_ct"], n["favor_ct"], n["cart_ct"], n["order_sku_num"],
                    amt["order_amount"], len(ids["order_oid"]), amt["payment_amount"], len(ids["paid_oid"]),
                    len(ids["refund_oid"]), amt["refund_amount"], n["comment_ct"], n["good_comment_ct"], a["ts"]))
    return out


def latest_gauge(base):
    field = {"cpu": "usedPercent", "mem": "usedPercent", "swap": "usedPercent", "disk": "usedPercent",
             "load": "load5", "net": "bytesSent"}
    acc = {}
    for r in rows(base, "host_metrics"):
        tags = dict(r["tags"] or [])
        c, h = tags.get("cluster_name"), tags.get("host_ip")
        if c is None or h is None:
            continue
        f = field.get(r["name"])
        v = num(dict(r["fields"] or []).get(f)) if f else None
        a = acc.setdefault((c, h, r["name"]), [0, r["timestamp"], None])
        a[0] += 1
        if r["timestamp"] > a[1]:
            a[1], a[2] = r["timestamp"], v
        elif r["timestamp"] == a[1] and v is not None and (a[2] is None or v > a[2]):
            a[2] = v
    return [(*k, *v) for k, v in acc.items()]


def dim_join_changing(base):
    versions = defaultdict(list)
    for r in {r["change_id"]: r for r in rows(base, "db_changes")}.values():
        parts = r["topic"].split(".")
        if len(parts) < 3 or parts[2] != "user_info":
            continue
        op = r["op"].upper()
        img = image(r["before"] if op == "DELETE" else r["after"])
        if img.get("id") is None:
            continue
        versions[img["id"]].append((int(r["captured_at"].timestamp() * 1000), r["change_id"], op, image(r["after"])))
    out = []
    for o in {o["id"]: o for o in rows(base, "order_info")}.values():
        ms = parse_local(o["create_time"])
        g = None
        if ms is not None and o["user_id"] is not None:
            cands = [v for v in versions.get(str(o["user_id"]), []) if v[0] <= ms]
            if cands:
                v = max(cands, key=lambda x: (x[0], x[1]))
                g = None if v[2] == "DELETE" else v[3].get("gender")
        out.append((o["id"], o["user_id"], o["create_time"], g))
    return out


def day_bounds(base):
    out = []
    for p in {p["id"]: p for p in rows(base, "payment_info")}.values():
        ms = parse_local(p["create_time"])
        if ms is None:
            out.append((p["id"], p["create_time"], None, None, None))
            continue
        d = local_text(ms, "%Y-%m-%d")
        out.append((p["id"], p["create_time"], d + " 00:00:00", d + " 23:59:59", local_text(ms + 7 * 86_400_000)))
    return out


def decode_app_log(base):
    return [(r["record_id"], r["mid"], r["uid"], r["claimed"], r["vc"], r["ch"], r["ar"], r["has_start"],
             r["page_id"], r["last_page_id"], r["item"], r["item_type"], r["during_time"], len(r["displays"]),
             r["ts"], line)
            for r, line in ((d, raw["line"]) for raw in rows(base, "app_log")
                            for d in [decode(raw["line"])] if d is not None
                            for _ in [d.update(record_id=raw["record_id"])])]


def dim_store_refresh(base):
    store = {(r["dim_table"], r["id"]): dict(r["attrs"] or []) for r in rows(base, "dim_rows")}
    for sink, key, attrs in dim_upsert(base):
        cur = store.setdefault((sink.upper(), key), {})
        for k, v in attrs.items():
            if v is not None:
                cur[k.upper()] = v
    return [(t, k, a) for (t, k), a in store.items()]


def cdc_retractions(base):
    out = []
    for cid, db, table, typ, data, before in cdc_normalize(base):
        if typ in ("read", "insert"):
            out.append((cid, 1, table, True, data))
        elif typ == "delete":
            out.append((cid, 1, table, False, before))
        elif typ == "update":
            out += [(cid, 1, table, False, before), (cid, 2, table, True, data)]
    return out

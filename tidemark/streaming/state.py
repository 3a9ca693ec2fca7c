"""Keyed-state functions for ``applyInPandasWithState``.

Each function receives one key's new rows of a micro-batch in chunks, in any
order, and advances a small per-key state that Spark's state store checkpoints.
One device can send a large share of all rows, so each chunk is reduced to what
the result needs before the next one is read.

Most devices send a few pages, while every call costs some milliseconds.  So the
functions on pages take a group of devices at a time (see ``device_group``) and
hold one entry for each device, with a timer of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.settings import BOUNCE_TIMEOUT_MS, DAY_MS, LOCAL_OFFSET_MS, OUTAGE_DELAY_MS, OUTAGE_LIMIT


#: Groups of devices; a checkpoint holds one state for each, so the number stays the same.
DEVICE_GROUPS = 1024


def device_group() -> Column:
    """The group whose state holds a row's device."""
    return F.pmod(F.xxhash64("mid"), F.lit(DEVICE_GROUPS)).alias("device_group")


def _set_timeout(state, at_ms: int) -> None:
    """Event-time timeout, never at or below the current watermark."""
    state.setTimeoutTimestamp(max(int(at_ms), state.getCurrentWatermarkMs() + 1))


def _is_entry(last_page_id) -> bool:
    """Whether a page has no page before it: none, an empty one or a missing value."""
    return not last_page_id or last_page_id != last_page_id


def _timers(devices, state) -> int:
    """The time before which devices are due; each of ``devices`` starts with its name and its timer.

    A group has one timeout, that of its first device: once it has passed, that device is due.
    """
    now = state.getCurrentWatermarkMs()
    return max(now, min(due for _, due, *_ in devices) + 1) if state.hasTimedOut else now


def _keep(devices: list[tuple], state) -> None:
    """Hold ``devices`` until the first of their timers."""
    if devices:
        state.update((devices,))
        _set_timeout(state, min(due for _, due, *_ in devices))
    else:
        state.remove()


def _devices(rows: pd.DataFrame, key) -> list:
    """The device of each row; rows that don't name it are all of the device ``key``."""
    return rows["mid"].tolist() if "mid" in rows else [key[0]] * len(rows)


VISIT_OUT = "mid string, visit_date string, record_id long, ts long, vc string, ch string, ar string, is_new string"
VISIT_STATE = "devices array<struct<mid:string,due:bigint,days:array<bigint>,marked:array<bigint>>>"
_VISIT_COLS = ["ts", "record_id", "vc", "ch", "ar", "is_new"]
VISIT_IN = ["mid", "last_page_id", *_VISIT_COLS]


def unique_visits(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """First entry page per device and local day; a day's mark expires a day after it is set."""
    held = state.get[0] if state.exists else []
    before = _timers(held, state)
    seen = {mid: (due, dict(zip(days, marked))) for mid, due, days, marked in held}
    first: dict[tuple, tuple] = {}  # the first entry page of each device and day so far
    sent = set()
    for rows in batches:
        mids = _devices(rows, key)
        sent.update(mids)
        for mid, last_page_id, *page in zip(mids, *(rows[c].tolist() for c in ["last_page_id", *_VISIT_COLS])):
            if _is_entry(last_page_id):
                visit = mid, (page[0] + LOCAL_OFFSET_MS) // DAY_MS
                if visit not in first or page[:2] < first[visit][:2]:
                    first[visit] = page
    new = {(mid, day): page for (mid, day), page in first.items() if mid not in seen or day not in seen[mid][1]}
    for (mid, day), page in new.items():
        seen.setdefault(mid, (0, {}))[1][day] = int(page[0])
    devices = []
    for mid, (due, marks) in seen.items():
        if mid in sent:
            latest = max(marks.values())
            marks = {day: at for day, at in marks.items() if at + DAY_MS > latest}
            due = max(latest + DAY_MS, state.getCurrentWatermarkMs() + 1)
        elif due < before:
            continue
        devices.append((mid, due, list(marks), list(marks.values())))
    _keep(devices, state)
    if new:
        yield pd.DataFrame([(mid, (date(1970, 1, 1) + timedelta(days=day)).isoformat(), *page)
                            for (mid, day), page in new.items()], columns=["mid", "visit_date", *_VISIT_COLS])


BOUNCE_OUT = "record_id long, mid string, ts long, page_id string, vc string, ch string, ar string, is_new string"
BOUNCE_STATE = ("devices array<struct<mid:string,due:bigint,record_id:bigint,ts:bigint,page_id:string,vc:string,"
                "ch:string,ar:string,is_new:string>>")
_BOUNCE_COLS = ["record_id", "ts", "page_id", "vc", "ch", "ar", "is_new"]
BOUNCE_IN = ["mid", "last_page_id", *_BOUNCE_COLS]


def bounces(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Entry pages followed by another entry page, or by nothing within 10 s of event time.

    Of pages that are no entries, only their place in time is held.
    """
    held = [tuple(device) for device in state.get[0]] if state.exists else []
    before = _timers(held, state)
    numbers: dict[str, int] = {}  # of the devices that sent pages
    entries, places = [], []
    for rows in batches:
        mids = _devices(rows, key)
        entry = np.fromiter(map(_is_entry, rows["last_page_id"].tolist()), bool, len(rows))
        device = np.fromiter((numbers.setdefault(mid, len(numbers)) for mid in mids), np.int64, len(rows))
        places.append((device, rows["ts"].to_numpy(), rows["record_id"].to_numpy(), entry))
        entries += compress(zip(mids, *(rows[c].tolist() for c in _BOUNCE_COLS)), entry)
    left = [(mid, *page) for mid, due, *page in held if mid not in numbers and due < before]
    kept = [device for device in held if device[0] not in numbers and device[1] >= before]
    if places:
        waiting = [(mid, *page) for mid, _, *page in held if mid in numbers]
        # The page that still waits comes first, even before pages that arrive late.
        places.append((np.array([numbers[page[0]] for page in waiting], np.int64),
                       np.array([page[2] for page in waiting], np.int64),
                       np.array([page[1] for page in waiting], np.int64), np.ones(len(waiting), bool)))
        device, ts, ids, entry = map(np.concatenate, zip(*places))
        late = np.arange(len(ts)) < len(ts) - len(waiting)
        order = np.lexsort((ids, ts, late, device))
        device, ts, entry = device[order], ts[order], entry[order]
        last = np.append(device[1:] != device[:-1], True)
        follows = np.append((np.diff(ts) >= BOUNCE_TIMEOUT_MS) | entry[1:], False)
        # Entry pages in the order in which they were read, as ``entries`` has them.
        page_of = (np.cumsum(np.concatenate([p[3] for p in places])) - 1)[order]
        entries += waiting
        left += [entries[i] for i in page_of[entry & follows & ~last].tolist()]
        for i in page_of[entry & last].tolist():
            mid, record_id, at, *texts = entries[i]
            due = max(at + BOUNCE_TIMEOUT_MS, state.getCurrentWatermarkMs() + 1)
            kept.append((mid, due, record_id, at, *(None if pd.isna(v) else v for v in texts)))
    _keep(kept, state)
    if left:
        yield pd.DataFrame(left, columns=["mid", *_BOUNCE_COLS])


OUTAGE_OUT = ("cluster_name string, host_ip string, trigger_time long, alert_no int, fired_at long, "
              "recover boolean, recover_time long, cpu_used double, mem_used double, swap_used double, "
              "load5 double")
OUTAGE_STATE = "last_ts long, sent int, cpu_used double, mem_used double, swap_used double, load5 double"
_READ = ["cpu_used", "mem_used", "swap_used", "load5"]


def outages(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per host: alert every 10 s of silence (at most limit + 1 per silence), recover on return."""
    cluster, host = key
    out = []
    if state.exists:
        last_ts, sent, *readings = state.get
        readings = list(readings)
    else:
        last_ts, sent, readings = None, 0, [None] * 4

    def owe_until(limit_ts):
        nonlocal sent
        n = min((limit_ts - last_ts) // OUTAGE_DELAY_MS, OUTAGE_LIMIT + 1)
        while sent < n:
            sent += 1
            out.append((cluster, host, last_ts, sent, last_ts + sent * OUTAGE_DELAY_MS, False, None, *readings))

    if state.hasTimedOut:
        owe_until(state.getCurrentWatermarkMs())
    else:
        # Several heartbeats at one time: the greatest reading of each kind counts.
        rows = pd.concat([b.groupby("timestamp", as_index=False)[_READ].max() for b in batches])
        rows = rows.groupby("timestamp", as_index=False)[_READ].max().sort_values("timestamp")
        for r in rows.itertuples(index=False):
            t = int(r.timestamp)
            if last_ts is not None and t <= last_ts:
                continue
            if last_ts is not None:
                owe_until(t - 1)
                if t - last_ts > OUTAGE_DELAY_MS:
                    out.append((cluster, host, last_ts, 0, t, True, t, None, None, None, None))
            last_ts, sent = t, 0
            for i, c in enumerate(_READ):
                v = getattr(r, c)
                if v is not None and not pd.isna(v):
                    readings[i] = float(v)
    if last_ts is not None:
        state.update((last_ts, sent, *readings))
        if sent < OUTAGE_LIMIT + 1:
            _set_timeout(state, last_ts + (sent + 1) * OUTAGE_DELAY_MS)
    if out:
        yield pd.DataFrame(out, columns=["cluster_name", "host_ip", "trigger_time", "alert_no", "fired_at",
                                         "recover", "recover_time", *_READ])

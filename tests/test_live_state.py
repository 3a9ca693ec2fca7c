"""Live state per key: rows come in chunks of any size and order, over several micro-batches."""

from __future__ import annotations

import random
import time

import pandas as pd
import pytest

from tidemark.streaming import asof
from tidemark.streaming import state as live

DAY = 86_400_000


class KeptState:
    """What Spark hands to a keyed function, for one key."""

    def __init__(self):
        self.value, self.timeout, self.hasTimedOut = None, None, False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def getCurrentWatermarkMs(self):
        return 0


def run(step, batches, chunk):
    """Rows that ``step`` gives for one device over all micro-batches, then at its time-out."""
    state, out = KeptState(), []
    for rows in batches:
        frame = pd.DataFrame(rows)
        out += step(("m",), iter([frame[i:i + chunk] for i in range(0, len(frame), chunk)]), state)
    state.hasTimedOut = True
    if state.exists:
        out += step(("m",), iter([]), state)
    return sorted(r for part in out for r in part[["record_id", "ts", "vc"]].itertuples(index=False, name=None))


def log(seed, step_ms):
    draw, at, rows = random.Random(seed), 10 * DAY, []
    for i in range(300):
        at += draw.choice([0, 1, step_ms // 2, step_ms])
        rows.append({"record_id": i, "ts": at, "last_page_id": draw.choice([None, "", "home", "home"]), "page_id": "p",
                     "vc": draw.choice(["v1", None]), "ch": None, "ar": "1", "is_new": "0"})
    batches = [rows[:1], rows[1:120], rows[120:]]
    for batch in batches:
        draw.shuffle(batch)
    return rows, batches


@pytest.mark.parametrize("chunk", [1, 7, 1000])
@pytest.mark.parametrize("seed", range(3))
def test_bounces_in_chunks(seed, chunk):
    rows, batches = log(seed, 10_000)
    rows = sorted(rows, key=lambda r: (r["ts"], r["record_id"]))
    expected = [(r["record_id"], r["ts"], r["vc"]) for r, after in zip(rows, [*rows[1:], None])
                if not r["last_page_id"] and (after is None or after["ts"] - r["ts"] >= 10_000 or not after["last_page_id"])]
    assert expected and run(live.bounces, batches, chunk) == sorted(expected, key=lambda r: r[0])


@pytest.mark.parametrize("chunk", [1, 7, 1000])
@pytest.mark.parametrize("seed", range(3))
def test_first_visits_of_a_day_in_chunks(seed, chunk):
    rows, batches = log(seed, DAY // 4)
    expected = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["record_id"])):
        if not r["last_page_id"]:
            expected.setdefault((r["ts"] + 8 * 3_600_000) // DAY, (r["record_id"], r["ts"], r["vc"]))
    assert len(expected) > 5 and run(live.unique_visits, batches, chunk) == sorted(expected.values())


def test_pages_that_arrive_late_follow_the_waiting_one():
    page = {"page_id": "p", "vc": "v", "ch": None, "ar": None, "is_new": None}
    waiting = page | {"record_id": 5, "ts": 50_000, "last_page_id": None}
    late = page | {"record_id": 1, "ts": 20_000, "last_page_id": "home"}
    assert run(live.bounces, [[waiting], [late]], 10) == []
    assert run(live.bounces, [[waiting], [late | {"last_page_id": ""}]], 10) == [(1, 20_000, "v"), (5, 50_000, "v")]


@pytest.mark.parametrize("step", [live.unique_visits, live.bounces])
def test_devices_with_few_pages_take_little_time(step):
    """Most devices send a few pages, so the fixed cost of a device decides how long a large log takes."""
    rows, _ = log(0, 1_000)
    frame, best = pd.DataFrame(rows[:20]), float("inf")
    for _ in range(50):
        began = time.process_time()
        list(step(("m",), iter([frame]), KeptState()))
        best = min(best, time.process_time() - began)
    assert best < 0.0012


class TimedState(KeptState):
    """State that also knows how far event time has come."""

    watermark = 0

    def getCurrentWatermarkMs(self):
        return self.watermark


@pytest.mark.parametrize("step,step_ms", [(live.unique_visits, DAY // 3), (live.bounces, 10_000)])
def test_devices_of_a_group_do_not_mix(step, step_ms):
    """Devices that share a state give the same rows, in the same micro-batches, as devices by themselves."""
    names = ["a", "b", "c", "d"]
    rows = sorted((r | {"mid": mid, "record_id": 1000 * i + r["record_id"]} for i, mid in enumerate(names)
                   for r in log(i, step_ms)[0][:40 * i + 1]), key=lambda r: r["ts"])
    batches = [rows[i:i + 9] for i in range(0, len(rows), 9)] + [[]]

    def outputs(groups):
        states, given, watermark = {group: TimedState() for group in groups}, [], 0
        for batch in batches:
            out = []
            for group, state in states.items():
                state.watermark = watermark
                frame = pd.DataFrame([r for r in batch if r["mid"] in group])
                state.hasTimedOut = frame.empty
                if not frame.empty:
                    out += step((group,), iter([frame[:5], frame[5:]] if len(frame) > 5 else [frame]), state)
                elif state.exists and state.timeout < watermark:
                    out += step((group,), iter([]), state)
            given.append(sorted(r for part in out for r in part[["mid", "record_id", "ts"]].itertuples(index=False, name=None)))
            watermark = max([watermark, *(r["ts"] - 1_000 for r in batch)])
        return given

    alone = outputs(names)
    assert sum(map(len, alone)) > 10 and outputs(["abcd"]) == alone


class Versions(dict):
    """The map state of one key; counts the calls, each of which asks the state store."""

    calls = 0

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_changes_at_one_time_ask_the_store_once():
    join = asof.AsOfJoin()
    join.versions = Versions()
    changes = pd.DataFrame({"at": [5, 5, 5, 9], "change_id": [2, 3, 1, 4], "value": ["b", "c", "a", None],
                            "fact_id": [None] * 4})
    list(join.handleInputRows(("7",), iter([changes[:2], changes[2:]]), None))
    assert join.versions == {(5,): (3, "c"), (9,): (4, None)}
    assert join.versions.calls == 4  # one look and one update for each of the two times

"""Live join of facts with a dimension that changes, as of each fact's time.

Facts wait in Spark's state store until the watermark has passed them, so every
change up to their time has arrived; then they take the version in force.  Of old
versions only the one still in force is kept.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class AsOfJoin(StatefulProcessor):
    """Rows of one key: changes ``(at, change_id, value)`` and facts ``(at, fact_id)``, times in microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getMapState("versions", "at bigint", "change_id bigint, value string")
        self.waiting = handle.getListState("waiting", "at bigint, fact_id bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Plain values: most keys have a few rows, for which each step of pandas costs more than its work.
        changes, facts = {}, []
        for chunk in rows:
            for at, change_id, value, fact_id in zip(*(chunk[c].tolist() for c in ("at", "change_id", "value", "fact_id"))):
                if not pd.isna(fact_id):
                    facts.append((int(at), int(fact_id)))
                elif int(at) not in changes or changes[int(at)][0] <= change_id:
                    # Of several changes at one time the last one counts.
                    changes[int(at)] = int(change_id), None if pd.isna(value) else value
        for at, change in changes.items():
            known = self.versions.getValue((at,))
            if known is None or known[0] <= change[0]:
                self.versions.updateValue((at,), change)
        if facts:
            self.waiting.appendList(facts)
            self.handle.registerTimer(max(at for at, _ in facts) // 1000 + 1)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = list(self.waiting.get())
        due, left = [w for w in waiting if w[0] < passed], [w for w in waiting if w[0] >= passed]
        self.waiting.put(left) if left else self.waiting.clear()
        versions = sorted(((at[0], v[1]) for at, v in self.versions.iterator()), key=lambda version: version[0])
        times = [at for at, _ in versions]
        for at in times[:bisect_left(times, passed)][:-1]:
            self.versions.removeKey((at,))
        if due:
            found = [bisect_right(times, at) for at, _ in due]
            yield pd.DataFrame({"fact_id": [i for _, i in due],
                                "value": pd.Series([versions[n - 1][1] if n else None for n in found], dtype=object)})

    def close(self) -> None:
        pass


def join_as_of(rows: DataFrame) -> DataFrame:
    """``(fact_id, value)`` of all facts in a watermarked stream of both kinds of rows, keyed by ``key``."""
    return rows.groupBy("key").transformWithStateInPandas(
        AsOfJoin(), "fact_id bigint, value string", "Append", "EventTime")


class state_on_disk:
    """Start queries inside this block with the state store that keeps its rows on disk; joins as of a time need it."""

    def __init__(self, spark):
        self.conf = spark.conf

    def __enter__(self):
        self.before = self.conf.get(_PROVIDER, None)
        self.conf.set(_PROVIDER, _ROCKSDB)

    def __exit__(self, *_):
        if self.before is None:
            self.conf.unset(_PROVIDER)
        else:
            self.conf.set(_PROVIDER, self.before)

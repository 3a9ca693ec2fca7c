"""The bucketed store: every version can be rebuilt, and untouched buckets keep their files."""

from __future__ import annotations

from collections import defaultdict

import pytest

import models as M
from compare import assert_same
from tidemark.operators import dimensions
from tidemark.plans import changes
from tidemark.sources.store import BucketStore


def expected_versions(base):
    """``(version, table, id, attrs, row_version)`` by applying the changes of each span of time anew."""
    captured = {r["change_id"]: r["captured_at"].timestamp() // 600 for r in M.rows(base, "db_changes")}
    updates = [(cid, sink.upper(), data[pk or "id"], data) for cid, _, _, kind, sink, pk, data in sorted(
        M.cdc_routing(base), key=lambda c: c[0]) if kind == "hbase" and data.get(pk or "id") is not None]
    spans = sorted({captured[u[0]] for u in updates})
    for version in range(len(spans) + 1):
        rows = {(t, i): dict(a) for t, ids in M.dims(base).items() for i, a in ids.items()}
        touched = defaultdict(int)
        for cid, table, key, data in updates:
            batch = spans.index(captured[cid]) + 1
            if batch <= version:
                rows.setdefault((table, key), {}).update({k.upper(): v for k, v in data.items() if v is not None})
                touched[table, key] = max(touched[table, key], batch)
        yield from ((version, *k, attrs, touched[k]) for k, attrs in rows.items())


def test_every_version_of_the_dimension_store(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = changes.dim_store_versions(spark, base).collect()
    want = list(expected_versions(base))
    assert max(w[0] for w in want) > 2
    assert_same([tuple(r)[:5] for r in got], want)
    buckets, latest = {}, defaultdict(int)
    for r in got:
        assert buckets.setdefault((r.dim_table, r.id), r.bucket) == r.bucket
        latest[r.version, r.bucket] = max(latest[r.version, r.bucket], r.row_version)
    assert len(set(buckets.values())) > 1
    assert all(r.bucket_version == latest[r.version, r.bucket] for r in got)


@pytest.fixture
def store(spark, tmp_path):
    made = BucketStore(spark, str(tmp_path / "store"), dimensions.STORED_ROW, ["dim_table", "id"], 8)
    rows = spark.createDataFrame([("T", str(i), {"A": "0", "N": None}) for i in range(40)],
                                 "dim_table string, id string, attrs map<string,string>")
    made.publish(dimensions.first_rows(rows), 0)
    return made


def change(spark, version, *rows):
    made = spark.createDataFrame([("T", i, 0, c, {"A": a}) for i, c, a in rows],
                                 "dim_table string, id string, at bigint, change_id bigint, attrs map<string,string>")
    return dimensions.changed_rows(made, version), version, dimensions.merge_stored


def attrs(store, version=None):
    return {r.id: r.a for r in store.read(version).select("id", dimensions.plain_attrs().alias("a")).collect()}


def test_only_touched_buckets_are_written(spark, store):
    store.update(*change(spark, 1, ("3", 5, "x")))
    store.update(*change(spark, 2))
    first, second, third = (store.manifest(v) for v in range(3))
    assert len(first) > 4 and [b for b in first if second[b] != first[b]] == [b for b in second if second[b] == 1]
    assert list(second.values()).count(1) == 1 and second == third
    assert attrs(store, 0)["3"]["A"] == "0" and attrs(store)["3"] == {"A": "x", "N": None}


def test_a_late_batch_does_not_undo_later_changes(spark, store):
    store.update(*change(spark, 1, ("3", 9, "new"), ("50", 1, "y")))
    store.update(*change(spark, 2, ("3", 4, "old"), ("50", 2, None)))
    assert attrs(store)["3"]["A"] == "new" and attrs(store)["50"] == {"A": "y"}


def test_unfinished_versions_stay_unseen_and_retries_change_nothing(spark, store):
    rows, version, merge = change(spark, 1, ("3", 5, "x"))
    merge(store.read(0).drop("bucket", "bucket_version"), rows).limit(1).withColumn("bucket", store.bucket()) \
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("bucket") \
        .parquet(f"{store.base}/data/version=1")  # a writer that was lost half way
    assert store.latest() == 0 and attrs(store)["3"]["A"] == "0"
    for _ in range(2):
        store.update(rows, version, merge)
    assert store.latest() == 1 and len(attrs(store)) == 40 and attrs(store)["3"]["A"] == "x"
    assert store.every_version().count() == 80

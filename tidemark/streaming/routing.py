"""Live change routing: dimension upserts and fact topics, replay-safe.

Each micro-batch runs in ``foreachBatch``:

1. the routing rules are re-read, so rule changes apply to later changes;
2. missing dimension tables get their layout from the rule that first names
   them (written once, never altered);
3. dimension changes are merged into the store: only the hash buckets that hold
   changed keys are read and rewritten, as the batch's version, and its manifest
   names the earlier files of all others; the changes are also kept as a log, from
   which lookups get the rows of any time;
4. fact changes go to ``facts/batch_id=<n>/topic=<t>``.

Versions and fact folders that are complete are never written again, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import cdc, dimensions
from tidemark.sources import versions
from tidemark.sources.store import BucketStore

def dimension_store(spark, out_dir: str, buckets: int = 64) -> BucketStore:
    """The store that live jobs keep below ``out_dir``; version ``n + 1`` follows micro-batch ``n``."""
    return BucketStore(spark, f"{out_dir}/dimensions", dimensions.STORED_ROW, ["dim_table", "id"], buckets)


def seed_store(dim_rows: DataFrame, out_dir: str) -> None:
    """Start the store with existing dimension rows, as version 0."""
    dimension_store(dim_rows.sparkSession, out_dir).publish(dimensions.first_rows(dim_rows), 0)


def provision(spark, layout: DataFrame, base: str) -> None:
    """Create each dimension table's layout once; existing ones are left as they are."""
    for (table,) in layout.select("sink_table").distinct().collect():  # one row per dimension table
        layout.filter(F.col("sink_table") == table).write.mode("ignore").parquet(f"{base}/{table}")


def route_batch(batch: DataFrame, batch_id: int, rules: DataFrame, out_dir: str, snapshot_type: str = "read") -> None:
    spark = batch.sparkSession
    routed = cdc.routing(batch, rules, snapshot_type, ["captured_at"]).persist()
    try:
        provision(spark, dimensions.provision_layout(rules), f"{out_dir}/layouts")
        changes = dimensions.dimension_changes(routed)
        dimension_store(spark, out_dir).update(dimensions.changed_rows(changes, batch_id + 1), batch_id + 1,
                                               dimensions.merge_stored)
        versions.publish_batch(changes, f"{out_dir}/dimension_changes", batch_id)
        versions.publish_batch(cdc.routed_facts(routed, ["captured_at"]), f"{out_dir}/facts", batch_id, "topic")
    finally:
        routed.unpersist()


def start_routing(changes: DataFrame, load_rules: Callable[[], DataFrame], out_dir: str, checkpoint: str,
                  available_now: bool = True, snapshot_type: str = "read"):
    """Start routing a stream of raw change records; ``load_rules`` is called per batch.

    Each change is routed once, however late it or its copies (same
    ``change_id``) arrive.  So the stream remembers all ids it has seen; use the
    RocksDB state store, which keeps them on disk.
    """
    unique = changes.dropDuplicates(["change_id"])
    w = (unique.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: route_batch(df, bid, load_rules(), out_dir, snapshot_type)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_store(spark, out_dir: str) -> DataFrame:
    """The current dimension rows."""
    return dimension_store(spark, out_dir).read().select("dim_table", "id", dimensions.plain_attrs().alias("attrs"))


def read_history(spark, out_dir: str, dim_rows: DataFrame) -> DataFrame:
    """All writes to the store so far, for lookups as of a time; it began with ``dim_rows``."""
    changes = spark.read.parquet(f"{out_dir}/dimension_changes").drop("batch_id")
    return dimensions.store_history(dim_rows, changes)


def read_facts(spark, out_dir: str) -> DataFrame:
    """Fact changes delivered so far, one row per change."""
    return spark.read.parquet(f"{out_dir}/facts").select("topic", "change_id", "value")

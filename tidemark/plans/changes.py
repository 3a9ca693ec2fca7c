"""Change-data jobs over the captured database log and the routing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, dimensions
from tidemark.session import materialize, run_folder
from tidemark.sources.store import BucketStore
from tidemark.sources.tables import read_table

SOURCE_DATABASE = "shopdb"


def _changes(spark, base_dir):
    return read_table(spark, base_dir, "db_changes")


def _routes(spark, base_dir):
    return read_table(spark, base_dir, "table_routes")


def cdc_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized changes with exact-text row images."""
    return cdc.normalize(_changes(spark, base_dir))


def cdc_drop_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized changes that carry a new row image."""
    return cdc.drop_empty(cdc.normalize(_changes(spark, base_dir)))


def cdc_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes with their current routing rule."""
    return cdc.route(cdc.drop_empty(cdc.normalize(_changes(spark, base_dir))), _routes(spark, base_dir))


def cdc_prune_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed changes keeping only the listed fields."""
    return cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir))


def cdc_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole routing job's routed changes."""
    return cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir))


def dim_provision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column layout of each dimension table."""
    return dimensions.provision_layout(_routes(spark, base_dir))


def dim_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current dimension rows built from routed dimension changes."""
    return dimensions.upsert_rows(cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir)))


def dim_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored dimension rows with routed updates applied."""
    updates = dimensions.upsert_rows(cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir)))
    return dimensions.refresh_store(read_table(spark, base_dir, "dim_rows"), updates)


STORE_BATCH_US = 600_000_000


def dim_store_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the dimension store, written batch by batch of ten minutes of capture time."""
    routed = cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir), keep=["captured_at"])
    batch = F.floor(F.col("at") / STORE_BATCH_US)
    changes = materialize(dimensions.dimension_changes(routed).withColumn("batch", batch), "dimension-changes", "batch")
    store = BucketStore(spark, run_folder(spark, "dimension-store"), dimensions.STORED_ROW, ["dim_table", "id"])
    store.publish(dimensions.first_rows(read_table(spark, base_dir, "dim_rows")), 0)
    batches = [r.batch for r in changes.select("batch").distinct().orderBy("batch").collect()]
    for version, number in enumerate(batches, 1):
        store.update(dimensions.changed_rows(changes.filter(F.col("batch") == number), version), version,
                     dimensions.merge_stored)
    return store.every_version().select("version", "dim_table", "id", dimensions.plain_attrs().alias("attrs"),
                                        "row_version", "bucket", "bucket_version")


def cdc_current_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every captured source table."""
    return cdc.current_tables(_changes(spark, base_dir), SOURCE_DATABASE)


def cdc_retractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes as add and retract rows."""
    return cdc.retractions(_changes(spark, base_dir))


def routed_fact_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed fact changes by target topic."""
    return cdc.routed_facts(cdc.routing(_changes(spark, base_dir), _routes(spark, base_dir)))


def dimension_camel_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SKU dimension with camelCase typed columns."""
    skus = dimensions.camel_attrs(read_table(spark, base_dir, "dim_rows")
                                  .filter(F.col("dim_table") == "DIM_SKU_INFO"))
    a = F.col("attrs")
    return skus.select(F.col("id").try_cast("bigint").alias("id"), a["skuName"].alias("skuName"),
                       a["price"].try_cast("decimal(16,2)").alias("price"),
                       a["spuId"].try_cast("bigint").alias("spuId"), a["tmId"].try_cast("bigint").alias("tmId"),
                       a["category3Id"].try_cast("bigint").alias("category3Id"),
                       a["weight"].try_cast("double").alias("weight"))

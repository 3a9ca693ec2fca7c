"""A keyed table kept in hash buckets, one version after another.

A version writes only the buckets it changes, as ``version=<n>/bucket=<b>``, and
then a manifest that names, for every bucket, the version that holds it.  The
manifest makes the version complete: readers never see half of one, and a
retried version finds its finished parts and leaves them.  As each version
builds on the manifest of the one before, none lists older ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.versions import complete_versions, write_once


class BucketStore:
    """Rows of ``schema`` by ``keys``; the number of buckets stays the same for the life of a store.

    Choose it so that one bucket fits a task: a store of 1 TB has some thousand.
    """

    def __init__(self, spark: SparkSession, base: str, schema: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.base, self.schema, self.keys, self.buckets = spark, base, schema, list(keys), buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its keys alone."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def manifest(self, version: int) -> dict[int, int]:
        """For each bucket that holds rows in ``version``, the version that wrote it."""
        rows = self.spark.read.schema("bucket int, written int").parquet(f"{self.base}/manifest/version={version}")
        return {r.bucket: r.written for r in rows.select("bucket", "written").collect()}

    def latest(self) -> int | None:
        """The greatest complete version."""
        return max(complete_versions(self.spark, f"{self.base}/manifest"), default=None)

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a version (the latest by default), of some buckets or all, with ``bucket`` and ``bucket_version``."""
        version = self.latest() if version is None else version
        manifest = {} if version is None else self.manifest(version)
        chosen = manifest if buckets is None else manifest.keys() & set(buckets)
        return self._parts({(b, manifest[b]) for b in chosen})

    def _parts(self, parts: set[tuple[int, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], f"{self.schema}, bucket int, bucket_version int")
        paths = [f"{self.base}/data/version={v}/bucket={b}" for b, v in sorted(parts)]
        return self.spark.read.option("basePath", f"{self.base}/data").parquet(*paths).withColumnRenamed(
            "version", "bucket_version")

    def every_version(self) -> DataFrame:
        """The rows of all complete versions with their ``version``; each part is read once."""
        held = [(v, b, w) for v in complete_versions(self.spark, f"{self.base}/manifest")
                for b, w in self.manifest(v).items()]
        versions = self.spark.createDataFrame(held, "version int, bucket int, bucket_version int")
        return self._parts({(b, w) for _, b, w in held}).join(versions, ["bucket", "bucket_version"])

    def publish(self, rows: DataFrame, version: int, kept: dict[int, int] | None = None) -> None:
        """Write ``rows``, the whole content of their buckets, as ``version``; other buckets stay as ``kept`` says."""
        data = f"{self.base}/data/version={version}"
        out = rows.withColumn("bucket", self.bucket())
        write_once(out.repartition("bucket").sortWithinPartitions("bucket", *self.keys), data, "bucket")
        found = self.spark.read.schema(f"{self.schema}, bucket int").parquet(data).select("bucket").distinct().collect()
        manifest = (kept or {}) | {r.bucket: version for r in found}
        write_once(self.spark.createDataFrame(list(manifest.items()), "bucket int, written int").coalesce(1),
                   f"{self.base}/manifest/version={version}")

    def update(self, changes: DataFrame, version: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write as ``version`` what ``merge(stored rows, changes)`` makes of the version before.

        Both sides of the merge are limited to the buckets that hold changed keys.
        The first version of a store builds on nothing.
        """
        begun = complete_versions(self.spark, f"{self.base}/manifest", before=version)
        kept = self.manifest(version - 1) if begun else {}
        touched = [r[0] for r in changes.select(self.bucket()).distinct().collect()]  # at most one row a bucket
        stored = self._parts({(b, kept[b]) for b in kept.keys() & set(touched)}).drop("bucket", "bucket_version")
        self.publish(merge(stored, changes), version, kept)

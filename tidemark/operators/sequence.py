"""Per-key sequence steps (next row, carried values) without per-key hot spots.

A window partitioned only by a device or host sends all of that key's rows
to one task; one busy key can hold a large share of the data.  These helpers
partition by ``(key, time bucket)`` instead, so a key's rows spread over as
many tasks as it has buckets, and stitch bucket boundaries together with a
small table of one row per ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, bucket_ms: int) -> Column:
    return F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint")


def with_next(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
              carry: Sequence[str], bucket_ms: int, prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each column of ``carry``: its value on the key's next row.

    Rows are ordered by ``order`` (which starts with the time column ``ts``).
    The last row of a key gets nulls.  Inside a bucket the next row comes from
    ``lead``; the last row of a bucket takes the first row of the key's next
    non-empty bucket, from a table with one row per ``(key, bucket)`` that is
    joined on the same ``(key, bucket)`` partitioning the window already uses.
    """
    keys = list(keys)
    b = "_bkt"
    base = df.withColumn(b, _bucket(ts, bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    nxt = F.struct(*[F.col(c).alias(c) for c in carry])
    data = base.withColumn("_nx", F.lead(nxt).over(w))
    heads = base.groupBy(*keys, b).agg(F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                                      nxt.alias("_c"))).alias("_h"))
    wb = Window.partitionBy(*keys).orderBy(b)
    following = heads.select(*keys, b, F.lead(F.col("_h._c")).over(wb).alias("_nh"))
    out = data.join(following, keys + [b], "left").withColumn("_n", F.coalesce(F.col("_nx"), F.col("_nh")))
    return out.select(*df.columns, *[F.col("_n")[c].alias(prefix + c) for c in carry])


def carry_forward(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str],
                  bucket_ms: int, order: Sequence[str] | None = None) -> DataFrame:
    """Replace each column of ``values`` by the key's latest non-null value so far.

    ``df`` must hold one row per ``(key, ts)``, or per key and ``order``, which
    then starts with ``ts``.  Inside a bucket a running
    ``last(ignorenulls)`` does the work; the value entering a bucket comes
    from a running ``last`` over one summary row per ``(key, bucket)``.
    """
    keys = list(keys)
    b = "_bkt"
    order = list(order or [ts])
    base = df.withColumn(b, _bucket(ts, bucket_ms))
    w = (Window.partitionBy(*keys, b).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = base
    for c in values:
        data = data.withColumn(c, F.last(c, ignorenulls=True).over(w))
    ends = base.groupBy(*keys, b).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in values])
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*keys, b, *[F.last(c, ignorenulls=True).over(wb).alias("_in_" + c)
                                     for c in values])
    joined = data.join(before, keys + [b], "left")
    return joined.select(*[
        F.coalesce(F.col(c), F.col("_in_" + c)).alias(c) if c in values else F.col(c)
        for c in df.columns])


def running_sums(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str], bucket_ms: int,
                 prefix: str = "total_") -> DataFrame:
    """Add ``total_<c>`` for each column of ``values``: its sum over the key's rows up to this one.

    ``df`` must hold one row per ``(key, ts)``.  The sum of all earlier buckets
    comes from one summary row per ``(key, bucket)``.
    """
    keys = list(keys)
    b = "_bkt"
    base = df.withColumn(b, _bucket(ts, bucket_ms))
    inside = Window.partitionBy(*keys, b).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sums = base.groupBy(*keys, b).agg(*[F.sum(c).alias(c) for c in values])
    before = sums.select(*keys, b, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("_in_" + c) for c in values])
    data = base.select("*", *[F.sum(c).over(inside).alias("_own_" + c) for c in values])
    return data.join(before, keys + [b]).select(
        *[data[c] for c in df.columns], *[(F.col("_own_" + c) + F.col("_in_" + c)).alias(prefix + c) for c in values])

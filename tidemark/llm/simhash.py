"""Near-duplicate groups by SimHash fingerprints within a few bits.

Equal fingerprints are one point.  Points are compared inside the shards of
vantage-point trees.  At most ``max_bits`` differing bits over two halves of a
fingerprint leave one half with ``max_bits // 2`` at most, so there is a tree
for each half with that search radius.  A level of a tree has one vantage
point and the median distance to it: nearer points go inside, others outside.
By the triangle inequality, a point inside can only have partners outside if
it lies within the radius of the boundary; such points go to both sides.  Two
linked points therefore always meet in a shard, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import chunks, fields
from tidemark.operators.components import connected_components
from tidemark.session import materialize

SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the ``shingle``-word runs of a text, repeats included; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(r, SEED) for r in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = np.ascontiguousarray(hashes[start:start + (1 << 15)]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _with_fingerprint(rows: DataFrame, shingle: int) -> DataFrame:
    """``row`` and the ``fingerprint`` of ``text`` as a signed number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            prints = np.array([simhash(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints.view(np.int64))],
                                             names=["row", "fingerprint"])

    return rows.mapInArrow(hashed, fields(rows.schema["row"], "fingerprint bigint"))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _shards(points: DataFrame, max_bits: int, shard_size: int) -> DataFrame:
    """``(tree, shard, fingerprint)``: each point in every shard where it can meet a partner."""
    levels = max(1, int(np.ceil(np.log2(max(2, points.count() / shard_size)))))
    vantage = np.random.default_rng(SEED).integers(0, 1 << 32, (2, levels), np.int64)
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND((1 << 32) - 1)]
    # The distances have 33 values at most, so exact medians over all points stay small.
    middle = points.agg(*(F.percentile(F.bit_count(half.bitwiseXOR(int(v))), 0.5)
                          for half, row in zip(halves, vantage) for v in row)).first()
    bound = np.array([int(m or 0) for m in middle], np.int64).reshape(2, levels)
    radius = max_bits // 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for tree, half in enumerate((points >> np.uint64(32), points & np.uint64((1 << 32) - 1))):
                at, shard = np.arange(len(points)), np.zeros(len(points), np.int64)
                for v, edge in zip(vantage[tree], bound[tree]):
                    distance = np.bitwise_count(half ^ np.uint64(v)).astype(np.int64)[at]
                    both = (distance <= edge) & (distance > edge - radius)
                    shard = np.r_[2 * shard + (distance > edge), 2 * shard[both] + 1]
                    at = np.r_[at, at[both]]
                yield pa.RecordBatch.from_pydict({"tree": np.full(len(at), tree, np.int32), "shard": shard,
                                                  "fingerprint": points[at].view(np.int64)})

    return points.mapInArrow(place, "tree int, shard bigint, fingerprint bigint")


def linked_fingerprints(points: DataFrame, max_bits: int = 3, shard_size: int = 64) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    placed = _shards(points, max_bits, shard_size)
    a, b = placed.alias("a"), placed.alias("b")
    return a.join(b, (F.col("a.tree") == F.col("b.tree")) & (F.col("a.shard") == F.col("b.shard"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``root`` and least key of the group of each fingerprint."""
    least = materialize(prints.groupBy("fingerprint").agg(F.min("row").alias("least")), "simhash-points")
    groups = connected_components(linked_fingerprints(least.select("fingerprint"), max_bits))
    rooted = materialize(
        least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")), "simhash-roots")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return materialize(rooted.drop("least").join(names, "root"), "simhash-groups")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                          key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint``, ``root`` and ``component_id`` of every row.

    Documents link at ``max_bits`` or fewer differing bits; ``root`` names the
    connected group by its least fingerprint and ``component_id`` by its least
    key (null if all its keys are null).  Null, empty and blank texts have
    fingerprint zero and link like any other; repeated rows come back as often;
    other columns are ignored.
    """
    prints = materialize(_with_fingerprint(docs.select(docs[key].alias("row"), "text"), shingle), "simhash")
    return prints.join(_groups(prints, max_bits), "fingerprint").select(
        F.col("row").alias(key), "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id") -> DataFrame:
    """``docs`` with only the row of least ``key`` of each near-duplicate group, one if rows are repeated."""
    prints = materialize(_with_fingerprint(docs.select(docs[key].alias("row"), "text"), shingle), "simhash")
    whole = _with_fingerprint(docs.select(F.struct("*").alias("row"), docs["text"].alias("text")), shingle)
    return (whole.join(_groups(prints, max_bits), "fingerprint")
            .where(F.col(f"row.{key}").eqNullSafe(F.col("component_id")))
            .dropDuplicates(["root"]).select("row.*"))

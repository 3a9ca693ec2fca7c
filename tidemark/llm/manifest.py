"""A Merkle manifest of a table: proofs that single rows are unchanged.

Every row is a leaf.  Per group (a source) the leaves, in key order, are hashed
in runs of 16 to nodes, these again, up to one digest for the group; the groups'
digests give the root in the same way.  All levels are stored as node rows that
name their parent.  To check received rows, a recursive query climbs from every
leaf to the root, appending the siblings it passes and folding the received
digest with them.  Leaves of one run pass the same nodes above it, so they
climb as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

FAN_OUT = 16
#: Leaves whose climbs meet in one row of an upper node; the node has one copy for each such stretch of leaves.
STRETCH = 65_536
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_NODE = "struct<tree:bigint,level:int,pos:bigint>"
_TOP = -1  # the tree above the groups


def row_digest(*fields: Column) -> Column:
    """SHA-256 of values in order, each written as byte length, colon and text, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Save ``rows`` with their ``place`` (from 0) in the order of the columns ``order``.

    Rows are sorted by range over all tasks; only their numbers per task meet in one place.
    """
    row_id = F.monotonically_increasing_id()  # the task in the upper bits, the row in the task in the lower 33
    ranked = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", row_id), name)
    part = F.shiftright("_id", 33)
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("_part", before.alias("_start")))  # one row a task
    return (ranked.join(starts, part == F.col("_part"))
            .withColumn("place", F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_id", "_part", "_start"))


def _linked(nodes: DataFrame, trees: int) -> DataFrame:
    """Nodes with their id, their parent's id (null for the root) and their slot among its children.

    ``width`` is the number of nodes on their level of the tree.
    """
    inner = F.col("width") > 1
    up = F.when(inner, F.struct("tree", F.col("level") + 1, F.floor(F.col("pos") / FAN_OUT)).cast(_NODE)).when(
        (F.col("tree") != _TOP) & F.lit(trees > 1),
        F.struct(F.lit(_TOP), F.lit(1), F.floor(F.col("tree") / FAN_OUT)).cast(_NODE))
    return nodes.select(
        F.struct("tree", "level", "pos").cast(_NODE).alias("node"), up.alias("parent"),
        (F.when(inner, F.col("pos")).otherwise(F.col("tree")) % FAN_OUT).cast("int").alias("slot"),
        *(c for c in nodes.columns if c not in ("level", "pos", "width")))


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: each run of 16 nodes becomes the digest of theirs."""
    runs = nodes.where("width > 1").groupBy(
        "tree", (F.col("level") + 1).alias("level"), F.floor(F.col("pos") / FAN_OUT).alias("pos"),
        F.ceil(F.col("width") / FAN_OUT).alias("width"))
    children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))),
                                        lambda child: child["digest"]), "")
    return (runs.agg(children.alias("children"), F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("digest", F.sha2("children", 256)))


def build_manifest(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaf rows and node rows, linked to their parents, of ``leaves(group, key, digest, ...)``.

    Leaves go by ``key`` and then ``digest`` within their group, nulls first; so
    equal rows stand side by side.  A null group is a group of its own.  Both
    results are saved.
    """
    placed = number_rows(leaves, ["group", "key", "digest"], "manifest-leaves")
    groups = placed.groupBy("group").agg(F.min("place").alias("_first"), F.count("*").alias("width"))
    groups = number_rows(groups, ["group"], "manifest-groups").withColumnRenamed("place", "tree")
    trees, widest = groups.agg(F.count("*"), F.max("width")).first()
    leaf_rows = (placed.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
                 .withColumn("pos", F.col("place") - F.col("_first")).withColumn("level", F.lit(0))
                 .drop("_group", "_first"))
    leaf_rows = leaf_rows.withColumn("first", F.col("place")).withColumnRenamed("place", "last")

    columns = ["tree", "level", "pos", "width", "digest", "first", "last"]
    levels, nodes, tops = [], leaf_rows.select(*columns), []
    while True:
        tops.append(nodes.where("width = 1").select(*columns))
        if (widest or 0) <= 1:
            break
        nodes, widest = materialize(_parents(nodes), "manifest-level"), -(-widest // FAN_OUT)
        levels.append(nodes)
    nodes, width = reduce(DataFrame.union, tops).select(
        F.lit(_TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos"),
        F.lit(trees).cast("bigint").alias("width"), "digest", "first", "last"), trees
    while width > 1:
        nodes, width = materialize(_parents(nodes), "manifest-level"), -(-width // FAN_OUT)
        levels.append(nodes)
    inner = reduce(DataFrame.unionByName, levels) if levels else _parents(nodes)
    return _linked(leaf_rows, trees), materialize(_linked(inner, trees), "manifest-nodes")


# A node serves the climbs of one stretch of leaves at a time, so no row of it meets all of them.
_CLIMB = """
WITH RECURSIVE climb (at, stretch, leaves, run, slot, above, subroot, root) AS (
  SELECT parent, stretch, leaves, CAST(NULL AS STRING), CAST(NULL AS INT), '', CAST(NULL AS STRING),
         CAST(NULL AS STRING)
  FROM {starts}
  UNION ALL
  SELECT n.parent, c.stretch,
         transform(c.leaves, x -> named_struct('key', x.key, 'digest', x.digest, 'slot', x.slot, 'folded', sha2(concat(
           left(n.children, 64 * coalesce(c.slot, x.slot)), x.folded,
           substring(n.children, 64 * coalesce(c.slot, x.slot) + 65)), 256))),
         coalesce(c.run, n.children), n.slot,
         if(c.run IS NULL, '', concat(c.above, left(n.children, 64 * c.slot), substring(n.children, 64 * c.slot + 65))),
         if(n.node.tree = -1, coalesce(c.subroot, c.root, c.leaves[0].digest), c.subroot), n.digest
  FROM climb c JOIN {nodes} n ON n.node = c.at AND n.stretch = c.stretch
)
SELECT leaves, run, above, subroot, root FROM (SELECT * FROM climb LIMIT ALL) WHERE at IS NULL
"""


def climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Check the ``received`` digest of every leaf of a manifest against its root.

    Returns ``key``, ``digest``, ``subroot`` (the digest of the leaf's group),
    ``root``, ``proof`` (the hash of all siblings on the way up), ``folded_root``
    (what the received digest and these siblings give) and ``verified``.
    """
    stretch = F.floor(F.col("first") / STRETCH)
    starts = leaves.groupBy("tree", "parent").agg(  # one run, or a lone leaf
        F.collect_list(F.struct("key", "digest", "slot", F.col("received").alias("folded"))).alias("leaves"),
        F.min(stretch).alias("stretch")).drop("tree")
    copies = nodes.withColumn("stretch", F.explode(F.sequence(stretch, F.floor(F.col("last") / STRETCH)))).drop(
        "first", "last", "tree")
    rows = leaves.sparkSession.sql(_CLIMB, starts=starts, nodes=copies)
    x = F.col("x")
    own = F.coalesce(F.concat(F.expr("left(run, 64 * x.slot)"), F.expr("substring(run, 64 * x.slot + 65)")), F.lit(""))
    return rows.select(F.explode("leaves").alias("x"), "run", "above", "subroot", "root").select(
        "x.key", "x.digest", F.coalesce("subroot", "root", x["digest"]).alias("subroot"),
        F.coalesce("root", x["digest"]).alias("root"), F.sha2(F.concat(own, "above"), 256).alias("proof"),
        x["folded"].alias("folded_root"), (x["folded"] == F.coalesce("root", x["digest"])).alias("verified"))


def check_rows(docs: DataFrame, received: dict[str, str], key: str = "doc_id", group: str = "source",
               fields: list[str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check received values of the same rows against it.

    ``received`` names, for fields that came back from elsewhere, the column that
    holds the value received.  The result is that of ``climb``, one row for each
    of ``docs``: repeated rows, null keys and null groups included; none for an
    empty table.  Columns not among ``fields`` are ignored.
    """
    fields = fields or FIELDS
    leaves = docs.select(docs[group].alias("group"), docs[key].alias("key"),
                         row_digest(*(docs[f] for f in fields)).alias("digest"),
                         row_digest(*(docs[received.get(f, f)] for f in fields)).alias("received"))
    return climb(*build_manifest(leaves))

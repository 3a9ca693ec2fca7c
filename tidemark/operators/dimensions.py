"""Dimension tables: provisioning, upserts and lookups.

Dimensions live in a key-value store as all-text rows: ``(dim_table, id,
attrs)`` with upper-case attribute names.  Lookups are left joins on the
decimal text of a fact's integer key; a missing row or attribute gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import DIMENSION_SINK
from tidemark.operators.sequence import carry_forward


def provision_layout(routes: DataFrame) -> DataFrame:
    """Column layout of each dimension table from the rule that first mentions it.

    The creating rule is the earliest by ``(updated_at, operate_type,
    sink_columns)``; its listed columns, trimmed, in order, are all text; the
    key is ``sink_pk`` or ``id``.  Later rules change nothing.
    """
    w = Window.partitionBy("sink_table").orderBy("updated_at", "operate_type", "sink_columns")
    first = (routes.filter(F.col("sink_type") == DIMENSION_SINK)
             .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1))
    names = F.filter(F.transform(F.split(F.col("sink_columns"), ","), lambda c: F.trim(c)),
                     lambda c: c != "")
    return (first.select("sink_table", F.coalesce(F.col("sink_pk"), F.lit("id")).alias("_key"),
                         F.col("sink_extend").alias("extend"),
                         F.posexplode(names).alias("_pos", "column_name"))
            .select("sink_table", (F.col("_pos") + 1).cast("int").alias("column_pos"), "column_name",
                    (F.col("column_name") == F.col("_key")).alias("is_key"), "extend"))


def upsert_rows(routed: DataFrame) -> DataFrame:
    """Current dimension rows from routed dimension changes.

    Per ``(sink_table, key)`` the changes apply in ``change_id`` order; each
    non-null field overwrites, null and absent fields keep the old value.
    That is, per column the value of the latest change that set it: one
    ``max_by`` per ``(table, key, column)`` with partial aggregation, then one
    small map per key.
    """
    dims = routed.filter(F.col("sink_type") == DIMENSION_SINK)
    key = F.col("data")[F.coalesce(F.col("sink_pk"), F.lit("id"))]
    cells = (dims.select("sink_table", key.alias("id"), "change_id", F.explode("data").alias("col", "val"))
             .filter(F.col("id").isNotNull() & F.col("val").isNotNull()))
    latest = cells.groupBy("sink_table", "id", "col").agg(F.max_by("val", "change_id").alias("val"))
    return (latest.groupBy("sink_table", "id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("col", "val")))).alias("attrs")))


def refresh_store(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserted rows to the stored dimension rows.

    Updates use the upper-cased table and attribute names of the store; a
    non-null update value replaces or adds an attribute, everything else
    stays as stored.  New keys add rows.  A full outer join on the store key.
    """
    upd = updates.select(
        F.upper("sink_table").alias("dim_table"), "id",
        F.transform_keys("attrs", lambda k, v: F.upper(k)).alias("_upd"))
    joined = stored.join(upd, ["dim_table", "id"], "full")
    attrs = (F.when(F.col("_upd").isNull(), F.col("attrs"))
             .when(F.col("attrs").isNull(), F.col("_upd"))
             .otherwise(F.map_zip_with("attrs", "_upd", lambda k, old, new: F.coalesce(new, old))))
    return joined.select("dim_table", "id", attrs.alias("attrs"))


def dimension(dim_rows: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One dimension as typed columns: ``id`` plus ``{output: ATTRIBUTE}`` text values."""
    return (dim_rows.filter(F.col("dim_table") == table)
            .select(F.col("id").alias("_dim_id"),
                    *[F.col("attrs")[attr].alias(out) for out, attr in columns.items()]))


def lookup(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join a dimension on the decimal text of the fact's integer ``key``.

    No broadcast hint: Spark broadcasts the dimension when its estimated
    size is under the broadcast threshold and otherwise shuffles both sides;
    adaptive execution splits skewed keys (a flash-sale SKU, a busy user).
    """
    joined = facts.join(dim, facts[key].cast("string") == dim["_dim_id"], "left")
    return joined.drop("_dim_id")


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Routed dimension changes as writes to the store: ``(dim_table, id, at, change_id, attrs)``.

    ``at`` is the capture time in microseconds; names are those of the store.
    """
    dims = routed.filter(F.col("sink_type") == DIMENSION_SINK)
    key = F.col("data")[F.coalesce(F.col("sink_pk"), F.lit("id"))]
    return dims.select(F.upper("sink_table").alias("dim_table"), key.alias("id"),
                       F.unix_micros("captured_at").alias("at"), "change_id",
                       F.transform_keys("data", lambda k, v: F.upper(k)).alias("attrs")).filter(F.col("id").isNotNull())


def store_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Everything ever written to the store; the rows stored at first count as written at time 0."""
    first, before = F.lit(0).cast("bigint"), F.lit(-1).cast("bigint")
    return changes.unionByName(stored.select("dim_table", "id", first.alias("at"), before.alias("change_id"), "attrs"))


# A stored row: each attribute with the change that set it, and the last version that held a change of the row.
STORED_ROW = ("dim_table string, id string, cells map<string,struct<value:string,change_id:bigint>>, "
              "row_version int")


def first_rows(dim_rows: DataFrame) -> DataFrame:
    """Existing dimension rows as rows of the store's version 0."""
    cell = F.transform_values("attrs", lambda k, v: F.struct(v.alias("value"), F.lit(-1).cast("bigint").alias("change_id")))
    return dim_rows.select("dim_table", "id", cell.alias("cells"), F.lit(0).alias("row_version"))


def changed_rows(changes: DataFrame, version: int) -> DataFrame:
    """What one batch of dimension changes sets: per row and attribute the latest non-null value."""
    cells = (changes.select("dim_table", "id", "change_id", F.explode("attrs").alias("name", "value"))
             .filter(F.col("value").isNotNull()).groupBy("dim_table", "id", "name")
             .agg(F.max(F.struct("change_id", "value")).alias("_last")))
    cell = F.struct("name", F.struct("_last.value", "_last.change_id").alias("cell"))
    return cells.groupBy("dim_table", "id").agg(F.map_from_entries(F.collect_list(cell)).alias("cells"),
                                                F.lit(version).alias("row_version"))


def merge_stored(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows with changed ones applied; the later change of an attribute wins, whichever arrived first."""
    new = changed.select("dim_table", "id", F.col("cells").alias("_new"), F.col("row_version").alias("_version"))
    later = F.map_zip_with("cells", "_new", lambda k, old, new: F.when(
        old.isNull() | (new["change_id"] >= old["change_id"]), new).otherwise(old))
    return stored.join(new, ["dim_table", "id"], "full").select(
        "dim_table", "id", F.when(F.col("cells").isNull(), F.col("_new")).when(F.col("_new").isNull(), F.col("cells"))
        .otherwise(later).alias("cells"), F.coalesce("_version", "row_version").alias("row_version"))


def plain_attrs(cells: str = "cells") -> F.Column:
    """The attributes of a stored row without the changes that set them."""
    return F.transform_values(cells, lambda k, cell: cell["value"])


_HISTORY_BUCKET_US = 600_000_000


def rows_as_of(history: DataFrame, table: str, wanted: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Dimension rows as they stood at given times.

    ``wanted`` holds the keys (as text) and times, two columns of any name, which
    the result has too, with ``{output: ATTRIBUTE}`` values.  Of each attribute the
    latest non-null value written at or before the time counts, so partial updates
    add up.  Keys and times are carried through in order rather than joined by
    range: neither a busy key nor a row that changes often is compared with all of
    the other side.
    """
    key, at = wanted.columns
    written = history.filter(F.col("dim_table") == table).select(
        F.col("id").alias(key), F.col("at").alias(at), "change_id",
        *[F.col("attrs")[attr].alias(out) for out, attr in columns.items()])
    events = written.unionByName(wanted.filter(F.col(key).isNotNull()).distinct(), allowMissingColumns=True)
    one_a_time = events.groupBy(key, at).agg(*[
        F.max_by(out, F.when(F.col(out).isNotNull(), F.col("change_id"))).alias(out) for out in columns])
    return carry_forward(one_a_time, [key], at, list(columns), _HISTORY_BUCKET_US)


def camel_case(name) -> F.Column:
    """``SKU_NAME`` → ``skuName``: lower-case, then capitalize after each underscore."""
    parts = F.split(F.lower(name), "_")
    head = F.element_at(parts, 1)
    tail = F.aggregate(F.slice(parts, 2, F.size(parts)), F.lit(""),
                       lambda acc, p: F.concat(acc, F.upper(F.substring(p, 1, 1)), F.substring(p, F.lit(2), F.length(p))))
    return F.concat(head, tail)


def camel_attrs(dim_rows: DataFrame) -> DataFrame:
    """Rename every attribute of a dimension row from ``SNAKE_CASE`` to camelCase."""
    return dim_rows.withColumn("attrs", F.transform_keys("attrs", lambda k, v: camel_case(k)))

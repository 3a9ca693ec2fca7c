"""Change-data capture: normalizing, routing and replaying database changes.

Raw change records carry a topic ``<server>.<database>.<table>``, an
operation and before/after row images as JSON text.  Routing rules decide,
per source table and operation, whether a change feeds a dimension table
(``hbase``) or a fact topic (``kafka``) and which fields it keeps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.jsonvalues import exact_text_map

DIMENSION_SINK = "hbase"
FACT_SINK = "kafka"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: re-delivered records are exact copies."""
    return changes.dropDuplicates(["change_id"])


def normalize(changes: DataFrame, snapshot_type: str = "read", keep: Sequence[str] = ()) -> DataFrame:
    """``{database, table_name, type, data, before}`` from raw change records.

    ``type`` is the lower-cased operation with ``create`` renamed ``insert`` and
    ``read``, a row of the first snapshot, ``snapshot_type``; images become maps of
    exact value text, a missing image an empty map.  Columns of ``keep`` stay.
    """
    op = F.lower(F.col("op"))
    return distinct_changes(changes).select(
        "change_id",
        F.split_part(F.col("topic"), F.lit("."), F.lit(2)).alias("database"),
        F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table_name"),
        F.when(op == "create", F.lit("insert")).when(op == "read", F.lit(snapshot_type)).otherwise(op).alias("type"),
        exact_text_map("after").alias("data"),
        exact_text_map("before").alias("before"),
        *keep,
    )


def drop_empty(normalized: DataFrame) -> DataFrame:
    """Drop changes without a new row image; every delete goes."""
    return normalized.filter(F.size("data") > 0)


def current_routes(routes: DataFrame) -> DataFrame:
    """The rule in force per ``(source_table, operate_type)``: latest ``updated_at``,
    ties to the greatest ``(sink_table, sink_columns)``.  Rule tables are small."""
    w = Window.partitionBy("source_table", "operate_type").orderBy(
        F.col("updated_at").desc(), F.col("sink_table").desc(), F.col("sink_columns").desc())
    return (routes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
                    "sink_pk", "sink_extend"))


def route(changes: DataFrame, routes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Attach the current rule by ``(table_name, type)``; drop unrouted changes and
    rules whose sink is neither a dimension nor a fact topic.

    The rule table has one row per source table and operation, so it is
    broadcast and the change stream is never shuffled for routing.
    """
    rules = current_routes(routes).filter(F.col("sink_type").isin(DIMENSION_SINK, FACT_SINK))
    joined = changes.join(
        F.broadcast(rules),
        (changes["table_name"] == rules["source_table"]) & (changes["type"] == rules["operate_type"]))
    return joined.select("change_id", "table_name", "type", "sink_type", "sink_table", "sink_columns",
                         "sink_pk", "data", *keep)


def prune_columns(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the payload fields the rule lists (exact, case-sensitive, untrimmed)."""
    listed = F.split(F.col("sink_columns"), ",")
    return routed.select(
        "change_id", "table_name", "type", "sink_type", "sink_table", "sink_pk",
        F.map_filter("data", lambda k, v: F.array_contains(listed, k)).alias("data"), *keep)


def routing(changes: DataFrame, routes: DataFrame, snapshot_type: str = "read",
            keep: Sequence[str] = ()) -> DataFrame:
    """The routing job: normalize, drop empty images, route and prune."""
    return prune_columns(route(drop_empty(normalize(changes, snapshot_type, keep)), routes, keep), keep)


def routed_facts(routed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fact changes as ``(topic, change_id, value)`` rows."""
    return (routed.filter(F.col("sink_type") == FACT_SINK)
            .select(F.col("sink_table").alias("topic"), "change_id", F.col("data").alias("value"), *keep))


def typed_facts(facts: DataFrame, topic: str, columns: Mapping[str, str]) -> DataFrame:
    """Facts of one topic as typed ``columns`` (name to type), with their change and capture time.

    Fields that are missing or cannot be read as their type are null.
    """
    return facts.filter(F.col("topic") == topic).select("change_id", "captured_at", *[
        F.col("value")[name].try_cast(kind).alias(name) for name, kind in columns.items()])


def current_tables(changes: DataFrame, database: str | None = None) -> DataFrame:
    """Current rows per captured table, from the snapshot plus ongoing changes.

    The row key is the ``id`` of the after image, else of the before image.
    Per ``(table_name, id)`` the last change by ``change_id`` decides; a delete
    removes the row.  The grouped ``max_by`` aggregates partially, so a
    frequently updated row does not load one reducer.
    """
    op = F.upper(F.col("op"))
    base = changes.select(
        "change_id", op.alias("_op"),
        F.split_part(F.col("topic"), F.lit("."), F.lit(2)).alias("database"),
        F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table_name"),
        exact_text_map("after").alias("_after"), exact_text_map("before").alias("_before"))
    if database is not None:
        base = base.filter(F.col("database") == database)
    keyed = base.withColumn("id", F.coalesce(F.col("_after")["id"], F.col("_before")["id"])) \
                .filter(F.col("id").isNotNull())
    last = (keyed.groupBy("table_name", "id")
            .agg(F.max_by(F.struct("_op", "_after"), F.col("change_id")).alias("_last")))
    return (last.filter(F.col("_last._op") != "DELETE")
            .select("table_name", "id", F.col("_last._after").alias("row")))


def retractions(changes: DataFrame) -> DataFrame:
    """Every change as add/retract rows, as a changing SQL table emits them.

    Inserts and snapshot reads add the after image, deletes retract the
    before image, updates retract the before image and then add the after.
    """
    op = F.upper(F.col("op"))
    base = distinct_changes(changes).select(
        "change_id", F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table_name"),
        op.alias("_op"), exact_text_map("after").alias("_after"), exact_text_map("before").alias("_before"))

    def step(n, is_add, image):
        return F.struct(F.lit(n).alias("step"), F.lit(is_add).alias("is_add"), F.col(image).alias("row"))

    steps = (F.when(F.col("_op").isin("READ", "CREATE"), F.array(step(1, True, "_after")))
             .when(F.col("_op") == "DELETE", F.array(step(1, False, "_before")))
             .when(F.col("_op") == "UPDATE", F.array(step(1, False, "_before"), step(2, True, "_after"))))
    return (base.select("change_id", "table_name", F.explode(steps).alias("_s"))
            .select("change_id", F.col("_s.step").cast("int").alias("step"), "table_name",
                    F.col("_s.is_add").alias("is_add"), F.col("_s.row").alias("row")))

"""Decoding, quarantining, correcting and splitting the raw app log.

A *record* is an app log line that is a JSON object with a non-empty text
``common.mid`` and an integer ``ts`` (a quoted integer counts).  Everything
else is a bad line, kept verbatim for inspection.  Records whose ``start`` is
a non-empty object are launches; all others are page records, whose
``displays`` explode into display rows.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonvalues as J

RAW_COLUMNS = ["record_id", "log_partition", "log_offset", "arrived_at", "line"]

PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time"]


#: Where each field stands in a line, the type it is read as, and what makes the field of it.
_SOURCES = {
    "mid": ("common.mid", "variant", lambda v: J.json_string(v, "$")),
    "uid": ("common.uid", "string", None),
    "sid": ("common.sid", "string", None),
    "claimed": ("common.is_new", "string", None),
    "vc": ("common.vc", "string", None),
    "ch": ("common.ch", "string", None),
    "ar": ("common.ar", "string", None),
    "ts": ("ts", "variant", lambda v: J.json_integer(v, "$")),
    "has_start": ("start", "map<string,string>", lambda m: F.coalesce(F.size(m) > 0, F.lit(False))),
    "page_id": ("page.page_id", "string", None),
    "last_page_id": ("page.last_page_id", "string", None),
    "item": ("page.item", "string", None),
    "item_type": ("page.item_type", "string", None),
    "during_time": ("page.during_time", "variant", lambda v: J.json_integer(v, "$")),
    "displays": ("displays", "array<struct<item:string,item_type:string,display_type:string,pos_id:variant>>",
                 lambda shown: F.transform(shown, _display)),
    "shown": ("displays", "array<struct<item:string,item_type:string>>", None),
    "action_ids": ("actions", "array<struct<action_id:variant>>",
                   lambda done: F.transform(done, lambda a: J.json_string(a["action_id"], "$"))),
}


def _line_schema(fields) -> str:
    """Schema of the parts of a line that ``fields`` are made of."""
    parts = defaultdict(list)
    for field in fields:
        path, kind, _ = _SOURCES[field]
        parent, _, name = path.rpartition(".")
        parts[parent].append(f"{name}:{kind}")
    own = parts.pop("", [])
    return ",".join(own + [f"{parent}:struct<{','.join(inner)}>" for parent, inner in parts.items()])


def _field(v, name: str):
    """The typed record field ``name`` from the parsed line ``v``."""
    path, _, made = _SOURCES[name]
    for part in path.split("."):
        v = v[part]
    return made(v) if made else v


FIELDS = ["mid", "uid", "claimed", "vc", "ch", "ar", "ts", "has_start", "page_id", "last_page_id", "item",
          "item_type", "during_time", "displays"]
#: Further fields, decoded only for jobs that name them.
VISIT_FIELDS = ["sid", "action_ids"]
#: What the outputs of the split need: ``shown`` stands for ``displays``, with the items only.
SPLIT_FIELDS = ["mid", "claimed", "vc", "ch", "ar", "ts", "has_start", *PAGE_FIELDS, "shown"]


def decode_lines(raw: DataFrame, fields=None) -> DataFrame:
    """Typed view of every app log row, good or bad.

    Adds ``is_record`` and the typed ``fields`` (all by default).  The JSON
    is parsed once per line: the fields are built from one parsed value and
    emitted through a one-row ``inline``, so that later filters on them (such
    as ``is_record``) stay above the parse instead of being pushed below it,
    which would inline a fresh parse into every predicate.  Asking only for
    the fields a job needs skips the work of the others (display arrays are
    the costly ones).  An object may repeat a key; its last value counts, for which
    the session's JSON parser is told to accept such objects.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = [c for c in RAW_COLUMNS if c in raw.columns]
    wanted = FIELDS if fields is None else [f for f in [*FIELDS, *VISIT_FIELDS, "shown"] if f in fields]
    needed = list(dict.fromkeys(["mid", "ts", *wanted]))
    parsed = raw.select(*keep, J.parse_json_fields("line", _line_schema(needed)).alias("_v"))
    typed = parsed.select(*keep, *[_field(F.col("_v"), f).alias(f"_{f}") for f in needed])
    is_record = F.coalesce((F.col("_mid") != "") & F.col("_ts").isNotNull(), F.lit(False))
    record = F.struct(is_record.alias("is_record"), *[F.col(f"_{f}").alias(f) for f in wanted])
    return typed.select(*keep, F.inline(F.array(record)))


def _display(d):
    """One display element as a typed struct (item numbers become their digits)."""
    return F.struct(d["item"].alias("item"), d["item_type"].alias("item_type"),
                    d["display_type"].alias("display_type"), J.json_integer(d["pos_id"], "$").alias("pos_id"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines that cannot become records: ``record_id`` and the line as stored."""
    return decode_lines(raw, fields=[]).filter(~F.col("is_record")).select("record_id", "line")


def records(raw: DataFrame, fields=None) -> DataFrame:
    """All good records (launches and pages), with the typed ``fields`` (all by default)."""
    return decode_lines(raw, fields).filter(F.col("is_record")).drop("is_record")


def correct_new_visitors(recs: DataFrame, order_cols=("ts", "record_id")) -> DataFrame:
    """Keep a device's new-visitor claim ``'1'`` only on its first claiming record.

    Per ``mid`` the first record (by ``order_cols``) claiming ``'1'`` keeps it;
    later claims become ``'0'``; other claims pass unchanged.

    The first claim per device is a grouped ``min`` (partial aggregation, so a
    device holding a large share of the log does not load one reducer), and
    the answer is joined back on ``record_id``, a unique and evenly spread key.
    """
    order = [F.col(c) for c in order_cols]
    firsts = (recs.filter(F.col("claimed") == "1")
              .groupBy("mid")
              .agg(F.min(F.struct(*order, F.col("record_id").alias("_rid"))).alias("_f"))
              .select(F.col("_f._rid").alias("record_id"), F.lit(True).alias("_first")))
    out = recs.join(firsts, "record_id", "left")
    is_new = (F.when(F.col("claimed") == "1",
                     F.when(F.col("_first"), F.lit("1")).otherwise(F.lit("0")))
              .otherwise(F.col("claimed")))
    return out.withColumn("is_new", is_new).drop("_first")


def pages(recs: DataFrame) -> DataFrame:
    """Page records: records whose ``start`` is missing, null or empty."""
    return recs.filter(~F.col("has_start"))


def launches(recs: DataFrame) -> DataFrame:
    """Launch records: records whose ``start`` is a non-empty object."""
    return recs.filter(F.col("has_start"))


def display_rows(page_recs: DataFrame) -> DataFrame:
    """One row per element of a page record's ``displays``, 1-based ``display_pos``."""
    keep = [c for c in page_recs.columns if c != "displays"]
    exploded = page_recs.select(*keep, F.posexplode("displays").alias("_pos", "_d"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("display_pos"),
        F.col("_d.item").alias("display_item"),
        F.col("_d.item_type").alias("display_item_type"),
        F.col("_d.display_type").alias("display_type"),
        F.col("_d.pos_id").alias("pos_id"),
    )


SPLIT_COLUMNS = ["kind", "record_id", "display_pos", "mid", "is_new", "ts", "page_id",
                 "last_page_id", "item", "item_type", "during_time"]


def split_records(corrected: DataFrame) -> DataFrame:
    """The three outputs of the log split as one tagged table.

    ``kind`` is ``start``, ``page`` or ``display``; page fields are null on
    launch rows, and ``last_page_id``/``during_time`` on display rows.  All rows
    of a record come out of it at once, so the records are read only once.
    """
    def row(kind: str, **fields):
        # One type for all kinds, so that the rows of a record fit one array.
        types = {"display_pos": "int", "during_time": "bigint"}
        shared = {"kind": F.lit(kind), "record_id": F.col("record_id"), "mid": F.col("mid"),
                  "is_new": F.col("is_new"), "ts": F.col("ts"), "display_pos": F.lit(0)} | fields
        return F.struct(*((shared[c] if c in ("record_id", "ts") else shared.get(c, F.lit(None)).cast(
            types.get(c, "string"))).alias(c) for c in SPLIT_COLUMNS))

    page_fields = {c: F.col(c) for c in PAGE_FIELDS}
    shown = F.transform("displays", lambda d, i: row(
        "display", display_pos=i + 1, page_id=F.col("page_id"), item=d["item"], item_type=d["item_type"]))
    rows = F.when(F.col("has_start"), F.array(row("start"))).otherwise(
        F.concat(F.array(row("page", **page_fields)), F.coalesce(shown, F.array())))
    return corrected.select(F.inline(rows))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows passing each stage of the split: lines, bad, start, page, display.

    One scan and one global aggregate (partial counts per task), then the
    five counters as rows.
    """
    return stage_counts_of(decode_lines(raw, ["has_start", "displays"]))


def stage_counts_of(decoded: DataFrame) -> DataFrame:
    """The five split counters of already decoded lines."""
    page = F.col("is_record") & ~F.col("has_start")
    agg = decoded.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_record")).alias("bad"),
        F.count_if(F.col("is_record") & F.col("has_start")).alias("start"),
        F.count_if(page).alias("page"),
        F.coalesce(F.sum(F.when(page, F.coalesce(F.size("displays"), F.lit(0)))), F.lit(0))
        .cast("bigint").alias("display"),
    )
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count"))
        for s in ["lines", "bad", "start", "page", "display"]])).alias("s")).select("s.*")


def topic_records(raw: DataFrame, topic: str) -> DataFrame:
    """Raw records as key/value text with ``metadata{offset, topic, partition}``."""
    return raw.select(
        "record_id",
        F.lit(None).cast("string").alias("key"),
        F.col("line").alias("value"),
        F.struct(F.col("log_offset").cast("bigint").alias("offset"),
                 F.lit(topic).alias("topic"),
                 F.col("log_partition").cast("int").alias("partition")).alias("metadata"))


def replay_from(raw: DataFrame, from_ms: int) -> DataFrame:
    """Re-read the log from a point in arrival time (epoch ms; 0 reads everything).

    Each partition starts at its smallest offset that arrived at or after
    ``from_ms``; every later offset is read, even if it arrived earlier.
    Partitions without such an offset give nothing.  The start table has one
    row per topic partition, so it is broadcast.
    """
    starts = (raw.filter(F.unix_millis("arrived_at") >= F.lit(from_ms))
              .groupBy("log_partition").agg(F.min("log_offset").alias("_start")))
    return (raw.join(F.broadcast(starts), "log_partition")
            .filter(F.col("log_offset") >= F.col("_start"))
            .select("record_id", "log_partition", "log_offset", "arrived_at", "line"))

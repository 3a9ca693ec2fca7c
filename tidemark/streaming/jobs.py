"""Live jobs, each run to completion over the tables read as streams.

Every job reads its inputs with ``readStream``, checkpoints below the
session's ``spark.checkpoint.dir`` and writes to folders there; the returned
DataFrame reads back what the stream wrote.  With ``trigger(availableNow)``
a job processes everything available and stops, which is how a backfill or
a scheduled catch-up run works; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.jsonvalues import exact_text_map
from tidemark.functions.text import keyword_tokens
from tidemark.functions.times import local_date, local_ntz, parse_local, window_labels
from tidemark.operators import alerts, cdc, dimensions, orders, products
from tidemark.session import run_folder
from tidemark.settings import (ORDER_LINE_AFTER_MS, ORDER_LINE_BEFORE_MS, PAYMENT_ORDER_AFTER_MS,
                               PAYMENT_ORDER_BEFORE_MS, SUMMARY_WINDOW_MS)
from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.topics import archive_lines, read_archive, sql_view
from tidemark.sources import versions
from tidemark.sources.store import BucketStore
from tidemark.streaming import asof, clock, routing, split, state

_EVENT = "event_time"
#: Log files that one micro-batch of the split reads: enough to keep a cluster busy, few enough to cache once decoded.
SPLIT_BYTES = 1 << 30

# Ship the state functions with each task by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(state)
cloudpickle.register_pickle_by_value(asof)


def _event_time(df: DataFrame, ms: str) -> DataFrame:
    return df.withColumn(_EVENT, F.timestamp_millis(F.col(ms)))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, every: str | None):
    """Process what is available and stop, or run continuously every ``every``."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def _to_folder(df: DataFrame, path: str, checkpoint: str, mode: str = "append", every: str | None = None):
    return _trigger(df.writeStream.format("parquet").option("path", path)
                    .option("checkpointLocation", checkpoint).outputMode(mode), every).start()


def _split(spark: SparkSession, base_dir: str, folder: str) -> str:
    out = f"{folder}/split_out"
    _run(split.start_split(stream_table(spark, base_dir, "app_log", SPLIT_BYTES), out, f"{folder}/ckpt_split"))
    _run(split.start_claims(spark, out, f"{folder}/ckpt_claims"))
    return out


def app_log_split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live log split with new-visitor correction in arrival order."""
    folder = run_folder(spark, "log-split")
    return split.read_split(spark, _split(spark, base_dir, folder))


def raw_log_archive_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live archive of every raw log line as text, one folder per local arrival day, read back from there."""
    folder = run_folder(spark, "log-archive")
    raw = stream_table(spark, base_dir, "app_log")
    _run(archive_lines(raw.select("line", local_date(F.unix_millis("arrived_at")).alias("ingest_date")),
                       f"{folder}/archive", f"{folder}/ckpt"))
    return read_archive(spark, f"{folder}/archive")


def _page_stream(spark: SparkSession, split_out: str) -> DataFrame:
    schema = spark.read.parquet(f"{split_out}/page_log").schema
    return split.corrected(spark, spark.readStream.schema(schema).parquet(f"{split_out}/page_log"), split_out)


def _unique_visits_to(spark, base_dir, split_out, folder) -> str:
    pages = _event_time(_page_stream(spark, split_out), "ts").select(*state.VISIT_IN, _EVENT, state.device_group())
    visits = (pages.withWatermark(_EVENT, "10 seconds").groupBy("device_group")
              .applyInPandasWithState(state.unique_visits, state.VISIT_OUT, state.VISIT_STATE, "append",
                                      GroupStateTimeout.EventTimeTimeout))
    path = f"{folder}/visits"
    _run(_to_folder(visits, path, f"{folder}/ckpt_visits"))
    return path


def unique_visit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live daily unique visits; per-device day marks expire a day after they are set."""
    folder = run_folder(spark, "unique-visits")
    split_out = _split(spark, base_dir, folder)
    return spark.read.parquet(_unique_visits_to(spark, base_dir, split_out, folder))


def _bounces_to(spark, base_dir, split_out, folder) -> str:
    pages = _event_time(_page_stream(spark, split_out), "ts").select(*state.BOUNCE_IN, _EVENT, state.device_group())
    bounced = (pages.withWatermark(_EVENT, "1 second").groupBy("device_group")
               .applyInPandasWithState(state.bounces, state.BOUNCE_OUT, state.BOUNCE_STATE, "append",
                                       GroupStateTimeout.EventTimeTimeout))
    path = f"{folder}/bounces"
    _run(_to_folder(bounced, path, f"{folder}/ckpt_bounces"))
    return path


def visitor_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live visitor summary: three upstream outputs, each watermarked 10 s, one windowed sum."""
    folder = run_folder(spark, "visitor-summary")
    split_out = _split(spark, base_dir, folder)
    visits_path = _unique_visits_to(spark, base_dir, split_out, folder)
    bounces_path = _bounces_to(spark, base_dir, split_out, folder)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    dims = ["vc", "ch", "ar", "is_new"]
    ticks = clock.new_clock(spark, f"{folder}/clock")

    def measured(rows: DataFrame, **given) -> DataFrame:
        counts = [given.get(m, zero).alias(m) for m in ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]]
        return clock.watermarked(_event_time(rows, "ts").select(*dims, "ts", _EVENT, *counts), "10 seconds", ticks)

    def followed(path: str) -> DataFrame:
        return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)

    pages = measured(_page_stream(spark, split_out), pv_ct=one, dur_sum=F.coalesce(F.col("during_time"), zero),
                     sv_ct=F.when(F.col("last_page_id").isNull(), one).otherwise(zero))
    visits = measured(followed(visits_path), uv_ct=one)
    bounced = measured(followed(bounces_path), uj_ct=one)
    measures = pages.unionByName(visits).unionByName(bounced)
    summary = (measures.groupBy(F.window(_EVENT, "10 seconds").alias("_win"), *dims)
               .agg(*[F.sum(m).cast("bigint").alias(m) for m in ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]],
                    F.max("ts").alias("ts"))
               .withColumn("_w", F.unix_millis(F.col("_win.start"))))
    stt, edt = window_labels("_w")
    out = summary.select(stt, edt, *dims, "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts")
    path = f"{folder}/summary"
    clock.run_to_end(spark, ticks, lambda: _to_folder(out, path, f"{folder}/ckpt_summary"))
    return spark.read.parquet(path)


def keyword_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live keyword summary: the page output as a SQL table with a zero-delay watermark."""
    folder = run_folder(spark, "keyword-summary")
    split_out = _split(spark, base_dir, folder)
    ticks = clock.new_clock(spark, f"{folder}/clock")
    pages = clock.watermarked(_event_time(_page_stream(spark, split_out), "ts"), "1 millisecond", ticks)
    words = (pages.filter((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                          & F.col("item").isNotNull())
             .select("ts", _EVENT, F.explode(keyword_tokens("item")).alias("keyword")))
    view = f"search_words_{folder.rsplit('-', 1)[-1]}"
    words.createOrReplaceTempView(view)
    summary = spark.sql(f"""
        SELECT keyword, count(*) AS ct, 'SEARCH' AS source,
               unix_millis(window.start) AS _w, max(ts) AS ts
        FROM {view}
        GROUP BY window({_EVENT}, '{SUMMARY_WINDOW_MS // 1000} seconds'), keyword""")
    stt, edt = window_labels("_w")
    out = summary.select("keyword", "ct", "source", stt, edt, "ts")
    path = f"{folder}/summary"
    clock.run_to_end(spark, ticks, lambda: _to_folder(out, path, f"{folder}/ckpt_summary"))
    return spark.read.parquet(path)


def order_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live order/line interval join; dimensions are read per micro-batch (current at processing time)."""
    folder = run_folder(spark, "order-wide")
    return spark.read.parquet(_order_wide_to(spark, base_dir, folder)).select("detail_id", "order_id", "value")


def user_changes(changes: DataFrame) -> DataFrame:
    """Each captured version of a user as ``(key, at, change_id, value)``: the gender, null once the user is deleted."""
    deleted = F.upper("op") == "DELETE"
    image = exact_text_map(F.when(deleted, F.col("before")).otherwise(F.col("after")))
    return (changes.filter(F.split_part("topic", F.lit("."), F.lit(3)) == "user_info")
            .select(image["id"].alias("key"), F.unix_micros("captured_at").alias("at"), "change_id",
                    F.when(~deleted, image["gender"]).alias("value")).filter("key IS NOT NULL"))


def live_pairs(ordered: DataFrame, lines: DataFrame, delay: str, keep=()) -> DataFrame:
    """Streams of orders and lines joined within five seconds; state is kept for ``delay`` beyond that.

    Columns of ``keep`` stay, named ``order_<column>`` and ``detail_<column>``.
    """
    def timed(rows: DataFrame, at: str) -> DataFrame:
        return rows.withColumn(at, F.timestamp_millis(parse_local("create_time"))).filter(
            F.col(at).isNotNull()).withWatermark(at, delay)

    d = timed(lines, "_det").select(
        F.col("id").alias("detail_id"), "order_id", "sku_id", "order_price", "sku_num", "sku_name",
        "split_total_amount", "split_activity_amount", "split_coupon_amount", "_det",
        *[F.col(c).alias(f"detail_{c}") for c in keep])
    o = timed(ordered, "_oet").select(F.col("id").alias("_oid"), *orders.ORDER_COLUMNS, "_oet",
                                      *[F.col(c).alias(f"order_{c}") for c in keep])
    return d.join(o, F.expr(f"order_id = _oid AND _det BETWEEN _oet - INTERVAL {ORDER_LINE_BEFORE_MS} MILLISECONDS "
                            f"AND _oet + INTERVAL {ORDER_LINE_AFTER_MS} MILLISECONDS")).drop("_oid", "_oet", "_det")


def _order_wide_to(spark: SparkSession, base_dir: str, folder: str) -> str:
    o = stream_table(spark, base_dir, "order_info")
    d = stream_table(spark, base_dir, "order_detail")
    joined = live_pairs(o, d, "1 millisecond")
    path = f"{folder}/wide"

    def enrich(batch: DataFrame, batch_id: int) -> None:
        dims = read_table(batch.sparkSession, base_dir, "dim_rows")
        j = batch
        ntz = local_ntz(parse_local("create_time"))
        j = j.withColumn("create_date", F.date_format(ntz, "yyyy-MM-dd")).withColumn(
            "create_hour", F.date_format(ntz, "HH"))
        users = dimensions.dimension(dims, "DIM_USER_INFO", {"user_gender": "GENDER", "_birthday": "BIRTHDAY"})
        j = dimensions.lookup(j, users, "user_id").withColumn("user_age", orders.ages("_birthday")).drop("_birthday")
        provinces = dimensions.dimension(dims, "DIM_BASE_PROVINCE", {
            "province_name": "NAME", "province_area_code": "AREA_CODE", "province_iso_code": "ISO_CODE",
            "province_3166_2_code": "ISO_3166_2"})
        j = orders.enrich_products(dimensions.lookup(j, provinces, "province_id"), dims)
        wide = j.withColumn("split_feight_fee", F.lit(None).cast(orders.MONEY)).select(*orders.WIDE_COLUMNS)
        versions.publish_batch(orders.encode_json(wide), path, batch_id)

    q = (joined.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{folder}/ckpt")
         .trigger(availableNow=True).start())
    _run(q)
    return path


def captured_order_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live wide orders from captured changes.

    Changes are routed to fact topics and to the dimension store; orders and lines
    are then joined from their topics, and each pair sees all dimension changes
    routed so far that were captured before it.
    """
    folder = run_folder(spark, "captured-orders")
    out, dims = f"{folder}/out", read_table(spark, base_dir, "dim_rows")
    routing.seed_store(dims, out)
    _run(routing.start_routing(stream_table(spark, base_dir, "trade_changes"),
                               lambda: read_table(spark, base_dir, "trade_routes"), out, f"{folder}/ckpt_routing",
                               snapshot_type="insert"))
    facts = spark.readStream.schema(spark.read.parquet(f"{out}/facts").schema).parquet(f"{out}/facts")
    path = f"{folder}/wide"

    def enrich(batch: DataFrame, batch_id: int) -> None:
        wide = orders.enrich_as_of(batch, routing.read_history(batch.sparkSession, out, dims))
        versions.publish_batch(wide, path, batch_id)

    pairs = live_pairs(cdc.typed_facts(facts, orders.ORDER_TOPIC, orders.ORDER_TYPES),
                       cdc.typed_facts(facts, orders.LINE_TOPIC, orders.LINE_TYPES), "30 minutes",
                       ["change_id", "captured_at"])
    _run(pairs.writeStream.foreachBatch(enrich).option("checkpointLocation", f"{folder}/ckpt_wide")
         .trigger(availableNow=True).start())
    return spark.read.parquet(path).drop("batch_id")


def dim_join_changing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders with the user's gender as of the order's time, while users keep changing."""
    path = genders_to(spark, base_dir, run_folder(spark, "gender-join"))
    return spark.read.parquet(path).select(F.col("fact_id").alias("id"), F.col("value").alias("user_gender"))


def genders_to(spark: SparkSession, base_dir: str, folder: str) -> str:
    """Join all orders that have arrived and return the folder of the results; run it again for later ones."""
    ticks = clock.new_clock(spark, f"{folder}/clock")
    changes = user_changes(stream_table(spark, base_dir, "db_changes"))
    facts = stream_table(spark, base_dir, "order_info").dropDuplicates(["id"]).select(
        F.col("user_id").cast("string").alias("key"), (parse_local("create_time") * 1000).alias("at"),
        F.col("id").alias("fact_id")).filter("at IS NOT NULL")
    rows = [clock.watermarked(df.withColumn(_EVENT, F.timestamp_micros("at")), "30 minutes", ticks)
            for df in (changes, facts)]
    joined = asof.join_as_of(rows[0].unionByName(rows[1], allowMissingColumns=True))
    with asof.state_on_disk(spark):
        clock.run_to_end(spark, ticks, lambda: _to_folder(joined, f"{folder}/joined", f"{folder}/ckpt"),
                         timedelta(hours=1))
    return f"{folder}/joined"


def outage_alert_stream(spark: SparkSession, base_dir: str, every: str | None = None) -> DataFrame:
    """Live outage alerting: per-host state with event-time timers and a 5 s watermark.

    Run continuously with ``every="10 seconds"`` to checkpoint state every ten seconds.
    """
    return spark.read.parquet(_outages_to(spark, base_dir, run_folder(spark, "outage-alerts"), every))


def _outages_to(spark: SparkSession, base_dir: str, folder: str, every: str | None = None) -> str:
    beats = alerts.heartbeats(stream_table(spark, base_dir, "host_metrics"))
    beats = _event_time(beats, "timestamp").withWatermark(_EVENT, "5 seconds")
    events = (beats.groupBy("cluster_name", "host_ip")
              .applyInPandasWithState(state.outages, state.OUTAGE_OUT, state.OUTAGE_STATE, "append",
                                      GroupStateTimeout.EventTimeTimeout))
    path = f"{folder}/outages"
    _run(_to_folder(events.select(F.lit("outage").alias("type"), "*"), path, f"{folder}/ckpt_outages", every=every))
    return path


def routed_fact_topics_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live routing of captured changes; returns the fact changes delivered per topic.

    Dimension changes update a store that starts with the present dimension rows.
    """
    folder = run_folder(spark, "cdc-routing")
    routing.seed_store(read_table(spark, base_dir, "dim_rows"), f"{folder}/out")
    q = routing.start_routing(stream_table(spark, base_dir, "db_changes"),
                              lambda: read_table(spark, base_dir, "table_routes"),
                              f"{folder}/out", f"{folder}/ckpt")
    _run(q)
    return routing.read_facts(spark, f"{folder}/out")


def poll_rules(spark: SparkSession, polled: DataFrame, snapshot_base: str, batch_id: int) -> DataFrame:
    """The rule set after one poll: new rows added, earlier rows kept.

    An empty or partial poll removes nothing; the merged set is published as
    version ``batch_id`` so that a retried batch sees the same rules.
    """
    merged, earlier = polled, versions.complete_versions(spark, snapshot_base, before=batch_id)
    if earlier:
        prior = versions.read_version(spark, snapshot_base, earlier[-1])
        merged = polled.unionByName(prior.join(polled.select("id"), "id", "left_anti").select(*polled.columns))
    versions.publish_version(merged, snapshot_base, batch_id)
    return versions.read_version(spark, snapshot_base, batch_id)


def _threshold_batch(batch: DataFrame, batch_id: int, polled: DataFrame, folder: str) -> None:
    rules = poll_rules(batch.sparkSession, polled, f"{folder}/rules", batch_id)
    versions.publish_batch(alerts.dynamic_threshold_alerts(batch, rules), f"{folder}/alerts", batch_id)


def threshold_alert_stream(spark: SparkSession, base_dir: str, every: str | None = None) -> DataFrame:
    """Live threshold alerts; the rule table is re-read for every micro-batch.

    With ``every="60 seconds"`` the job keeps running and new rules apply within a minute.
    """
    folder = run_folder(spark, "threshold-alerts")
    path = f"{folder}/alerts"
    _run(_trigger(
        stream_table(spark, base_dir, "host_metrics").writeStream
        .foreachBatch(lambda df, bid: _threshold_batch(df, bid, read_table(spark, base_dir, "alert_rules"), folder))
        .option("checkpointLocation", f"{folder}/ckpt"), every).start())
    return spark.read.parquet(path).drop("batch_id")


def first_rule_alert_stream(spark: SparkSession, base_dir: str, every: str | None = None) -> DataFrame:
    """Live alerts by the first rule of each metric, looked up for every micro-batch."""
    path = _first_rule_alerts_to(spark, base_dir, run_folder(spark, "first-rule-alerts"), every)
    return spark.read.parquet(path).drop("batch_id")


def _first_rule_alerts_to(spark: SparkSession, base_dir: str, folder: str, every: str | None = None) -> str:
    path = f"{folder}/thresholds"

    def check(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(batch.sparkSession, base_dir, "alert_rules")
        versions.publish_batch(alerts.threshold_alerts(batch, rules), path, batch_id)

    _run(_trigger(stream_table(spark, base_dir, "host_metrics").writeStream.foreachBatch(check)
                  .option("checkpointLocation", f"{folder}/ckpt_thresholds"), every).start())
    return path


def error_log_alert_stream(spark: SparkSession, base_dir: str, every: str | None = None) -> DataFrame:
    """Live alerts for service log events at level error."""
    return spark.read.parquet(_errors_to(spark, base_dir, run_folder(spark, "error-log-alerts"), every))


def _errors_to(spark: SparkSession, base_dir: str, folder: str, every: str | None = None) -> str:
    errors = alerts.error_logs(stream_table(spark, base_dir, "service_logs"))
    _run(_to_folder(errors, f"{folder}/errors", f"{folder}/ckpt_errors", every=every))
    return f"{folder}/errors"


INCIDENT = "type string, cluster_name string, host_ip string, started_at bigint, ended_at bigint, alert_ct bigint"


def alert_incident_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live incidents: threshold, outage and error-log alerts in one output, grouped as they arrive.

    Every micro-batch of alerts is merged into the incidents of its hosts, so an
    alert counts however late it is, and may join two incidents into one.
    """
    folder = run_folder(spark, "incidents")
    feeds = [spark.readStream.schema(spark.read.parquet(path).schema).parquet(path) for path in (
        _first_rule_alerts_to(spark, base_dir, folder), _outages_to(spark, base_dir, folder),
        _errors_to(spark, base_dir, folder))]
    store = incident_store(spark, f"{folder}/incidents")
    _run(alerts.all_alerts(*feeds).writeStream
         .foreachBatch(lambda df, bid: gather_incidents(df, bid, store, f"{folder}/alerts"))
         .option("checkpointLocation", f"{folder}/ckpt").trigger(availableNow=True).start())
    return store.read().select(*[c.split()[0] for c in INCIDENT.split(", ")])


def incident_store(spark: SparkSession, path: str) -> BucketStore:
    """An empty store of incidents by type and host."""
    store = BucketStore(spark, path, INCIDENT, alerts.INCIDENT_KEYS)
    store.publish(spark.createDataFrame([], INCIDENT), 0)
    return store


def gather_incidents(batch: DataFrame, batch_id: int, store: BucketStore, feed: str) -> None:
    """Append one micro-batch of alerts to the feed and to the incidents of its hosts."""
    versions.publish_batch(batch, feed, batch_id)
    found = alerts.incidents(batch.sparkSession.read.parquet(f"{feed}/batch_id={batch_id}"))
    store.update(found, batch_id + 1, lambda stored, new: alerts.merge_incidents(stored.unionByName(new)))


_WIDE_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in [
        ("detail_id", "bigint"), ("order_id", "bigint"), ("sku_id", "bigint"), ("order_price", orders.MONEY),
        ("sku_num", "bigint"), ("sku_name", "string"), ("province_id", "bigint"), ("order_status", "string"),
        ("user_id", "bigint"), ("total_amount", orders.MONEY), ("activity_reduce_amount", orders.MONEY),
        ("coupon_reduce_amount", orders.MONEY), ("original_total_amount", orders.MONEY),
        ("feight_fee", orders.MONEY), ("split_feight_fee", orders.MONEY), ("split_activity_amount", orders.MONEY),
        ("split_coupon_amount", orders.MONEY), ("split_total_amount", orders.MONEY), ("expire_time", "string"),
        ("create_time", "string"), ("operate_time", "string"), ("create_date", "string"),
        ("create_hour", "string"), ("province_name", "string"), ("province_area_code", "string"),
        ("province_iso_code", "string"), ("province_3166_2_code", "string"), ("user_age", "int"),
        ("user_gender", "string"), ("spu_id", "bigint"), ("tm_id", "bigint"), ("category3_id", "bigint"),
        ("spu_name", "string"), ("tm_name", "string"), ("category3_name", "string")])


_PAYMENT_SCHEMA = ", ".join(
    [f"{c} {t}" for c, t in [("payment_id", "bigint"), ("subject", "string"), ("payment_type", "string"),
                             ("payment_create_time", "string"), ("callback_time", "string"),
                             ("order_create_time", "string")]]
    + [part for part in _WIDE_SCHEMA.split(", ") if part.split(" ")[0] in orders.PAYMENT_WIDE_COLUMNS])


def _wide_topic(spark: SparkSession, wide_path: str) -> DataFrame:
    schema = spark.read.parquet(wide_path).schema
    return spark.readStream.schema(schema).parquet(wide_path)


def province_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live province summary: the wide-order topic as a SQL table with event time, windowed in SQL."""
    folder = run_folder(spark, "province-summary")
    wide_path = _order_wide_to(spark, base_dir, folder)
    ticks = clock.new_clock(spark, f"{folder}/clock")
    wide = _wide_topic(spark, wide_path).select(F.from_json("value", _WIDE_SCHEMA).alias("_r")).select("_r.*")
    view = f"wide_orders_{folder.rsplit('-', 1)[-1]}"
    clock.watermarked(wide.withColumn(_EVENT, F.timestamp_millis(parse_local("create_time"))), "1 millisecond",
                      ticks).createOrReplaceTempView(view)
    # First one row per order, then their sums: no state holds a set of orders.
    summary = spark.sql(f"""
        WITH ordered AS (
          SELECT window(event_time, '{SUMMARY_WINDOW_MS // 1000} seconds') AS win, order_id, province_id, province_name,
                 province_area_code, province_iso_code, province_3166_2_code, sum(total_amount) AS amount,
                 max(unix_millis(event_time)) AS ts
          FROM {view}
          GROUP BY ALL)
        SELECT unix_millis(win.start) AS _w, province_id, province_name, province_area_code,
               province_iso_code, province_3166_2_code, CAST(sum(amount) AS DECIMAL(16,2)) AS order_amount,
               count(order_id) AS order_count, max(ts) AS ts
        FROM ordered
        GROUP BY win, province_id, province_name, province_area_code, province_iso_code, province_3166_2_code""")
    stt, edt = window_labels("_w")
    out = summary.select(stt, edt, "province_id", "province_name", "province_area_code", "province_iso_code",
                         "province_3166_2_code", "order_amount", "order_count", "ts")
    path = f"{folder}/summary"
    clock.run_to_end(spark, ticks, lambda: _to_folder(out, path, f"{folder}/ckpt_summary"))
    return spark.read.parquet(path)


def _payment_wide_to(spark: SparkSession, base_dir: str, folder: str, wide_path: str) -> str:
    wide = sql_view(_wide_topic(spark, wide_path), f"wide_{folder.rsplit('-', 1)[-1]}", _WIDE_SCHEMA,
                    parse_local(F.col("create_time")))
    pays = stream_table(spark, base_dir, "payment_info")
    pays = (pays.withColumn("_pay_ms", parse_local("create_time")).filter(F.col("_pay_ms").isNotNull())
            .withColumn("_pet", F.timestamp_millis("_pay_ms")).withWatermark("_pet", "1 millisecond"))
    w = wide.withColumnRenamed("event_time", "_oet")
    cond = F.expr(f"order_id = _poid AND _oet BETWEEN _pet - INTERVAL {PAYMENT_ORDER_BEFORE_MS} MILLISECONDS "
                  f"AND _pet + INTERVAL {PAYMENT_ORDER_AFTER_MS} MILLISECONDS")
    joined = orders.payment_columns(w.join(orders.payment_payload(pays.drop("_pay_ms")), cond))
    path = f"{folder}/payments"
    _run(_to_folder(orders.encode_json(joined, keys=("payment_id", "detail_id", "order_id")), path,
                    f"{folder}/ckpt_pay"))
    return path


def payment_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live payment-to-wide-order interval join (order within 15 min before to 5 s after the payment)."""
    folder = run_folder(spark, "payment-wide")
    path = _payment_wide_to(spark, base_dir, folder, _order_wide_to(spark, base_dir, folder))
    return spark.read.parquet(path)


def product_summary_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live product summary: traffic, actions, wide orders and payments, 1 s watermarks, then names.

    Windows are summed in append mode; each finished window batch is looked
    up in the dimension rows current at processing time, after aggregation.
    """
    folder = run_folder(spark, "product-summary")
    split_out = _split(spark, base_dir, folder)
    wide_path = _order_wide_to(spark, base_dir, folder)
    pay_path = _payment_wide_to(spark, base_dir, folder, wide_path)
    split_schema = spark.read.parquet(f"{split_out}/split").schema
    rows = spark.readStream.schema(split_schema).parquet(f"{split_out}/split")
    page_recs = rows.filter(F.col("kind") == "page")
    shown = (rows.filter(F.col("kind") == "display")
             .select("ts", F.col("item").alias("display_item"), F.col("item_type").alias("display_item_type")))
    wide = _wide_topic(spark, wide_path).select(F.from_json("value", _WIDE_SCHEMA).alias("_r")).select("_r.*")
    paid = (_wide_topic(spark, pay_path).select(F.from_json("value", _PAYMENT_SCHEMA).alias("_r"))
            .select("_r.*"))
    parts = [products.traffic_measures(page_recs, shown),
             products.action_measures(stream_table(spark, base_dir, "sku_actions")),
             products.order_measures(wide), products.payment_measures(paid)]
    ticks = clock.new_clock(spark, f"{folder}/clock")
    measures = reduce(DataFrame.unionByName,
                      [clock.watermarked(_event_time(part, "ts"), "1 second", ticks) for part in parts])
    # First one row per order, payment or refund and product, then their sums: no state holds a set of orders.
    oids = {"order_ct": "_order_oid", "paid_order_ct": "_paid_oid", "refund_order_ct": "_refund_oid"}
    sums = ([F.sum(m).cast("bigint").alias(m) for m in products.COUNTS]
            + [F.sum(m).cast(orders.MONEY).alias(m) for m in products.AMOUNTS] + [F.max("ts").alias("ts")])
    ordered = measures.groupBy(F.window(_EVENT, "10 seconds").alias("_win"), "sku_id", *oids.values()).agg(*sums)
    agg = (ordered.groupBy("_win", "sku_id").agg(*sums, *[F.count(oid).alias(c) for c, oid in oids.items()])
           .withColumn("_w", F.unix_millis(F.col("_win.start"))).drop("_win"))
    path = f"{folder}/summary"

    def enrich(batch: DataFrame, batch_id: int) -> None:
        named = products.name_products(batch, read_table(batch.sparkSession, base_dir, "dim_rows"))
        versions.publish_batch(named, path, batch_id)

    clock.run_to_end(spark, ticks, lambda: agg.writeStream.outputMode("append").foreachBatch(enrich)
                     .option("checkpointLocation", f"{folder}/ckpt_summary").trigger(availableNow=True).start())
    return spark.read.parquet(path).drop("batch_id")

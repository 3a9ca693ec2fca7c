"""Clickstream jobs over the raw app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import local_date, timestamp_to_ms, window_labels, window_start
from tidemark.operators import applog, keywords, lateness, visitors, visits
from tidemark.settings import APP_LOG_TOPIC, SUMMARY_WINDOW_MS
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_log")


def _records(spark, base_dir, fields=None):
    return applog.records(_raw(spark, base_dir), fields)


SEARCH_FIELDS = ["mid", "ts", "last_page_id", "item_type", "item"]


def _pages(spark, base_dir, fields):
    return applog.pages(_records(spark, base_dir, ["has_start", *fields]))


def decoded_records(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Decoded records written once for jobs that read them in several branches."""
    recs = _records(spark, base_dir, columns)
    return materialize(recs.select(*columns) if columns else recs.drop("line"), "app-records")


def app_log_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch, page and display rows with corrected new-visitor flags."""
    return applog.split_records(applog.correct_new_visitors(decoded_records(spark, base_dir)))


def log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that are not records, verbatim."""
    return applog.quarantine(_raw(spark, base_dir))


def new_visitor_correction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's claimed and corrected new-visitor flag."""
    recs = decoded_records(spark, base_dir, ["record_id", "mid", "ts", "claimed"])
    return applog.correct_new_visitors(recs).select("record_id", "mid", "ts", "claimed", "is_new")


def display_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per display element of page records."""
    shown = applog.display_rows(_pages(spark, base_dir, ["mid", "ts", "page_id", "displays"]).select(
        "record_id", "mid", "ts", "page_id", "displays"))
    return shown.select("record_id", "display_pos", "mid", "ts", "page_id",
                        F.col("display_item").alias("item"),
                        F.col("display_item_type").alias("item_type"), "display_type", "pos_id")


def daily_unique_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first entry page per local day."""
    return visitors.daily_unique_visits(_pages(spark, base_dir, ["mid", "ts", "last_page_id", "vc", "ch", "ar"]))


def bounce_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry pages with no further page within ten seconds."""
    recs = decoded_records(spark, base_dir, ["record_id", "mid", "ts", "has_start", "page_id", "last_page_id"])
    return visitors.bounces(applog.pages(recs))


def visitor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second visitor summary from pages, unique visits and bounces."""
    recs = decoded_records(spark, base_dir, ["record_id", "mid", "ts", "claimed", "vc", "ch", "ar",
                                             "has_start", "last_page_id", "during_time"])
    # Corrected once: pages, visits and bounces all read the saved rows.
    page_recs = materialize(applog.pages(applog.correct_new_visitors(recs)).select(
        "record_id", "mid", "ts", "vc", "ch", "ar", "is_new", "last_page_id", "during_time"), "corrected-pages")
    visits = visitors.daily_unique_visits(page_recs, extra=visitors.DIMS)
    bounced = visitors.bounces(page_recs, keep=visitors.DIMS)
    return visitors.visitor_summary(visitors.visitor_measures(page_recs, visits, bounced))


def search_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases typed on search-result pages."""
    return keywords.search_phrases(_pages(spark, base_dir, SEARCH_FIELDS))


def search_keyword_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens of each search phrase."""
    tokens = keywords.split_keywords(keywords.search_phrases(_pages(spark, base_dir, SEARCH_FIELDS)))
    return tokens.select("record_id", "token_pos", "ts", "keyword")


def dictionary_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search phrases in the words of a dictionary, here the words that users set apart themselves."""
    phrases = materialize(keywords.search_phrases(_pages(spark, base_dir, SEARCH_FIELDS))
                          .select("record_id", "ts", "phrase"), "search-phrases")
    words = keywords.dictionary_words(phrases, keywords.phrase_dictionary(phrases))
    return words.select("record_id", "word_pos", "ts", "keyword", "in_dictionary")


SEARCH_VISIT_FIELDS = ["mid", "sid", "ts", "page_id", "last_page_id", "item_type", "item", "action_ids"]


def visit_pages(spark: SparkSession, base_dir: str, fields: list[str] = SEARCH_VISIT_FIELDS) -> DataFrame:
    """Page records for jobs on whole visits: equal lines once, with their ``session``, written once."""
    sent = visits.sent_once(_pages(spark, base_dir, fields))
    return materialize(visits.with_session(sent), "visit-pages")


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often searches for a word lead to a product or the cart, or end the visit."""
    page_recs = visit_pages(spark, base_dir)
    return visits.search_outcomes(materialize(visits.searches(page_recs), "searches"))


def visitor_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each device, found through common logins."""
    return visits.visitor_identities(_records(spark, base_dir, ["mid", "uid"]))


def keyword_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword occurrences per ten-second window."""
    tokens = keywords.split_keywords(keywords.search_phrases(_pages(spark, base_dir, SEARCH_FIELDS)))
    return keywords.keyword_summary(tokens)


def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line with its local arrival day."""
    raw = _raw(spark, base_dir)
    return raw.select("record_id", local_date(timestamp_to_ms("arrived_at")).alias("ingest_date"), "line")


def decode_app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed app log records beside their raw line."""
    return _records(spark, base_dir).select(
        "record_id", "mid", "uid", F.col("claimed").alias("is_new"), "vc", "ch", "ar", "has_start",
        "page_id", "last_page_id", "item", "item_type", "during_time",
        F.coalesce(F.size("displays"), F.lit(0)).cast("int").alias("display_count"), "ts", "line")


def topic_record_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records as key, value and topic position."""
    return applog.topic_records(_raw(spark, base_dir), APP_LOG_TOPIC)


# 2026-06-17 16:00:00 UTC as epoch milliseconds.
REPLAY_FROM_MS = 1781712000000


def replay_from_time(spark: SparkSession, base_dir: str, from_ms: int = REPLAY_FROM_MS) -> DataFrame:
    """The raw log re-read from each partition's first offset at or after ``from_ms``."""
    return applog.replay_from(_raw(spark, base_dir), from_ms)


def late_page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page records a ten-second watermark would treat as late."""
    recs = decoded_records(spark, base_dir, ["record_id", "mid", "ts", "arrived_at", "has_start"])
    return lateness.late_records(applog.pages(recs), delay_ms=10_000)


def device_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per device; partial aggregation absorbs the load-test device."""
    return _pages(spark, base_dir, ["mid"]).groupBy("mid").agg(F.count(F.lit(1)).alias("pv"))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows passing each stage of the log split."""
    return applog.stage_counts(_raw(spark, base_dir))


def approx_window_devices(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct devices per ten-second window.

    DataSketches HLL keeps exact coupon lists for small windows and has about
    0.8 % standard error at ``lg_config_k = 14`` for large ones; the sketches
    merge, so dashboards can roll windows up without re-reading pages.
    """
    agg = (_pages(spark, base_dir, ["mid", "ts"]).withColumn("_w", window_start("ts", SUMMARY_WINDOW_MS))
           .groupBy("_w")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).cast("double").alias("approx_devices"),
                F.count(F.lit(1)).alias("exact_pages")))
    stt, edt = window_labels("_w")
    return agg.select(stt, edt, "approx_devices", "exact_pages")

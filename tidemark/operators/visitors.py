"""Unique visits, bounces and the ten-second visitor summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import local_date, window_labels, window_start
from tidemark.operators.sequence import with_next
from tidemark.settings import BOUNCE_TIMEOUT_MS, SUMMARY_WINDOW_MS


def is_entry() -> F.Column:
    """An entry page has no previous page: ``last_page_id`` missing, null or ''."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def entry_pages(page_recs: DataFrame) -> DataFrame:
    return page_recs.filter(is_entry())


def daily_unique_visits(page_recs: DataFrame, extra=("vc", "ch", "ar")) -> DataFrame:
    """Each device's first entry page of each local day (by ``ts``, then ``record_id``).

    A grouped ``min`` over ``(mid, visit_date)``: partial aggregation keeps a
    busy device from overloading one task.
    """
    extra = list(extra)
    first = F.min(F.struct("ts", "record_id", *extra)).alias("_f")
    return (entry_pages(page_recs)
            .withColumn("visit_date", local_date("ts"))
            .groupBy("mid", "visit_date").agg(first)
            .select("mid", "visit_date", "_f.record_id", "_f.ts", *[F.col("_f." + c) for c in extra]))


def bounces(page_recs: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS,
            keep=("page_id",)) -> DataFrame:
    """Entry pages left without a further page within ``timeout_ms``.

    Per device, pages in ``(ts, record_id)`` order: an entry bounces when it is
    the last page, the next page is ``timeout_ms`` or more later, or the next
    page is itself an entry.
    """
    keep = [c for c in keep if c not in ("record_id", "mid", "ts")]
    base = page_recs.select("record_id", "mid", "ts", *keep, is_entry().alias("entry"))
    seq = with_next(base, ["mid"], "ts", ["ts", "record_id"], ["ts", "entry"], timeout_ms)
    bounced = (F.col("next_ts").isNull()
               | (F.col("next_ts") - F.col("ts") >= F.lit(timeout_ms))
               | F.col("next_entry"))
    return seq.filter(F.col("entry") & bounced).select("record_id", "mid", "ts", *keep)


MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
DIMS = ["vc", "ch", "ar", "is_new"]


def visitor_measures(page_recs: DataFrame, visits: DataFrame, bounced: DataFrame) -> DataFrame:
    """Pages, visits and bounces in one shape (the union of the three streams)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    page_m = page_recs.select(
        *DIMS, "ts", zero.alias("uv_ct"), one.alias("pv_ct"),
        F.when(F.col("last_page_id").isNull(), one).otherwise(zero).alias("sv_ct"),
        zero.alias("uj_ct"), F.coalesce(F.col("during_time"), zero).alias("dur_sum"))
    visit_m = visits.select(*DIMS, "ts", one.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"),
                            zero.alias("uj_ct"), zero.alias("dur_sum"))
    bounce_m = bounced.select(*DIMS, "ts", zero.alias("uv_ct"), zero.alias("pv_ct"),
                              zero.alias("sv_ct"), one.alias("uj_ct"), zero.alias("dur_sum"))
    return page_m.unionByName(visit_m).unionByName(bounce_m)


def visitor_summary(measures: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Sum the measures per tumbling window and version, channel, area and new flag."""
    agg = (measures.withColumn("_w", window_start("ts", size_ms))
           .groupBy("_w", *DIMS)
           .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES], F.max("ts").alias("ts")))
    stt, edt = window_labels("_w", size_ms)
    return agg.select(stt, edt, *DIMS, *MEASURES, "ts")

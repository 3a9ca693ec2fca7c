"""Ten-second product and province summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import integral_text_to_long
from tidemark.functions.times import parse_local, window_labels, window_start
from tidemark.operators.orders import MONEY, enrich_products
from tidemark.settings import GOOD_APPRAISE, SUMMARY_WINDOW_MS

COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct"]
AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
ORDER_IDS = ["_order_oid", "_paid_oid", "_refund_oid"]


def _measure(df: DataFrame, sku, ts, **values) -> DataFrame:
    """One product-measure row per input row: zeros except the given measures."""
    cols = [F.col(sku).cast("bigint").alias("sku_id") if isinstance(sku, str) else sku.alias("sku_id"),
            (F.col(ts) if isinstance(ts, str) else ts).alias("ts")]
    for m in COUNTS:
        cols.append((values.get(m, F.lit(0))).cast("bigint").alias(m))
    for m in AMOUNTS:
        cols.append((values.get(m, F.lit(0))).cast(MONEY).alias(m))
    for m in ORDER_IDS:
        cols.append((values.get(m, F.lit(None))).cast("bigint").alias(m))
    return df.select(*cols)


def traffic_measures(page_recs: DataFrame, shown: DataFrame) -> DataFrame:
    """Clicks on product detail pages and product displays, keyed by SKU."""
    clicks = page_recs.filter((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
    clicks = _measure(clicks.withColumn("_sku", integral_text_to_long("item")).filter(F.col("_sku").isNotNull()),
                      "_sku", "ts", click_ct=F.lit(1))
    disp = shown.filter(F.col("display_item_type") == "sku_id") \
                .withColumn("_sku", integral_text_to_long("display_item")).filter(F.col("_sku").isNotNull())
    return clicks.unionByName(_measure(disp, "_sku", "ts", display_ct=F.lit(1)))


def action_measures(actions: DataFrame) -> DataFrame:
    """Favourites, carts, refunds and comments at their local creation time."""
    a = actions.withColumn("_ms", parse_local("create_time")).filter(F.col("_ms").isNotNull())
    kind = F.col("kind")
    one = F.lit(1)
    zero = F.lit(0)
    return _measure(
        a, "sku_id", "_ms",
        favor_ct=F.when(kind == "favor", one).otherwise(zero),
        cart_ct=F.when(kind == "cart", one).otherwise(zero),
        comment_ct=F.when(kind == "comment", one).otherwise(zero),
        good_comment_ct=F.when((kind == "comment") & (F.col("appraise") == GOOD_APPRAISE), one).otherwise(zero),
        refund_amount=F.when(kind == "refund", F.coalesce(F.col("refund_amount"), F.lit(0))).otherwise(zero),
        _refund_oid=F.when(kind == "refund", F.col("order_id")),
    )


def order_measures(wide: DataFrame) -> DataFrame:
    """Units, whole-order amount and the order id of each wide order line."""
    w = wide.withColumn("_ms", parse_local("create_time"))
    return _measure(w, "sku_id", "_ms", order_sku_num=F.coalesce(F.col("sku_num"), F.lit(0)),
                    order_amount=F.coalesce(F.col("total_amount"), F.lit(0)), _order_oid=F.col("order_id"))


def payment_measures(paid: DataFrame) -> DataFrame:
    """Payment amount and order id of each wide payment line."""
    p = paid.withColumn("_ms", parse_local("payment_create_time"))
    return _measure(p, "sku_id", "_ms", payment_amount=F.coalesce(F.col("total_amount"), F.lit(0)),
                    _paid_oid=F.col("order_id"))


PRODUCT_COLUMNS = ["stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
                   "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
                   "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
                   "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct", "ts"]


def product_summary(measures: DataFrame, dim_rows: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Sum measures per window and SKU, then look up product names.

    Orders are counted in two steps: one row per window, SKU and order id, then
    a plain count of the ids.  A measure row carries one kind of id at most.
    Aggregating first means the dimension joins see one row per window and
    SKU instead of one per event.
    """
    agg = (measures.withColumn("_w", window_start("ts", size_ms))
           .groupBy("_w", "sku_id", "_order_oid", "_paid_oid", "_refund_oid")
           .agg(*[F.sum(m).alias(m) for m in COUNTS + AMOUNTS], F.max("ts").alias("ts"))
           .groupBy("_w", "sku_id")
           .agg(*[F.sum(m).cast("bigint").alias(m) for m in COUNTS],
                *[F.sum(m).cast(MONEY).alias(m) for m in AMOUNTS],
                F.count("_order_oid").alias("order_ct"),
                F.count("_paid_oid").alias("paid_order_ct"),
                F.count("_refund_oid").alias("refund_order_ct"),
                F.max("ts").alias("ts")))
    return name_products(agg, dim_rows, size_ms)


def name_products(agg: DataFrame, dim_rows: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Window labels and product names for summed rows (``_w`` is the window start)."""
    named = enrich_products(agg, dim_rows, with_sku_fields=True)
    stt, edt = window_labels("_w", size_ms)
    return named.select(stt, edt, *[
        F.col("_dim_sku_name").alias("sku_name") if c == "sku_name"
        else F.col("_price").try_cast(MONEY).alias("sku_price") if c == "sku_price"
        else F.col(c) for c in PRODUCT_COLUMNS if c not in ("stt", "edt")])


PROVINCE_KEYS = ["province_id", "province_name", "province_area_code", "province_iso_code",
                 "province_3166_2_code"]


def province_summary(wide: DataFrame, size_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Distinct orders and summed order amounts per window and province."""
    w = wide.withColumn("_ms", parse_local("create_time"))
    agg = (w.withColumn("_w", window_start("_ms", size_ms))
           .groupBy("_w", *PROVINCE_KEYS, "order_id")
           .agg(F.sum("total_amount").alias("total_amount"), F.max("_ms").alias("_ms"))
           .groupBy("_w", *PROVINCE_KEYS)
           .agg(F.sum("total_amount").cast(MONEY).alias("order_amount"),
                F.count("order_id").alias("order_count"), F.max("_ms").alias("ts")))
    stt, edt = window_labels("_w", size_ms)
    return agg.select(stt, edt, *PROVINCE_KEYS, "order_amount", "order_count", "ts")

"""Sales reports: order life cycles, net sales, the purchase funnel and keywords of traded products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsonvalues import exact_text_map
from tidemark.functions.numbers import integral_text_to_long
from tidemark.functions.times import parse_local
from tidemark.operators.cdc import distinct_changes
from tidemark.operators.dimensions import lookup
from tidemark.operators.keywords import split_keywords
from tidemark.operators.orders import MONEY, product_dimension

#: When an order first had a status, by the status code.
MILESTONES = {"paid_at": "1002", "cancelled_at": "1003", "finished_at": "1004", "refund_at": "1005",
              "refunded_at": "1006"}
#: Keyword sources and the product measure that each of them counts.
KEYWORD_MEASURES = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}


def _last(value) -> F.Column:
    """The last non-null value in capture order."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("_order")))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per captured order: its milestones, last state, and what was paid against what was owed.

    All facts are grouped aggregates in capture order, so changes may arrive in
    any order and more than once.  Deleted payments don't count.
    """
    images = distinct_changes(changes).select(
        F.split_part("topic", F.lit("."), F.lit(3)).alias("_table"), "captured_at",
        F.struct("captured_at", "change_id").alias("_order"), (F.upper("op") == "DELETE").alias("_deletes"),
        exact_text_map("after").alias("_after"), exact_text_map("before").alias("_before"))
    keyed = images.withColumn("_id", F.coalesce(F.col("_after")["id"], F.col("_before")["id"]).try_cast("bigint")) \
                  .where("_id is not null")
    status, order_id = F.col("_after")["order_status"], F.col("_after")["order_id"].try_cast("bigint")
    amount = F.col("_after")["total_amount"].try_cast(MONEY)
    deleted = F.max_by("_deletes", "_order").alias("deleted")

    orders = keyed.where("_table = 'order_info'").groupBy(F.col("_id").alias("order_id")).agg(
        _last(status).alias("order_status"), deleted, F.min("captured_at").alias("first_seen"),
        *[F.min(F.when(status == code, F.col("captured_at"))).alias(name) for name, code in MILESTONES.items()],
        _last(amount).alias("total_amount"))
    paid = (keyed.where("_table = 'payment_info'").groupBy("_id")
            .agg(_last(order_id).alias("order_id"), _last(amount).alias("_amount"), deleted)
            .where("not deleted").groupBy("order_id")
            .agg(F.count("*").alias("payment_ct"), F.sum("_amount").alias("paid_amount")))
    paid_amount = F.coalesce("paid_amount", F.lit(0)).cast(MONEY)
    return orders.join(paid, "order_id", "left").select(
        *orders.columns, F.coalesce("payment_ct", F.lit(0)).cast("bigint").alias("payment_ct"),
        paid_amount.alias("paid_amount"), (paid_amount - F.col("total_amount")).cast(MONEY).alias("balance"))


SALES_KEYS = ["create_date", "create_hour", "province_id", "province_name", "tm_id", "tm_name", "category3_id",
              "category3_name"]


def net_sales(wide: DataFrame, actions: DataFrame) -> DataFrame:
    """Hourly sales less refunds by province, brand and category, from wide lines that occur once each.

    Lines are summed per order and SKU first.  Each such pair lies in one group,
    so its refunds, summed alike, join it once whatever the number of its lines.
    """
    refunds = (actions.where("kind = 'refund'").dropDuplicates(["event_id"]).groupBy("order_id", "sku_id")
               .agg(F.sum("refund_amount").alias("refunds")))
    bought = (wide.groupBy("order_id", "sku_id", *SALES_KEYS)
              .agg(F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("sales")))
    sums = [F.sum(c).alias(c) for c in ("units", "sales", "refunds")]
    totals = (bought.join(refunds, ["order_id", "sku_id"], "left")
              .groupBy("order_id", *SALES_KEYS).agg(*sums)
              .groupBy(*SALES_KEYS).agg(F.count("order_id").alias("order_ct"), *sums))
    sales, refunded = F.col("sales").cast(MONEY), F.coalesce("refunds", F.lit(0)).cast(MONEY)
    return totals.select(*SALES_KEYS, "order_ct", "units", sales.alias("sales"), refunded.alias("refunds"),
                         (sales - refunded).cast(MONEY).alias("net_sales"))


def purchase_funnel(page_recs: DataFrame, actions: DataFrame, lines: DataFrame, payments: DataFrame,
                    dim_rows: DataFrame) -> DataFrame:
    """Pairs of shopper and product per category that were viewed, then carted, then ordered, then paid.

    ``lines`` are order lines joined to their orders.  Every step keeps one row
    per pair, its earliest time, so repeated rows change nothing.
    """
    pair = ["user_id", "sku_id"]
    views = (page_recs.where("page_id = 'good_detail' and item_type = 'sku_id'")
             .select(integral_text_to_long("uid").alias("user_id"), integral_text_to_long("item").alias("sku_id"), "ts")
             .where("user_id is not null and sku_id is not null")
             .groupBy(pair).agg(F.min("ts").alias("viewed_at")))
    carts = actions.where("kind = 'cart'").select(*pair, parse_local("create_time").alias("at"))
    carted = (views.join(carts, pair).where("at >= viewed_at")
              .groupBy(pair).agg(F.min("at").alias("carted_at")))
    orders = lines.select(*pair, "order_id", F.col("_order_ms").alias("at"))
    paid = payments.select("order_id", F.lit(True).alias("paid")).distinct()
    ordered = (carted.join(orders, pair).where("at >= carted_at").select(*pair, "order_id").distinct()
               .join(paid, "order_id", "left")
               .groupBy(pair).agg(F.lit(True).alias("ordered"), F.max("paid").alias("paid")))
    steps = views.join(carted, pair, "left").join(ordered, pair, "left")
    per_sku = steps.groupBy("sku_id").agg(F.count("*").alias("viewed"), F.count("carted_at").alias("carted"),
                                          F.count("ordered").alias("ordered"), F.count("paid").alias("paid"))
    return (lookup(per_sku, product_dimension(dim_rows), "sku_id").groupBy("category3_id", "category3_name")
            .agg(*[F.sum(c).alias(c) for c in ("viewed", "carted", "ordered", "paid")]))


def product_keyword_summary(summary: DataFrame) -> DataFrame:
    """Words of product names with the clicks, carts and orders of these products, per summary window.

    Rows have the columns of the keyword summary, so both go into one table.
    """
    measures = F.array(*[F.struct(F.lit(source).alias("source"), F.col(name).alias("n"))
                         for source, name in KEYWORD_MEASURES.items()])
    counted = summary.select("stt", "edt", "ts", "sku_name", F.inline(measures)).where("n > 0")
    return (split_keywords(counted, "sku_name").groupBy("stt", "edt", "keyword", "source")
            .agg(F.sum("n").alias("ct"), F.max("ts").alias("ts"))
            .select("keyword", "ct", "source", "stt", "edt", "ts"))

"""Whole app visits: what they sell, how their searches end, and who is behind them.

A visit is all page records of one device and session.  One visit can hold a
large share of the log (a load-test device, or a client that sends no session
id), so no step needs all records of a visit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import integral_text_to_long
from tidemark.functions.times import parse_local
from tidemark.operators.components import connected_components
from tidemark.operators.keywords import dictionary_words, is_search, phrase_dictionary
from tidemark.operators.sequence import carry_forward
from tidemark.session import materialize

VISIT = ["mid", "session"]
_VISIT_BUCKET_MS = 600_000
_USER_BUCKET_MS = 86_400_000


def sent_once(recs: DataFrame) -> DataFrame:
    """Records whose ``line`` is equal as one, under their least ``record_id``, without the line itself."""
    fields = [c for c in recs.columns if c not in ("record_id", "line")]
    return (recs.groupBy(F.sha2("line", 256).alias("_line"))
            .agg(F.min("record_id").alias("record_id"), *[F.any_value(c).alias(c) for c in fields]).drop("_line"))


def with_session(page_recs: DataFrame) -> DataFrame:
    """Adds ``session``, which is never null: records without a session id share one."""
    return page_recs.withColumn("session", F.coalesce(F.concat(F.lit("="), "sid"), F.lit("")))


def visit_starts(page_recs: DataFrame) -> DataFrame:
    """The first page record of each visit."""
    first = F.min(F.struct("ts", "record_id", "ch", F.col("page_id").alias("landing_page")))
    return page_recs.groupBy(*VISIT).agg(first.alias("_first")).select(*VISIT, "_first.*")


def credited_orders(orders: DataFrame, starts: DataFrame, page_recs: DataFrame) -> DataFrame:
    """``id``, ``total_amount`` and ``visit`` of each order.

    ``visit`` is the first ``record_id`` of the latest visit in which the buyer
    was logged in and that began by the time of the order; null if there is none.
    """
    logins = page_recs.select(*VISIT, integral_text_to_long("uid").alias("user_id")).where("user_id is not null").distinct()
    began = starts.join(logins, VISIT).groupBy("user_id", "ts").agg(F.max("record_id").alias("visit"))
    orders = orders.select("id", "user_id", "total_amount", parse_local("create_time").alias("ts"))
    # Visits and orders of a user on one time line; each moment takes the visit that began last.
    moments = (began.unionByName(orders.where("ts is not null").select("user_id", "ts", F.lit(None).cast("bigint").alias("visit")))
               .groupBy("user_id", "ts").agg(F.max("visit").alias("visit")))
    latest = carry_forward(moments, ["user_id"], "ts", ["visit"], _USER_BUCKET_MS)
    return orders.join(latest, ["user_id", "ts"], "left").select("id", "total_amount", "visit")


def visit_sales(page_recs: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders and their amount by channel and landing page.

    Orders that no visit led to form one row of their own, with ``credited`` false.
    """
    money = "decimal(16,2)"
    starts = visit_starts(page_recs)
    credited = materialize(credited_orders(orders, starts, page_recs), "credited-orders")
    bought = credited.where("visit is not null").groupBy("visit").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    by_page = (starts.join(bought, starts["record_id"] == bought["visit"], "left").groupBy("ch", "landing_page")
               .agg(F.count("*").alias("visits"), F.count("orders").alias("buying_visits"),
                    F.coalesce(F.sum("orders"), F.lit(0)).alias("order_ct"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(money).alias("order_amount"))
               .select(F.lit(True).alias("credited"), "*"))
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("bigint")
    others = (credited.where("visit is null")
              .agg(F.count("*").alias("order_ct"), F.sum("total_amount").cast(money).alias("order_amount"))
              .where("order_ct > 0")
              .select(F.lit(False).alias("credited"), none.alias("ch"), none.alias("landing_page"), zero.alias("visits"),
                      zero.alias("buying_visits"), "order_ct", "order_amount"))
    return by_page.unionByName(others)


def searches(page_recs: DataFrame) -> DataFrame:
    """Each search with its ``phrase`` and what followed it in its visit before the next search.

    ``viewed``: a product page; ``carted``: a product put into the cart;
    ``ended``: nothing at all, and no further search either.
    """
    steps = page_recs.select(
        "record_id", *VISIT, "ts", F.when(is_search(), F.col("item")).alias("phrase"),
        F.when(is_search(), F.col("record_id")).alias("search"), (F.col("page_id") == "good_detail").alias("product"),
        F.array_contains("action_ids", "cart_add").alias("cart"))
    last = steps.groupBy(*VISIT).agg(F.max(F.struct("ts", "record_id")).alias("_last")).select(
        F.col("_last.record_id").alias("search"), F.lit(True).alias("ended"))
    steps = carry_forward(steps, VISIT, "ts", ["search"], _VISIT_BUCKET_MS, order=["ts", "record_id"])
    after = F.col("record_id") != F.col("search")
    found = steps.where("search is not null").groupBy("search").agg(
        F.max("phrase").alias("phrase"), F.coalesce(F.max(F.col("product") & after), F.lit(False)).alias("viewed"),
        F.coalesce(F.max(F.col("cart") & after), F.lit(False)).alias("carted"))
    return found.join(last, "search", "left").withColumn("ended", F.coalesce("ended", F.lit(False)))


def search_outcomes(found: DataFrame) -> DataFrame:
    """Per word of the phrases in ``searches``: how many searches named it, and how they went on."""
    words = dictionary_words(found, phrase_dictionary(found))
    return (words.select("keyword", "search", "viewed", "carted", "ended").distinct().groupBy("keyword")
            .agg(F.count("*").alias("searches"), *[F.count_if(c).alias(c) for c in ("viewed", "carted", "ended")]))


def visitor_identities(recs: DataFrame) -> DataFrame:
    """The person behind each device: devices and logins used together, over any number of steps, are one.

    A person is named by the least of their devices.  ``recs`` needs ``mid`` and ``uid``.
    """
    pairs = materialize(recs.select("mid", F.nullif("uid", F.lit("")).alias("uid")).distinct(), "device-logins")
    # Devices sort before users, so the least node of a component is its least device.
    device, user = F.concat(F.lit("d"), "mid"), F.concat(F.lit("u"), "uid")
    joined = materialize(connected_components(pairs.where("uid is not null").select(device.alias("a"), user.alias("b"))),
                         "persons")
    is_device = F.col("node").startswith("d")
    sizes = joined.groupBy("component").agg(F.count_if(is_device).alias("device_ct"),
                                            F.count_if(~is_device).alias("user_ct"))
    known = joined.where(is_device).join(sizes, "component").select(
        F.substr("node", F.lit(2)).alias("mid"), F.substr("component", F.lit(2)).alias("person_id"), "device_ct", "user_ct")
    return pairs.select("mid").distinct().join(known, "mid", "left").select(
        "mid", F.coalesce("person_id", "mid").alias("person_id"), F.coalesce("device_ct", F.lit(1)).alias("device_ct"),
        F.coalesce("user_ct", F.lit(0)).alias("user_ct"))

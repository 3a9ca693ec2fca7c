"""Order, payment and product jobs of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsonvalues import exact_text_map
from tidemark.functions.times import parse_local, timestamp_to_ms
from tidemark.operators import applog, cdc, columns, dimensions, orders, products
from tidemark.plans.clickstream import decoded_records
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def _order_wide(spark, base_dir):
    return orders.order_wide(_t(spark, base_dir, "order_info"), _t(spark, base_dir, "order_detail"),
                             _t(spark, base_dir, "dim_rows"))


def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines joined to orders within five seconds, with dimensions."""
    return _order_wide(spark, base_dir)


def captured_order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide order lines from the captured changes of the trade tables, each with the dimensions of its time."""
    routed = cdc.routing(_t(spark, base_dir, "trade_changes"), _t(spark, base_dir, "trade_routes"),
                         snapshot_type="insert", keep=["captured_at"])
    routed = materialize(routed, "trade-changes")
    history = dimensions.store_history(_t(spark, base_dir, "dim_rows"), dimensions.dimension_changes(routed))
    return orders.enrich_as_of(orders.captured_pairs(cdc.routed_facts(routed, ["captured_at"])), history)


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments joined to wide order lines ordered within fifteen minutes before."""
    return orders.payment_wide(_t(spark, base_dir, "payment_info"), _order_wide(spark, base_dir))


def product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second per-SKU traffic, trade and comment summary with names."""
    page_recs = applog.pages(decoded_records(spark, base_dir, ["record_id", "ts", "has_start", "page_id",
                                                               "item", "item_type", "displays"]))
    shown = applog.display_rows(page_recs.select("record_id", "ts", "displays"))
    # The wide order lines feed two branches (orders and payments): build them once.
    wide = materialize(_order_wide(spark, base_dir), "order-wide")
    paid = orders.payment_wide(_t(spark, base_dir, "payment_info"), wide)
    measures = (products.traffic_measures(page_recs, shown)
                .unionByName(products.action_measures(_t(spark, base_dir, "sku_actions")))
                .unionByName(products.order_measures(wide))
                .unionByName(products.payment_measures(paid)))
    return products.product_summary(measures, _t(spark, base_dir, "dim_rows"))


def province_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-second order count and amount per province."""
    return products.province_summary(_order_wide(spark, base_dir))


def order_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, hour and epoch ms of each order's creation time."""
    parts = orders.order_time_parts(orders.distinct_by_id(_t(spark, base_dir, "order_info")))
    return parts.select("id", "create_time", "create_date", "create_hour", "create_ts")


def user_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in whole 365-day periods of each stored user."""
    users = _t(spark, base_dir, "dim_rows").filter(F.col("dim_table") == "DIM_USER_INFO")
    birthday = F.try_element_at(F.col("attrs"), F.lit("BIRTHDAY"))
    return users.select("id", birthday.alias("birthday"), orders.ages(birthday).alias("age"))


def payment_user_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with the paying user's stored gender and login name."""
    pays = orders.distinct_by_id(_t(spark, base_dir, "payment_info"))
    users = dimensions.dimension(_t(spark, base_dir, "dim_rows"), "DIM_USER_INFO",
                                 {"gender": "GENDER", "login_name": "LOGIN_NAME"})
    return dimensions.lookup(pays, users, "user_id").select(
        "id", "order_id", "user_id", "total_amount", "gender", "login_name")


def encode_order_wide_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide order rows as compact JSON records."""
    return orders.encode_json(_order_wide(spark, base_dir))


def dim_join_preloaded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with SKU name and list price from the SKU dimension."""
    lines = orders.distinct_by_id(_t(spark, base_dir, "order_detail"))
    skus = dimensions.dimension(_t(spark, base_dir, "dim_rows"), "DIM_SKU_INFO",
                                {"dim_sku_name": "SKU_NAME", "_price": "PRICE"})
    out = dimensions.lookup(lines, skus, "sku_id")
    return out.select("id", "sku_id", "sku_name", "dim_sku_name",
                      F.col("_price").try_cast("decimal(16,2)").alias("list_price"))


def dim_join_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with their province name."""
    ords = orders.distinct_by_id(_t(spark, base_dir, "order_info"))
    provinces = dimensions.dimension(_t(spark, base_dir, "dim_rows"), "DIM_BASE_PROVINCE",
                                     {"province_name": "NAME"})
    return dimensions.lookup(ords, provinces, "province_id").select("id", "province_id", "province_name")


def user_versions(changes: DataFrame, table: str = "user_info") -> DataFrame:
    """Versions of each row of a captured table with validity ranges (epoch µs).

    A version starts at its capture time; at one capture time the greatest
    ``change_id`` wins; it holds until the row's next version.
    """
    op = F.upper(F.col("op"))
    c = (changes.dropDuplicates(["change_id"])
         .filter(F.split_part(F.col("topic"), F.lit("."), F.lit(3)) == table)
         .select("change_id", op.alias("_op"), F.unix_micros("captured_at").alias("valid_from"),
                 exact_text_map("after").alias("_after"), exact_text_map("before").alias("_before")))
    keyed = c.withColumn("_id", F.when(F.col("_op") == "DELETE", F.col("_before")["id"])
                         .otherwise(F.col("_after")["id"])).filter(F.col("_id").isNotNull())
    one = (keyed.groupBy("_id", "valid_from")
           .agg(F.max_by(F.struct("_op", "_after"), "change_id").alias("_v")))
    w = Window.partitionBy("_id").orderBy("valid_from")
    return one.select("_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
                      F.col("_v._op").alias("_op"), F.col("_v._after").alias("_after"))


def dim_join_changing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the user's gender as known from the change stream at order time."""
    ords = orders.distinct_by_id(_t(spark, base_dir, "order_info")) \
        .withColumn("_at", parse_local("create_time") * 1000)
    v = user_versions(_t(spark, base_dir, "db_changes"))
    cond = ((ords["user_id"].cast("string") == v["_id"]) & (ords["_at"] >= v["valid_from"])
            & (v["valid_to"].isNull() | (ords["_at"] < v["valid_to"])))
    out = ords.join(v, cond, "left")
    gender = F.when(F.col("_op") != "DELETE", F.col("_after")["gender"])
    return out.select("id", "user_id", "create_time", gender.alias("user_gender"))


def parse_text_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order creation times parsed strictly to epoch ms, with a validity flag."""
    ords = orders.distinct_by_id(_t(spark, base_dir, "order_info"))
    ms = parse_local("create_time")
    return ords.select("id", "create_time", ms.alias("create_ms"), ms.isNotNull().alias("valid"))


SHIFT_DAYS = 7


def day_bounds(spark: SparkSession, base_dir: str, days: int = SHIFT_DAYS) -> DataFrame:
    """Local start and end of day and a shifted time for each payment."""
    pays = orders.distinct_by_id(_t(spark, base_dir, "payment_info")).select("id", "create_time")
    return columns.day_bounds(pays, "create_time", days)

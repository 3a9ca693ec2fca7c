"""Wide order and payment tables: interval joins plus dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import local_ntz, parse_local
from tidemark.operators.cdc import typed_facts
from tidemark.operators.dimensions import dimension, lookup, rows_as_of
from tidemark.session import materialize
from tidemark.settings import (AGE_AS_OF, ORDER_LINE_AFTER_MS, ORDER_LINE_BEFORE_MS,
                               PAYMENT_ORDER_AFTER_MS, PAYMENT_ORDER_BEFORE_MS)

MONEY = "decimal(16,2)"
_PERIOD_DAYS = 365


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: rows equal in their key are copies."""
    return df.dropDuplicates([key])


def order_time_parts(orders: DataFrame) -> DataFrame:
    """``create_date``, two-digit ``create_hour`` and epoch-ms ``create_ts`` of each order."""
    ms = parse_local("create_time")
    ntz = local_ntz(ms)
    return orders.select("*", F.date_format(ntz, "yyyy-MM-dd").alias("create_date"),
                         F.date_format(ntz, "HH").alias("create_hour"), ms.alias("create_ts"))


def ages(birthday, as_of: str = AGE_AS_OF) -> F.Column:
    """Whole 365-day periods from a ``yyyy-MM-dd`` birthday to ``as_of`` (no leap-day correction)."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    day = F.when(b.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(b, "yyyy-MM-dd"))
    return F.floor(F.datediff(F.to_date(F.lit(as_of)), day) / F.lit(_PERIOD_DAYS)).cast("int")


ORDER_COLUMNS = ["province_id", "order_status", "user_id", "total_amount", "activity_reduce_amount",
                 "coupon_reduce_amount", "original_total_amount", "feight_fee", "expire_time",
                 "create_time", "operate_time"]


# Column types of captured orders and lines, whose images are text.
ORDER_TYPES = {"id": "bigint", "province_id": "bigint", "order_status": "string", "user_id": "bigint",
               "total_amount": MONEY, "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY,
               "original_total_amount": MONEY, "feight_fee": MONEY, "expire_time": "string", "create_time": "string",
               "operate_time": "string"}
LINE_TYPES = {"id": "bigint", "order_id": "bigint", "sku_id": "bigint", "order_price": MONEY, "sku_num": "bigint",
              "sku_name": "string", "create_time": "string", "split_total_amount": MONEY,
              "split_activity_amount": MONEY, "split_coupon_amount": MONEY}
ORDER_TOPIC, LINE_TOPIC = "dwd_order_info", "dwd_order_detail"


def join_lines(orders: DataFrame, lines: DataFrame, before_ms: int = ORDER_LINE_BEFORE_MS,
               after_ms: int = ORDER_LINE_AFTER_MS, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines joined to their order when ``order - before <= line <= order + after``.

    Columns of ``keep`` stay, named ``order_<column>`` and ``detail_<column>``.

    An equi-join on the order id with a range condition; unparseable times
    never match.  Both sides shuffle on the order id, which is evenly spread.
    """
    o = orders.select(F.col("id").alias("_oid"), *ORDER_COLUMNS, parse_local("create_time").alias("_order_ms"),
                      *[F.col(c).alias(f"order_{c}") for c in keep])
    d = lines.select(F.col("id").alias("detail_id"), "order_id", "sku_id", "order_price", "sku_num",
                     "sku_name", "split_total_amount", "split_activity_amount", "split_coupon_amount",
                     parse_local("create_time").alias("_line_ms"), *[F.col(c).alias(f"detail_{c}") for c in keep])
    cond = ((d["order_id"] == o["_oid"])
            & (d["_line_ms"] >= o["_order_ms"] - F.lit(before_ms))
            & (d["_line_ms"] <= o["_order_ms"] + F.lit(after_ms)))
    return d.join(o, cond).drop("_oid", "_line_ms")


WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "expire_time", "create_time", "operate_time",
    "create_date", "create_hour", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id", "spu_name",
    "tm_name", "category3_name"]


def product_dimension(dim_rows: DataFrame) -> DataFrame:
    """SKU rows with their family, brand and category names, joined among the dimensions.

    The chain SKU → family/brand/category is resolved on the (small)
    dimension side first, so the facts need a single lookup by SKU instead
    of four.
    """
    sku = dimension(dim_rows, "DIM_SKU_INFO", {"_dim_sku_name": "SKU_NAME", "_price": "PRICE", "_spu": "SPU_ID",
                                               "_tm": "TM_ID", "_c3": "CATEGORY3_ID"})
    sku = sku.select("_dim_id", "_dim_sku_name", "_price",
                     F.col("_spu").try_cast("bigint").alias("spu_id"), F.col("_tm").try_cast("bigint").alias("tm_id"),
                     F.col("_c3").try_cast("bigint").alias("category3_id"))
    for key, table, cols in [("spu_id", "DIM_SPU_INFO", {"spu_name": "SPU_NAME"}),
                             ("tm_id", "DIM_BASE_TRADEMARK", {"tm_name": "TM_NAME"}),
                             ("category3_id", "DIM_BASE_CATEGORY3", {"category3_name": "NAME"})]:
        names = dimension(dim_rows, table, cols).withColumnRenamed("_dim_id", "_name_id")
        sku = sku.join(names, sku[key].cast("string") == names["_name_id"], "left").drop("_name_id")
    return sku


def enrich_products(facts: DataFrame, dim_rows: DataFrame, with_sku_fields: bool = False) -> DataFrame:
    """Family, brand and category ids and names (and optionally SKU name and price) by SKU."""
    dim = product_dimension(dim_rows)
    if not with_sku_fields:
        dim = dim.drop("_dim_sku_name", "_price")
    return lookup(facts, dim, "sku_id")


def order_wide(orders: DataFrame, lines: DataFrame, dim_rows: DataFrame,
               as_of: str = AGE_AS_OF) -> DataFrame:
    """Order lines with their order, user, province and product attributes."""
    joined = order_time_parts(join_lines(orders, lines)).drop("create_ts")
    users = dimension(dim_rows, "DIM_USER_INFO", {"user_gender": "GENDER", "_birthday": "BIRTHDAY"})
    out = lookup(joined, users, "user_id").withColumn("user_age", ages("_birthday", as_of)).drop("_birthday")
    out = lookup(out, dimension(dim_rows, "DIM_BASE_PROVINCE", _PROVINCE), "province_id")
    out = enrich_products(out, dim_rows)
    return out.withColumn("split_feight_fee", F.lit(None).cast(MONEY)).select(*WIDE_COLUMNS)


_PROVINCE = {"province_name": "NAME", "province_area_code": "AREA_CODE", "province_iso_code": "ISO_CODE",
             "province_3166_2_code": "ISO_3166_2"}
_SKU_IDS = {"spu_id": "SPU_ID", "tm_id": "TM_ID", "category3_id": "CATEGORY3_ID"}
_SKU_NAMES = {"spu_id": ("DIM_SPU_INFO", {"spu_name": "SPU_NAME"}),
              "tm_id": ("DIM_BASE_TRADEMARK", {"tm_name": "TM_NAME"}),
              "category3_id": ("DIM_BASE_CATEGORY3", {"category3_name": "NAME"})}


def captured_pairs(facts: DataFrame) -> DataFrame:
    """Captured order lines joined to their orders, with the changes that brought both and their capture times."""
    return join_lines(typed_facts(facts, ORDER_TOPIC, ORDER_TYPES), typed_facts(facts, LINE_TOPIC, LINE_TYPES),
                      keep=["change_id", "captured_at"])


def enrich_as_of(pairs: DataFrame, history: DataFrame, as_of: str = AGE_AS_OF) -> DataFrame:
    """Wide order lines whose dimensions are those of their own time.

    A pair sees the dimension store as it stood when the later of order and line
    was captured, in whatever order records were delivered.  The pairs, and the
    products at their times, are saved once, as each feeds several lookups.
    """
    at = F.unix_micros(F.greatest("order_captured_at", "detail_captured_at"))
    pairs = materialize(order_time_parts(pairs).withColumn("_at", at), "captured-pairs")

    def at_their_times(rows: DataFrame, key: str, table: str, columns: dict[str, str]) -> DataFrame:
        wanted = rows.select(F.col(key).cast("string").alias("_key"), "_at")
        return rows_as_of(history, table, wanted, columns).withColumnsRenamed({"_key": f"_{key}", "_at": f"_{key}_at"})

    def add(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
        same = (rows[key].cast("string") == found[f"_{key}"]) & (rows["_at"] == found[f"_{key}_at"])
        return rows.join(found, same, "left").drop(f"_{key}", f"_{key}_at")

    ids = at_their_times(pairs, "sku_id", "DIM_SKU_INFO", _SKU_IDS)
    skus = materialize(ids.select(F.col("_sku_id"), F.col("_sku_id_at").alias("_at"), *[
        F.col(c).try_cast("bigint").alias(c) for c in _SKU_IDS]), "captured-products")
    products = skus
    for key, (table, columns) in _SKU_NAMES.items():
        products = add(products, at_their_times(skus, key, table, columns), key)
    wide = add(pairs, products.withColumnRenamed("_at", "_sku_id_at"), "sku_id")
    users = {"user_gender": "GENDER", "_birthday": "BIRTHDAY"}
    wide = add(wide, at_their_times(pairs, "user_id", "DIM_USER_INFO", users), "user_id")
    wide = add(wide, at_their_times(pairs, "province_id", "DIM_BASE_PROVINCE", _PROVINCE), "province_id")
    return wide.withColumn("user_age", ages("_birthday", as_of)).withColumn(
        "split_feight_fee", F.lit(None).cast(MONEY)).select("order_change_id", "detail_change_id", *WIDE_COLUMNS)


PAYMENT_WIDE_COLUMNS = (["payment_id", "subject", "payment_type", "payment_create_time", "callback_time"]
                        + [c for c in WIDE_COLUMNS if c not in ("create_time", "create_date", "create_hour",
                                                                  "expire_time", "operate_time")])


def payment_wide(payments: DataFrame, wide: DataFrame, before_ms: int = PAYMENT_ORDER_BEFORE_MS,
                 after_ms: int = PAYMENT_ORDER_AFTER_MS) -> DataFrame:
    """Payments joined to wide order lines ordered within ``[payment - 15 min, payment + 5 s]``.

    The payment's ``total_amount`` and ``user_id`` replace the order's; both
    creation times are kept.
    """
    p = payment_payload(payments.withColumn("_pay_ms", parse_local("create_time")))
    w = wide.withColumn("_order_ms", parse_local("create_time"))
    cond = ((w["order_id"] == p["_poid"])
            & (w["_order_ms"] >= p["_pay_ms"] - F.lit(before_ms))
            & (w["_order_ms"] <= p["_pay_ms"] + F.lit(after_ms)))
    return payment_columns(w.join(p, cond))


def lost_trade_rows(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Order lines and payments that find no place in ``order_wide`` and ``payment_wide``, and why.

    ``reason`` is ``no_order``, ``bad_time`` (unreadable), ``out_of_range`` (too
    far from the order's time) or, for payments, ``no_line`` (no line of the
    order came through).  ``lag_s`` says how long after its order a row was made.
    """
    o = orders.select(F.col("id").alias("order_id"), parse_local("create_time").alias("_order_ms"), F.lit(True).alias("_order"))

    def judged(rows: DataFrame, kind: str, amount: str, earliest_ms: int, latest_ms: int) -> DataFrame:
        lag = F.col("_ms") - F.col("_order_ms")
        reason = (F.when(F.col("_order").isNull(), "no_order").when(lag.isNull(), "bad_time")
                  .when(~lag.between(earliest_ms, latest_ms), "out_of_range"))
        return (rows.select("id", "order_id", F.col(amount).alias("amount"), parse_local("create_time").alias("_ms"))
                .join(o, "order_id", "left")
                .select(F.lit(kind).alias("kind"), "id", "order_id", "amount", reason.alias("reason"),
                        F.floor(lag / 1000).cast("bigint").alias("lag_s")))

    of_lines = judged(lines, "line", "split_total_amount", -ORDER_LINE_BEFORE_MS, ORDER_LINE_AFTER_MS)
    of_payments = judged(payments, "payment", "total_amount", -PAYMENT_ORDER_AFTER_MS, PAYMENT_ORDER_BEFORE_MS)
    wide = of_lines.where("reason is null").select("order_id", F.lit(True).alias("_wide")).distinct()
    no_line = F.when(F.col("_wide").isNull(), "no_line")
    of_payments = of_payments.join(wide, "order_id", "left").withColumn("reason", F.coalesce("reason", no_line)).drop("_wide")
    return of_lines.unionByName(of_payments).where("reason is not null")


def payment_payload(payments: DataFrame) -> DataFrame:
    """Payment fields renamed for the join with wide order lines."""
    return payments.select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("_poid"), "subject", "payment_type",
        F.col("create_time").alias("payment_create_time"), "callback_time",
        F.col("total_amount").alias("_pay_total"), F.col("user_id").alias("_pay_user"),
        *[c for c in payments.columns if c.startswith("_")])


def payment_columns(joined: DataFrame) -> DataFrame:
    """Wide payment columns: the payment's amount and user replace the order's."""
    cols = []
    for c in PAYMENT_WIDE_COLUMNS:
        if c == "total_amount":
            cols.append(F.col("_pay_total").alias(c))
        elif c == "user_id":
            cols.append(F.col("_pay_user").alias(c))
        else:
            cols.append(F.col(c))
    cols.insert(PAYMENT_WIDE_COLUMNS.index("province_name"), F.col("create_time").alias("order_create_time"))
    return joined.select(*cols)


def encode_json(df: DataFrame, keys=("detail_id", "order_id")) -> DataFrame:
    """Rows as compact JSON objects, null fields omitted, decimals as written."""
    return df.select(*keys, F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))

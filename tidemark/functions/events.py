"""Typed event topics: JSON text in, typed rows out, and back.

The schemas are those of the topics the alerting jobs read (metrics, logs)
and of the commerce events declared beside them.  Numbers sent as quoted
text still decode, because fields are read through the variant type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Event schemas by kind (Spark DDL).
SCHEMAS = {
    "metric": "name string, timestamp bigint, fields map<string,string>, tags map<string,string>",
    "log": "type string, timestamp bigint, level string, message string, tags map<string,string>",
    "order": ("id bigint, purchaseOrderId bigint, deviceSource int, consumerId bigint, consumerName string, "
              "shopId string, shopName string, payStatus int, payAt bigint, payAmount bigint, deliveryStatus int, "
              "receiveStatus int, reverseStatus int, shippingAt bigint, confirmAt bigint, consumerNotes string"),
    "order_line": ("orderLineId bigint, purchaseOrderId bigint, orderId bigint, consumerId bigint, "
                   "consumerName string, shopId string, shopName string, payStatus int, payAt bigint, "
                   "deliveryStatus int, receiveStatus int, reverseStatus int, shippingAt bigint, confirmAt bigint, "
                   "consumerNotes string, deviceSource int, name string, id bigint, tags array<string>, count int, "
                   "payAmount bigint"),
    "product": ("id bigint, categoryId bigint, code string, shopId bigint, shopName string, brandId bigint, "
                "brandName string, name string, imageUrl string, status int, type int, tags array<string>, "
                "price bigint"),
    "shop": ("id bigint, name string, ownerId bigint, ownerName string, status int, type int, phone string, "
             "email string, address string, imageUrl string"),
    "user": ("id bigint, userName string, email string, phoneNumber string, realName string, displayName string, "
             "avatarUrl string, password string, address string, deviceSource int"),
}
# Kinds whose int fields are primitives upstream: a missing value reads as 0.
_PRIMITIVE_INTS = {"order", "order_line", "product", "shop", "user"}


def decode_events(lines: DataFrame, kind: str, value: str = "value") -> DataFrame:
    """Typed rows of one event kind from JSON text; malformed text gives no row."""
    schema: StructType = _parse_datatype_string(SCHEMAS[kind])
    v = F.try_parse_json(F.col(value))
    cols = []
    for field in schema.fields:
        c = F.try_variant_get(v, f"$.{field.name}", field.dataType.simpleString())
        if kind in _PRIMITIVE_INTS and field.dataType.simpleString() == "int":
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(field.name))
    return lines.filter(v.isNotNull()).select(*cols)


def encode_events(df: DataFrame) -> DataFrame:
    """Rows as UTF-8 JSON records (``value`` bytes), null fields omitted."""
    return df.select(F.encode(F.to_json(F.struct(*[F.col(c) for c in df.columns])), "UTF-8").alias("value"))

"""Sales reports on small rows; their whole tables are compared in the SQL tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from compare import assert_same
from tidemark.operators import sales


def test_order_lifecycle_follows_capture_order(spark):
    def change(n, op, table, after=None, before=None):
        return n, f"s.shop.{table}", op, before, after, dt.datetime(2026, 6, 18, 0, 0, n, tzinfo=dt.timezone.utc)

    rows = [
        change(1, "CREATE", "order_info", '{"id":1,"order_status":"1001","total_amount":"10.00"}'),
        change(5, "DELETE", "order_info", None, '{"id":2}'),
        change(3, "UPDATE", "order_info", '{"id":"1","order_status":"1002","total_amount":null}'),
        change(2, "CREATE", "order_info", '{"id":2,"order_status":"1001","total_amount":3.00}'),
        change(4, "CREATE", "payment_info", '{"id":7,"order_id":1,"total_amount":9.00}'),
        change(6, "CREATE", "payment_info", '{"id":8,"order_id":2,"total_amount":3.00}'),
        change(7, "DELETE", "payment_info", "{}", '{"id":8,"order_id":2,"total_amount":3.00}'),
        change(8, "CREATE", "payment_info", '{"id":9,"order_id":99,"total_amount":1.00}'),
        change(9, "UPDATE", "order_info", "{}"),
    ]
    changes = spark.createDataFrame(rows + rows[2:5], "change_id long, topic string, op string, before string, "
                                                      "after string, captured_at timestamp")
    got = sales.order_lifecycle(changes).selectExpr(
        "order_id", "order_status", "deleted", "second(paid_at)", "total_amount", "payment_ct", "paid_amount",
        "balance").collect()
    assert_same(got, [(1, "1002", False, 3, Decimal(10), 1, Decimal(9), Decimal(-1)),
                      (2, "1001", True, None, Decimal(3), 0, Decimal(0), Decimal(-3))])


def test_words_of_product_names_count_once_per_occurrence(spark):
    summary = spark.createDataFrame(
        [("a", "b", 5, "Red red shoe", 2, 0, 1), ("a", "b", 9, "SHOE", 0, 3, 0), ("a", "b", 7, None, 4, 4, 4),
         ("a", "b", 8, "", 1, 1, 1)],
        "stt string, edt string, ts long, sku_name string, click_ct long, cart_ct long, order_ct long")
    assert_same(sales.product_keyword_summary(summary).collect(), [
        ("red", 4, "CLICK", "a", "b", 5), ("shoe", 2, "CLICK", "a", "b", 5), ("shoe", 3, "CART", "a", "b", 9),
        ("red", 2, "ORDER", "a", "b", 5), ("shoe", 1, "ORDER", "a", "b", 5)])


def test_a_refund_counts_once_for_several_lines(spark):
    keys = ("2026-06-18", "00", None, None, 1, "T", None, None)
    wide = spark.createDataFrame(
        [(1, 5, 2, Decimal(6), *keys), (1, 5, 1, Decimal(3), *keys), (2, 6, 1, Decimal(4), *keys)],
        "order_id long, sku_id long, sku_num long, split_total_amount decimal(16,2), create_date string, "
        "create_hour string, province_id long, province_name string, tm_id long, tm_name string, category3_id long, "
        "category3_name string")
    refund = (1, "refund", 1, 5, Decimal(20))
    actions = spark.createDataFrame([refund, refund, (2, "refund", 2, 6, None), (3, "refund", 2, 5, Decimal(7))],
                                    "event_id long, kind string, order_id long, sku_id long, refund_amount decimal(16,2)")
    assert_same(sales.net_sales(wide, actions).collect(), [(*keys, 2, 4, Decimal(13), Decimal(20), Decimal(-7))])

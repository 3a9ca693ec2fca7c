"""Order, payment and product jobs against the models, plus join boundaries."""

from __future__ import annotations

from decimal import Decimal

import pytest

import models as M
from compare import assert_same
from tidemark.operators import orders, products
from tidemark.plans import warehouse as W

ORDER = ("id long, province_id long, order_status string, user_id long, total_amount decimal(16,2), "
         "activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), "
         "original_total_amount decimal(16,2), feight_fee decimal(16,2), expire_time string, create_time string, "
         "operate_time string")
LINE = ("id long, order_id long, sku_id long, order_price decimal(16,2), sku_num long, sku_name string, "
        "create_time string, split_total_amount decimal(16,2), split_activity_amount decimal(16,2), "
        "split_coupon_amount decimal(16,2)")
PAY = ("id long, order_id long, user_id long, total_amount decimal(16,2), subject string, payment_type string, "
       "create_time string, callback_time string")
DIM = "dim_table string, id string, attrs map<string,string>"
Z = Decimal("0.00")


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def _order(spark, total="30.50", when="2026-06-18 00:00:10", province=1):
    return spark.createDataFrame([(1, province, "1001", 9, Decimal(total), Z, Z, Decimal(total), Z,
                                   "2026-06-18 00:15:10", when, None)], ORDER)


def _lines(spark, offsets, amount="10.25"):
    rows = []
    for i, off in enumerate(offsets):
        rows.append((100 + i, 1, 5, Decimal(amount), 1, "s", f"2026-06-18 00:00:{10 + off:02d}",
                     Decimal(amount), Z, Z))
    return spark.createDataFrame(rows, LINE)


def _dims(spark):
    return spark.createDataFrame([("DIM_USER_INFO", "9", {"GENDER": "F", "BIRTHDAY": "2000-06-18"}),
                                  ("DIM_BASE_PROVINCE", "1", {"NAME": "P1"})], DIM)


@pytest.mark.parametrize("name,model", [
    ("province_summary", M.province_summary),
    ("order_wide", M.order_wide),
    ("payment_wide", M.payment_wide),
    ("product_summary", M.product_summary),
    ("dim_join_changing", M.dim_join_changing),
    ("day_bounds", M.day_bounds),
])
def test_against_model(spark, sf, name, model):
    assert_same(getattr(W, name)(spark, sf).collect(), model(sf))


def test_payment_wide_count_against_model(spark, sf):
    assert W.payment_wide(spark, sf).count() == M.payment_wide_count(sf)


def test_order_line_join_range(spark):
    wide = orders.order_wide(_order(spark), _lines(spark, [-6, -5, 5, 6]), _dims(spark)).collect()
    assert sorted(r.detail_id for r in wide) == [101, 102]
    r = wide[0]
    assert (r.user_gender, r.user_age, r.province_name, r.spu_id, r.spu_name) == ("F", 26, "P1", None, None)
    assert (r.create_date, r.create_hour, r.split_feight_fee) == ("2026-06-18", "00", None)


def test_payment_join_range(spark):
    wide = orders.order_wide(_order(spark), _lines(spark, [0]), _dims(spark))
    pays = spark.createDataFrame([
        (1, 1, None, Decimal("1.00"), "s", "t", "2026-06-18 00:00:04", None),
        (2, 1, 3, Decimal("2.00"), "s", "t", "2026-06-18 00:00:05", None),
        (3, 1, 3, Decimal("3.00"), "s", "t", "2026-06-18 00:15:10", None),
        (4, 1, 3, Decimal("4.00"), "s", "t", "2026-06-18 00:15:11", None)], PAY)
    out = orders.payment_wide(pays, wide).collect()
    assert sorted((r.payment_id, r.total_amount, r.user_id) for r in out) == [
        (2, Decimal("2.00"), 3), (3, Decimal("3.00"), 3)]
    assert out[0].order_create_time == "2026-06-18 00:00:10"


def test_province_amount_counts_each_line(spark):
    wide = orders.order_wide(_order(spark), _lines(spark, [0, 1]), _dims(spark))
    (row,) = products.province_summary(wide).collect()
    assert (row.order_count, row.order_amount) == (1, Decimal("61.00"))


def test_bad_times_never_match(spark):
    wide = orders.order_wide(_order(spark, when="2026/06/18T00:00:10"), _lines(spark, [0]), _dims(spark))
    assert wide.count() == 0


def test_product_summary_one_line_counts_one_order(spark, sf):
    wide = orders.order_wide(_order(spark), _lines(spark, [0]), _dims(spark))
    out = products.product_summary(products.order_measures(wide), _dims(spark)).collect()
    assert [(r.order_ct, r.order_sku_num, r.order_amount, r.sku_name) for r in out] == [
        (1, 1, Decimal("30.50"), None)]


def test_ages_and_time_parts(spark):
    df = spark.createDataFrame([("2000-06-18",), ("2000-06-19",), ("2000-02-30",), (None,)], "b string")
    assert [r[0] for r in df.select(orders.ages("b")).collect()] == [26, 26, None, None]
    parts = orders.order_time_parts(_order(spark)).first()
    assert (parts.create_date, parts.create_hour, parts.create_ts) == ("2026-06-18", "00", 1781712010000)


def test_json_omits_nulls(spark):
    wide = orders.order_wide(_order(spark), _lines(spark, [0]), _dims(spark))
    value = orders.encode_json(wide).first().value
    assert '"split_feight_fee"' not in value and '"total_amount":30.50' in value


def test_json_values_parse_to_wide_rows(spark, sf):
    import json
    cols = W.order_wide(spark, sf).columns
    got = [json.loads(r.value, parse_float=Decimal) for r in W.encode_order_wide_json(spark, sf).collect()]
    expected = [{c: v for c, v in zip(cols, row) if v is not None} for row in M.order_wide(sf)]
    def key(d):
        return json.dumps(d, sort_keys=True, default=str)

    assert sorted(map(key, got)) == sorted(map(key, expected))

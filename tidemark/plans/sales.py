"""Sales reports over orders, payments, shop actions and the app log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import applog, orders, sales, visits
from tidemark.plans import warehouse
from tidemark.plans.clickstream import visit_pages
from tidemark.sources.tables import read_table


def _distinct(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return orders.distinct_by_id(read_table(spark, base_dir, name))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every captured order from creation to refund, with its payments and balance."""
    return sales.order_lifecycle(read_table(spark, base_dir, "trade_changes"))


def net_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly net sales by province, brand and category."""
    wide = orders.order_wide(_distinct(spark, base_dir, "order_info"), _distinct(spark, base_dir, "order_detail"),
                             read_table(spark, base_dir, "dim_rows"))
    return sales.net_sales(wide, read_table(spark, base_dir, "sku_actions"))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers per category who viewed, carted, ordered and paid for a product."""
    fields = ["has_start", "uid", "ts", "page_id", "item", "item_type"]
    page_recs = applog.pages(applog.records(read_table(spark, base_dir, "app_log"), fields))
    lines = orders.join_lines(_distinct(spark, base_dir, "order_info"), _distinct(spark, base_dir, "order_detail"))
    return sales.purchase_funnel(page_recs, read_table(spark, base_dir, "sku_actions"), lines,
                                 read_table(spark, base_dir, "payment_info"), read_table(spark, base_dir, "dim_rows"))


def product_keyword_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords from the names of products that were clicked, carted and ordered."""
    return sales.product_keyword_summary(warehouse.product_summary(spark, base_dir))


def visit_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders credited to the app visit that led to them, by channel and landing page."""
    page_recs = visit_pages(spark, base_dir, ["mid", "sid", "uid", "ts", "ch", "page_id"])
    return visits.visit_sales(page_recs, _distinct(spark, base_dir, "order_info"))


def lost_trade_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines and payments missing from the wide tables, with the reason."""
    return orders.lost_trade_rows(*[_distinct(spark, base_dir, t) for t in ("order_info", "order_detail", "payment_info")])

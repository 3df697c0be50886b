"""Payment, refund, shipment and SKU jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.operators import association, audits, commerce, skus, vendors
from soukflow.plans.core import landed_live_events
from soukflow.plans.vendors import alias_book, line_items, normalized


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.payment_method_mix(normalized(spark, tables_dir, ["payment_succeeded"]))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.duplicate_transaction_ids(normalized(spark, tables_dir, ["payment_succeeded"]))


def currency_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.currency_mix_daily(normalized(spark, tables_dir, ["order_created", "payment_succeeded", "refund_issued"]))


def full_vs_partial_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalized(spark, tables_dir, ["refund_issued"], extra=("line_count",))
    return commerce.full_vs_partial_refunds(rows)


def refund_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.refund_rate_by_vendor(normalized(spark, tables_dir, ["order_created", "refund_issued"]))


def order_amount_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.order_amount_conflicts(normalized(spark, tables_dir, ["order_created"]))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.revenue_by_region(normalized(spark, tables_dir, ["order_created"]))


def shipment_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.shipment_status_funnel(normalized(spark, tables_dir, ["shipment_updated"]))


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.approx_order_amount_quantiles(normalized(spark, tables_dir, ["order_created"]))


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commerce.ingest_lag_quantiles(audits.with_times(landed_live_events(spark, tables_dir)))


def sku_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus.sku_daily_sales(line_items(spark, tables_dir, with_context=True))


def top_skus_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus.top_skus_by_units(sku_daily_sales(spark, tables_dir))


def sku_refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus.sku_refund_rate(line_items(spark, tables_dir))


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct SKUs of each created order."""
    book = alias_book(spark, tables_dir).restricted(["order_created"])
    orders = landed_live_events(spark, tables_dir).filter(F.col("event_type") == "order_created")
    return vendors.shaped_events(orders, book).select(vendors.basket_skus(F.col("doc"), book).alias("skus"))


def sku_copurchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus.sku_copurchase_pairs(_baskets(spark, tables_dir))


def sku_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which SKUs predict another in the same basket, for recommendations."""
    return association.sku_association_rules(_baskets(spark, tables_dir))


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skus.approx_top_skus(line_items(spark, tables_dir))

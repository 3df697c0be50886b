"""Customer jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soukflow.operators import customer_ranges, customers
from soukflow.plans.money import rates
from soukflow.plans.vendors import normalized
from soukflow.session import scratch_dir


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_order_summary(normalized(spark, tables_dir, ["order_created"]))


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_monthly_cohorts(normalized(spark, tables_dir, ["order_created"]))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_spend(normalized(spark, tables_dir, ["order_created"]), rates(spark, tables_dir))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_daily_distinct_customers(normalized(spark, tables_dir, ["order_created"]))


def customer_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value_segments(normalized(spark, tables_dir, ["order_created"]), rates(spark, tables_dir))


def customer_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    from soukflow.operators import components

    rows = customers.customer_orders(normalized(spark, tables_dir, ["order_created"]))
    return components.customer_identity_graph(rows)


def customers_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers of every range of days, answered from stored daily sketches alone."""
    store = customer_ranges.daily_sketches(scratch_dir(spark, "daily-customers"))
    customer_ranges.add_customers(normalized(spark, tables_dir, ["order_created"]), store)
    return customer_ranges.customers_by_date_range(spark, store)

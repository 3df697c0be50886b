"""Distinct ordering customers of any range of days, from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from soukflow.operators.customers import customer_orders
from soukflow.session import cut_lineage
from soukflow.sinks.partitioned import PartitionedTable

#: Base-2 logarithm of a sketch's registers: a standard error of 0.6 %, in at most 32 KB.
SKETCH_BITS = 15


def daily_sketches(path: str) -> PartitionedTable:
    """The stored sketches below ``path``, one partition per day."""
    return PartitionedTable(path, "sketch binary", "day")


def add_customers(normalized: DataFrame, store: PartitionedTable) -> list:
    """Merge a batch's ordering customers into the sketches of their days; returns those days.

    Other days' files stay as they are.  A batch that is added again changes no number.
    """
    orders = customer_orders(normalized).filter(F.col("event_ts").isNotNull())
    fresh = cut_lineage(
        orders.groupBy(F.to_date("event_ts").alias("day")).agg(F.hll_sketch_agg("email_key", SKETCH_BITS).alias("sketch"))
    )
    days = [row.day for row in fresh.select("day").collect()]
    if days:
        stored = store.read(normalized.sparkSession, days)
        store.replace(fresh.unionByName(stored).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")), days)
    return days


def customers_by_date_range(spark: SparkSession, store: PartitionedTable) -> DataFrame:
    """Approximate distinct customers for every two stored days, the days between them included.

    Each first day has one pass over the days after it, which adds one sketch per
    range; the rows grow with the calendar, never with the orders.
    """
    sketches = store.read(spark)
    all_days = sketches.select(F.collect_set("day")).scalar()
    ranges = sketches.select(F.explode(all_days).alias("from_day"), F.col("day").alias("to_day"), "sketch")
    since = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("sketch").over(since)
    customers = F.hll_sketch_estimate(merged).cast("double").alias("customers")
    return ranges.filter("from_day <= to_day").select("from_day", "to_day", customers)

"""Warehouse tables as Parquet folders: facts partitioned by event date, rebuilt whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_CLUSTERING = {
    "fact_orders": ("vendor", "order_id"),
    "fact_payments": ("status", "vendor"),
    "fact_refunds": ("reason", "vendor"),
    "fact_shipments": (),
}

#: Fact columns that are not text.
COLUMN_TYPES = {"event_time": "timestamp", "amount": "double"}


def write_fact(df: DataFrame, warehouse: str, name: str) -> str:
    """Replace a fact's whole content, partitioned by the date of ``event_time``.

    A full replacement, not a dynamic partition overwrite: an order that moved
    to another date must not leave a stale row behind.  Each date's rows are
    brought together, large dates in several parts, so that a date has few
    files; sorted by the clustering keys, their row groups can be skipped.
    """
    path = os.path.join(warehouse, name)
    keys = FACT_CLUSTERING.get(name, ())
    (
        df.withColumn("event_date", F.to_date("event_time"))
        .hint("rebalance", F.col("event_date"))
        .sortWithinPartitions("event_date", *keys)
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )
    return path


def replace_table(df: DataFrame, warehouse: str, name: str) -> str:
    """Create or replace an unpartitioned derived table."""
    path = os.path.join(warehouse, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_fact(spark: SparkSession, warehouse: str, name: str, columns) -> DataFrame:
    """A stored fact without its storage-only partition column.

    The schema is declared, as a partitioned fact without rows has no file to
    read it from.
    """
    schema = ", ".join(f"{column} {COLUMN_TYPES.get(column, 'string')}" for column in columns)
    return spark.read.schema(schema).parquet(os.path.join(warehouse, name)).select(*columns)


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(warehouse, name))

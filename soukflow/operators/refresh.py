"""The nightly chain: land, rebuild facts, calendar and rollup, report quality.

Every step is idempotent.  Landing writes batch partitions keyed by a stable
batch id (the legacy load, then one per landing day), and facts and derived
tables are replaced whole from the stored log, so stopping at any point and
starting again, or running twice, leaves the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.operators import facts, legacy, live_events
from soukflow.operators.raw_log import RAW_LOG_COLUMNS, with_parsed_times
from soukflow.sinks import raw_log_store, warehouse


@dataclass(frozen=True)
class Locations:
    """Where one deployment keeps its log, quarantine and warehouse tables."""

    store: str
    quarantine: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        return cls(
            store=os.path.join(root, "raw_event_log"),
            quarantine=os.path.join(root, "live_quarantine"),
            warehouse=os.path.join(root, "warehouse"),
        )


def landing_day_batch(source_file: Column) -> Column:
    """Batch id of a live line: its landing day, from the file's folder."""
    day = live_events.source_file_day(source_file)
    return F.concat(F.lit("day-"), F.coalesce(day.cast("string"), F.lit("unknown")))


def land(
    spark: SparkSession,
    lines: DataFrame | None,
    records: DataFrame | None,
    where: Locations,
    ingested_at: str = legacy.DEFAULT_INGESTED_AT,
) -> None:
    """Land legacy exports and live lines into the raw log; bad live lines to quarantine."""
    if records is not None:
        raw_log_store.upsert_legacy(legacy.legacy_export_ingest(records, ingested_at), where.store)
    if lines is not None:
        raw_log_store.upsert_live_batches(
            lines, where.store, landing_day_batch(F.col("source_file")), where.quarantine
        )


def stored_raw_log(spark: SparkSession, where: Locations) -> DataFrame:
    """The stored log as the warehouse load reads it: one row per id, with parsed times."""
    return with_parsed_times(raw_log_store.read_raw_log(spark, where.store)).select(*RAW_LOG_COLUMNS)


#: What each fact is built by from the raw log, and its columns.
FACTS = {
    "fact_orders": (facts.fact_orders, facts.FACT_ORDERS_COLUMNS),
    "fact_payments": (facts.fact_payments, facts.FACT_PAYMENTS_COLUMNS),
    "fact_refunds": (facts.fact_refunds, facts.FACT_REFUNDS_COLUMNS),
    "fact_shipments": (facts.fact_shipments, facts.FACT_SHIPMENTS_COLUMNS),
}


def write_facts(log: DataFrame, where: Locations, *names: str) -> None:
    """Replace the named facts, each built from ``log``, which is read once."""
    log = log.persist(StorageLevel.MEMORY_AND_DISK) if len(names) > 1 else log
    try:
        for name in names:
            build, _ = FACTS[name]
            warehouse.write_fact(build(log), where.warehouse, name)
    finally:
        log.unpersist()


def write_daily_revenue(spark: SparkSession, where: Locations) -> None:
    """Replace the daily rollup from the stored orders."""
    orders = stored_fact(spark, where, "fact_orders")
    warehouse.replace_table(facts.fact_order_daily(orders), where.warehouse, "fact_order_daily")


def rebuild_warehouse(spark: SparkSession, where: Locations) -> None:
    """Replace the four facts, the calendar and the daily rollup from the stored log."""
    write_facts(stored_raw_log(spark, where), where, *FACTS)
    warehouse.replace_table(facts.dim_date(spark), where.warehouse, "dim_date")
    write_daily_revenue(spark, where)
    warehouse.replace_table(quality_report(spark, where), where.warehouse, "quality_report")


def stored_fact(spark: SparkSession, where: Locations, name: str) -> DataFrame:
    _, columns = FACTS[name]
    return warehouse.read_fact(spark, where.warehouse, name, columns)


def quality_report(spark: SparkSession, where: Locations) -> DataFrame:
    """The four-metric report over one consistent load: the stored facts."""
    return facts.quality_report(
        stored_fact(spark, where, "fact_orders"),
        stored_fact(spark, where, "fact_payments"),
        stored_fact(spark, where, "fact_refunds"),
    )


def daily_revenue(spark: SparkSession, where: Locations) -> DataFrame:
    """The stored rollup, newest date first."""
    daily = warehouse.read_table(spark, where.warehouse, "fact_order_daily")
    return facts.newest_first(daily).select(*facts.DAILY_COLUMNS)


def table_counts(spark: SparkSession, where: Locations) -> DataFrame:
    """Row counts of every table the run writes, one row per table."""
    tables = {
        "raw_event_log": raw_log_store.read_raw_log(spark, where.store),
        "live_quarantine": raw_log_store.read_quarantine(spark, where.quarantine),
        "fact_orders": stored_fact(spark, where, "fact_orders"),
        "fact_payments": stored_fact(spark, where, "fact_payments"),
        "fact_refunds": stored_fact(spark, where, "fact_refunds"),
        "fact_shipments": stored_fact(spark, where, "fact_shipments"),
        "dim_date": warehouse.read_table(spark, where.warehouse, "dim_date"),
        "fact_order_daily": warehouse.read_table(spark, where.warehouse, "fact_order_daily"),
    }
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nightly_refresh(
    spark: SparkSession,
    lines: DataFrame,
    records: DataFrame,
    where: Locations,
    ingested_at: str = legacy.DEFAULT_INGESTED_AT,
) -> DataFrame:
    """Land, rebuild, report; returns the row count of every table written."""
    land(spark, lines, records, where, ingested_at)
    rebuild_warehouse(spark, where)
    return table_counts(spark, where)

"""Landing and warehouse jobs over the input tables.

Each job lands its input once in a fresh folder below the session's checkpoint
root and works on what it reads back, so the raw lines are parsed once however
often a plan uses them, and joins can split busy orders over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.functions.pseudonyms import without_addresses
from soukflow.operators import facts, legacy, loader_rules, raw_log, reconciliation, refresh
from soukflow.operators.live_events import ENVELOPE_COLUMNS
from soukflow.operators.refresh import Locations
from soukflow.session import scratch_dir, prepare_session
from soukflow.sinks import catalog, raw_log_store, warehouse
from soukflow.sources.tables import read_table, spread


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(prepare_session(spark), tables_dir, "live_lines"))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(prepare_session(spark), tables_dir, "legacy_records"))


def landed_live_events(spark: SparkSession, tables_dir: str, with_quarantine: bool = False) -> DataFrame:
    """The live events, stored as one batch of the raw log: one row per event id."""
    where = Locations.under(scratch_dir(spark, "live-events"))
    quarantine = where.quarantine if with_quarantine else None
    raw_log_store.upsert_live_batch(lines(spark, tables_dir), where.store, "live", quarantine)
    return spread(raw_log_store.read_batch(spark, where.store, "live").select(*ENVELOPE_COLUMNS, "deliveries"))


def live_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed live events; lines that cannot be landed are stored apart with their reason."""
    return landed_live_events(spark, tables_dir, with_quarantine=True)


def live_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = Locations.under(scratch_dir(spark, "quarantine"))
    raw_log_store.write_quarantine(lines(spark, tables_dir), where.quarantine, F.lit("live"))
    return raw_log_store.read_quarantine(spark, where.quarantine)


def legacy_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy events, stored as one batch of the raw log."""
    where = Locations.under(scratch_dir(spark, "legacy-events"))
    refresh.land(spark, None, records(spark, tables_dir), where)
    return spread(raw_log_store.read_batch(spark, where.store, "legacy").select(*ENVELOPE_COLUMNS))


def legacy_cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.legacy_cross_feed_duplicates(records(spark, tables_dir))


def legacy_time_fallback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.legacy_time_fallback_audit(legacy_export_ingest(spark, tables_dir))


def raw_event_log(spark: SparkSession, tables_dir: str, live: DataFrame | None = None) -> DataFrame:
    """Legacy and live events; ``live`` are the landed live events, if a job has them already."""
    live = landed_live_events(spark, tables_dir) if live is None else live
    return raw_log.raw_event_log(legacy_export_ingest(spark, tables_dir), live)


def pseudonymized_event_log(spark: SparkSession, tables_dir: str, secret: str = "demo-secret") -> DataFrame:
    """A copy of the raw event log for analysts, in a table of its own, without email addresses in payloads.

    The same address has the same token in every feed.  ``secret`` decides the
    tokens and is not stored; the default is for trials only.
    """
    columns = [F.col(c) for c in (*ENVELOPE_COLUMNS, "copy.replaced")]
    log = raw_event_log(spark, tables_dir).withColumn("copy", without_addresses(F.col("payload"), secret))
    where = Locations.under(scratch_dir(spark, "pseudonyms")).warehouse
    warehouse.replace_table(log.withColumn("payload", F.col("copy.payload")).select(columns), where, "event_log_copy")
    return warehouse.read_table(spark, where, "event_log_copy")


def loader_field_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loader_rules.loader_field_extraction(raw_event_log(spark, tables_dir))


def loaded_facts(spark: SparkSession, tables_dir: str, *names: str) -> Locations:
    """Where the named facts are stored, freshly built from the raw log."""
    where = Locations.under(scratch_dir(spark, "facts"))
    refresh.write_facts(raw_event_log(spark, tables_dir), where, *names)
    return where


def _fact(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return refresh.stored_fact(spark, loaded_facts(spark, tables_dir, name), name)


def warehouse_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads orders, payments and refunds; returns the stored orders."""
    where = loaded_facts(spark, tables_dir, "fact_orders", "fact_payments", "fact_refunds")
    return refresh.stored_fact(spark, where, "fact_orders")


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_payments")


def fact_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_refunds")


def fact_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_shipments")


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the orders and their daily rollup; returns the stored rollup, newest date first."""
    where = loaded_facts(spark, tables_dir, "fact_orders")
    refresh.write_daily_revenue(spark, where)
    return refresh.daily_revenue(spark, where)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    where = loaded_facts(spark, tables_dir, "fact_orders", "fact_payments")
    return facts.orphan_payments(
        refresh.stored_fact(spark, where, "fact_payments"), refresh.stored_fact(spark, where, "fact_orders")
    )


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.quality_report_from_log(raw_event_log(spark, tables_dir))


def warehouse_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the declared fact tables of a new database; returns their columns with descriptions and nulls."""
    location = scratch_dir(spark, "warehouse")
    database = os.path.basename(location).replace("-", "_")
    catalog.create_facts(spark, database, location)
    log = raw_event_log(spark, tables_dir)
    for table, (build, _) in refresh.FACTS.items():
        catalog.load_fact(build(log), database, table)
    return catalog.data_dictionary(spark, database)


def landing_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every line of every landed file went."""
    return reconciliation.landing_file_reconciliation(lines(spark, tables_dir), records(spark, tables_dir))

"""Order-state, shipment and payment jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from soukflow.operators import amounts, facts, lifecycle, order_state
from soukflow.operators.legacy import LEGACY_VENDOR
from soukflow.plans.core import landed_live_events, raw_event_log
from soukflow.plans.money import rates
from soukflow.plans.vendors import normalized


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_state.order_state_with_flag(raw_event_log(spark, tables_dir))


def order_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_state.order_current_state(raw_event_log(spark, tables_dir))


def daily_revenue_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_state.daily_revenue_corrected(_state(spark, tables_dir))


def orders_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = raw_event_log(spark, tables_dir)
    return order_state.orders_without_payment(
        order_state.order_state_with_flag(log), facts.fact_payments(log)
    )


def orphan_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = raw_event_log(spark, tables_dir)
    return order_state.orphan_refunds(facts.fact_refunds(log), order_state.order_state_with_flag(log))


def payment_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = raw_event_log(spark, tables_dir)
    return order_state.payment_lead_time(
        order_state.order_state_with_flag(log), facts.fact_payments(log)
    )


def delivery_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = raw_event_log(spark, tables_dir)
    return order_state.delivery_lead_time(
        order_state.order_state_with_flag(log), facts.fact_shipments(log)
    )


def payment_retry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_state.payment_retry_audit(facts.fact_payments(raw_event_log(spark, tables_dir)))


def shipment_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_state.shipment_latest_status(facts.fact_shipments(raw_event_log(spark, tables_dir)))


def order_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from soukflow.operators import timeline
    from soukflow.operators.loader_rules import order_id_rule, with_doc

    log = with_doc(raw_event_log(spark, tables_dir))
    events = log.select(
        "event_id", "event_type", "vendor", "event_ts", order_id_rule(F.col("doc")).alias("order_id")
    )
    return timeline.order_event_timeline(events)


def order_lifecycle_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events that break their order's natural course."""
    return lifecycle.order_lifecycle_violations(normalized(spark, tables_dir))


def shipment_last_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment behind each shipment, to find goods that moved before they were paid for."""
    log = raw_event_log(spark, tables_dir)
    return lifecycle.shipment_last_payment(facts.fact_shipments(log), facts.fact_payments(log))


def order_cash_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's payments and refunds with the running balance.

    Live entries come from the vendors' normalised payloads, so that renamed
    keys count with their true amount; legacy ones from the loader's rules.
    """
    columns = ["event_id", "order_id", "event_time", "kind", "status", "currency", "amount"]
    landed = landed_live_events(spark, tables_dir)
    live = normalized(spark, tables_dir, ["payment_succeeded", "refund_issued"], live=landed).select(
        "*",
        F.col("event_ts").alias("event_time"),
        F.when(F.col("event_type") == "refund_issued", "refund").otherwise("payment").alias("kind"),
    )
    legacy = raw_event_log(spark, tables_dir, landed).filter(F.col("vendor") == LEGACY_VENDOR)
    money = amounts.event_money(legacy).withColumnRenamed("id", "event_id")
    return lifecycle.order_cash_ledger(live.select(columns).unionByName(money.select(columns)), rates(spark, tables_dir))

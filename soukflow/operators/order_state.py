"""The corrected order state and the order-level joins built on it.

Unlike ``fact_orders``, updates never erase an order: amount, currency,
vendor and creation time come from the latest creating event (any order event
whose type does not mention ``update``), while ``updated_at`` and ``updates``
follow every order event.  All per-order work is a partial aggregate keyed by
order id, so one very busy order is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.functions.text import normalized_status
from soukflow.operators.loader_rules import (
    amount_rule,
    currency_rule,
    order_id_rule,
    routed,
    with_doc,
)
from soukflow.session import cut_lineage

ORDER_STATE_COLUMNS = (
    "order_id",
    "created_at",
    "updated_at",
    "amount",
    "currency",
    "vendor",
    "updates",
)


def is_update(event_type: Column) -> Column:
    return F.lower(event_type).contains("update")


def order_state_events(raw_log: DataFrame, *carried: str) -> DataFrame:
    """Order events with a non-null order id, reduced to what the state needs and the ``carried`` columns."""
    doc = F.col("doc")
    return (
        with_doc(routed(raw_log, "order"))
        .select(
            "event_id",
            "event_type",
            "event_ts",
            "vendor",
            order_id_rule(doc).alias("order_id"),
            amount_rule(doc).alias("amount"),
            currency_rule(doc).alias("currency"),
            *carried,
        )
        .filter(F.col("order_id").isNotNull())
    )


def state_aggregates() -> list[Column]:
    """Aggregates over order events giving one state row; they combine across batches."""
    creating = ~is_update(F.col("event_type"))
    return [
        F.max(
            F.when(
                creating, F.struct("event_ts", "event_id", "amount", "currency", "vendor")
            )
        ).alias("created"),
        F.max("event_ts").alias("updated_at"),
        F.count_if(is_update(F.col("event_type"))).alias("updates"),
    ]


def flatten_state(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "order_id",
        F.col("created.event_ts").alias("created_at"),
        "updated_at",
        F.col("created.amount").alias("amount"),
        F.col("created.currency").alias("currency"),
        F.col("created.vendor").alias("vendor"),
        F.col("updates").cast("bigint").alias("updates"),
        F.col("created").isNotNull().alias("has_creation"),
    )


def order_state_with_flag(raw_log: DataFrame) -> DataFrame:
    """Order state plus ``has_creation``: whether any creating event was seen."""
    events = order_state_events(raw_log)
    return flatten_state(events.groupBy("order_id").agg(*state_aggregates()))


def order_current_state(raw_log: DataFrame) -> DataFrame:
    return order_state_with_flag(raw_log).select(*ORDER_STATE_COLUMNS)


def created_orders(state: DataFrame) -> DataFrame:
    """State rows that have a creating event."""
    return state.filter("has_creation")


def daily_revenue_corrected(state: DataFrame) -> DataFrame:
    """Orders and gross amount per creation date and vendor, newest date first."""
    return (
        created_orders(state)
        .groupBy(F.to_date("created_at").alias("order_date"), "vendor")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("gross_revenue"))
        .orderBy(F.col("order_date").desc_nulls_last(), F.col("vendor").asc_nulls_last())
    )


def orders_without_payment(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Created orders whose id equals no payment's order id, whatever the payment's status."""
    paid = payments.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return created_orders(state).join(paid, "order_id", "left_anti").select(
        "order_id", "created_at", "vendor", "amount", "currency"
    )


def orphan_refunds(refunds: DataFrame, state: DataFrame) -> DataFrame:
    """Refunds whose order id is NULL or names no created order.

    The known ids are stored first, so that the join can split a busy order's refunds.
    """
    known = cut_lineage(created_orders(state).select("order_id"))
    return refunds.join(known, "order_id", "left_anti").select(
        "event_id", "order_id", "event_time", "amount", "reason", "vendor"
    )


def _minutes(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def payment_lead_time(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Minutes from creation to the first payment of any status; negative when paid first."""
    first_paid = (
        payments.filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("first_paid_at"))
    )
    return (
        state.filter(F.col("created_at").isNotNull())
        .join(first_paid, "order_id")
        .select(
            "order_id",
            "vendor",
            "created_at",
            "first_paid_at",
            _minutes(F.col("first_paid_at"), F.col("created_at")).alias("lead_minutes"),
        )
    )


def delivery_lead_time(state: DataFrame, shipments: DataFrame) -> DataFrame:
    """Hours from creation to the first DELIVERED shipment event at or after it.

    The creations are stored first, so that the join can split a busy order's shipments.
    """
    delivered = shipments.filter(
        (F.col("status") == "DELIVERED") & F.col("order_id").isNotNull()
    ).select("order_id", F.col("event_time").alias("delivered_time"))
    created = cut_lineage(state.filter(F.col("created_at").isNotNull()).select("order_id", "vendor", "created_at"))
    return (
        created.join(delivered, "order_id")
        .filter(F.col("delivered_time") >= F.col("created_at"))
        .groupBy("order_id", "vendor", "created_at")
        .agg(F.min("delivered_time").alias("delivered_at"))
        .select(
            "order_id",
            "vendor",
            "created_at",
            "delivered_at",
            (_minutes(F.col("delivered_at"), F.col("created_at")) / 60.0).alias("lead_hours"),
        )
    )


def counted_payment(status: Column) -> Column:
    """Payments count unless their status is FAILED or PENDING; a NULL status counts."""
    return F.coalesce(~normalized_status(status).isin("FAILED", "PENDING"), F.lit(True))


def payment_retry_audit(payments: DataFrame) -> DataFrame:
    """Orders with a failed payment, and whether and when a successful one followed.

    The orders are stored first, so that the join can split a busy order's payments.
    """
    status = normalized_status(F.col("status"))
    p = payments.filter(F.col("order_id").isNotNull()).select(
        "order_id", "event_time", status.alias("st")
    )
    totals = p.groupBy("order_id").agg(
        F.count_if(F.col("st") == "FAILED").alias("failed"),
        F.count_if(F.col("st") == "SUCCESS").alias("succeeded"),
        F.min(F.when(F.col("st") == "FAILED", F.col("event_time"))).alias("first_failed_at"),
    )
    per_order = cut_lineage(totals.filter(F.col("failed") > 0))
    successes = p.filter(F.col("st") == "SUCCESS").select(
        "order_id", F.col("event_time").alias("success_time")
    )
    recovered = (
        per_order.select("order_id", "first_failed_at")
        .join(successes, "order_id")
        .filter(F.col("success_time") >= F.col("first_failed_at"))
        .groupBy("order_id")
        .agg(F.min("success_time").alias("recovered_at"))
    )
    return per_order.join(recovered, "order_id", "left").select(
        "order_id",
        F.col("failed").cast("bigint"),
        F.col("succeeded").cast("bigint"),
        "first_failed_at",
        "recovered_at",
    )


def shipment_latest_status(shipments: DataFrame) -> DataFrame:
    """Latest shipment status and carrier per order: latest time, nulls last, then greater id."""
    latest = F.max(F.struct("event_time", "event_id", "status", "carrier")).alias("latest")
    return (
        shipments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest, F.count(F.lit(1)).alias("updates"))
        .select(
            "order_id",
            F.col("latest.status").alias("status"),
            F.col("latest.carrier").alias("carrier"),
            F.col("latest.event_time").alias("last_update"),
            "updates",
        )
    )

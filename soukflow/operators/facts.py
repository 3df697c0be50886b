"""Warehouse facts built from the raw event log, and the reports on them.

``fact_orders`` is the loader's current-state table: the whole latest order
event per order id across vendors.  An ``order_updated`` event carries no
amount, so a later update sets the order's amount to 0.0 and moves it to the
update's date and vendor; ``order_state`` holds the corrected view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.operators.loader_rules import (
    amount_rule,
    carrier_rule,
    order_id_rule,
    payment_status_rule,
    refund_reason_rule,
    routed,
    shipment_status_rule,
    with_doc,
)

FACT_ORDERS_COLUMNS = ("order_id", "event_time", "amount", "vendor")
FACT_PAYMENTS_COLUMNS = ("event_id", "order_id", "event_time", "amount", "status", "vendor")
FACT_REFUNDS_COLUMNS = ("event_id", "order_id", "event_time", "amount", "reason", "vendor")
FACT_SHIPMENTS_COLUMNS = ("event_id", "order_id", "event_time", "carrier", "status")
DAILY_COLUMNS = ("order_date", "vendor", "total_orders", "gross_revenue")


def order_events(raw_log: DataFrame) -> DataFrame:
    """Order events with the loader's order id and amount."""
    doc = F.col("doc")
    return with_doc(routed(raw_log, "order")).select(
        "event_id",
        "event_type",
        "vendor",
        "event_ts",
        "payload",
        "doc",
        order_id_rule(doc).alias("order_id"),
        amount_rule(doc).alias("amount"),
    )


def fact_orders(raw_log: DataFrame) -> DataFrame:
    """The latest order event per order id, as ``latest_orders`` picks it."""
    return latest_orders(order_events(raw_log))


def latest_orders(events: DataFrame) -> DataFrame:
    """One row per order id: its latest ``event_ts``, nulls last, then greater event id.

    All NULL ids form one row.  A max over a struct ordered by (time, id) is a
    partial aggregate, so the hot standing order and the ``UNKNOWN`` bucket are
    reduced to one candidate per map task before the shuffle.
    """
    latest = F.max(F.struct("event_ts", "event_id", "amount", "vendor")).alias("latest")
    return (
        events.groupBy("order_id")
        .agg(latest)
        .select(
            "order_id",
            F.col("latest.event_ts").alias("event_time"),
            F.col("latest.amount").alias("amount"),
            F.col("latest.vendor").alias("vendor"),
        )
    )


def fact_payments(raw_log: DataFrame) -> DataFrame:
    """One row per payment event, whatever its status; no dedup by order or transaction."""
    doc = F.col("doc")
    return with_doc(routed(raw_log, "payment")).select(
        "event_id",
        order_id_rule(doc).alias("order_id"),
        F.col("event_ts").alias("event_time"),
        amount_rule(doc).alias("amount"),
        payment_status_rule(doc).alias("status"),
        "vendor",
    )


def fact_refunds(raw_log: DataFrame) -> DataFrame:
    """One row per refund event, partial or full; the amount is the stated one."""
    doc = F.col("doc")
    return with_doc(routed(raw_log, "refund")).select(
        "event_id",
        order_id_rule(doc).alias("order_id"),
        F.col("event_ts").alias("event_time"),
        amount_rule(doc).alias("amount"),
        refund_reason_rule(doc).alias("reason"),
        "vendor",
    )


def fact_shipments(raw_log: DataFrame) -> DataFrame:
    """One row per shipment event with carrier (NULL unless supplied) and status."""
    doc = F.col("doc")
    return with_doc(routed(raw_log, "shipment")).select(
        "event_id",
        order_id_rule(doc).alias("order_id"),
        F.col("event_ts").alias("event_time"),
        carrier_rule(doc).alias("carrier"),
        shipment_status_rule(doc).alias("status"),
    )


def fact_order_daily(orders: DataFrame) -> DataFrame:
    """Distinct orders and gross amount per order date and vendor.

    Refunds are not subtracted and currencies are summed together, as the
    rollup is defined; a NULL order id adds revenue but no count.
    """
    return (
        orders.groupBy(F.to_date("event_time").alias("order_date"), "vendor")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("amount").alias("gross_revenue"),
        )
    )


def newest_first(daily: DataFrame) -> DataFrame:
    """Report order: newest date first, nulls last, then vendor, nulls last."""
    return daily.orderBy(F.col("order_date").desc_nulls_last(), F.col("vendor").asc_nulls_last())


def daily_revenue_report(orders: DataFrame) -> DataFrame:
    return newest_first(fact_order_daily(orders)).select(*DAILY_COLUMNS)


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order id is NULL or matches no fact_orders id, as exact text.

    An anti join: a NULL id never matches, and an ``UNKNOWN`` payment matches
    the ``UNKNOWN`` order row when one exists.
    """
    known = orders.select("order_id").filter(F.col("order_id").isNotNull())
    return payments.join(known, "order_id", "left_anti").select(*FACT_PAYMENTS_COLUMNS)


QUALITY_METRICS = (
    "Total Clean Orders",
    "Total Payments Recorded",
    "Total Refunds Processed",
    "Orphaned Payments (No matching order)",
)


def quality_report(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """The four whole-table counts, one row each; empty inputs give four zeros."""

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("metric"), F.col("value").cast("bigint")
        )

    parts = [
        metric(QUALITY_METRICS[0], orders),
        metric(QUALITY_METRICS[1], payments),
        metric(QUALITY_METRICS[2], refunds),
        metric(QUALITY_METRICS[3], orphan_payments(payments, orders)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_date(spark: SparkSession, start: str = "2023-01-01", end: str = "2026-12-31") -> DataFrame:
    """One row per calendar day with its year, month and day of month."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("date_id")
    )
    return days.select(
        "date_id",
        F.year("date_id").cast("bigint").alias("year"),
        F.month("date_id").cast("bigint").alias("month"),
        F.dayofmonth("date_id").cast("bigint").alias("day"),
    )


def quality_report_from_log(raw_log: DataFrame) -> DataFrame:
    """The same four metrics in one pass over the raw log.

    Per order id (NULL ids forming one group, as in ``fact_orders``): whether
    any order event has it, and how many payment and refund events name it.
    A payment is an orphan when its id is NULL or no order event has its id.
    One partial aggregate by id and one global aggregate replace four
    separate fact plans.
    """
    doc = F.col("doc")
    lowered = F.lower(F.col("event_type"))
    ev = with_doc(raw_log).select(
        order_id_rule(doc).alias("order_id"),
        F.coalesce(lowered.contains("order"), F.lit(False)).alias("is_order"),
        F.coalesce(lowered.contains("payment"), F.lit(False)).alias("is_payment"),
        F.coalesce(lowered.contains("refund"), F.lit(False)).alias("is_refund"),
    )
    per_id = ev.groupBy("order_id").agg(
        F.max("is_order").alias("has_order"),
        F.count_if("is_payment").alias("payments"),
        F.count_if("is_refund").alias("refunds"),
    )
    orphan = F.col("order_id").isNull() | ~F.col("has_order")
    totals = per_id.agg(
        F.count_if("has_order").alias("orders"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum("refunds"), F.lit(0)).alias("refunds"),
        F.coalesce(F.sum(F.when(orphan, F.col("payments"))), F.lit(0)).alias("orphans"),
    )
    pairs = ", ".join(
        f"'{name}', CAST({col} AS BIGINT)"
        for name, col in zip(QUALITY_METRICS, ("orders", "payments", "refunds", "orphans"))
    )
    return totals.selectExpr(f"stack(4, {pairs}) AS (metric, value)")

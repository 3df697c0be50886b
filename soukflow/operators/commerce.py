"""Payment, refund, order and shipment views over the normalised vendor payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.functions.times import seconds_between

# Shipment stages counted by the funnel, in order.
SHIPMENT_STAGES = ("CREATED", "PICKED_UP", "IN_TRANSIT", "DELIVERED")
AMOUNT_QUANTILES = (0.25, 0.5, 0.75, 0.95)
LAG_QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _of_type(normalized: DataFrame, event_type: str) -> DataFrame:
    return normalized.filter(F.col("event_type") == event_type)


def payment_method_mix(normalized: DataFrame) -> DataFrame:
    return _of_type(normalized, "payment_succeeded").groupBy("vendor", "method", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount_sum")
    )


def duplicate_transaction_ids(normalized: DataFrame) -> DataFrame:
    """Transaction ids shared by several distinct payment events of one vendor."""
    return (
        _of_type(normalized, "payment_succeeded")
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("vendor", "transaction_id")
        .agg(
            F.countDistinct("event_id").alias("events"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(F.col("events") > 1)
    )


def currency_mix_daily(normalized: DataFrame) -> DataFrame:
    money_types = ["order_created", "payment_succeeded", "refund_issued"]
    return (
        normalized.filter(F.col("event_type").isin(money_types))
        .groupBy(F.to_date("event_ts").alias("event_date"), "event_type", "currency")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
    )


def full_vs_partial_refunds(normalized_with_lines: DataFrame) -> DataFrame:
    """Refunds split by whether they name any refunded lines (``line_count`` > 0)."""
    kind = F.when(F.col("line_count") > 0, "partial").otherwise("full")
    return (
        _of_type(normalized_with_lines, "refund_issued")
        .groupBy("vendor", "reason", kind.alias("refund_kind"))
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("amount_sum"))
    )


def refund_rate_by_vendor(normalized: DataFrame) -> DataFrame:
    """Share of each vendor's created orders that any vendor later refunded."""
    created = (
        _of_type(normalized, "order_created")
        .filter(F.col("order_id").isNotNull())
        .select("vendor", "order_id")
        .distinct()
    )
    refunded = (
        _of_type(normalized, "refund_issued")
        .filter(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("refunded", F.lit(1))
    )
    flagged = created.join(refunded, "order_id", "left")
    return (
        flagged.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("created_orders"),
            F.count("refunded").alias("refunded_orders"),
        )
        .filter(F.col("created_orders") > 0)
        .withColumn("refund_rate", F.col("refunded_orders") / F.col("created_orders"))
    )


def order_amount_conflicts(normalized: DataFrame) -> DataFrame:
    """Orders created more than once whose creations disagree on (amount, currency)."""
    pair = F.struct("amount", "currency")
    return (
        _of_type(normalized, "order_created")
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("created_events"),
            F.countDistinct(pair).alias("distinct_pairs"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.countDistinct("vendor").alias("vendors"),
        )
        .filter((F.col("created_events") >= 2) & (F.col("distinct_pairs") > 1))
    )


def revenue_by_region(normalized: DataFrame) -> DataFrame:
    return (
        _of_type(normalized, "order_created")
        .groupBy(F.to_date("event_ts").alias("order_date"), "region", "currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount_sum"))
    )


def shipment_status_funnel(normalized: DataFrame) -> DataFrame:
    """Distinct orders reaching each shipment stage, per vendor; missing stages give 0."""
    ships = _of_type(normalized, "shipment_updated").filter(F.col("order_id").isNotNull())
    reached = (
        ships.filter(F.col("status").isin(list(SHIPMENT_STAGES)))
        .groupBy("vendor", "status")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    grid = (
        ships.select("vendor")
        .distinct()
        .select("vendor", F.explode(F.array(*[F.lit(s) for s in SHIPMENT_STAGES])).alias("status"))
    )
    return grid.join(reached, ["vendor", "status"], "left").select(
        "vendor", "status", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def approx_order_amount_quantiles(normalized: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", list(AMOUNT_QUANTILES), QUANTILE_ACCURACY)
    return (
        _of_type(normalized, "order_created")
        .filter(F.col("amount").isNotNull())
        .groupBy("vendor", "currency")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "vendor",
            "currency",
            "orders",
            *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
        )
    )


def ingest_lag_quantiles(live_with_times: DataFrame) -> DataFrame:
    lag = seconds_between(F.col("ingested_ts"), F.col("event_ts")).cast("double")
    rows = live_with_times.filter(
        F.col("vendor").isNotNull() & F.col("event_ts").isNotNull() & F.col("ingested_ts").isNotNull()
    )
    return (
        rows.groupBy("vendor")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx(lag, list(LAG_QUANTILES), QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "vendor",
            "events",
            F.col("q")[0].cast("double").alias("p50_lag_s"),
            F.col("q")[1].cast("double").alias("p90_lag_s"),
            F.col("q")[2].cast("double").alias("p99_lag_s"),
        )
    )

"""Customer views keyed by normalised email: summaries, cohorts, spend, identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from soukflow.functions.text import email_key
from soukflow.operators import fx

TOP_CUSTOMERS = 20
# Relative standard deviation of the distinct-customer sketch (HyperLogLog++).
DISTINCT_RSD = 0.005


def customer_orders(normalized: DataFrame) -> DataFrame:
    """``order_created`` rows with a usable email key."""
    return (
        normalized.filter(F.col("event_type") == "order_created")
        .withColumn("email_key", email_key(F.col("email")))
        .filter(F.col("email_key").isNotNull())
    )


def customer_order_summary(normalized: DataFrame) -> DataFrame:
    return customer_orders(normalized).groupBy("email_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("created_events"),
        F.min("event_ts").alias("first_order_at"),
        F.max("event_ts").alias("last_order_at"),
        F.countDistinct("vendor").alias("vendors"),
    )


def customer_monthly_cohorts(normalized: DataFrame) -> DataFrame:
    """Distinct customers per first-order month and activity month."""
    active = (
        customer_orders(normalized)
        .filter(F.col("event_ts").isNotNull())
        .select("email_key", F.trunc(F.to_date("event_ts"), "month").alias("activity_month"))
        .distinct()
    )
    cohort = active.groupBy("email_key").agg(F.min("activity_month").alias("cohort_month"))
    return (
        active.join(cohort, "email_key")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_spend(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """NGN spend and distinct orders per email key, amounts converted as of the order day."""
    rows = customer_orders(normalized).select(
        "email_key", "order_id", "amount", "currency", F.to_date("event_ts").alias("event_date")
    )
    converted = fx.convert(rows, rates)
    return converted.groupBy("email_key").agg(
        F.coalesce(F.sum("amount_ngn"), F.lit(0.0)).alias("spend_ngn"),
        F.countDistinct("order_id").alias("orders"),
        F.max("event_date").alias("last_order_date"),
    )


def top_customers_by_spend(normalized: DataFrame, rates: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` highest NGN spenders; ties go to the smaller email key.

    ``orderBy().limit()`` plans a per-partition top-k merged at the end, so
    nothing but ``k`` rows per partition leaves the executors.
    """
    top = (
        customer_spend(normalized, rates)
        .orderBy(F.col("spend_ngn").desc(), F.col("email_key").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("spend_ngn").desc(), F.col("email_key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "email_key", "spend_ngn", "orders"
    )


def approx_daily_distinct_customers(normalized: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct ordering customers per day and vendor (HyperLogLog++)."""
    return (
        customer_orders(normalized)
        .filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("order_date"), "vendor")
        .agg(F.approx_count_distinct("email_key", rsd).cast("double").alias("customers"))
    )


SEGMENTS = (
    ("champion", "r >= 3 AND f >= 3 AND m >= 3"),
    ("loyal", "f >= 3"),
    ("big_spender", "m >= 3"),
    ("recent", "r >= 3"),
    ("at_risk", "r = 1 AND (f >= 2 OR m >= 2)"),
    ("hibernating", "r = 1"),
    ("regular", "TRUE"),
)


def customer_value_segments(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """Recency, frequency and NGN spend scored 1-3 by tercile, then named segments.

    Terciles come from one approximate-percentile aggregate over all
    customers, attached as a scalar subquery; no global sort or window.
    """
    spend = customer_spend(normalized, rates)
    as_of = spend.select(F.max("last_order_date")).scalar()
    scored = spend.withColumn("recency_days", F.datediff(as_of, F.col("last_order_date")))
    cuts = scored.agg(
        F.percentile_approx("recency_days", [1 / 3, 2 / 3], 10000).alias("r"),
        F.percentile_approx("orders", [1 / 3, 2 / 3], 10000).alias("f"),
        F.percentile_approx("spend_ngn", [1 / 3, 2 / 3], 10000).alias("m"),
    )
    r_cut = cuts.select("r").scalar()
    f_cut = cuts.select("f").scalar()
    m_cut = cuts.select("m").scalar()

    def score(col, cut, higher_is_better=True):
        low = F.when(F.col(col) <= cut[0], 1).when(F.col(col) <= cut[1], 2).otherwise(3)
        return low if higher_is_better else (F.lit(4) - low)

    out = scored.select(
        "email_key",
        "last_order_date",
        "recency_days",
        "orders",
        "spend_ngn",
        score("recency_days", r_cut, higher_is_better=False).alias("r"),
        score("orders", f_cut).alias("f"),
        score("spend_ngn", m_cut).alias("m"),
    )
    seg = None
    for name, cond in SEGMENTS:
        seg = F.when(F.expr(cond), name) if seg is None else seg.when(F.expr(cond), name)
    return out.withColumn("segment", seg)

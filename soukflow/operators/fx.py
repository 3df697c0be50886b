"""NGN conversion against the daily NGN-per-USD rate series.

The series has holes (month ends and a few other days), so each amount uses
the latest rate on or before its date.  The as-of lookup becomes an equi-join:
the rates are expanded into one row per day of their span, and dates after the
last published rate look up that last day.  The expanded series is bounded by
the calendar, not by the data; its size is still checked before it is
broadcast, and a shuffled join takes over beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from soukflow.session import cut_lineage

# Upper bound on broadcast rate rows: one row per day for about 270 years.
MAX_BROADCAST_RATE_DAYS = 100_000
MAX_STALE_DAYS = 3
SERIES_START = "2023-01-01"
SERIES_END = "2025-02-28"


def rate_validity(rates: DataFrame) -> DataFrame:
    """Each published rate with the day before the next one; the series is tiny and ordered once."""
    w = Window.orderBy("rate_date")
    return rates.select(
        "rate_date",
        "usd_ngn",
        F.lead("rate_date").over(w).alias("next_rate_date"),
    )


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per day from the first to the last rate: ``(day, rate_date, usd_ngn)``."""
    v = rate_validity(rates)
    until = F.coalesce(F.date_sub("next_rate_date", 1), F.col("rate_date"))
    return v.select(
        F.explode(F.sequence("rate_date", until)).alias("day"), "rate_date", "usd_ngn"
    )


def _maybe_broadcast(df: DataFrame, limit: int) -> DataFrame:
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def with_rate(df: DataFrame, date_col: str, rates: DataFrame) -> DataFrame:
    """Adds ``rate_date`` and ``usd_ngn``: the latest rate on or before ``date_col``.

    Dates before the first rate, and NULL dates, get NULLs.
    """
    series = daily_rates(rates)
    last_day = rates.select(F.max("rate_date")).scalar()
    lookup = _maybe_broadcast(series, MAX_BROADCAST_RATE_DAYS).select(
        F.col("day").alias("_day"), "rate_date", "usd_ngn"
    )
    # least() ignores nulls, and a row without a date has no rate
    key = F.when(F.col(date_col).isNotNull(), F.least(F.col(date_col), last_day))
    return df.join(lookup, key == F.col("_day"), "left").drop("_day")


def convert(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``rate_date`` and ``amount_ngn`` to rows with ``event_date``, ``currency``, ``amount``.

    USD uses the as-of rate (NULL when there is none), NGN passes through with
    no rate date, and any other or NULL currency gives NULL.  Currency text is
    compared exactly.
    """
    joined = with_rate(df, "event_date", rates)
    usd = F.col("currency") == "USD"
    ngn = F.col("currency") == "NGN"
    return joined.select(
        *[c for c in df.columns],
        F.when(usd, F.col("rate_date")).alias("rate_date"),
        F.when(usd, F.col("amount") * F.col("usd_ngn"))
        .when(ngn, F.col("amount"))
        .alias("amount_ngn"),
    )


def rate_daily_filled(spark_rates: DataFrame, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Every day of ``[start, end]`` with its latest known rate and how stale it is."""
    days = spark_rates.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    return with_rate(days, "day", spark_rates).select(
        "day",
        "rate_date",
        "usd_ngn",
        F.datediff("day", "rate_date").cast("int").alias("stale_days"),
    )


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Maximal runs of days without a rate, strictly between the first and last rate."""
    v = rate_validity(rates)
    gap = F.datediff("next_rate_date", "rate_date") - 1
    return v.filter(gap > 0).select(
        F.date_add("rate_date", 1).alias("gap_start"),
        F.date_sub("next_rate_date", 1).alias("gap_end"),
        gap.cast("int").alias("days"),
    )


def stale_rate_usage(amounts: DataFrame, max_stale: int = MAX_STALE_DAYS) -> DataFrame:
    """USD amounts converted with a rate older than ``max_stale`` days, or not converted."""
    stale = F.datediff("event_date", "rate_date")
    return amounts.filter(
        (F.col("currency") == "USD") & (F.col("rate_date").isNull() | (stale > max_stale))
    ).select("kind", "id", "event_date", "rate_date", stale.cast("int").alias("stale_days"))


def daily_revenue_ngn(order_amounts: DataFrame) -> DataFrame:
    """Orders and NGN gross per creation date and vendor; unconvertible orders counted apart."""
    return order_amounts.groupBy(F.col("event_date").alias("order_date"), "vendor").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount_ngn"), F.lit(0.0)).alias("gross_ngn"),
        F.count_if(F.col("amount_ngn").isNull()).alias("unconverted_orders"),
    )


def _counted(kind: str) -> Column:
    from soukflow.operators.order_state import counted_payment

    if kind == "payment":
        return (F.col("kind") == "payment") & counted_payment(F.col("status"))
    return F.col("kind") == "refund"


def daily_net_revenue(event_amounts: DataFrame) -> DataFrame:
    """NGN money in (counted payments) and out (refunds) per day and vendor."""
    rows = event_amounts.filter(_counted("payment") | _counted("refund"))
    paid = F.coalesce(F.sum(F.when(_counted("payment"), F.col("amount_ngn"))), F.lit(0.0))
    refunded = F.coalesce(F.sum(F.when(_counted("refund"), F.col("amount_ngn"))), F.lit(0.0))
    return (
        rows.groupBy(F.col("event_date").alias("day"), "vendor")
        .agg(paid.alias("paid_ngn"), refunded.alias("refunded_ngn"))
        .withColumn("net_ngn", F.col("paid_ngn") - F.col("refunded_ngn"))
    )


def order_balance(order_amounts: DataFrame, event_amounts: DataFrame) -> DataFrame:
    """Per created order: its NGN value, counted payments and refunds, all in NGN."""
    per_order = (
        event_amounts.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(_counted("payment")).alias("payments"),
            F.sum(F.when(_counted("payment"), F.col("amount_ngn"))).alias("paid_ngn"),
            F.count_if(_counted("refund")).alias("refunds"),
            F.sum(F.when(_counted("refund"), F.col("amount_ngn"))).alias("refunded_ngn"),
        )
    )
    return order_amounts.select("order_id", F.col("amount_ngn").alias("order_ngn")).join(
        per_order, "order_id", "left"
    ).select(
        "order_id",
        "order_ngn",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_ngn", F.lit(0.0)).alias("paid_ngn"),
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce("refunded_ngn", F.lit(0.0)).alias("refunded_ngn"),
    )


def refund_fx_difference(refunds: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """What each refund of a USD order cost in NGN beyond the rate of the order's day.

    Both inputs are money rows: one per refund event and one per created order.
    The orders are stored first, so that the join can split a busy order's refunds.
    """
    in_usd = F.col("currency") == "USD"
    dated = orders.filter(in_usd).select("order_id", F.col("event_date").alias("order_date"))
    rated = cut_lineage(
        with_rate(dated, "order_date", rates).select("order_id", "order_date", F.col("usd_ngn").alias("order_rate"))
    )
    return (
        with_rate(refunds.filter(in_usd).select("id", "order_id", "amount", "event_date"), "event_date", rates)
        .join(rated, "order_id")
        .select(
            F.col("id").alias("event_id"),
            "order_id",
            "amount",
            "order_date",
            F.col("event_date").alias("refund_date"),
            "order_rate",
            F.col("usd_ngn").alias("refund_rate"),
            (F.col("amount") * (F.col("usd_ngn") - F.col("order_rate"))).alias("difference_ngn"),
        )
    )


# DuckDB SQL over the ``fx_rates`` table stating the same results; the tests compare the jobs above with it.
RATE_GAPS_SQL = """
SELECT rate_date + 1 AS gap_start, next_date - 1 AS gap_end, CAST(next_date - rate_date - 1 AS INTEGER) AS days
FROM (SELECT rate_date, lead(rate_date) OVER (ORDER BY rate_date) AS next_date FROM fx_rates)
WHERE next_date - rate_date > 1
"""

RATE_DAILY_FILLED_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2023-01-01', DATE '2025-02-28', INTERVAL 1 DAY) t(d)
)
SELECT day, r.rate_date, r.usd_ngn, CAST(day - r.rate_date AS INTEGER) AS stale_days
FROM days
ASOF LEFT JOIN fx_rates r ON days.day >= r.rate_date
"""

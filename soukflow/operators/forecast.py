"""Daily NGN revenue forecast per vendor.

Each vendor's daily NGN gross (from the corrected order state) is filled with
zero days over the whole history, a least-squares line is fitted per vendor
from five sums (one aggregate, no collect), and the line is projected over
the horizon with a weekday factor taken from the same days.  Forecasts are
floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 14


def daily_revenue_forecast(daily_ngn: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``daily_ngn`` has order_date, vendor, gross_ngn; returns one row per vendor and future day."""
    series = daily_ngn.filter(F.col("vendor").isNotNull() & F.col("order_date").isNotNull())
    first, last = series.agg(F.min("order_date"), F.max("order_date")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    vendors = series.select("vendor").distinct()
    days = vendors.select("vendor", F.explode(F.sequence(first, last)).alias("order_date"))
    filled = (
        days.join(series.groupBy("vendor", "order_date").agg(F.sum("gross_ngn").alias("y")), ["vendor", "order_date"], "left")
        .withColumn("y", F.coalesce("y", F.lit(0.0)))
        .withColumn("t", F.datediff("order_date", first).cast("double"))
        .withColumn("dow", F.dayofweek("order_date"))
    )
    fit = filled.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    weekday = filled.groupBy("vendor", "dow").agg(F.avg("y").alias("dow_mean"))
    overall = filled.groupBy("vendor").agg(F.avg("y").alias("mean"))
    factors = weekday.join(overall, "vendor").select(
        "vendor", "dow", F.when(F.col("mean") > 0, F.col("dow_mean") / F.col("mean")).otherwise(1.0).alias("factor")
    )
    future = fit.select(
        "vendor",
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("forecast_date", F.date_add(last, F.col("step")))
    return (
        future.withColumn("dow", F.dayofweek("forecast_date"))
        .join(factors, ["vendor", "dow"], "left")
        .select(
            "vendor",
            "forecast_date",
            F.greatest(
                F.lit(0.0),
                (F.col("intercept") + F.col("slope") * (F.datediff(last, first) + F.col("step")))
                * F.coalesce("factor", F.lit(1.0)),
            ).alias("forecast_ngn"),
            F.col("step").cast("int").alias("horizon_day"),
        )
    )

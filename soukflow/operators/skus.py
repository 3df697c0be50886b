"""SKU sales, rankings, refunds and co-purchase pairs from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOP_PER_MONTH = 10
MIN_PAIR_BASKETS = 2
HEAVY_HITTER_SHARE = 0.01


def sku_daily_sales(lines_with_context: DataFrame) -> DataFrame:
    return (
        lines_with_context.filter(F.col("kind") == "order")
        .groupBy(F.to_date("event_ts").alias("sale_date"), "sku")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").alias("units"),
            F.sum(F.col("qty") * F.col("unit_amount")).alias("line_amount"),
        )
    )


def top_skus_by_units(daily: DataFrame, k: int = TOP_PER_MONTH) -> DataFrame:
    """The ``k`` best sellers per month; ties by SKU.

    The rank filter becomes a window group limit, applied before the shuffle
    as well as after it.
    """
    monthly = (
        daily.filter(F.col("sale_date").isNotNull() & F.col("sku").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"), "sku")
        .agg(F.sum("units").alias("units"))
    )
    w = Window.partitionBy("month").orderBy(F.col("units").desc_nulls_last(), F.col("sku"))
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("month", "rank", "sku", "units")
    )


def sku_refund_rate(lines: DataFrame) -> DataFrame:
    qty = F.coalesce(F.col("qty"), F.lit(0))
    out = (
        lines.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.sum(F.when(F.col("kind") == "order", qty).otherwise(0)).alias("sold_units"),
            F.sum(F.when(F.col("kind") == "refund", qty).otherwise(0)).alias("refunded_units"),
        )
    )
    return out.withColumn(
        "refund_ratio",
        F.when(F.col("sold_units") != 0, F.col("refunded_units") / F.col("sold_units")),
    )


def sku_copurchase_pairs(baskets: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Unordered SKU pairs sharing a basket, counted over baskets.

    ``baskets`` holds one sorted, distinct SKU array per order event; pairs are
    generated inside that row (bounded by the event's own line list), then
    counted with a partial aggregate.
    """
    skus = F.col("skus")
    pairs = F.flatten(
        F.transform(
            skus,
            lambda a, i: F.transform(
                F.slice(skus, i + 2, F.greatest(F.size(skus) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("sku_a"), b.alias("sku_b")),
            ),
        )
    )
    return (
        baskets.filter(F.size(skus) >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.sku_a").alias("sku_a"), F.col("p.sku_b").alias("sku_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def approx_top_skus(lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """SKUs holding more than ``share`` of all units sold.

    Units per SKU come from a partial hash aggregate, whose memory per task is
    bounded by the SKUs it meets and spills beyond that; the total is a scalar
    subquery over the same aggregate.  The counts returned are exact.
    """
    units = (
        lines.filter((F.col("kind") == "order") & F.col("sku").isNotNull() & F.col("qty").isNotNull())
        .groupBy("sku")
        .agg(F.sum("qty").alias("units"))
    )
    total = units.select(F.sum("units")).scalar()
    return units.filter(F.col("units") > F.lit(share) * total).select(
        "sku", F.col("units").cast("double").alias("units")
    )

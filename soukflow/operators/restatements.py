"""How later loads restated each day's reported revenue.

Every order's contribution to the daily revenue is followed over the load days:
a load may bring events of the order, or replace one by a newer delivery.  The
changes of all orders, added up per day and vendor, give the table as of every
load day in one pass, without computing it anew for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soukflow.operators import live_events
from soukflow.operators.live_events import ENVELOPE_COLUMNS
from soukflow.operators.order_state import is_update, order_state_events
from soukflow.operators.raw_log import with_parsed_times


def event_versions(lines: DataFrame) -> DataFrame:
    """Each live event as the log knew it from load day ``since`` until before ``until`` (null: to date).

    Files without a day in their path belong to no load day.
    """
    dated = live_events.valid_deliveries(lines).filter(F.col("batch_day").isNotNull())
    per_day = dated.groupBy("event_id", F.col("batch_day").alias("since")).agg(
        F.max(live_events.delivery_rank()).alias("best")
    )
    by_day = Window.partitionBy("event_id").orderBy("since")
    earlier = F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    newer = per_day.withColumn("earlier", earlier).filter(F.col("earlier").isNull() | (F.col("best") > F.col("earlier")))
    fields = [F.col(f"best.{name}").alias(name) for name in ENVELOPE_COLUMNS[1:]]
    return newer.select("event_id", *fields, "since", F.lead("since").over(by_day).alias("until"))


def order_history(versions: DataFrame) -> DataFrame:
    """``(order_id, day, created)`` for each load day that may have changed an order; null if it has no creation.

    An order's events are first reduced to one per pair of days, so a busy
    order has as many rows as the calendar allows, not as it has events.
    """
    creations = order_state_events(with_parsed_times(versions), "since", "until").filter(~is_update(F.col("event_type")))
    latest = F.max(F.struct("event_ts", "event_id", "amount", "vendor")).alias("created")
    spans = creations.groupBy("order_id", "since", "until").agg(latest)
    days = spans.select("order_id", F.explode(F.array("since", "until")).alias("day")).filter("day is not null").distinct()
    held = spans.withColumnRenamed("order_id", "id")
    in_force = (F.col("id") == F.col("order_id")) & (F.col("since") <= F.col("day"))
    still = F.col("until").isNull() | (F.col("day") < F.col("until"))
    return days.join(held, in_force & still, "left").groupBy("order_id", "day").agg(F.max("created").alias("created"))


def daily_revenue_restatements(lines: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Every change of the corrected daily revenue, by the load day that caused it.

    The first load day also brings the legacy events.  A group that vanished has
    no orders and a null revenue.
    """
    day = live_events.source_file_day(F.col("source_file"))
    first_day = lines.select(F.min(day)).first()[0]
    legacy = legacy_events.select(
        *ENVELOPE_COLUMNS, F.lit(first_day).cast("date").alias("since"), F.lit(None).cast("date").alias("until")
    )
    history = order_history(event_versions(lines).unionByName(legacy).filter("since is not null"))
    before = F.lag("created").over(Window.partitionBy("order_id").orderBy("day"))

    def counted(created: str, sign: int):
        amount = F.col(f"{created}.amount")
        return F.struct(
            F.to_date(f"{created}.event_ts").alias("order_date"),
            F.col(f"{created}.vendor").alias("vendor"),
            F.when(F.col(created).isNotNull(), sign).alias("orders"),
            F.when(amount.isNotNull(), sign).otherwise(0).alias("amounts"),
            F.coalesce(sign * amount, F.lit(0.0)).alias("amount"),
        )

    changes = (
        history.withColumn("before", before)
        .select("day", F.explode(F.array(counted("created", 1), counted("before", -1))).alias("change"))
        .select("day", "change.*")
        .filter("orders is not null")
        .groupBy("order_date", "vendor", "day")
        .agg(*(F.sum(c).alias(c) for c in ("orders", "amounts", "amount")))
    )
    group = Window.partitionBy("order_date", "vendor").orderBy("day")
    orders, amounts, amount = (F.sum(c).over(group) for c in ("orders", "amounts", "amount"))
    table = changes.select(
        F.col("day").alias("as_of_day"),
        "order_date",
        "vendor",
        orders.alias("total_orders"),
        F.when(amounts > 0, F.round(amount, 2) + 0.0).alias("gross_revenue"),
    )
    as_of = Window.partitionBy("order_date", "vendor").orderBy("as_of_day")
    same = (F.col("total_orders") == F.coalesce(F.lag("total_orders").over(as_of), F.lit(0))) & F.col(
        "gross_revenue"
    ).eqNullSafe(F.lag("gross_revenue").over(as_of))
    return table.withColumn("same", same).filter(~F.col("same")).drop("same")

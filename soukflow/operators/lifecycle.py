"""Checks of an order's course over time: broken steps, goods moved before payment, and the cash ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.operators import fx
from soukflow.operators.commerce import SHIPMENT_STAGES
from soukflow.operators.order_state import counted_payment
from soukflow.operators.running import with_running
from soukflow.session import cut_lineage

PLACEHOLDER_ORDER = "ORD-UNKNOWN-"
NO_ORDER = "UNKNOWN"


def order_lifecycle_violations(normalized: DataFrame) -> DataFrame:
    """Events that come before a step they need, or that take a shipment back, one row per broken rule.

    All rules ask whether a step was reached before an event, so the first time
    of each step settles them: one small row per order, from a partial aggregate.
    ``made_good_at`` is when the missing step came after all.  Events and first
    times are stored before they are joined, so that payloads are read once and
    the join can split a busy order.
    """
    known = F.col("event_ts").isNotNull() & F.col("order_id").isNotNull()
    slim = normalized.select("event_id", "order_id", "event_type", "event_ts", "status")
    events = cut_lineage(slim).filter(known & ~F.col("order_id").startswith(PLACEHOLDER_ORDER))
    kind, status = F.col("event_type"), F.col("status")
    place = F.struct("event_ts", "event_id")
    shipped = kind == "shipment_updated"

    def first(reached: Column, name: str) -> Column:
        return F.min(F.when(reached, place)).alias(name)

    later_stages = SHIPMENT_STAGES[1:]
    steps = events.groupBy("order_id").agg(
        first(kind == "order_created", "created"),
        first((kind == "payment_succeeded") & (status == "SUCCESS"), "paid"),
        *(first(shipped & (status == stage), stage) for stage in later_stages),
    )
    reached = events.join(cut_lineage(steps), "order_id")
    under_way = F.least("PICKED_UP", "IN_TRANSIT")

    def lacks(step: Column) -> Column:
        return step.isNull() | (step > place)

    went_back = F.lit(False)
    for number, stage in enumerate(SHIPMENT_STAGES[:-1]):
        ahead = [F.coalesce(F.col(later) < place, F.lit(False)) for later in SHIPMENT_STAGES[number + 1 :]]
        went_back |= (status == stage) & F.array_contains(F.array(*ahead), True)
    never = F.lit(None).cast("timestamp")
    rules = [
        ("not_created", (kind != "order_created") & lacks(F.col("created")), F.col("created.event_ts")),
        ("refund_unpaid", (kind == "refund_issued") & lacks(F.col("paid")), F.col("paid.event_ts")),
        ("delivery_unshipped", shipped & (status == "DELIVERED") & lacks(under_way), under_way["event_ts"]),
        ("stage_back", shipped & went_back, never),
    ]
    broken = F.array(
        *(
            F.when(rule, F.struct(F.lit(name).alias("violation"), made_good.alias("made_good_at")))
            for name, rule, made_good in rules
        )
    )
    found = reached.select("*", F.explode(F.filter(broken, lambda b: b.isNotNull())).alias("found"))
    return found.select("event_id", "found.violation", "order_id", "event_type", "event_ts", "found.made_good_at")


def shipment_last_payment(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Every shipment with the latest payment of its order made by then; failed and pending ones do not count.

    Shipments and payments run through one ordered pass per order that carries
    the latest payment along, so no pairs are formed.
    """
    known = F.col("order_id").isNotNull() & (F.col("order_id") != NO_ORDER) & F.col("event_time").isNotNull()
    payment = F.struct(F.col("event_time").alias("paid_at"), F.col("event_id").alias("payment_id"))
    nothing = F.lit(None)
    paid = payments.filter(known & counted_payment(F.col("status"))).select(
        "order_id", "event_time", F.lit(0).alias("turn"), nothing.cast("string").alias("event_id"),
        nothing.cast("string").alias("status"), payment.alias("payment"),
    )
    shipped = cut_lineage(shipments.select("event_id", "order_id", "status", "event_time"))
    moved = shipped.filter(known).select(
        "order_id", "event_time", F.lit(1).alias("turn"), "event_id", "status",
        nothing.cast(paid.schema["payment"].dataType).alias("payment"),
    )
    # a payment at the shipment's own time counts, so payments take the first turn
    run = with_running(
        paid.unionByName(moved), "order_id", ["event_time", "turn", "event_id"], largest={"latest": "payment"}
    ).filter("turn = 1")
    unmatched = shipped.filter(~F.coalesce(known, F.lit(False))).select(
        "*", nothing.cast(paid.schema["payment"].dataType).alias("latest")
    )
    hours = (F.unix_micros("event_time") - F.unix_micros("latest.paid_at")) / F.lit(3_600_000_000.0)
    return run.select(unmatched.columns).unionByName(unmatched).select(
        "event_id",
        "order_id",
        "status",
        F.col("event_time").alias("shipped_at"),
        F.col("latest.payment_id").alias("payment_id"),
        F.col("latest.paid_at").alias("paid_at"),
        hours.alias("hours_since_payment"),
    )


def order_cash_ledger(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """The account statement of every order: each payment and refund in NGN with the balance after it.

    ``entries`` has event_id, order_id, event_time, kind (``payment`` or
    ``refund``), status, currency and amount.  Balances add up whole kobo
    (hundredths), so they do not depend on how a busy order is split.
    """
    counts = (F.col("kind") == "refund") | counted_payment(F.col("status"))
    dated = entries.filter(
        F.col("order_id").isNotNull() & (F.col("order_id") != NO_ORDER) & F.col("event_time").isNotNull() & counts
    ).withColumn("event_date", F.to_date("event_time"))
    kobo = F.round(F.round("amount_ngn", 2) * 100).cast("decimal(38,0)")
    changes = fx.convert(dated, rates).select(
        "event_id",
        "order_id",
        "event_time",
        "kind",
        F.when(F.col("kind") == "refund", -kobo).otherwise(kobo).alias("change"),
        F.lit(1).cast("bigint").alias("one"),
    )
    run = with_running(changes, "order_id", ["event_time", "event_id"], total={"seq": "one", "balance": "change"})
    balance = F.coalesce(F.col("balance").cast("double") / 100, F.lit(0.0))
    return run.select(
        "event_id",
        "order_id",
        "seq",
        "event_time",
        "kind",
        (F.col("change").cast("double") / 100).alias("change_ngn"),
        balance.alias("balance_ngn"),
        (balance < 0).alias("overdrawn"),
    )

"""Money rows for conversion: payments, refunds and created orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.operators import fx
from soukflow.operators.order_state import created_orders
from soukflow.operators.loader_rules import (
    amount_rule,
    currency_rule,
    order_id_rule,
    payment_status_rule,
    routed,
    with_doc,
)

AMOUNT_COLUMNS = ("kind", "id", "event_date", "currency", "amount", "rate_date", "amount_ngn")


def event_money(raw_log: DataFrame) -> DataFrame:
    """Payment and refund facts with the payload's currency (first present, non-null key)."""
    doc = F.col("doc")

    def rows(keyword: str) -> DataFrame:
        status = payment_status_rule(doc) if keyword == "payment" else F.lit(None).cast("string")
        return with_doc(routed(raw_log, keyword)).select(
            F.lit(keyword).alias("kind"),
            F.col("event_id").alias("id"),
            order_id_rule(doc).alias("order_id"),
            F.col("event_ts").alias("event_time"),
            F.to_date("event_ts").alias("event_date"),
            currency_rule(doc).alias("currency"),
            amount_rule(doc).alias("amount"),
            "vendor",
            status.alias("status"),
        )

    return rows("payment").unionByName(rows("refund"))


def order_money(state: DataFrame) -> DataFrame:
    """Created orders as money rows dated by their creation."""
    return created_orders(state).select(
        F.lit("order").alias("kind"),
        F.col("order_id").alias("id"),
        "order_id",
        F.col("created_at").alias("event_time"),
        F.to_date("created_at").alias("event_date"),
        "currency",
        "amount",
        "vendor",
        F.lit(None).cast("string").alias("status"),
    )


def amounts_in_ngn(event_rows: DataFrame, order_rows: DataFrame, rates: DataFrame) -> DataFrame:
    """All money rows converted to NGN, with the extra context columns kept."""
    return fx.convert(event_rows.unionByName(order_rows), rates)

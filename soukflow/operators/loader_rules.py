"""The warehouse load's field resolution, kept exactly as the loader resolves it.

These rules are deliberately naive about vendor shapes: a drifted vendor_b
payment (``amount_paid``) gets amount 0.0 and a drifted vendor_c payment
(``payment_state``) gets status ``UNKNOWN``.  The alias-driven normaliser in
``vendors`` is the corrected reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.functions.json_values import (
    as_double,
    as_text,
    first_truthy,
    is_object,
    is_json_null,
    value_at,
)

# Keys probed, in order, by each rule.
ORDER_ID_KEYS = ("order_id", "orderRef", "order")
AMOUNT_KEYS = ("totalAmount", "amountPaid", "amount", "refundAmount", "amt", "total")
PAYMENT_STATUS_KEYS = ("payment_status", "status", "state")
REFUND_REASON_KEYS = ("reason", "refund_reason")
SHIPMENT_STATUS_KEYS = ("shipment_status", "status", "state")
CURRENCY_KEYS = ("currency", "currencyCode", "ccy")
UNKNOWN = "UNKNOWN"


def payload_doc(payload: Column) -> Column:
    return F.try_parse_json(payload)


def order_id_rule(doc: Column) -> Column:
    """First key present among order_id, orderRef, order; JSON null stops the search.

    When ``order`` is an object its ``id`` is taken (NULL if absent).  No key
    at all gives ``UNKNOWN``.
    """
    expr = F.lit(UNKNOWN)
    for key in reversed(ORDER_ID_KEYS):
        x = value_at(doc, key)
        if key == "order":
            inner = value_at(doc, "order.id")
            resolved = F.when(
                is_object(x), F.when(inner.isNotNull() & ~is_json_null(inner), as_text(inner))
            ).otherwise(as_text(x))
        else:
            resolved = as_text(x)
        expr = F.when(x.isNotNull(), F.when(~is_json_null(x), resolved)).otherwise(expr)
    return expr


def amount_rule(doc: Column) -> Column:
    """First truthy amount key as double; numeric text is cast; none gives 0.0."""
    chosen = first_truthy(doc, AMOUNT_KEYS)
    return F.when(chosen.isNull(), F.lit(0.0)).otherwise(as_double(chosen))


def first_truthy_text(doc: Column, keys, default: str | None = UNKNOWN) -> Column:
    chosen = as_text(first_truthy(doc, keys))
    return chosen if default is None else F.coalesce(chosen, F.lit(default))


def payment_status_rule(doc: Column) -> Column:
    return first_truthy_text(doc, PAYMENT_STATUS_KEYS)


def refund_reason_rule(doc: Column) -> Column:
    return first_truthy_text(doc, REFUND_REASON_KEYS)


def shipment_status_rule(doc: Column) -> Column:
    return first_truthy_text(doc, SHIPMENT_STATUS_KEYS)


def carrier_rule(doc: Column) -> Column:
    return first_truthy_text(doc, ("carrier",), default=None)


def currency_rule(doc: Column) -> Column:
    """The first present, non-null of currency, currencyCode, ccy, as text."""
    expr = F.lit(None).cast("string")
    for key in reversed(CURRENCY_KEYS):
        x = value_at(doc, key)
        expr = F.when(x.isNotNull() & ~is_json_null(x), as_text(x)).otherwise(expr)
    return expr


def routed(events: DataFrame, keyword: str) -> DataFrame:
    """Events whose type contains ``keyword``, ignoring case; a NULL type matches nothing.

    One event may match several keywords and then feeds several facts.
    """
    return events.filter(F.lower(F.col("event_type")).contains(keyword.lower()))


def with_doc(events: DataFrame) -> DataFrame:
    """Parse the payload once into ``doc``; every rule reads that column.

    The column comes from a generator.  A filter on what a rule gives would be
    pushed below a projection, where it parses the payload again for every key.
    """
    return events.select("*", F.explode(F.array(payload_doc(F.col("payload")))).alias("doc"))


def loader_field_extraction(raw_log: DataFrame) -> DataFrame:
    """Per raw event: order id, amount, payment status and refund reason by the rules above."""
    doc = F.col("doc")
    return with_doc(raw_log).select(
        "event_id",
        "event_type",
        order_id_rule(doc).alias("order_id"),
        amount_rule(doc).alias("amount"),
        payment_status_rule(doc).alias("status"),
        refund_reason_rule(doc).alias("reason"),
    )

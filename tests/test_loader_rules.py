"""The warehouse loader's id, amount, status and reason resolution on hand-made payloads."""

import pytest
from pyspark.sql import functions as F

from soukflow.operators import facts
from soukflow.operators import loader_rules as rr


def resolve(spark, payload):
    df = spark.createDataFrame([(payload,)], "payload string")
    doc = F.try_parse_json("payload")
    return df.select(
        rr.order_id_rule(doc).alias("order_id"),
        rr.amount_rule(doc).alias("amount"),
        rr.payment_status_rule(doc).alias("status"),
        rr.refund_reason_rule(doc).alias("reason"),
        rr.currency_rule(doc).alias("currency"),
    ).first()


@pytest.mark.parametrize(
    "payload, expected",
    [
        ('{"order_id":"A","orderRef":"B"}', "A"),
        ('{"order_id":null,"orderRef":"B"}', None),
        ('{"order_id":"","orderRef":"B"}', ""),
        ('{"order":{"id":"C"}}', "C"),
        ('{"order":"C"}', "C"),
        ('{"order":{"ts":1}}', None),
        ("{}", "UNKNOWN"),
        ('{"orderRef":"ord-1 "}', "ord-1 "),
    ],
)
def test_order_id(spark, payload, expected):
    assert resolve(spark, payload).order_id == expected


@pytest.mark.parametrize(
    "payload, expected",
    [
        ('{"totalAmount":0,"amount":7}', 7.0),
        ('{"total":9,"amt":-3}', -3.0),
        ('{"amount_paid":50}', 0.0),
        ('{"amount":"0","amt":5}', 0.0),
        ('{"amount":"n/a"}', None),
        ('{"amount":"65000.0"}', 65000.0),
        ('{"amount":false,"amt":[],"total":{}}', 0.0),
        ('{"amount":0.0,"amt":null,"total":2.5}', 2.5),
    ],
)
def test_amount(spark, payload, expected):
    assert resolve(spark, payload).amount == expected


def test_status_reason_and_currency(spark):
    r = resolve(spark, '{"payment_status":"","state":"ok","reason":null,"refund_reason":"damaged"}')
    assert (r.status, r.reason) == ("ok", "damaged")
    r = resolve(spark, '{"payment_state":"SUCCESS"}')
    assert (r.status, r.reason, r.currency) == ("UNKNOWN", "UNKNOWN", None)
    r = resolve(spark, '{"currency":null,"currencyCode":"USD ","ccy":"NGN"}')
    assert r.currency == "USD "


def test_routing_is_case_insensitive_and_may_overlap(spark):
    df = spark.createDataFrame(
        [("ORDER_Payment",), (None,), ("Refund_Issued",)], "event_type string"
    )
    assert rr.routed(df, "order").count() == 1
    assert rr.routed(df, "payment").count() == 1
    assert rr.routed(df, "refund").count() == 1


def test_filters_on_resolved_fields_parse_payloads_once(spark):
    # made up for the test
    rows = [("e1", "payment", None, "v", '{"status": "PAID"}'), ("e2", "payment", None, "v", '{"state": "FAILED"}')]
    log = spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp, vendor string, payload string")
    paid = facts.fact_payments(log).filter("status != 'FAILED'")
    assert [row.event_id for row in paid.collect()] == ["e1"]
    assert paid._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1

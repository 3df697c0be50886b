"""Payment, refund, order and shipment views on a few made-up events, with the results written by hand."""

import datetime as dt

import pytest

from soukflow.operators import commerce, customers

DAY = dt.date(2025, 1, 1)
COLUMNS = "event_id event_type vendor order_id amount currency status method transaction_id reason region line_count email".split()
KINDS = {"amount": "double", "line_count": "int"}
SCHEMA = ", ".join(f"{name} {KINDS.get(name, 'string')}" for name in COLUMNS) + ", event_ts timestamp"


@pytest.fixture(scope="module")
def events(spark):
    def event(event_id, event_type, vendor, order_id, day=0, **values):
        given = {"event_id": event_id, "event_type": event_type, "vendor": vendor, "order_id": order_id, **values}
        return (*(given.get(name) for name in COLUMNS), dt.datetime(2025, 1, 1 + day, 10))

    created, paid, refunded, shipped = "order_created", "payment_succeeded", "refund_issued", "shipment_updated"
    rows = [
        event("c1", created, "a", "O1", amount=10.0, currency="NGN", region="Lagos", email=" Ada@x.io"),
        event("c2", created, "b", "O1", amount=12.0, currency="NGN", region="Lagos", email="ada@X.io"),
        event("c3", created, "a", "O2", amount=5.0, currency="USD", email="bo@x.io", day=1),
        event("c4", created, "a", "O2", amount=5.0, currency="USD", day=1),
        event("c5", created, "a", None, amount=None, currency="NGN", region="Lagos"),
        event("p1", paid, "a", "O1", amount=10.0, currency="NGN", method="card", transaction_id="t1"),
        event("p2", paid, "a", "O2", amount=4.0, currency="NGN", method="card", transaction_id="t1"),
        event("p3", paid, "b", "O1", amount=None, currency="NGN", method=None, transaction_id="t1"),
        event("r1", refunded, "b", "O1", amount=3.0, currency="NGN", reason="late", line_count=2),
        event("r2", refunded, "b", "O1", amount=4.0, currency="NGN", reason="late", line_count=0),
        event("s1", shipped, "a", "O1", status="CREATED"),
        event("s2", shipped, "a", "O1", status="CREATED"),
        event("s3", shipped, "a", "O2", status="DELIVERED"),
        event("s4", shipped, "a", "O3", status="lost"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_payments(events):
    assert _rows(commerce.payment_method_mix(events)) == {("a", "card", "NGN", 2, 14.0), ("b", None, "NGN", 1, None)}
    assert _rows(commerce.duplicate_transaction_ids(events)) == {("a", "t1", 2, 2, 14.0)}


def test_refunds(events):
    assert _rows(commerce.full_vs_partial_refunds(events)) == {("b", "late", "partial", 1, 3.0), ("b", "late", "full", 1, 4.0)}
    assert _rows(commerce.refund_rate_by_vendor(events)) == {("a", 2, 1, 0.5), ("b", 1, 1, 1.0)}


def test_orders(events):
    assert _rows(commerce.order_amount_conflicts(events)) == {("O1", 2, 2, 10.0, 12.0, 2)}
    next_day = DAY + dt.timedelta(days=1)
    assert _rows(commerce.revenue_by_region(events)) == {(DAY, "Lagos", "NGN", 3, 22.0), (next_day, None, "USD", 2, 10.0)}
    mix = _rows(commerce.currency_mix_daily(events))
    assert mix == {
        (DAY, "order_created", "NGN", 3, 22.0),
        (next_day, "order_created", "USD", 2, 10.0),
        (DAY, "payment_succeeded", "NGN", 3, 14.0),
        (DAY, "refund_issued", "NGN", 2, 7.0),
    }


def test_shipment_stages_without_orders_count_zero(events):
    expected = {("a", "CREATED", 1), ("a", "PICKED_UP", 0), ("a", "IN_TRANSIT", 0), ("a", "DELIVERED", 1)}
    assert _rows(commerce.shipment_status_funnel(events)) == expected


def test_customers_are_known_by_their_email(events):
    found = {r.email_key: (r.orders, r.created_events) for r in customers.customer_order_summary(events).collect()}
    assert found == {"ada@x.io": (1, 2), "bo@x.io": (1, 1)}
    month = dt.date(2025, 1, 1)
    assert _rows(customers.customer_monthly_cohorts(events)) == {(month, month, 2)}

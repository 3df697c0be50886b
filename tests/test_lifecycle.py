"""Running values, broken order courses, payments behind shipments and the ledger, against plain walks over made-up events."""

import datetime as dt
import random

import pytest

from soukflow.operators import lifecycle
from soukflow.operators.running import with_running

START = dt.datetime(2025, 1, 1)
STAGES = ["CREATED", "PICKED_UP", "IN_TRANSIT", "DELIVERED"]


def _order(rng):
    """A third of all events belong to one order."""
    return rng.choice(["BUSY", "BUSY", "A", "B", "C", "D", "UNKNOWN", None])


def _time(rng):
    return rng.choice([None] + [START + dt.timedelta(hours=rng.randint(0, 300)) for _ in range(30)])


def test_running_values_cross_ranges(spark):
    rng = random.Random(2)
    rows = [(f"e{i:03d}", rng.choice(["BUSY", "BUSY", "x", "y"]), i % 50, rng.choice([None, 1, -2, 7])) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, k string, at int, v int")
    found = with_running(df, "k", ["at", "id"], largest={"top": "v"}, total={"sum": "v"})
    got = {r.id: (r.top, r["sum"]) for r in found.collect()}
    for key in ("BUSY", "x", "y"):
        seen = []
        for row in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            seen += [row[3]] * (row[3] is not None)
            assert got[row[0]] == ((max(seen), sum(seen)) if seen else (None, None))
    assert len(got) == len(rows)


def test_violations_equal_a_walk_over_each_order(spark):
    rng = random.Random(4)
    kinds = ["order_created", "order_updated", "payment_succeeded", "refund_issued", "shipment_updated", "shipment_updated"]
    rows = []
    for i in range(400):
        kind = rng.choice(kinds)
        status = rng.choice([*STAGES, "lost", None] if kind == "shipment_updated" else ["SUCCESS", "FAILED", None])
        order = rng.choice(["BUSY", "ORD-UNKNOWN-1", None, *(f"O{n}" for n in range(60))])
        rows.append((f"e{i:03d}", order, kind, _time(rng), status))
    df = spark.createDataFrame(rows, "event_id string, order_id string, event_type string, event_ts timestamp, status string")
    got = {(r.event_id, r.violation): r.made_good_at for r in lifecycle.order_lifecycle_violations(df).collect()}

    expected = {}
    usable = [r for r in rows if r[1] and r[3] and not r[1].startswith("ORD-UNKNOWN-")]
    for order in {r[1] for r in usable}:
        events = sorted((r for r in usable if r[1] == order), key=lambda r: (r[3], r[0]))
        for at, (event_id, _, kind, _, status) in enumerate(events):
            needs = {}
            if kind != "order_created":
                needs["not_created"] = lambda e: e[2] == "order_created"
            if kind == "refund_issued":
                needs["refund_unpaid"] = lambda e: e[2] == "payment_succeeded" and e[4] == "SUCCESS"
            if kind == "shipment_updated" and status == "DELIVERED":
                needs["delivery_unshipped"] = lambda e: e[2] == "shipment_updated" and e[4] in STAGES[1:3]
            for name, supplies in needs.items():
                if not any(map(supplies, events[:at])):
                    expected[event_id, name] = next((e[3] for e in events[at + 1 :] if supplies(e)), None)
            if kind == "shipment_updated" and status in STAGES:
                before = [STAGES.index(e[4]) for e in events[:at] if e[2] == kind and e[4] in STAGES]
                if before and max(before) > STAGES.index(status):
                    expected[event_id, "stage_back"] = None
    assert {name for _, name in expected} == {"not_created", "refund_unpaid", "delivery_unshipped", "stage_back"}
    assert got == expected


def test_shipments_find_the_latest_payment_by_then(spark):
    rng = random.Random(6)
    payments = [(f"p{i:03d}", _order(rng), _time(rng), rng.choice(["SUCCESS", " failed", "Pending", None])) for i in range(200)]
    shipments = [(f"s{i:03d}", _order(rng), _time(rng), rng.choice(STAGES)) for i in range(200)]
    schema = "event_id string, order_id string, event_time timestamp, status string"
    found = lifecycle.shipment_last_payment(spark.createDataFrame(shipments, schema), spark.createDataFrame(payments, schema))
    got = {r.event_id: r for r in found.collect()}
    assert len(got) == len(shipments)
    for event_id, order, time, status in shipments:
        by_then = [
            (p[2], p[0])
            for p in payments
            if time and p[2] and p[1] == order and order not in (None, "UNKNOWN") and p[2] <= time
            and (p[3] or "").strip().upper() not in ("FAILED", "PENDING")
        ]
        paid_at, payment_id = max(by_then, default=(None, None))
        hours = (time - paid_at).total_seconds() / 3600 if paid_at else None
        row = got[event_id]
        assert (row.order_id, row.shipped_at, row.status) == (order, time, status)
        assert (row.payment_id, row.paid_at, row.hours_since_payment) == (payment_id, paid_at, hours)


def test_ledger_keeps_a_running_balance(spark):
    rates = spark.createDataFrame([(dt.date(2025, 1, 2), 1500.5)], "rate_date date, usd_ngn double")
    day = [START + dt.timedelta(days=d) for d in range(6)]
    entries = [
        ("e1", "A", day[0], "payment", "SUCCESS", "USD", 1.0),  # no rate yet
        ("e2", "A", day[1], "refund", None, "NGN", 10.005),
        ("e3", "A", day[2], "payment", None, "USD", 2.0),
        ("e4", "A", day[3], "payment", " failed ", "NGN", 5.0),
        ("e5", "A", day[4], "refund", None, "NGN", None),
        ("e6", "UNKNOWN", day[4], "refund", None, "NGN", 1.0),
        ("e7", None, day[4], "refund", None, "NGN", 1.0),
        ("e8", "B", None, "payment", None, "NGN", 1.0),
        ("e9", "B", day[5], "refund", None, "NGN", 0.1),
    ]
    schema = "event_id string, order_id string, event_time timestamp, kind string, status string, currency string, amount double"
    found = lifecycle.order_cash_ledger(spark.createDataFrame(entries, schema), rates).collect()
    got = {r.event_id: (r.seq, r.change_ngn, r.balance_ngn, r.overdrawn) for r in found}
    refunded = -round(10.005, 2)
    assert set(got) == {"e1", "e2", "e3", "e5", "e9"}
    assert got["e1"] == (1, None, 0.0, False)
    assert got["e2"][0] == 2 and got["e2"][2] == pytest.approx(refunded, abs=0.011) and got["e2"][3]
    assert got["e3"] == (3, 3001.0, round(3001.0 + got["e2"][2], 2), False)
    assert got["e5"] == (4, None, got["e3"][2], False)
    assert got["e9"] == (1, -0.1, -0.1, True)

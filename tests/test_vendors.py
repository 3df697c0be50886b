"""Vendor payloads read through aliases.  Aliases, payloads and people are made up for the test."""

import json

from soukflow.operators import fx, vendors

ALIASES = [
    ("order_created", "va", "order_id", "orderRef", None, 1),
    ("order_created", "va", "order_id", "order_ref", None, 2),
    ("order_created", "va", "email", "customer.email", None, 1),
    ("order_created", "va", "amount", "total", None, 1),
    ("order_created", "va", "amount", "sum", None, 2),
    ("order_created", "va", "payload_time", "at", "epoch_seconds", 1),
    ("order_created", "va", "lines", "items", None, 1),
    ("order_created", "va", "line_sku", "sku", None, 1),
    ("order_created", "va", "line_qty", "qty", None, 1),
    ("order_created", "va", "line_qty", "count", None, 2),
    ("order_created", "va", "line_amount", "price", None, 1),
]
FIELDS = ("event_type", "vendor", "field", "json_path", "value_format", "preference")
BOOK = vendors.AliasBook([dict(zip(FIELDS, row, strict=True)) for row in ALIASES])


def events(spark, *payloads, vendor="va"):
    rows = [
        (f"e{n}", "order_created", "2025-01-01T10:00:00Z", vendor, json.dumps(p), "2025-01-01T11:00:00Z")
        for n, p in enumerate(payloads)
    ]
    names = ("event_id", "event_type", "event_time", "vendor", "payload", "ingested_at")
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


BASE = {
    "orderRef": "O1",
    "customer": {"email": "a@example.com"},
    "total": "12.5",
    "at": 1735725600,
    "items": [{"sku": "S1", "qty": 2, "price": 1.5}, {"sku": "S2", "count": 1, "price": None}],
}
DRIFTED = {"order_ref": "O2", "customer": {}, "total": None, "sum": 7, "at": None, "items": None}


def test_base_and_drifted_shapes_give_the_same_fields(spark):
    found = vendors.vendor_payload_normalize(events(spark, BASE, DRIFTED), BOOK).orderBy("event_id").collect()
    assert [(r.order_id, r.email, r.amount, r.drifted) for r in found] == [
        ("O1", "a@example.com", 12.5, True),  # one of its lines uses the renamed quantity
        ("O2", None, 7.0, True),
    ]
    assert [str(r.payload_ts) for r in found] == ["2025-01-01 10:00:00", "None"]
    assert vendors.vendor_payload_normalize(events(spark, BASE, vendor="other"), BOOK).count() == 0


def test_lines_become_rows(spark):
    found = vendors.order_line_items(events(spark, BASE, DRIFTED), BOOK).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == [
        ("e0", "O1", "order", 0, "S1", 2, 1.5),
        ("e0", "O1", "order", 1, "S2", 1, None),
    ]


def test_refund_difference_uses_both_days(spark):
    rates = spark.sql("SELECT date'2025-01-01' rate_date, 1000D usd_ngn UNION ALL SELECT date'2025-01-03', 1100D")
    money = "id string, order_id string, event_date string, currency string, amount double"
    rows = [("r1", "O1", "2025-01-05", "USD", 2.0), ("r2", "O1", None, "USD", 2.0), ("r3", "O1", "2025-01-05", "NGN", 2.0)]
    refunds = spark.createDataFrame([*rows, ("r4", "O2", "2025-01-05", "USD", 2.0)], money)
    orders = spark.createDataFrame([("O1", "O1", "2025-01-02", "USD", 9.0), ("O2", "O2", "2025-01-02", "NGN", 9.0)], money)
    refunds, orders = (df.withColumn("event_date", df.event_date.cast("date")) for df in (refunds, orders))
    found = fx.refund_fx_difference(refunds, orders, rates).orderBy("event_id").collect()
    assert [(r.event_id, r.order_rate, r.refund_rate, r.difference_ngn) for r in found] == [
        ("r1", 1000.0, 1100.0, 200.0),
        ("r2", 1000.0, None, None),
    ]

"""Legacy export records: content ids, feed precedence and the time fallback.

The records are made up for the test.
"""

import hashlib
import json

from soukflow.operators import legacy


def records(spark, rows):
    return spark.createDataFrame(rows, "dump_file string, position bigint, record string")


def test_ids_ignore_key_order_and_spacing(spark):
    df = records(
        spark,
        [
            ("bootstrap/orders_2023_0000.json", 0, '{"a": 1, "b": "é", "c": 65000.0}'),
            ("bootstrap/orders_2023_0001.json", 3, '{ "c":65000.0,"b":"\\u00e9",  "a":1 }'),
        ],
    )
    out = legacy.legacy_export_ingest(df).collect()
    assert len(out) == 1
    canon = json.dumps({"a": 1, "b": "é", "c": 65000.0}, sort_keys=True)
    assert out[0].payload == canon == '{"a": 1, "b": "\\u00e9", "c": 65000.0}'
    assert out[0].event_id == hashlib.sha256(canon.encode()).hexdigest()


def test_last_feed_names_the_type_and_time_falls_back(spark):
    rec = '{"order": "O1", "refundedAt": "2023-03-01T10:05:07", "refundAmount": 5}'
    df = records(
        spark,
        [
            ("bootstrap/refunds_2023_0000.json", 0, rec),
            ("bootstrap/payments_2023_0099.json", 4, rec),
            ("bootstrap/shipments_2023_0000.json", 0, '{"order": {"id": "O1"}, "carrier": "X"}'),
            ("bootstrap/payments_2023_0000.json", 0, '{"created_at": "", "paidAt": "2023/03/01 10:05:07"}'),
        ],
    )
    rows = {r.event_type: r for r in legacy.legacy_export_ingest(df, "2024-02-15T00:00:00+00:00").collect()}
    assert rows["historical_refund"].event_time == "2023-03-01T10:05:07"
    assert rows["historical_shipment"].event_time == "2024-02-15T00:00:00+00:00"
    assert rows["historical_payment"].event_time == "2023/03/01 10:05:07"
    dups = legacy.legacy_cross_feed_duplicates(df).collect()
    assert len(dups) == 1 and dups[0].feeds == ["payments", "refunds"] and dups[0].files == 2

"""Stored facts read back as they were written."""

import datetime as dt

from soukflow.operators import facts
from soukflow.sinks import catalog, warehouse

SCHEMA = "event_id string, order_id string, event_time timestamp, amount double, reason string, vendor string"


def test_fact_is_replaced_whole(spark, tmp_path):
    rows = [("e1", "o1", dt.datetime(2025, 1, 1, 5), 2.5, None, "vendor_a"), ("e2", None, None, None, "late", None)]
    for expected in (rows, rows[:1], []):
        warehouse.write_fact(spark.createDataFrame(expected, SCHEMA), str(tmp_path), "fact_refunds")
        stored = warehouse.read_fact(spark, str(tmp_path), "fact_refunds", facts.FACT_REFUNDS_COLUMNS)
        assert sorted(map(tuple, stored.collect())) == expected


def test_declared_facts_hold_descriptions_and_load_without_rows(spark, tmp_path):
    rows = [("e1", "o1", dt.datetime(2025, 1, 1, 5), 2.5, None, "vendor_a"), ("e2", None, None, None, "late", None)]
    for expected in (rows, rows[:1], []):
        catalog.create_facts(spark, "declared_facts", str(tmp_path))
        catalog.load_fact(spark.createDataFrame(expected, SCHEMA), "declared_facts", "fact_refunds")
        stored = spark.table("declared_facts.fact_refunds").drop(catalog.PARTITION)
        assert sorted(map(tuple, stored.collect())) == expected
        listed = [tuple(r)[1:] for r in catalog.data_dictionary(spark, "declared_facts").collect() if r[0] == "fact_refunds"]
        nulls = [sum(row[i] is None for row in expected) for i in range(6)]
        assert listed == [
            (1, "event_id", "string", "Deterministic hash of the raw payload", len(expected), nulls[0]),
            (2, "order_id", "string", "Foreign key to fact_orders", len(expected), nulls[1]),
            (3, "event_time", "timestamp", "Time of refund", len(expected), nulls[2]),
            (4, "amount", "double", "Amount refunded", len(expected), nulls[3]),
            (5, "reason", "string", "Standardized refund reason", len(expected), nulls[4]),
            (6, "vendor", "string", "Source system", len(expected), nulls[5]),
        ]

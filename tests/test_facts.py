"""Facts and reports on hand-made raw-log rows."""

from soukflow.operators import facts, order_state
from soukflow.operators.raw_log import RAW_LOG_COLUMNS, with_parsed_times


def raw_log(spark, rows):
    df = spark.createDataFrame(
        [(eid, et, t, v, p, "2025-01-03T00:00:00Z", "live") for eid, et, t, v, p in rows],
        "event_id string, event_type string, event_time string, vendor string, payload string, "
        "ingested_at string, source string",
    )
    return with_parsed_times(df).select(*RAW_LOG_COLUMNS)


def test_update_zeroes_fact_order_but_not_state(spark):
    log = raw_log(
        spark,
        [
            ("e1", "order_created", "2025-01-01T10:00:00Z", "vendor_a", '{"orderRef": "A", "total": 100}'),
            ("e2", "order_updated", "2025-01-02T10:00:00Z", "vendor_b", '{"order_id": "A", "change": "x"}'),
            ("e3", "order_created", "2025/01/01 09:00:00", "vendor_c", '{"order_id": "B", "amount": 5}'),
            ("e4", "order_created", "2025-01-01T09:00:00Z", "vendor_c", '{"order_id": "B", "amount": 6}'),
        ],
    )
    fo = {r.order_id: r for r in facts.fact_orders(log).collect()}
    assert (fo["A"].amount, fo["A"].vendor) == (0.0, "vendor_b")
    assert fo["B"].amount == 6.0
    st = {r.order_id: r for r in order_state.order_current_state(log).collect()}
    assert (st["A"].amount, st["A"].vendor, st["A"].updates) == (100.0, "vendor_a", 1)


def test_quality_report_on_empty_tables_and_orphans(spark):
    empty = raw_log(spark, [])
    rows = facts.quality_report(facts.fact_orders(empty), facts.fact_payments(empty), facts.fact_refunds(empty))
    assert sorted(r.value for r in rows.collect()) == [0, 0, 0, 0]
    log = raw_log(
        spark,
        [
            ("o1", "order_created", "2025-01-01T10:00:00Z", "v", "{}"),
            ("o2", "order_created", "2025-01-01T10:00:00Z", "v", '{"order_id": null}'),
            ("p1", "payment_succeeded", "2025-01-01T10:00:00Z", "v", "{}"),
            ("p2", "payment_succeeded", "2025-01-01T10:00:00Z", "v", '{"order_id": null}'),
            ("p3", "payment_succeeded", "2025-01-01T10:00:00Z", "v", '{"order_id": "unknown"}'),
        ],
    )
    orphans = facts.orphan_payments(facts.fact_payments(log), facts.fact_orders(log))
    assert sorted(r.event_id for r in orphans.collect()) == ["p2", "p3"]


def test_rollup_counts_distinct_ids_and_sums_null_ids(spark):
    log = raw_log(
        spark,
        [
            ("e1", "order_created", "2025-01-01T10:00:00Z", "v", '{"order_id": "A", "amount": 10}'),
            ("e2", "order_created", "2025-01-01T11:00:00Z", "v", '{"order_id": null, "amount": 5}'),
        ],
    )
    row = facts.daily_revenue_report(facts.fact_orders(log)).collect()
    assert [(r.total_orders, r.gross_revenue) for r in row] == [(1, 15.0)]


def test_one_pass_report_equals_fact_based_report(spark, tables_dir):
    from soukflow.plans import core

    log = core.raw_event_log(spark, tables_dir)
    one_pass = {r.metric: r.value for r in facts.quality_report_from_log(log).collect()}
    by_facts = {
        r.metric: r.value
        for r in facts.quality_report(facts.fact_orders(log), facts.fact_payments(log), facts.fact_refunds(log)).collect()
    }
    assert one_pass == by_facts
    assert list(one_pass) == list(facts.QUALITY_METRICS)

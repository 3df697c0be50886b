"""After every merged batch, state, facts and revenue equal a full rebuild.  The events are made up for the test."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from soukflow.operators import facts, order_state, refresh, state_merge
from soukflow.sinks import raw_log_store

BUILDERS = {
    "fact_orders": facts.fact_orders,
    "fact_payments": facts.fact_payments,
    "fact_refunds": facts.fact_refunds,
    "fact_shipments": facts.fact_shipments,
}


def event(event_id, kind, order_id, day, amount=10, arrived=9):
    return json.dumps(
        {
            "event_id": event_id * 12,
            "event_type": kind,
            "event_time": f"2025-01-{day:02}T08:00:00Z",
            "vendor": "vendor_a",
            "payload": {"order_id": order_id, "amount": amount, "status": "SUCCESS", "reason": "late"},
            "ingested_at": f"2025-01-{arrived:02}T09:00:00Z",
        }
    )


FIRST = [
    event("a", "order_created", "ORD-1", 1),
    event("b", "order_created", "ORD-2", 2, 20),
    event("c", "payment_succeeded", "ORD-1", 3),
    event("d", "order_created", None, 4),
]
BATCHES = {
    "one": FIRST,
    # an event delivered again names another order and another day, so the first day becomes empty
    "two": [event("a", "order_created", "ORD-3", 5, arrived=10), event("e", "shipment_updated", "ORD-2", 2)],
    # an update moves the second order; a payment turns out to be a refund
    "three": [event("f", "order_updated", "ORD-2", 6, 0), event("c", "refund_issued", "ORD-1", 3, arrived=11)],
    # arrives last but was created first, and has no effect on the latest event
    "four": [event("g", "order_created", "ORD-2", 1, 99), event("h", "order_created", None, 7)],
}


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(root, table):
    return {path: path.stat().st_mtime_ns for path in Path(root, table, "files").rglob("*.parquet")}


def test_merges_equal_full_rebuilds(spark, lines_df, tmp_path):
    where, root = refresh.Locations.under(str(tmp_path / "log")), str(tmp_path / "tables")
    deliveries = state_merge.Deliveries(spark, str(tmp_path / "deliveries"))
    for batch in [*BATCHES, "one"]:
        raw_log_store.upsert_live_batch(lines_df(*BATCHES[batch]), where.store, batch)
        deliveries.resolve(where.store, batch)
        state_merge.merge_order_state(deliveries, batch, str(tmp_path / "state"), with_daily=True)
        before = _files(root, "fact_orders")
        rewritten = state_merge.merge_facts(deliveries, batch, root)

        log = refresh.stored_raw_log(spark, where)
        state = order_state.order_state_with_flag(log)
        stored = state_merge.order_state_table(str(tmp_path / "state")).read(spark)
        assert _rows(stored.select(*order_state.ORDER_STATE_COLUMNS)) == _rows(order_state.order_current_state(log))
        daily = order_state.daily_revenue_corrected(state).collect()
        assert state_merge.read_daily(spark, str(tmp_path / "state")).collect() == daily
        for name, build in BUILDERS.items():
            fact = state_merge.fact_table(root, name).read(spark)
            assert _rows(fact.drop("event_date")) == _rows(build(log)), (batch, name)
            assert fact.filter(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).count() == 0
        assert state_merge.read_daily(spark, root).collect() == facts.daily_revenue_report(facts.fact_orders(log)).collect()

        days = {None if day is None else day.day for day in rewritten["fact_orders"]}
        if batch == "two":
            assert days == {1, 2, 5} and not list(Path(root, "fact_orders", "files").glob("version=1/event_date=2025-01-01"))
        assert before.items() <= _files(root, "fact_orders").items()


def test_deliveries_are_found_again_after_a_restart(spark, lines_df, tmp_path):
    where = refresh.Locations.under(str(tmp_path / "log"))
    path = str(tmp_path / "deliveries")
    assert state_merge.Deliveries.stored(spark, path).merged == []
    raw_log_store.upsert_live_batch(lines_df(*FIRST), where.store, "one")
    state_merge.Deliveries(spark, path).resolve(where.store, "one")
    assert state_merge.Deliveries.stored(spark, path).merged == ["one"]


def test_only_repeated_events_keep_their_payloads_beside_the_log(spark, lines_df, tmp_path):
    where, path = refresh.Locations.under(str(tmp_path / "log")), str(tmp_path / "deliveries")
    for batch in ("one", "two"):
        raw_log_store.upsert_live_batch(lines_df(*BATCHES[batch]), where.store, batch)
        state_merge.Deliveries(spark, path).resolve(where.store, batch)
    stored, repeated = spark.read.parquet(path), spark.read.parquet(f"{path}-repeated")
    assert "payload" not in stored.columns and stored.count() == 6
    assert sorted((row.event_id, "ORD" in row.payload) for row in repeated.collect()) == [("a" * 12, True)] * 2


def test_batches_merged_together_equal_a_full_rebuild(spark, lines_df, tmp_path):
    where, root = refresh.Locations.under(str(tmp_path / "log")), str(tmp_path / "tables")
    for batch, events in BATCHES.items():
        raw_log_store.upsert_live_batch(lines_df(*events), where.store, batch)
    deliveries = state_merge.Deliveries(spark, str(tmp_path / "deliveries"))
    deliveries.resolve(where.store, *BATCHES)
    rewritten = state_merge.merge_facts_of(deliveries, [*BATCHES, "one"], root)
    state_merge.merge_order_states(deliveries, [*BATCHES, "one"], root)

    log = refresh.stored_raw_log(spark, where)
    assert {day.day for day in rewritten[1]["fact_orders"]} == {1, 2, 5}
    for name, build in BUILDERS.items():
        assert _rows(state_merge.fact_table(root, name).read(spark).drop("event_date")) == _rows(build(log)), name
    assert state_merge.read_daily(spark, root).collect() == facts.daily_revenue_report(facts.fact_orders(log)).collect()
    stored = state_merge.order_state_table(root).read(spark).select(*order_state.ORDER_STATE_COLUMNS)
    assert _rows(stored) == _rows(order_state.order_current_state(log))


def test_few_repeated_events_are_broadcast(spark, monkeypatch):
    stored = spark.createDataFrame([("e1", "a"), ("e1", "b"), ("e2", "a")], "event_id string, payload string")  # made up
    for few, joined in ((state_merge.FEW_REPEATED, "BroadcastHashJoin"), (0, "SortMergeJoin")):
        monkeypatch.setattr(state_merge, "FEW_REPEATED", few)
        found = state_merge.of_repeated_events(stored)
        assert sorted(row.payload for row in found.collect()) == ["a", "b"]
        assert joined in found._jdf.queryExecution().sparkPlan().toString()

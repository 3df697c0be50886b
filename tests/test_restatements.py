"""The history of restatements leads to the daily revenue as of every load day."""

from pyspark.sql import functions as F

from soukflow.operators import live_events, order_state, raw_log, restatements
from soukflow.plans import core


def test_history_equals_the_table_of_each_load_day(spark, tables_dir):
    lines, legacy = core.lines(spark, tables_dir), core.legacy_export_ingest(spark, tables_dir)
    history = restatements.daily_revenue_restatements(lines, legacy).collect()
    assert len(history) == len({(r.as_of_day, r.order_date, r.vendor) for r in history})
    day = live_events.source_file_day(F.col("source_file"))
    days = sorted(r.day for r in lines.select(day.alias("day")).distinct().collect())
    for as_of in (days[0], days[1], days[len(days) // 2], days[-1]):
        landed = live_events.live_feed_ingest(lines.filter(day <= F.lit(as_of)))
        state = order_state.order_state_with_flag(raw_log.raw_event_log(legacy, landed))
        expected = {
            (r.order_date, r.vendor): (r.total_orders, None if r.gross_revenue is None else round(r.gross_revenue, 2))
            for r in order_state.daily_revenue_corrected(state).collect()
        }
        table = {}
        for r in sorted((r for r in history if r.as_of_day <= as_of), key=lambda r: r.as_of_day):
            table[r.order_date, r.vendor] = (r.total_orders, r.gross_revenue)
        assert {group: row for group, row in table.items() if row[0]} == expected


def test_replaced_event_moves_its_order(spark):
    """The events are made up for the test: a redelivery names another order and another vendor."""

    def line(day, event_id, order, amount, vendor="v", hour=10):
        text = (
            f'{{"event_id": "{event_id}", "event_type": "order_created", "event_time": "2025-01-01T0{amount % 10}:00:00Z",'
            f' "vendor": "{vendor}", "payload": {{"order_id": "{order}", "amount": {amount}}},'
            f' "ingested_at": "2025-01-{day:02}T{hour}:00:00Z"}}'
        )
        return f"live_events/2025-01-{day:02}/collector-00.jsonl", hour, text

    lines = spark.createDataFrame(
        [line(1, "e1", "A", 10), line(1, "e2", "B", 5), line(2, "e1", "B", 7, "w"), line(3, "e1", "B", 7, "w", 9)],
        "source_file string, line_no bigint, line string",
    )
    legacy = spark.createDataFrame(
        [], "event_id string, event_type string, event_time string, vendor string, payload string, ingested_at string"
    )
    found = restatements.daily_revenue_restatements(lines, legacy).collect()
    assert sorted((str(r.as_of_day), r.vendor, r.total_orders, r.gross_revenue) for r in found) == [
        ("2025-01-01", "v", 2, 15.0),
        ("2025-01-02", "v", 0, None),
        ("2025-01-02", "w", 1, 7.0),
    ]

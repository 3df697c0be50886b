"""The live stream ends with the log of a single load.  The events are made up for the test."""

import json

from soukflow.operators import live_events, refresh
from soukflow.sinks import raw_log_store
from soukflow.sources import landing
from soukflow.streaming.live_stream import start_live_stream


def test_stream_equals_batch_after_restart_late_file_and_redelivery(spark, tmp_path):
    root = tmp_path / "landing"

    def arrive(day, *events):
        folder = root / f"2025-01-{day:02}"
        folder.mkdir(parents=True)
        lines = [
            json.dumps({"event_id": e, "event_type": "order_created", "payload": {"n": n}, "ingested_at": f"2025-01-{day:02}T01:00:00Z"})
            for e, n in events
        ]
        (folder / "collector-00.jsonl").write_text("\n".join(["{cut", *lines]) + "\n")

    where = refresh.Locations.under(str(tmp_path / "state"))
    for wave in ([(2, ("a", 1), ("b", 1))], [(3, ("a", 2), ("c", 1))], [(1, ("a", 0), ("d", 1))]):
        for arrival in wave:
            arrive(*arrival)
        start_live_stream(spark, str(root), where, str(tmp_path / "checkpoint")).awaitTermination()
    lines = landing.read_landing_lines(spark, str(root))
    columns = [*live_events.ENVELOPE_COLUMNS, "deliveries"]
    streamed = raw_log_store.read_raw_log(spark, where.store).select(columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, live_events.live_feed_ingest(lines).select(columns).collect()))
    bad = raw_log_store.read_quarantine(spark, where.quarantine).collect()
    assert sorted((r.source_file, r.line_no) for r in bad) == [(f"2025-01-0{d}/collector-00.jsonl", 1) for d in (1, 2, 3)]

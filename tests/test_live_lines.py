"""Landing live lines: validation reasons, exact payload text and keep-latest dedup.

Every envelope below is made up for the test.
"""

import json

from soukflow.operators import live_events


def env(event_id="e1", payload='{"a": 1}', ingested_at="2025-01-01T10:00:00Z", **extra):
    fields = {"event_id": event_id, "event_type": "order_created", "event_time": "2025-01-01T09:00:00Z",
              "vendor": "vendor_a"}
    fields.update(extra)
    head = ", ".join(f'"{k}": {json.dumps(v)}' for k, v in fields.items())
    return "{" + head + f', "payload": {payload}, "ingested_at": {json.dumps(ingested_at)}' + "}"


def reasons(df):
    return {r.line_no: r.reason for r in live_events.quarantine(df).collect()}


def test_each_bad_line_gets_its_first_reason(lines_df):
    df = lines_df(
        "   ",
        env()[:-10],
        env() + " trailing",
        env(payload='{"x": 1, "x": 2}'),
        '{"event_id": null, "payload": {}}',
        '{"event_id": 7, "payload": {}}',
        '{"event_id": "", "payload": {}}',
        '{"payload": {}}',
        env(payload="null"),
        env(payload='"a string"'),
        '{"event_id": "e9"}',
        "[1, 2]",
        env(),
        env()[:-1] + ']',
    )
    assert reasons(df) == {
        2: "malformed",
        3: "malformed",
        4: "duplicate_key",
        5: "no_event_id",
        6: "no_event_id",
        7: "no_event_id",
        8: "no_event_id",
        9: "bad_payload",
        10: "bad_payload",
        11: "bad_payload",
        12: "malformed",
        14: "malformed",
    }


def test_malformed_comes_before_duplicate_key(lines_df):
    df = lines_df('{"event_id": "a", "event_id": "b", "payload": {"q": ')
    assert reasons(df) == {1: "malformed"}


def test_payload_text_is_kept_exactly(lines_df):
    payload = '{"b":  1, "a": "caf\\u00e9 é", "n": {"k": [1, {"z": "}"}]}, "q": 65000.0}'
    rows = live_events.live_feed_ingest(lines_df(env(payload=payload))).collect()
    assert rows[0].payload == payload


def test_latest_delivery_wins_and_is_counted(lines_df):
    df = lines_df(
        env(ingested_at="2025-01-01T10:00:00Z", payload='{"v": 1}'),
        env(ingested_at="2025-01-01T11:30:00Z", payload='{"v": 2}'),
        env(ingested_at="2025-01-01T11:30:00Z", payload='{"v": 0}'),
        env(event_id="e2"),
        env(event_id="e2"),
        "",
    )
    rows = {r.event_id: r for r in live_events.live_feed_ingest(df).collect()}
    assert rows["e1"].ingested_at == "2025-01-01T11:30:00Z"
    assert rows["e1"].payload == '{"v": 2}'
    assert rows["e1"].deliveries == 3
    assert rows["e2"].deliveries == 2


def test_non_string_envelope_fields_read_as_null(lines_df):
    line = '{"event_id": "e1", "event_type": 5, "vendor": null, "payload": {}, "ingested_at": "x"}'
    row = live_events.live_feed_ingest(lines_df(line)).collect()[0]
    assert row.event_type is None and row.vendor is None and row.event_time is None
    assert row.ingested_at == "x"


def test_unparseable_ingestion_time_loses_to_a_readable_one(lines_df):
    df = lines_df(env(ingested_at="garbage", payload='{"v": 9}'), env(ingested_at="2025-01-01T00:00:00+00:00"))
    row = live_events.live_feed_ingest(df).collect()[0]
    assert row.ingested_at == "2025-01-01T00:00:00+00:00"


def test_deeply_nested_payload_keeps_its_exact_text(lines_df):
    payload = '{ "z" :1, "note": "} \\" payload", "a": ' + '{"b":[' * 12 + '"payload" ' + "]}" * 12 + ',  "é":2.50 }'
    row = live_events.live_feed_ingest(lines_df(env(payload=payload, note='"payload"'))).collect()[0]
    assert row.payload == payload


def test_payloads_are_cut_out_once_and_shuffled_once(lines_df):
    latest = live_events.live_feed_ingest(lines_df(env()))
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(line") == 1
    assert "max_by(" not in plan


def test_quarantine_does_not_cut_out_payloads(lines_df):
    bad = live_events.quarantine(lines_df(env(), env(payload="[1]"), env(payload="{}")))
    assert [row.reason for row in bad.collect()] == ["bad_payload"]
    assert "regexp_extract(line" not in bad._jdf.queryExecution().optimizedPlan().toString()

"""Jobs parse the live lines once, however many of their steps need them."""

import pytest

from soukflow.operators import live_events
from soukflow.plans import money, orders
from soukflow.sinks import raw_log_store


@pytest.fixture
def passes(monkeypatch):
    """A list with an entry for each time that lines are classified."""
    made, classify = [], live_events.classify_lines
    monkeypatch.setattr(live_events, "classify_lines", lambda lines: made.append(1) or classify(lines))
    return made


def test_ledger_lands_once(spark, tables_dir, passes):
    orders.order_cash_ledger(spark, tables_dir)
    assert len(passes) == 1


def test_propensity_lands_once(spark, tables_dir, passes):
    money.refund_propensity_model(spark, tables_dir)
    assert len(passes) == 1


def test_log_and_quarantine_share_a_pass(spark, lines_df, tmp_path, passes):
    store, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    lines = lines_df('{"event_id": "e1", "payload": {}}', "broken")  # made up for the test
    raw_log_store.upsert_live_batches(lines, store, lines["source_file"].substr(13, 10), quarantine)
    assert [row.event_id for row in raw_log_store.read_store(spark, store).collect()] == ["e1"]
    assert [row.line for row in raw_log_store.read_quarantine(spark, quarantine).collect()] == ["broken"]
    assert len(passes) == 1

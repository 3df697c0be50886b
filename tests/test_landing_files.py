"""Landed files are read whole and every line of them is accounted for.  The events are made up for the test."""

import json
from soukflow.plans import core
from soukflow.sources import landing, tables


def event(event_id, event_type="order_created", ingested="2025-01-01T10:00:00Z"):
    return json.dumps({"event_id": event_id, "event_type": event_type, "payload": {}, "ingested_at": ingested})


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_landed_lines_add_up_to_the_raw_log(spark, tables_dir):
    files = core.landing_file_reconciliation(spark, tables_dir).collect()
    assert sum(r.landed for r in files) == core.raw_event_log(spark, tables_dir).count()
    assert sum(r.quarantined for r in files if r.source == "live") == core.live_line_quarantine(spark, tables_dir).count()


def test_lines_keep_their_numbers_where_a_file_is_read_in_blocks(spark, tmp_path):
    expected = [f"{n} " + "x" * (n % 50) for n in range(1, 2001)]
    write(tmp_path / "2025-01-01" / "big.jsonl", "\n".join(expected) + "\n")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        found = landing.read_landing_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert [(r.line_no, r.line) for r in found] == list(enumerate(expected, 1))


def test_rates_are_read_from_csv(spark, tmp_path):
    write(tmp_path / "rates.csv", "date,USDNGN\n2023-01-02,861\n2023-01-01,860.5\n")
    rows = tables.read_fx_rates_csv(spark, str(tmp_path / "rates.csv")).orderBy("rate_date").collect()
    assert [(str(r.rate_date), r.usd_ngn) for r in rows] == [("2023-01-01", 860.5), ("2023-01-02", 861.0)]


def test_numbering_leaves_lines_where_they_were_read(spark, tmp_path):
    (tmp_path / "day.jsonl").write_text("a\nb\n")
    lines = landing.read_landing_lines(spark, str(tmp_path))
    assert [(row.line_no, row.line) for row in lines.collect()] == [(1, "a"), (2, "b")]
    assert "SortMergeJoin" not in lines._jdf.queryExecution().sparkPlan().toString()

"""The deduplicated raw event log: legacy and live events under one key space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.functions.times import parse_event_time

RAW_LOG_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "vendor",
    "payload",
    "ingested_at",
    "source",
    "event_ts",
    "ingested_ts",
)


def with_parsed_times(events: DataFrame) -> DataFrame:
    return events.withColumn("event_ts", parse_event_time(F.col("event_time"))).withColumn(
        "ingested_ts", parse_event_time(F.col("ingested_at"))
    )


def raw_event_log(legacy_events: DataFrame, live_events: DataFrame) -> DataFrame:
    """Union of landed legacy and live events with their parsed times.

    Legacy ids are 64 hex digits and live ids 12, so the two never meet and a
    plain union keeps one row per id without another shuffle.
    """
    base = ("event_id", "event_type", "event_time", "vendor", "payload", "ingested_at")
    legacy = legacy_events.select(*base).withColumn("source", F.lit("legacy"))
    live = live_events.select(*base).withColumn("source", F.lit("live"))
    return with_parsed_times(legacy.unionByName(live)).select(*RAW_LOG_COLUMNS)

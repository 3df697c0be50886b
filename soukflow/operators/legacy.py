"""Wrapping legacy JSON-array export records as events.

Each export element becomes an event whose id is derived from its content,
so the same record exported twice, in one file or across feeds, lands once.
The feed is the export file's word before ``_2023``.  When one id occurs in
several feeds, the last of orders, payments, shipments, refunds names its
type, as the exports are loaded in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.functions.canonical import canonical_json, content_id
from soukflow.functions.json_values import as_text, first_truthy
from soukflow.operators.live_events import rows_where

# Feeds in load order; a later feed's type wins for a shared id.
FEED_ORDER = ("orders", "payments", "shipments", "refunds")
# Payload keys probed, in order, for a legacy event's time.
TIME_KEYS = ("created_at", "paid_at", "paidAt", "refundedAt")
LEGACY_VENDOR = "historical_legacy"
DEFAULT_INGESTED_AT = "2024-02-15T00:00:00+00:00"


def feed_of(dump_file: Column) -> Column:
    """``bootstrap/orders_2023_0000.json`` -> ``orders``."""
    return F.regexp_extract(dump_file, r"([^/]*)_2023[^/]*$", 1)


def feed_rank(feed: Column) -> Column:
    expr = F.lit(None).cast("int")
    for rank, name in reversed(list(enumerate(FEED_ORDER))):
        expr = F.when(feed == name, F.lit(rank)).otherwise(expr)
    return expr


def singular(feed: Column) -> Column:
    return F.regexp_replace(feed, "s$", "")


def identified_records(records: DataFrame) -> DataFrame:
    """Each export row with its feed, canonical text and content id."""
    canon = canonical_json(F.col("record"))
    return (
        records.select("dump_file", "position", "record", feed_of(F.col("dump_file")).alias("feed"))
        .withColumn("payload", canon)
        .withColumn("event_id", content_id(F.col("payload")))
    )


def legacy_time(payload: Column, ingested_at: Column) -> Column:
    """The first truthy of the probed time keys, as text; else the ingestion time."""
    doc = F.try_parse_json(payload)
    return F.coalesce(as_text(first_truthy(doc, TIME_KEYS)), ingested_at)


def legacy_export_ingest(records: DataFrame, ingested_at: str = DEFAULT_INGESTED_AT) -> DataFrame:
    """One event per distinct content id, in the raw-log envelope shape."""
    identified = identified_records(records).withColumn("_ok", F.col("event_id").isNotNull())
    ids = rows_where(identified, "_ok")
    per_id = ids.groupBy("event_id").agg(
        F.max(F.struct(feed_rank(F.col("feed")).alias("rank"), F.col("feed"))).alias("last_feed"),
        F.first("payload").alias("payload"),
    )
    stamp = F.lit(ingested_at)
    return per_id.select(
        "event_id",
        F.concat(F.lit("historical_"), singular(F.col("last_feed.feed"))).alias("event_type"),
        legacy_time(F.col("payload"), stamp).alias("event_time"),
        F.lit(LEGACY_VENDOR).alias("vendor"),
        "payload",
        stamp.alias("ingested_at"),
    )


def legacy_cross_feed_duplicates(records: DataFrame) -> DataFrame:
    """Content ids carried by more than one export row, with where the copies sit.

    Records that are not readable JSON have no id and are no copies of each other.
    """
    ids = rows_where(identified_records(records).withColumn("_ok", F.col("event_id").isNotNull()), "_ok")
    return (
        ids.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("dump_file").alias("files"),
            F.array_sort(F.collect_set("feed")).alias("feeds"),
            F.countDistinct("record").alias("distinct_texts"),
        )
        .filter(F.col("copies") > 1)
    )


def legacy_time_fallback_audit(legacy_events: DataFrame) -> DataFrame:
    """Per legacy event type: how many events fell back to the ingestion time."""
    doc = F.try_parse_json(F.col("payload"))
    fallback = first_truthy(doc, TIME_KEYS).isNull()
    slash = F.col("event_time").rlike(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$")
    iso = (F.col("event_time") != F.col("ingested_at")) & F.col("event_time").rlike(
        r"^\d{4}-\d{2}-\d{2}T"
    )
    return legacy_events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(fallback).alias("fallback"),
        F.count_if(slash).alias("slash_form"),
        F.count_if(iso).alias("iso_form"),
    )

"""Suggests which known payload key a vendor's new key replaces.

A renamed key comes in where the old one is gone, so the two never share an
event.  Events are first counted by the keys they have; the keys are compared
on these few combinations, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.operators import vendors

SHAPE = ("vendor", "event_type")
NUMBER = "number"


def _kind(value: Column) -> Column:
    """STRING, BOOLEAN, OBJECT, ARRAY or ``number``; NULL for JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name != "VOID", F.when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), name).otherwise(NUMBER))


def key_combinations(live_events: DataFrame, book: vendors.AliasBook) -> DataFrame:
    """Per shape and set of top-level payload keys with their kinds: the number of ``events``."""
    entries = F.map_entries(F.from_json("payload", "map<string, variant>"))
    keys = F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("key"), _kind(e["value"]).alias("kind"))))
    known = [vendors.top_level_keys(book, preference).alias(name) for preference, name in ((1, "expected"), (2, "renamed"))]
    shaped = vendors.shaped_events(live_events, book).select(*SHAPE, *known, keys.alias("entries"))
    return shaped.groupBy(*SHAPE, "expected", "renamed", "entries").agg(F.count(F.lit(1)).alias("events"))


def payload_rename_candidates(combinations: DataFrame) -> DataFrame:
    """For each unexpected key, the expected one of a common kind that it stands in for most often.

    ``overlap`` is the share of events with the new key alone among those that
    have the new key or lack the expected one.
    """
    names = F.transform("entries", lambda e: e["key"])
    per_set = combinations.withColumn("names", names)
    totals = per_set.groupBy(*SHAPE).agg(F.sum("events").alias("total"))
    keys = (
        per_set.select(*SHAPE, "expected", "renamed", "events", F.explode("entries").alias("entry"))
        .groupBy(*SHAPE, F.col("entry.key").alias("key"))
        .agg(
            F.sum("events").alias("events"),
            F.collect_set("entry.kind").alias("kinds"),
            F.max(F.array_contains("expected", F.col("entry.key"))).alias("is_expected"),
            F.max(F.array_contains("renamed", F.col("entry.key"))).alias("is_known"),
        )
    )
    new = keys.filter(~F.col("is_expected")).select(
        *SHAPE, F.col("key").alias("new_key"), "events", F.col("kinds").alias("new_kinds"), "is_known"
    )
    # an expected key that no event has is a candidate too
    expected = (
        per_set.select(*SHAPE, F.explode("expected").alias("key"))
        .distinct()
        .join(keys.select(*SHAPE, "key", F.col("events").alias("with_old"), "kinds"), [*SHAPE, "key"], "left")
        .select(*SHAPE, F.col("key").alias("old_key"), F.coalesce("with_old", F.lit(0)).alias("with_old"), "kinds")
    )
    together = (
        per_set.select(
            *SHAPE, "events", F.explode(F.array_except("names", "expected")).alias("new_key"), "names", "expected"
        )
        .select(*SHAPE, "events", "new_key", F.explode(F.array_intersect("names", "expected")).alias("old_key"))
        .groupBy(*SHAPE, "new_key", "old_key")
        .agg(F.sum("events").alias("both"))
    )
    no_kinds = F.array().cast("array<string>")
    old_kinds = F.coalesce("kinds", no_kinds)
    fits = F.arrays_overlap("new_kinds", old_kinds) | (F.size("new_kinds") == 0) | (F.size(old_kinds) == 0)
    alone = F.col("events") - F.coalesce("both", F.lit(0))
    pairs = (
        new.join(expected, [*SHAPE])
        .join(totals, [*SHAPE])
        .join(together, [*SHAPE, "new_key", "old_key"], "left")
        .withColumn("overlap", alone / (F.col("total") - F.col("with_old") + F.col("events") - alone))
        .filter(fits & (F.col("overlap") > 0))
    )
    best = pairs.groupBy(*SHAPE, "new_key").agg(F.max("overlap").alias("overlap"))
    chosen = pairs.join(best, [*SHAPE, "new_key", "overlap"]).groupBy(*SHAPE, "new_key", "overlap").agg(
        F.min("old_key").alias("replaces")
    )
    return new.join(chosen, [*SHAPE, "new_key"], "left").select(
        *SHAPE, "new_key", "events", "replaces", F.coalesce("overlap", F.lit(0.0)).alias("overlap"), "is_known"
    )

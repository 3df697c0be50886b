"""Per-order event history with position and gap, safe for very busy orders.

A plain window partitioned by order id would send every event of one order to
one task; a single standing order can hold a large share of all events.
Orders above ``hot_threshold`` events are therefore cut into contiguous time
chunks whose boundaries come from an approximate-percentile aggregate.  Each
(order, chunk) is numbered by an ordinary window, and the few hot chunks get
their offsets and the last event of the preceding chunk from a small table
that is broadcast after its size is checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from soukflow.functions.times import seconds_between
from soukflow.session import cut_lineage

HOT_ORDER_EVENTS = 200_000
CHUNK_EVENTS = 100_000
MAX_BROADCAST_CHUNKS = 1_000_000
_LAST = 2**62  # sort key for a missing time, which orders last


def _sort_key() -> Column:
    return F.coalesce(F.unix_micros("event_ts"), F.lit(_LAST))


def order_event_timeline(
    events: DataFrame,
    hot_threshold: int = HOT_ORDER_EVENTS,
    chunk_events: int = CHUNK_EVENTS,
) -> DataFrame:
    """``events`` has order_id, event_id, event_type, vendor, event_ts; NULL ids are dropped.

    The events are stored first: counting, cutting and numbering all read them,
    and each would otherwise resolve them from their payloads again.
    """
    ev = cut_lineage(events.withColumn("_k", _sort_key())).filter(F.col("order_id").isNotNull())

    counts = ev.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(counts.filter(F.col("_n") > hot_threshold))
    largest = hot.agg(F.max("_n")).first()[0]

    if largest is None:
        chunked = ev.withColumn("_chunk", F.lit(0))
        hot_chunks = None
    else:
        n_chunks = max(2, math.ceil(largest / chunk_events))
        fractions = [i / n_chunks for i in range(1, n_chunks)]
        hot_ids = F.broadcast(hot.select("order_id"))
        bounds = (
            ev.join(hot_ids, "order_id")
            .groupBy("order_id")
            .agg(F.percentile_approx("_k", fractions, 10_000).alias("_bounds"))
        )
        chunked = ev.join(F.broadcast(bounds), "order_id", "left").withColumn(
            "_chunk",
            F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_k"))), F.lit(0)),
        ).drop("_bounds")
        hot_chunks = True

    w = Window.partitionBy("order_id", "_chunk").orderBy("_k", "event_id")
    local = chunked.select(
        "event_id",
        "order_id",
        "event_type",
        "vendor",
        "event_ts",
        "_chunk",
        F.row_number().over(w).alias("_seq"),
        F.lag("event_type").over(w).alias("_prev_type"),
        F.lag("event_ts").over(w).alias("_prev_ts"),
    )

    if hot_chunks is None:
        joined = local.withColumn("_offset", F.lit(0)).withColumn(
            "_chunk_prev_type", F.lit(None).cast("string")
        ).withColumn("_chunk_prev_ts", F.lit(None).cast("timestamp"))
    else:
        per_chunk = (
            local.filter(F.col("_chunk") > 0)
            .unionByName(local.join(F.broadcast(hot.select("order_id")), "order_id").filter(F.col("_chunk") == 0))
            .groupBy("order_id", "_chunk")
            .agg(
                F.count(F.lit(1)).alias("_rows"),
                F.max_by(F.struct("event_type", "event_ts"), "_seq").alias("_last"),
            )
        )
        cw = Window.partitionBy("order_id").orderBy("_chunk")
        offsets = per_chunk.select(
            "order_id",
            "_chunk",
            F.coalesce(F.sum("_rows").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "_offset"
            ),
            F.lag("_last").over(cw).alias("_prev_last"),
        )
        n = offsets.limit(MAX_BROADCAST_CHUNKS + 1).count()
        side = F.broadcast(offsets) if n <= MAX_BROADCAST_CHUNKS else offsets
        joined = (
            local.join(side, ["order_id", "_chunk"], "left")
            .withColumn("_offset", F.coalesce("_offset", F.lit(0)))
            .withColumn("_chunk_prev_type", F.col("_prev_last.event_type"))
            .withColumn("_chunk_prev_ts", F.col("_prev_last.event_ts"))
        )

    first_in_chunk = F.col("_seq") == 1
    prev_type = F.when(first_in_chunk, F.col("_chunk_prev_type")).otherwise(F.col("_prev_type"))
    prev_ts = F.when(first_in_chunk, F.col("_chunk_prev_ts")).otherwise(F.col("_prev_ts"))
    has_prev = ~first_in_chunk | (F.col("_offset") > 0)
    return joined.select(
        "event_id",
        "order_id",
        (F.col("_seq") + F.col("_offset")).cast("bigint").alias("seq"),
        "event_type",
        "vendor",
        "event_ts",
        F.when(has_prev, prev_type).alias("prev_event_type"),
        F.when(has_prev, seconds_between(F.col("event_ts"), prev_ts)).alias("gap_seconds"),
    )

"""Order state, facts and daily revenue kept current batch by batch.

Each landed delivery's fields are resolved once and stored beside the raw log,
without its payload.  The deliveries of events that came in more than one batch
are stored once more, with all that decides which one counts.  From these follows what a
batch changes: for each of its events what counted before and what counts now,
and for each order that these name its events.  That also tells where the old
rows are, so a merge reads and replaces only the partitions that it changes.

Everything follows from the stored deliveries, so a batch merged again changes
nothing, and a creation that arrives later but happened earlier lands where it
belongs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.functions.times import parse_event_time
from soukflow.operators import facts, live_events, loader_rules, order_state
from soukflow.session import cut_lineage
from soukflow.sinks import raw_log_store, versioned, warehouse
from soukflow.sinks.partitioned import PartitionedTable, any_of

#: What is resolved from each delivery's payload.
FIELDS = {
    "order_id": loader_rules.order_id_rule,
    "amount": loader_rules.amount_rule,
    "currency": loader_rules.currency_rule,
    "payment_status": loader_rules.payment_status_rule,
    "reason": loader_rules.refund_reason_rule,
    "carrier": loader_rules.carrier_rule,
    "shipment_status": loader_rules.shipment_status_rule,
}
_RESOLVED = "event_id string, event_type string, vendor string, event_ts timestamp, " + ", ".join(
    f"{name} {'double' if name == 'amount' else 'string'}" for name in FIELDS
)
#: What else decides which delivery of an event counts.
_RANKED = "event_time string, payload string, ingested_at string, batch_day date, ingested_ts timestamp"
STATE = (
    "order_id string, created_at timestamp, updated_at timestamp, amount double, currency string,"
    " vendor string, updates long, has_creation boolean"
)
DAILY = "vendor string, total_orders long, gross_revenue double"
BUCKETS = 16
#: Batches that are worked on at once.
AHEAD = 4
#: Hashes of up to so many events that came in several batches are broadcast, less than 100 MB.
FEW_REPEATED = 1_000_000
#: Ends the name of the folder with all deliveries of the events that came in several batches.
_REPEATED = "-repeated"
#: Facts with a row per event: the event types' keyword, the columns, and the field behind ``status``.
EVENT_FACTS = {
    "fact_payments": ("payment", facts.FACT_PAYMENTS_COLUMNS, "payment_status"),
    "fact_refunds": ("refund", facts.FACT_REFUNDS_COLUMNS, "payment_status"),
    "fact_shipments": ("shipment", facts.FACT_SHIPMENTS_COLUMNS, "shipment_status"),
}


def _kept() -> Column:
    return F.struct("event_type", "vendor", "event_ts", *FIELDS)


def _is(event: str, keyword: str) -> Column:
    """Whether the event in the struct column ``event`` feeds the facts of ``keyword``."""
    return F.coalesce(F.lower(f"{event}.event_type").contains(keyword), F.lit(False))


def of_repeated_events(stored: DataFrame) -> DataFrame:
    """The deliveries of events that came more than once; few such events are broadcast, so that no payload is shuffled.

    Events are told apart by 64-bit hashes, as ids are long.  Single deliveries
    that share a hash are found too, and count as they would alone.
    """
    alike = F.xxhash64("event_id").alias("alike")
    repeated = cut_lineage(stored.groupBy(alike).count().filter("count > 1").select("alike"))
    repeated = F.broadcast(repeated) if repeated.count() <= FEW_REPEATED else repeated
    return stored.join(repeated, F.xxhash64("event_id") == repeated["alike"], "left_semi")


def _resolved(landed: DataFrame) -> DataFrame:
    """The landed deliveries with their times and the fields of their payloads."""
    return loader_rules.with_doc(landed).select(
        *raw_log_store.ENVELOPE_COLUMNS,
        "batch_day",
        parse_event_time(F.col("event_time")).alias("event_ts"),
        parse_event_time(F.col("ingested_at")).alias("ingested_ts"),
        *(rule(F.col("doc")).alias(name) for name, rule in FIELDS.items()),
        "batch",
    )


@dataclass
class Deliveries:
    """The resolved deliveries stored at ``path``, of which the ``merged`` batches count."""

    spark: SparkSession
    path: str
    merged: list[str] = field(default_factory=list)
    _files: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> Deliveries:
        """Those of all batches that were resolved before."""
        return cls(spark, path, cls._batches(spark, path))

    @staticmethod
    def _batches(spark: SparkSession, path: str) -> list[str]:
        return [name.split("=", 1)[1] for name in versioned.folders(spark, path, "batch=")]

    def resolve(self, store: str, *batches: str) -> None:
        """Resolve the fields of these batches of the raw log, and find the events that came in several batches.

        A single batch is written where it is read.
        """
        landed = raw_log_store.read_store(self.spark, store)
        rows = _resolved(landed.filter(F.col("batch").isin(list(batches))))
        rows = rows.select("event_id", "event_type", "vendor", "event_ts", *FIELDS, "batch")
        (
            (rows.hint("rebalance", F.col("batch")) if len(batches) > 1 else rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )
        known = landed.filter(F.col("batch").isin(self._batches(self.spark, self.path)))
        _resolved(of_repeated_events(known)).write.mode("overwrite").parquet(f"{self.path}{_REPEATED}")
        self._files.clear()

    def _read(self, suffix: str, *batches: str) -> DataFrame:
        """Deliveries of these batches; the files are listed once."""
        if suffix not in self._files:
            schema = f"{_RESOLVED}, {_RANKED}, batch string" if suffix == _REPEATED else f"{_RESOLVED}, batch string"
            self._files[suffix] = self.spark.read.schema(schema).parquet(f"{self.path}{suffix}")
        return self._files[suffix].filter(F.col("batch").isin(list(batches)))

    def _repeated(self, batch: str) -> DataFrame:
        """What counts of each event that came in several batches: ``before`` the batch, and ``after`` it."""
        rank = live_events.delivery_rank()
        earlier = F.when(F.col("batch") != batch, rank)
        return (
            self._read(_REPEATED, *self.merged)
            .groupBy("event_id")
            .agg(F.max_by(_kept(), earlier).alias("before"), F.max_by(_kept(), rank).alias("after"))
        )

    def up_to(self, batch: str) -> Deliveries:
        """These deliveries with the batch, which from now on counts as merged; later batches do not change them."""
        if batch not in self.merged:
            self.merged.append(batch)
        return replace(self, merged=list(self.merged))

    def changes(self, batch: str) -> DataFrame:
        """The batch's events, with what counted of each ``before`` and ``after``."""
        rows = self._read("", batch).select("event_id", _kept().alias("only"))
        after = F.coalesce("after", "only").alias("after")
        return rows.join(self._repeated(batch), "event_id", "left").select("event_id", "before", after)

    def order_events(self, orders: DataFrame, batch: str) -> DataFrame:
        """The order events that name one of ``orders``; null equals null.

        ``before`` and ``after`` say whether the event counted before the batch and counts after it.
        """
        repeated = self._repeated(batch)
        rows = loader_rules.routed(self._read("", *self.merged), "order")
        once = rows.join(repeated, "event_id", "left_anti").select(
            "event_id", _kept().alias("kept"), (F.col("batch") != batch).alias("before"), F.lit(True).alias("after")
        )
        states = [
            repeated.filter(_is(state, "order")).select(
                "event_id",
                F.col(state).alias("kept"),
                F.lit(state == "before").alias("before"),
                F.lit(state == "after").alias("after"),
            )
            for state in ("before", "after")
        ]
        events = reduce(DataFrame.unionByName, states, once).select("event_id", "kept.*", "before", "after")
        return events.join(orders, events["order_id"].eqNullSafe(orders["order_id"]), "left_semi")


def _states(changes: DataFrame) -> DataFrame:
    """What counted before and what counts after, one row each, as ``event``."""
    return changes.select(F.explode(F.array("before", "after")).alias("event")).filter("event is not null")


def _named_orders(changes: DataFrame) -> DataFrame:
    """Ids of the orders that the changed order events name."""
    return _states(changes).filter(_is("event", "order")).select("event.order_id").distinct()


def order_state_table(root: str) -> PartitionedTable:
    """The stored order state, in buckets by a hash of the order id."""
    return PartitionedTable(os.path.join(root, "order_state"), STATE, "bucket", "int")


def daily_table(root: str) -> PartitionedTable:
    """The stored daily revenue, by order date."""
    return PartitionedTable(os.path.join(root, "daily_revenue"), DAILY, "order_date")


def fact_table(root: str, name: str) -> PartitionedTable:
    """A stored fact, by the date of its events."""
    columns = EVENT_FACTS[name][1] if name in EVENT_FACTS else facts.FACT_ORDERS_COLUMNS
    schema = ", ".join(f"{column} {warehouse.COLUMN_TYPES.get(column, 'string')}" for column in columns)
    return PartitionedTable(os.path.join(root, name), schema, "event_date")


def _in_order(deliveries: Deliveries, batches: list[str], prepare: Callable, tables: dict[str, Callable]) -> list[dict]:
    """Merge the batches into each of ``tables``, one after another; returns what each merge returned.

    What a batch changes follows from the deliveries alone, so some batches are
    prepared at once while the tables take earlier ones.  ``prepare`` returns the
    changes and the frames to release after the merges.  A table's merge gets the
    changes and the pending results of the batch's merges into the tables before it.
    """
    merged, frames = [], []

    def finish(at: int) -> None:
        merged[at] = {name: result.result() for name, result in merged[at].items()}
        for frame in frames[at].result()[1]:
            frame.unpersist()

    def merge(table: Callable, previous: Future | None, ready: Future, others: dict[str, Future]):
        if previous is not None:
            previous.result()  # a batch is not merged if an earlier one failed
        return table(ready.result()[0], others)

    with ExitStack() as pools:
        ahead = pools.enter_context(ThreadPoolExecutor(AHEAD))
        queues = {name: pools.enter_context(ThreadPoolExecutor(1)) for name in tables}
        last = dict.fromkeys(tables)
        for at, batch in enumerate(batches):
            if at >= AHEAD:
                finish(at - AHEAD)
            frames.append(ahead.submit(prepare, deliveries.up_to(batch), batch))
            results = {}
            for name, table in tables.items():
                last[name] = queues[name].submit(merge, table, last[name], frames[at], dict(results))
                results[name] = last[name]
            merged.append(results)
        for at in range(max(0, len(batches) - AHEAD), len(batches)):
            finish(at)
    return merged


def merge_order_state(deliveries: Deliveries, batch: str, root: str, with_daily: bool = False) -> None:
    """Bring the order state below ``root``, and on request its daily revenue, up to date with a batch."""
    merge_order_states(deliveries, [batch], root, with_daily)


def merge_order_states(deliveries: Deliveries, batches: list[str], root: str, with_daily: bool = False) -> None:
    """The same for several batches, one after another."""
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")
    table = order_state_table(root)

    def prepare(known: Deliveries, batch: str) -> tuple:
        orders = _named_orders(known.changes(batch)).filter("order_id is not null")
        orders = orders.withColumn("bucket", bucket).persist()
        buckets = [row[0] for row in orders.select("bucket").distinct().collect()]
        events = known.order_events(orders, batch).filter("after")
        fresh = order_state.flatten_state(events.groupBy("order_id").agg(*order_state.state_aggregates())).persist()
        fresh.count()
        return (orders, fresh, buckets), (orders, fresh)

    def merge(changed: tuple, _) -> None:
        orders, fresh, buckets = changed
        before = table.read(deliveries.spark) if with_daily else None
        table.merge("order_id", orders, fresh.withColumn("bucket", bucket), buckets)
        if with_daily:
            old = before.join(orders, "order_id", "left_semi").select(*fresh.columns)
            dates = order_state.created_orders(old.unionByName(fresh)).select(F.to_date("created_at")).distinct()
            values = [row[0] for row in dates.collect()]  # days, so bounded by the calendar
            now = table.read(deliveries.spark).filter(any_of(F.to_date("created_at"), values))
            daily_table(root).replace(order_state.daily_revenue_corrected(now), values)

    _in_order(deliveries, batches, prepare, {"order_state": merge})


def merge_facts(deliveries: Deliveries, batch: str, root: str) -> dict[str, list]:
    """Bring the four facts and the daily revenue below ``root`` up to date; returns the dates rewritten per table.

    Only dates of events that the batch adds or replaces, and those that their
    orders leave or reach, are computed again.
    """
    return merge_facts_of(deliveries, [batch], root)[0]


def merge_facts_of(deliveries: Deliveries, batches: list[str], root: str) -> list[dict[str, list]]:
    """The same for several batches, one after another."""
    feeds = [F.max(_is("event", keyword)).alias(name) for name, (keyword, *_) in EVENT_FACTS.items()]
    latest = F.struct("event_ts", "event_id", "amount", "vendor")

    def prepare(known: Deliveries, batch: str) -> tuple:
        changes = known.changes(batch).persist()
        # one row per day, so bounded by the calendar
        days = _states(changes).groupBy(F.to_date("event.event_ts").alias("day")).agg(*feeds).collect()
        orders = _named_orders(changes).persist()
        moves = known.order_events(orders, batch).groupBy("order_id")
        moves = moves.agg(*(F.max(F.when(F.col(state), latest)).alias(state) for state in ("before", "after"))).persist()
        moved = _states(moves).select(F.to_date("event.event_ts")).distinct().collect()
        dates = list({row["day"] for row in days} | {row[0] for row in moved})
        return (changes, days, orders, moves, dates), (changes, orders, moves)

    def of_events(name: str, changed: tuple, _) -> list:
        changes, days, *_ = changed
        keyword, columns, status = EVENT_FACTS[name]
        rows = changes.filter(_is("after", keyword)).select("event_id", "after.*")
        rows = rows.withColumnsRenamed({"event_ts": "event_time", status: "status"})
        fresh = rows.select(*columns, F.to_date("event_time").alias("event_date"))
        dates = [row["day"] for row in days if row[name]]
        return fact_table(root, name).merge("event_id", changes.select("event_id"), fresh, dates)

    def of_orders(changed: tuple, _) -> tuple[list, DataFrame]:
        *_, orders, moves, dates = changed
        fresh = moves.filter("after is not null").select(
            "order_id",
            F.col("after.event_ts").alias("event_time"),
            "after.amount",
            "after.vendor",
            F.to_date("after.event_ts").alias("event_date"),
        )
        table = fact_table(root, "fact_orders")
        table.merge("order_id", orders, fresh, dates)
        return dates, table.read(deliveries.spark, dates)

    def of_daily(_, others: dict[str, Future]) -> None:
        dates, orders = others["fact_orders"].result()
        if dates:
            daily_table(root).replace(facts.fact_order_daily(orders), dates)

    tables = {"fact_orders": of_orders, "daily_revenue": of_daily}
    tables |= {name: partial(of_events, name) for name in EVENT_FACTS}
    merged = _in_order(deliveries, batches, prepare, tables)
    return [{"fact_orders": one["fact_orders"][0]} | {name: one[name] for name in EVENT_FACTS} for one in merged]


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily revenue, newest date first."""
    return facts.newest_first(daily_table(root).read(spark).select(*facts.DAILY_COLUMNS))

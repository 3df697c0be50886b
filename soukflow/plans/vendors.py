"""Jobs on the vendors' normalised payloads and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soukflow.operators import vendors
from soukflow.plans.core import landed_live_events
from soukflow.session import prepare_session
from soukflow.sources.tables import read_table


def alias_book(spark: SparkSession, tables_dir: str) -> vendors.AliasBook:
    return vendors.AliasBook.from_table(read_table(prepare_session(spark), tables_dir, "field_aliases"))


def normalized(
    spark: SparkSession, tables_dir: str, event_types=None, extra=(), live: DataFrame | None = None
) -> DataFrame:
    """Normalised live events; ``event_types`` limits the shapes compiled and kept.

    ``live`` are the landed live events, if a job has them already.
    """
    live = landed_live_events(spark, tables_dir) if live is None else live
    book = alias_book(spark, tables_dir).restricted(event_types)
    return vendors.vendor_payload_normalize(live, book, extra)


def vendor_payload_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized(spark, tables_dir)


def line_items(
    spark: SparkSession, tables_dir: str, with_context: bool = False, live: DataFrame | None = None
) -> DataFrame:
    """Order lines of the live events; ``live`` are the landed ones, if a job has them already."""
    live = landed_live_events(spark, tables_dir) if live is None else live
    return vendors.order_line_items(live, alias_book(spark, tables_dir), with_context)


def order_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_items(spark, tables_dir)

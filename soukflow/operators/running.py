"""Running maxima and sums along the events of a key, also for a key that holds most rows.

A window partitioned by the key would send all rows of a busy order to one task.
Here the rows are dealt by ranges of key and order, so a busy key covers several
ranges.  Each range is added up on its own, and what a key's earlier ranges hold
is carried over.  A range can start within one key only, so there are never more
carried rows than ranges, and they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from soukflow.session import cut_lineage


def _sum_of(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def with_running(
    rows: DataFrame, key: str, order: list[str], largest: dict[str, str] | None = None, total: dict[str, str] | None = None
) -> DataFrame:
    """``rows`` with running values up to and including each row, by ``order`` within ``key``.

    ``largest`` and ``total`` name new columns and the columns whose running
    maximum or sum they hold; nulls are passed over.  Rows equal in ``order``
    may stand either way round.  ``key`` must not be null.
    """
    made = {name: (F.max, F.greatest, column) for name, column in (largest or {}).items()}
    made |= {name: (F.sum, _sum_of, column) for name, column in (total or {}).items()}
    # sampling for the ranges reads the rows once more, so they are stored first
    dealt = cut_lineage(rows).repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    dealt = cut_lineage(dealt)

    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.select("*", *(over(column).over(so_far).alias(name) for name, (over, _, column) in made.items()))

    per_range = dealt.groupBy(key, "_range").agg(*(over(column).alias(name) for name, (over, _, column) in made.items()))
    by_range = Window.partitionBy(key).orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        F.col(key).alias("_key"),
        F.col("_range").alias("_in"),
        F.row_number().over(by_range).alias("_place"),
        *(over(name).over(earlier).alias(f"_{name}") for name, (over, _, _) in made.items()),
    ).filter("_place > 1")

    joined = local.join(F.broadcast(carried), (F.col(key) == F.col("_key")) & (F.col("_range") == F.col("_in")), "left")
    merged = (merge(F.col(name), F.col(f"_{name}")).alias(name) for name, (_, merge, _) in made.items())
    return joined.select(*rows.columns, *merged)

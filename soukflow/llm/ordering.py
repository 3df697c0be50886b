"""Places of rows in a total order, without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soukflow.session import cut_lineage

_ROW_BITS = 33  # how many bits monotonically_increasing_id() keeps for the row within its partition


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position``, from 0, in ``order``.

    Rows are dealt to tasks by ranges of the order, so rows that are equal in
    all of it share one task: end the order with a column that tells them apart.
    Spark reads ``rows`` twice, to find the ranges and to deal the rows.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(dealt.withColumn("position", F.monotonically_increasing_id()))
    part = F.shiftright("position", _ROW_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # one row per partition, so neither the window nor the broadcast grows with the rows
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_part = F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(F.broadcast(starts), part == starts["part"]).select(
        *(placed[c] for c in rows.columns), (F.col("start") + in_part).alias("position")
    )

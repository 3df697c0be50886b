"""The raw event log at rest: append-only Parquet partitioned by batch.

Each landing batch writes its own ``batch=<id>`` partition: the winning
delivery per event id within the batch, with the batch's delivery count.  A
retried batch reuses its id and replaces only its own partition, so replays
change nothing.  Readers merge all batches under the delivery rule (latest
``ingested_at``, then the greatest envelope text), which does not depend on
batch order, and sum the delivery counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soukflow.functions.times import parse_event_time
from soukflow.operators import live_events
from soukflow.operators.live_events import ENVELOPE_COLUMNS

STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ENVELOPE_COLUMNS]
    + [
        T.StructField("batch_day", T.DateType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def batch_deliveries(lines: DataFrame) -> DataFrame:
    """The winning delivery per event id among valid lines, with their count."""
    return live_events.keep_latest(live_events.valid_deliveries(lines))


def _write(rows: DataFrame, store: str) -> None:
    (
        rows.select(*[f.name for f in STORE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(store)
    )


def replace_batch(rows: DataFrame, store: str, batch: str) -> None:
    """Store ``rows`` as the whole content of one batch, also when there are none."""
    columns = [f.name for f in STORE_SCHEMA.fields if f.name != "batch"]
    rows.select(*columns).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch}"))


def upsert_live_batch(lines: DataFrame, store: str, batch: str, quarantine_dir: str | None = None) -> None:
    """Land one batch of live lines; bad lines go to ``quarantine_dir`` under the same batch."""
    rows = batch_deliveries(lines).withColumn("source", F.lit("live")).withColumn("batch", F.lit(batch))
    _write(rows, store)
    if quarantine_dir is not None:
        write_quarantine(lines, quarantine_dir, F.lit(batch))


def upsert_live_batches(lines: DataFrame, store: str, batch_of: F.Column, quarantine_dir: str | None = None) -> None:
    """Land many batches in one job; ``batch_of`` names each line's batch.

    Equivalent to landing them one after the other, because each batch owns
    its partition and readers merge under an order-free rule.
    """
    classified = live_events.classify_lines(lines.withColumn("_batch", batch_of))
    if quarantine_dir is not None:
        classified = classified.persist()  # read for the log and for the quarantine
    per_batch = live_events.keep_latest(live_events.classified_deliveries(classified), "_batch")
    rows = per_batch.withColumn("source", F.lit("live")).withColumnRenamed("_batch", "batch")
    try:
        _write(rows.hint("rebalance", F.col("batch")), store)
        if quarantine_dir is not None:
            _write_quarantined(classified, quarantine_dir, F.col("_batch"))
    finally:
        classified.unpersist()


def upsert_legacy(legacy_events: DataFrame, store: str, batch: str = "legacy") -> None:
    rows = legacy_events.select(
        *ENVELOPE_COLUMNS,
        F.lit(None).cast("date").alias("batch_day"),
        F.lit(1).cast("bigint").alias("deliveries"),
        F.lit("legacy").alias("source"),
        F.lit(batch).alias("batch"),
    )
    _write(rows, store)


def write_quarantine(lines: DataFrame, quarantine_dir: str, batch) -> None:
    _write_quarantined(live_events.classify_lines(lines.withColumn("_batch_tag", batch)), quarantine_dir, F.col("_batch_tag"))


def _write_quarantined(classified: DataFrame, quarantine_dir: str, batch: F.Column) -> None:
    rows = live_events.quarantined(classified.withColumn("batch", batch), "batch")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(quarantine_dir)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored batches; an absent store reads as empty."""
    if not _exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def latest_deliveries(stored: DataFrame, with_batch_day: bool = False) -> DataFrame:
    """One row per event id of the stored rows: envelope columns, source and deliveries."""
    kept = F.max(F.struct(live_events.delivery_rank().alias("rank"), "source")).alias("kept")
    timed = stored.withColumn("ingested_ts", parse_event_time(F.col("ingested_at")))
    merged = timed.groupBy("event_id").agg(kept, F.sum("deliveries").alias("deliveries"))
    *envelope, batch_day = live_events.ranked_columns("kept.rank")
    return merged.select("event_id", *envelope, "kept.source", "deliveries", *[batch_day] * with_batch_day)


def read_raw_log(spark: SparkSession, store: str, with_batch_day: bool = False) -> DataFrame:
    """One row per event id across all batches: envelope columns, source and deliveries."""
    return latest_deliveries(read_store(spark, store), with_batch_day)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    schema = "source_file string, line_no bigint, reason string, line string, batch string"
    if not _exists(spark, quarantine_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(quarantine_dir).drop("batch")


def table_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def read_batch(spark: SparkSession, store: str, batch: str) -> DataFrame:
    """The rows one batch stored (a partition-pruned read)."""
    return read_store(spark, store).filter(F.col("batch") == batch)

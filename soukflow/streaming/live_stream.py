"""Landing live files as they arrive, as a restartable stream.

The file source's checkpoint records which files were taken, so a restart
neither loses nor repeats a file.  Each micro-batch lands its lines into the
raw log under a batch id derived from the checkpoint and the epoch, so a
replayed epoch rewrites only its own partition and a new checkpoint never
overwrites earlier batches.  There is no watermark: the raw log keeps every
event, however late, and readers merge deliveries under the batch rule.
After each batch an optional callback refreshes downstream tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from soukflow.operators.refresh import Locations
from soukflow.sinks import raw_log_store
from soukflow.sources.landing import located, numbered


def stream_batch_id(checkpoint: str, epoch: int) -> str:
    tag = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]
    return f"stream-{tag}-{epoch:012d}"


def start_live_stream(
    spark: SparkSession,
    landing_root: str,
    where: Locations,
    checkpoint: str,
    after_batch: Callable[[SparkSession, str], None] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str = "*.jsonl",
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the present files are landed.

    ``after_batch(spark, batch_id)`` runs after a batch is landed.
    ``pattern`` is what names of files to land look like.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = located(reader.load(landing_root))

    def land(batch: DataFrame, epoch: int) -> None:
        batch_id = stream_batch_id(checkpoint, epoch)
        raw_log_store.upsert_live_batch(numbered(batch, landing_root), where.store, batch_id, where.quarantine)
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    writer = arriving.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

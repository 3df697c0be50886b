"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session-wide settings of the jobs.

    All event times are UTC; dates and collected timestamps follow the session
    zone.  Folders of partitioned tables are listed by one task per core, where
    Spark would start a task for each of a table's hundreds of dates.  Small
    shuffles keep several tasks: what a fact's write costs is its many files,
    however few bytes they hold.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable state write below it.  The
    setting is read from the session; callers that run outside a cluster
    (tests, a laptop) set it before calling.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return it with a short lineage.

    Lost executors then recompute from the checkpoint, not from the sources.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)

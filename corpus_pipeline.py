"""From raw documents to packed training sequences, stage by stage.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` below
``tables_dir``.  Each stage takes ``(spark, docs, tables_dir)``; its result is
written as Parquet to the shared checkpoint folder and read again as the next
one's documents, so a lost executor or a failed stage costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soukflow.llm import decontamination, language_id, line_windows, packing, simhash
from soukflow.session import scratch_dir


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with."""
    return language_id.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    return line_windows.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the benchmark's passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.remove_contamination(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", drop_unidentified),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

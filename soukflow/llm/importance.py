"""Selects documents that resemble a target set, by importance resampling of hashed n-grams.

Two generative models, one of the target documents and one of all documents,
give each hashed one- and two-word n-gram a probability.  A document's log
importance weight adds up its n-grams' log ratios.  Gumbel noise added to
the weights and a cut at the k-th largest draw k documents without replacement,
in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.llm.words import slices, spaced_words
from soukflow.session import cut_lineage

BUCKET_BITS = 18
SMOOTHING = 20.0
#: Longer texts weigh like one average stretch of so many n-grams, or length would decide.
STRETCH = 512
MOST_TARGETS = 100_000
_SLICE_BYTES = 8 << 20
_BINS = 4096


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the text's words and word pairs, repeats included; none for a text without words."""
    words = np.fromiter(map(crc32, spaced_words(text)), np.uint64)
    pairs = words[:-1] * np.uint64(0x100000001B3) + words[1:] + np.uint64(1 << 40)
    mixed = np.concatenate([words, pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class Models:
    """Per bucket, how often its n-grams occur in all and in the target documents, scaled to the same total."""

    n_all: np.ndarray
    n_target: np.ndarray
    scale: float
    target_ids: frozenset[int]

    def log_weight(self, doc_id: int | None, text: str | None) -> float:
        """Log probability of the text's average stretch in the target model, over that in the other.

        Its own n-grams are taken out of both models first, or a target
        document would look like the target by its rare words alone.
        """
        buckets = ngram_buckets(text)
        if not len(buckets):
            return 0.0
        distinct, own = np.unique(buckets, return_counts=True)
        in_target = self.n_target[distinct] - own * (doc_id in self.target_ids)
        ratios = np.log(in_target * self.scale + SMOOTHING) - np.log(self.n_all[distinct] - own + SMOOTHING)
        return float((own * ratios).sum() / len(buckets) * min(len(buckets), STRETCH))


def learn_models(docs: DataFrame, target_ids: DataFrame) -> Models:
    """Both models from one pass over all documents.

    The target is read from at most ``MOST_TARGETS`` of the ids, chosen by
    hash; all documents count for the other model.
    """
    size = 1 << BUCKET_BITS
    by_hash = target_ids.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
    chosen = by_hash.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS)
    ids = frozenset(row.doc_id for row in chosen.collect())
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in slices(batches, "text", _SLICE_BYTES):
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                buckets = ngram_buckets(text)
                np.add.at(counts[0], buckets, 1)
                if doc_id in shared.value:
                    np.add.at(counts[1], buckets, 1)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "n_all", "n_target"]
        )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    totals = (
        texts.mapInArrow(count, "bucket long, n_all long, n_target long")
        .groupBy("bucket")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target"))
    )
    counts = np.zeros((2, size))
    for row in totals.toLocalIterator():
        counts[:, row.bucket] = row.n_all, row.n_target
    return Models(counts[0], counts[1], counts[0].sum() / max(counts[1].sum(), 1), ids)


def importance_weights(docs: DataFrame, models: Models) -> DataFrame:
    """``(doc_id, log_weight)``, one row per row of ``docs``; zero for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
            weights = pa.array([shared.value.log_weight(doc_id, text) for doc_id, text in rows], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), weights], ["doc_id", "log_weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(weigh, "doc_id long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, by counting in ever narrower ranges; never sorts or gathers rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / _BINS
        if low + width in (low, high):
            values = rows.filter(F.col(column).between(low, high)).groupBy(column).count()
            ranges = [(row[0], row[0], row["count"]) for row in values.collect()]
        else:
            bin_of = F.floor((F.col(column) - low) / width)
            bins = rows.filter(F.col(column).between(low, high)).groupBy(bin_of.alias("bin"))
            found = bins.agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count(F.lit(1)).alias("n"))
            ranges = [(row.low, row.high, row.n) for row in found.collect()]
        for low, high, n in sorted(ranges, reverse=True):
            if k <= n:
                break
            k -= n
    return low


def resample(docs: DataFrame, target_ids: DataFrame, keep_share: float, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, draw)`` of the ``keep_share`` of documents with the largest draws.

    ``draw`` is the log weight plus Gumbel noise that depends on ``doc_id`` and
    ``seed`` only, so a run can be repeated.  Rows that tie with the last one
    drawn stay, rows that repeat a ``doc_id`` with the same text among them.
    Without target documents all documents have nearly the same weight.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = cut_lineage(
        importance_weights(docs, learn_models(docs, target_ids)).withColumn(
            "draw", F.col("log_weight") - F.log(-F.log(uniform))
        )
    )
    k = round(drawn.count() * keep_share)
    return drawn.filter(F.col("draw") >= kth_largest(drawn, "draw", k)) if k else drawn.limit(0)


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents drawn towards those labelled of good quality and not toxic.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; the share of good
    ones among them is the share of all documents to draw.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return resample(docs, labels.filter(good), share or 0.0)

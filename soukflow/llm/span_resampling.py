"""Draws documents that resemble a target distribution, from n-gram spans found by overlapped scanning.

A text's separators are collapsed to single spaces.  One regular expression per
n-gram length then scans it with overlapping matches: lookarounds tie both ends
to word boundaries, so every match is the span of one n-gram, whose bytes are
hashed as they stand.  Nothing is split into words and joined again.

A hash bucket's gain is its log ratio in the target against all documents.  A
document's weight is the sum of its n-grams' gains; Gumbel noise on top of the
weights and a cut at the highest scores draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.llm.ordering import with_position
from soukflow.llm.words import plain_word_bytes, slices
from soukflow.session import cut_lineage, scratch_dir

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
DRAW_PERCENT = 5
_SPANS = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(LONGEST)]
_SEPARATORS = regex.compile(rb" {2,}")
_SLICE_BYTES = 4 << 20


def span_buckets(text: str | None) -> np.ndarray:
    """The bucket of every run of one to three words, repeats included; none for a null text."""
    spaced = _SEPARATORS.sub(b" ", plain_word_bytes(text or ""))
    group = methodcaller("group")
    hashes = [np.fromiter(map(crc32, map(group, s.finditer(spaced, overlapped=True))), np.uint32) for s in _SPANS]
    return (np.concatenate(hashes) % BUCKETS).astype(np.uint16)


def scan_texts(texts: DataFrame) -> DataFrame:
    """``(doc_id, n_words, buckets)``: per row its n-grams' buckets as packed 16-bit numbers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            spaced = batch.column("text").to_pylist()
            found = [span_buckets(text).tobytes() for text in spaced]
            n_words = [len(plain_word_bytes(text or "").split()) for text in spaced]
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "buckets"])

    rows = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, buckets binary")


def bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many n-grams of all rows fall in each bucket; only these sums reach Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    sums = scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in the target and in all, rounded down."""
    all_total, target_total = int(of_all.sum()) + BUCKETS, int(of_target.sum()) + BUCKETS
    pairs = zip(of_all.tolist(), of_target.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1) * all_total / ((s + 1) * target_total))) for s, t in pairs], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, fixed by ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``, one row per row of ``docs``, drawn towards ``target``'s texts.

    ``percent`` of the documents with ``LEAST_WORDS`` words are drawn: those
    with the highest scores, of equal ones those with the smaller ``doc_id``;
    ``rank`` counts them from 1 and is null for the others.  A text without
    words, a null one among them, has no n-grams and weight 0.  A row without
    ``doc_id`` has no score and is never drawn.  Rows that repeat a ``doc_id``
    are scored and drawn each on their own.

    The n-grams are found once and stored, two bytes each.
    """
    path = scratch_dir(docs.sparkSession, "spans")
    scan_texts(docs).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    in_target = bucket_counts(scan_texts(target.select(F.lit(0).alias("doc_id"), "text")))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(scanned), in_target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), np.uint16) for packed in batch.column("buckets")]
            sizes = pa.array([len(b) for b in found], pa.int64())
            weights = pa.array([int(gains.value[b].sum()) for b in found], pa.int64())
            columns = [batch.column("doc_id"), batch.column("n_words"), sizes, weights]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    may_draw = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    scored = cut_lineage(weighed.withColumn("score", score).withColumn("may_draw", may_draw))
    n_drawn = percent * scored.filter("may_draw").count() // 100
    order = F.desc("may_draw"), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")
    rank = F.when(F.col("position") < n_drawn, F.col("position") + 1)
    return with_position(scored, *order).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

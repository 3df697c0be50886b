"""Scores texts for toxicity with a classifier learned from confirmed toxic texts and unlabelled ones.

Texts without a label are a mixture: a share of them, the class prior, is toxic
too.  The risk of calling them harmless is therefore corrected by that of the
confirmed ones, weighted by the prior.  In a sample this estimate can fall
below zero, which means that the classifier has begun to learn single texts by
heart; the steps then go back up until it is positive again.

Features are the distinct words of a text and their beginnings, which inflected
forms share.  They are scaled by how much more or less often confirmed texts
have them, so common words hardly count, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.llm.words import plain_words, slices
from soukflow.session import cut_lineage, scratch_dir

BUCKET_BITS = 18
BEGINNINGS = (3, 4, 5, 6, 7)
#: The classifier is fitted on so many texts at most, chosen by a hash of their ids.
MOST_CONFIRMED = 4096
MOST_UNLABELLED = 12288
SMOOTHING = 3.0
LEAST_RATIO = 2.0
STEPS = 200
STEP_SIZE = 0.1
TOXIC_FROM = 0.7
_SLICE_BYTES = 4 << 20


def text_features(text: str | None) -> np.ndarray:
    """Buckets of the text's distinct words and word beginnings; none for a text without words."""
    found = set()
    for word in set(plain_words(text)):
        found.add(crc32(word + b"$"))
        found.update([crc32(word[:size]) for size in BEGINNINGS if size <= len(word)])
    buckets = np.fromiter(found, np.uint32, len(found)) >> np.uint32(32 - BUCKET_BITS)
    return np.unique(buckets)


class Features:
    """The features of many texts in one array, with each text's share of it."""

    def __init__(self, texts: list[np.ndarray]):
        self.buckets = np.concatenate([np.empty(0, np.uint32), *texts])
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = np.r_[0, np.cumsum(self.sizes)]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of its features' weights."""
        sums = np.r_[0.0, np.cumsum(weights[self.buckets])]
        return sums[self.ends[1:]] - sums[self.ends[:-1]]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Per feature, the sum of its texts' values."""
        return np.bincount(self.buckets, np.repeat(values, self.sizes), 1 << BUCKET_BITS)


def _share(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


@dataclass
class Classifier:
    """A weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        return float(_share(self.weights[text_features(text)].sum() + self.bias))


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Minimises the non-negative risk of a logistic classifier, each step over all texts."""
    size = 1 << BUCKET_BITS
    if not confirmed or not unlabelled:
        return Classifier(np.zeros(size), -30.0)
    toxic, mixed = Features(confirmed), Features(unlabelled)
    expected = mixed.spread(np.ones(len(unlabelled))) * len(confirmed) / len(unlabelled)
    ratio = np.log((toxic.spread(np.ones(len(confirmed))) + SMOOTHING) / (expected + SMOOTHING))
    scale = np.where(np.abs(ratio) < np.log(LEAST_RATIO), 0, ratio)
    toxic, mixed = (Features([text[scale[text] != 0] for text in texts]) for texts in (confirmed, unlabelled))

    weights, bias, squares, bias_squares = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    for _ in range(STEPS):
        on_toxic, on_mixed = (texts.totals(weights * scale) + bias for texts in (toxic, mixed))
        as_harmless = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_toxic).mean()
        of_toxic, of_mixed = -prior * _share(on_toxic) / len(confirmed), _share(on_mixed) / len(unlabelled)
        if as_harmless >= 0:
            of_toxic -= prior * _share(-on_toxic) / len(confirmed)
        else:
            of_toxic, of_mixed = -of_toxic, -of_mixed
        slope = (toxic.spread(of_toxic) + mixed.spread(of_mixed)) * scale
        bias_slope = of_toxic.sum() + of_mixed.sum()
        squares, bias_squares = squares + slope**2, bias_squares + bias_slope**2
        weights, bias = weights - STEP_SIZE * slope / np.sqrt(squares), bias - STEP_SIZE * bias_slope / bias_squares**0.5
    return Classifier(weights * scale, float(bias))


def learn_classifier(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Classifier:
    """The classifier learned from ``docs`` whose ``toxic`` is 1 in ``labels``, and from others as they come.

    ``prior`` is the share of toxic texts among all; by default that among the
    labelled ones.  Without any confirmed text nothing is toxic.
    """
    named = labels.select(F.col("doc_id").cast("long"), "toxic").filter("doc_id is not null and toxic is not null")
    if prior is None:
        prior = named.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def some(ids: DataFrame, most: int, kind: str) -> DataFrame:
        by_hash = ids.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
        return by_hash.limit(most).withColumn("kind", F.lit(kind))

    chosen = cut_lineage(
        some(named.filter("toxic = 1"), MOST_CONFIRMED, "confirmed").union(some(texts, MOST_UNLABELLED, "unlabelled"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            found = [text_features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(found, pa.binary())], ["kind", "features"])

    # the ids are bounded by the two limits above
    sample = texts.join(F.broadcast(chosen), "doc_id").select("kind", "text").mapInArrow(
        extract, "kind string, features binary"
    )
    found = {"confirmed": [], "unlabelled": []}
    path = scratch_dir(docs.sparkSession, "toxicity-sample")
    sample.write.parquet(path)
    for row in docs.sparkSession.read.parquet(path).coalesce(8).toLocalIterator():
        found[row.kind].append(np.frombuffer(row.features, np.uint32))
    return fit(found["confirmed"], found["unlabelled"], prior)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``(doc_id, score)``, one row per row of ``docs``, from 0 to 1.

    Only the whole text is looked at.  A text without words, a null one among
    them, gets the score of a text with nothing that speaks for or against it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            scores = pa.array([shared.value.score(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(per_batch, "doc_id long, score double")

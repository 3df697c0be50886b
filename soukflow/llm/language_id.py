"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  The vectors of three letters in
a row, rotated by their place, are multiplied into a trigram's vector, and the
trigram vectors of a text are added up.  A language's prototype is the sum over
its training texts, each text counting alike; a text gets the language whose
prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.llm.words import free_name, slices

DIMENSIONS = 1024
UNDETERMINED = "und"
LEAST_SCORE = 0.05
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 512
_TABLE_SIZE = 1 << 24
_GRAMS_AT_ONCE = 8192


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _numbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's number among them."""
    if bound > _TABLE_SIZE:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(bound, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(grams, of, text)``: distinct trigrams as rows of code points; each place's trigram and text.

    Letters are in lower case.  A run of anything else counts as one blank
    (code point 0), also at a text's ends; no trigram reaches over a blank.
    """
    lowered = [(text or "").lower() for text in texts]
    points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_of = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
    points = np.where(_letters()[points], points, 0)
    kept = np.flatnonzero((points != 0) | np.r_[True, points[:-1] != 0])
    points, text_of = np.r_[0, points[kept]], np.r_[0, text_of[kept]]
    alphabet, letter = _numbered(points, 0x110000)
    size = len(alphabet)
    codes = (letter[:-2] * size + letter[1:-1]) * size + letter[2:]
    whole = points[1:-1] != 0
    values, of = _numbered(codes[whole], size**3)
    return alphabet[np.column_stack([values // size**2, values // size % size, values % size])], of, text_of[1:-1][whole]


@lru_cache(1 << 15)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng(point).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def trigram_vectors(grams: np.ndarray) -> np.ndarray:
    """One row per trigram: the product of its letters' vectors, each rotated by its place."""
    points, letter = np.unique(grams, return_inverse=True)
    vectors = np.array([_letter_vector(int(p)) for p in points]).reshape(-1, DIMENSIONS)
    first, second, third = letter.reshape(grams.shape).T
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def bundles(grams: np.ndarray, of: np.ndarray, row: np.ndarray, rows: int, share: np.ndarray | None = None) -> np.ndarray:
    """The sum of each row's trigram vectors, every place weighted by its ``share``.

    ``of`` and ``row`` give each place's trigram and row.  So many trigrams at a
    time have vectors, so a text in a script of many letters needs no more memory.
    """
    total = np.zeros((rows, DIMENSIONS), np.float32)
    if len(grams) > _GRAMS_AT_ONCE:
        order = np.argsort(of)
        of, row, share = of[order], row[order], None if share is None else share[order]
    for start in range(0, len(grams), _GRAMS_AT_ONCE):
        some = grams[start : start + _GRAMS_AT_ONCE]
        places = slice(*np.searchsorted(of, [start, start + len(some)])) if len(grams) > len(some) else slice(None)
        cell = row[places] * len(some) + of[places] - start
        weights = np.bincount(cell, None if share is None else share[places], rows * len(some)).astype(np.float32)
        total += weights.reshape(rows, -1) @ trigram_vectors(some).astype(np.float32)
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms == 0, 1, norms)


@dataclass
class Profiles:
    """Languages and their prototypes as rows of length one."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and its cosine, from 0 to 1."""
        grams, of, text = trigrams(texts)
        if not len(of) or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = _unit(bundles(grams, of, text, len(texts))) @ self.prototypes.T
        best, known = cosines.argmax(axis=1), np.bincount(text, minlength=len(texts)) > 0
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Prototypes from ``text`` and ``lang``; rows without either teach nothing.

    Only one vector per language reaches Spark's driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            languages, number = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            grams, of, text = trigrams(batch.column("text").to_pylist())
            if len(of):
                share = 1 / np.bincount(text, minlength=batch.num_rows)[text]
                for name, vector in zip(languages, bundles(grams, of, number[text], len(languages), share), strict=True):
                    sums[str(name)] = sums.get(str(name), 0) + vector.astype(float)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(list(sums), DIMENSIONS)),
                    pa.array(np.tile(np.arange(DIMENSIONS), len(sums))),
                    pa.array(np.concatenate(list(sums.values()))),
                ],
                ["lang", "dimension", "value"],
            )

    rows = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .filter("text is not null and lang is not null")
        .mapInArrow(bundle, "lang string, dimension long, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    languages = sorted({row.lang for row in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    number = {name: i for i, name in enumerate(languages)}
    for row in rows:
        prototypes[number[row.lang], row.dimension] = row.value
    return Profiles(languages, _unit(prototypes))


def with_language(docs: DataFrame, profiles: Profiles, name: str) -> DataFrame:
    """``docs`` with a column ``name``: a struct of the predicted ``lang`` and its ``score``.

    A text without letters, a null one among them, is ``und`` with score 0.
    Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    columns = docs.columns

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES, _SLICE_ROWS):
            languages, scores = shared.value.identify(batch.column("text").to_pylist())
            found = pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), found], [*columns, name])

    schema = docs.withColumn(name, F.lit(None).cast("struct<lang: string, score: double>")).schema
    return docs.mapInArrow(per_batch, schema)


def language_fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document; fold 0 is held out from learning."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row, learned from the rows not held out."""
    profiles = learn_profiles(docs.filter(language_fold(F.col("doc_id")) != 0))
    found = with_language(docs.select("doc_id", F.col("text").cast("string")), profiles, "found")
    held_out = F.coalesce(language_fold(F.col("doc_id")) == 0, F.lit(False))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those whose text has no letters or resembles no learned language."""
    found = free_name(docs.columns, "found")
    profiles = learn_profiles(docs.filter(language_fold(F.col("doc_id")) != 0))
    if not profiles.languages:
        return docs
    kept = (F.col(f"{found}.lang") != UNDETERMINED) & (F.col(f"{found}.score") >= least_score)
    return with_language(docs, profiles, found).filter(kept).select(docs.columns)

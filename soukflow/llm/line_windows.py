"""Removes passages that stand elsewhere too, by overlapping windows over lines and sentences.

Lines are broken at sentence ends.  Every three consecutive pieces that are not
blank form a window, and so do one or two that have ``PASSAGE_WORDS`` words.
The first occurrence of a repeated window, by ``doc_id`` and position, stays;
the pieces that later occurrences cover are repeated.  Windows overlap, so a
longer passage is covered by a run of them.  A run is removed if it has
``PASSAGE_WORDS`` words or three whole lines; shorter ones are common phrases.
The first place of any piece always survives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from soukflow.llm.words import free_name, slices, text_version
from soukflow.session import cut_lineage

WINDOW = 3
PASSAGE_WORDS = 40
_REST = pa.struct([("removed", pa.list_(pa.int32())), ("shortened", pa.list_(pa.int32())), ("text", pa.string())])
_SLICE_BYTES = 4 << 20
_PIECE_END = re.compile(r"[.!?](?=[^\S\n])|[。！？\n]")
_KEY_FACTOR = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Piece(NamedTuple):
    """A sentence, or the part of one that stands on its line, with white space reduced to single spaces."""

    line: int
    start: int
    end: int
    n_words: int
    words: str


def text_pieces(text: str) -> list[Piece]:
    """The pieces that are not blank, with their line's number, from 0, and their place in the text."""
    pieces, line, start = [], 0, 0
    for end in (*(found.end() for found in _PIECE_END.finditer(text)), len(text)):
        words = text[start:end].split()
        if words:
            pieces.append(Piece(line, start, end, len(words), " ".join(words)))
        line += text[end - 1 : end] == "\n"
        start = end
    return pieces


def piece_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words and 128-bit hashes, as pairs of numbers, of the pieces of ``text_pieces``."""
    ends = [0, *(found.end() for found in _PIECE_END.finditer(text)), len(text)]
    pieces = [words for start, end in pairwise(ends) if (words := text[start:end].split())]
    hashes = b"".join(map(xxh3_128_digest, map(" ".join, pieces)))
    return np.fromiter(map(len, pieces), np.int64, len(pieces)), np.frombuffer(hashes, np.uint64).reshape(-1, 2)


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window its text's number, its first piece, from 0, its number of pieces and its 128-bit key.

    Pieces are hashed once; a window's key follows from the hashes of its pieces.
    """
    counted = [piece_hashes(text) for text in texts]
    n_pieces = np.array([len(words) for words, _ in counted], np.int64)
    words = np.concatenate([np.empty(0, np.int64), *(words for words, _ in counted)])
    hashes = np.concatenate([np.empty((0, 2), np.uint64), *(hashes for _, hashes in counted)])
    text_of = np.repeat(np.arange(len(texts)), n_pieces)
    at = np.arange(len(words)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    found, keys, held = [], np.zeros_like(hashes), np.zeros_like(words)
    for size in range(1, WINDOW + 1):
        starts = max(len(words) - size + 1, 0)
        keys = keys[:starts] * _KEY_FACTOR + hashes[size - 1 :]
        held = held[:starts] + words[size - 1 :]
        whole = text_of[:starts] == text_of[size - 1 :]
        first = np.flatnonzero(whole & ((size == WINDOW) | (held >= PASSAGE_WORDS)))
        found.append((text_of[first], at[first], np.full(len(first), size), keys[first] + np.uint64(size)))
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def passage_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, at, size, key, more)``: first piece, number of pieces and 96-bit key of each window.

    ``version`` is a hash of the text, so that rows that share a ``doc_id`` but
    not their text count as different documents.  White space within a piece
    counts as one space, at its ends as none.  Rows without ``doc_id`` and
    short texts have no windows.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            text, at, size, keys = text_windows(batch.column("text").to_pylist())
            ids = [batch.column(name).to_numpy()[text] for name in ("doc_id", "version")]
            key, more = keys[:, 0].copy().view(np.int64), (keys[:, 1] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            columns = [*ids, at.astype(np.int32), size.astype(np.int8), key, more]
            names = ["doc_id", "version", "at", "size", "key", "more"]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    texts = docs.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), F.col("text").cast("string"))
    return texts.filter("doc_id is not null and text is not null").mapInArrow(
        per_batch, "doc_id long, version int, at int, size byte, key long, more int"
    )


def without_passages(text: str, repeated: Iterable[int]) -> tuple[list[int], list[int], str]:
    """Numbers of the lines removed and of those shortened, and the text left without the repeated pieces' long runs."""
    pieces = text_pieces(text)
    in_line = Counter(piece.line for piece in pieces)
    runs: list[list[int]] = []
    for at in sorted(k for k in repeated if k < len(pieces)):
        if runs and runs[-1][-1] == at - 1:
            runs[-1].append(at)
        else:
            runs.append([at])
    gone: set[int] = set()
    for run in runs:
        whole = sum(n == in_line[line] for line, n in Counter(pieces[k].line for k in run).items())
        if whole >= WINDOW or sum(pieces[k].n_words for k in run) >= PASSAGE_WORDS:
            gone.update(run)
    cut = Counter(pieces[k].line for k in gone)
    removed = sorted(line for line, n in cut.items() if n == in_line[line])
    left = {line: "" for line in sorted(cut.keys() - set(removed))}
    for k, piece in enumerate(pieces):
        if piece.line in left and k not in gone:
            part = text[piece.start : piece.end].rstrip("\n")
            follows_cut = not left[piece.line] and k - 1 in gone and pieces[k - 1].line == piece.line
            left[piece.line] += part.lstrip() if follows_cut else part
    dropped = set(removed)
    rest = [left.get(at, line) for at, line in enumerate(text.split("\n")) if at not in dropped]
    return removed, list(left), "\n".join(rest)


def _cut(text: Column, repeated: Column) -> Column:
    """``struct<removed, shortened, text>`` of ``without_passages``; its fields are null where either is null.

    It counts as not deterministic, so that Spark does not compute it once more for a filter on its result.
    """

    def rest(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = [
            (None, None, None) if text is None or found is None else without_passages(text, found)
            for text, found in zip(texts.to_pylist(), repeated.to_pylist(), strict=True)
        ]
        return pa.array([dict(zip(_REST.names, row, strict=True)) for row in rows], _REST)

    cut = F.arrow_udf(rest, "removed array<int>, shortened array<int>, text string")
    return cut.asNondeterministic()(text, repeated)


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, repeated)``: for documents that repeat earlier windows, the numbers of the pieces covered.

    Most of a window's key is enough to set aside the many that occur once; the
    others are compared by the whole of it.  The windows are computed twice,
    which takes less than storing them.
    """
    windows, place = passage_windows(docs), F.struct("doc_id", "version", "at")
    often = cut_lineage(windows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    found = cut_lineage(windows.join(often, "key", "left_semi"))
    first = cut_lineage(
        found.groupBy("key", "more").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    later = found.join(first.select("key", "more", "first"), ["key", "more"]).filter(place > F.col("first"))
    covered = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1))
    return later.select("doc_id", "version", covered.alias("piece")).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set("piece")).alias("repeated")
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, removed, text, shortened)``: each row of ``docs`` with the repeated passages taken out.

    ``removed`` lists the numbers of the lines taken out whole, from 0, and
    ``shortened`` those of lines that lost a part; empty if there are none.  A
    null text stays null and has no lines.  Rows that repeat both ``doc_id`` and
    text count as one document, so copies of a row are not removed; rows that
    share a ``doc_id`` only are documents of their own.
    """
    text, is_hit, none = F.col("text").cast("string"), F.col("repeated").isNotNull(), F.array().cast("array<int>")
    return (
        docs.select("doc_id", "text", text_version(F.col("text")).alias("version"))
        .join(cut_lineage(repeated_pieces(docs)), ["doc_id", "version"], "left")
        .withColumn("cut", _cut(F.when(is_hit, text), F.col("repeated")))
        .select(
            "doc_id",
            F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(0)).alias("n_lines"),
            F.coalesce("cut.removed", none).alias("removed"),
            F.when(is_hit, F.col("cut.text")).otherwise(text).alias("text"),
            F.coalesce("cut.shortened", none).alias("shortened"),
        )
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.  Documents of which no line is left are dropped."""
    repeated, version = free_name(docs.columns, "repeated"), free_name(docs.columns, "version")
    found = cut_lineage(repeated_pieces(docs)).withColumnsRenamed({"repeated": repeated, "version": version})
    is_hit = F.col(repeated).isNotNull()
    rest = _cut(F.when(is_hit, F.col("text")), F.col(repeated))["text"]
    return (
        docs.withColumn(version, text_version(F.col("text")))
        .join(found, ["doc_id", version], "left")
        .withColumn("text", F.when(is_hit, rest).otherwise(F.col("text")))
        .filter(~is_hit | (F.trim("text") != ""))
        .select(docs.columns)
    )

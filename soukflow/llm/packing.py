"""Packs whole documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first.  Among the open
sequences that can take a piece under every capacity, the one chosen has the
smallest weighted norm of what would be left, or the largest weighted dot
product of the piece with what is left.

Texts become token ids where they are read.  Pieces that fill a sequence stay
there; the others are spread by hash over groups of about ``GROUP_PIECES``, and
each task packs one group.  So every group is full and mixed however the input's
files are laid out, and costs the same at any size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.llm.token_ids import WordTokenizer
from soukflow.llm.words import slices

GROUP_PIECES = 8192
_SLICE_BYTES = 2 << 20
SEPARATOR_ID = 0
_PIECE = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each of the three counts when one is chosen.

    A limit of None follows from the tokens: it takes part in the choice but never costs a sequence.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.2, 0.2)
    choose_by: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece; sequences are numbered from 0.

    A piece that breaks a capacity on its own gets a sequence to itself.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)[:, None]
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, numbers, used, count = np.empty((3, len(lengths)), np.int64), np.empty(len(lengths), np.int64), 0, 0
    smallest = int(lengths.min()) if len(lengths) else 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        need = np.array([[length], [1], [length * length]])
        after = left[:, :used] - need
        share = after / limits[:, None]
        if capacity.choose_by == "norm":
            score = (weights * share * share).sum(axis=0)
        else:
            score = -(weights * (need / limits[:, None]) * (left[:, :used] / limits[:, None])).sum(axis=0)
        score[(after < 0).any(axis=0)] = np.inf
        best = int(score.argmin()) if used else -1
        if best < 0 or score[best] == np.inf:
            best, used = used, used + 1
            left[:, best], numbers[best], count = limits, count, count + 1
        sequence[at], offset[at] = numbers[best], limits[0] - left[0, best]
        left[:, best] -= need[:, 0]
        if left[0, best] < smallest or left[1, best] < 1 or left[2, best] < smallest * smallest:
            used -= 1  # it can take no piece of this group any more
            left[:, best], numbers[best] = left[:, used], numbers[used]
    return sequence, offset


def _with_places(pieces: pa.Table, sequence: np.ndarray, offset: np.ndarray) -> pa.Table:
    """The pieces with their sequence and their place in it, before the token ids."""
    at = len(_PIECE)
    return pieces.add_column(at, "sequence_id", pa.array(sequence)).add_column(at + 1, "offset", pa.array(offset))


def _in_pieces(docs: DataFrame, vocabulary: str, size: int, with_ids: bool) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, token_ids])`` for every piece of at most ``size`` tokens."""
    separator = np.array([SEPARATOR_ID], np.uint32)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(vocabulary)
        for batch in slices(batches, "text", _SLICE_BYTES):
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.concatenate([words.ids(text), separator]).astype("<u4")
                rows += [(doc_id, i, at, ids[at : at + size]) for i, at in enumerate(range(0, len(ids), size))]
            doc_ids, pieces, starts, ids = zip(*rows, strict=True)
            lengths = np.array([len(i) for i in ids], np.int64)
            columns = [
                pa.array(doc_ids, pa.int64()),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths),
                pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
            ]
            if with_ids:
                ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, [*_PIECE, *["token_ids"] * with_ids])

    schema = ", ".join(f"{name} {kind}" for name, kind in _PIECE.items()) + ", token_ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(per_partition, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(), with_ids: bool = True
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset[, token_ids]``.

    ``tokenizer`` is a vocabulary file's path, by default
    ``$TOKENIZER_DIR/word_bpe_49k.json``.  A document's ids end with a
    separator, so a null or empty text is one token.  Only documents over the
    token capacity are cut.  Rows that repeat a ``doc_id`` are packed each on
    their own.  ``ids_crc32`` is the CRC-32 of the piece's little-endian 32-bit
    ids; ``sequence_id`` and ``offset`` place the piece.

    The rows of ``docs`` are counted first, for the number of groups.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    groups = max(1, round(docs.count() / GROUP_PIECES))
    pieces = _in_pieces(docs, path, capacity.tokens, with_ids)

    def placed(batches: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        # in an order of their own, so that a task that runs again packs alike
        rows = pa.Table.from_batches(batches).sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return _with_places(rows, sequence + first, offset), first + int(sequence.max()) + 1

    def per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, next_sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            full = pc.equal(batch["length"], capacity.tokens)
            whole, rest = pa.Table.from_batches([batch.filter(full)]), batch.filter(pc.invert(full))
            if whole.num_rows:
                numbers = np.arange(next_sequence, next_sequence + whole.num_rows)
                next_sequence += whole.num_rows
                yield from _with_places(whole, numbers, np.zeros_like(numbers)).to_batches()
            waiting, held = [*waiting, rest], held + rest.num_rows
            if held >= 2 * GROUP_PIECES:
                packed, next_sequence = placed(waiting, next_sequence)
                yield from packed.to_batches()
                waiting, held = [], 0
        if held:
            yield from placed(waiting, next_sequence)[0].to_batches()

    names = [*_PIECE, "sequence_id", "offset", *["token_ids"] * with_ids]
    schema = ", ".join(f"{name} {_PIECE.get(name, 'long')}" for name in names if name != "token_ids")
    by_group = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return by_group.mapInArrow(per_group, schema + ", token_ids array<int>" * with_ids)

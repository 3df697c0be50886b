"""Scores texts by an n-gram language model smoothed with deleted interpolation.

The probability of a word mixes maximum-likelihood estimates: of the word after
its predecessor, of the word alone, and a uniform one.  The mixture weights
depend on how often the predecessor was seen, in buckets of powers of two, and
are learned by expectation-maximisation on a part of the training texts that is
deleted from the counts meanwhile.

Counts cover the whole corpus and are held nowhere at once.  Documents are
stored as blocks of word numbers.  Each block asks the shards of the key space
for the counts of its distinct n-grams; a shard adds up what all blocks
counted and answers each one.  A frequent n-gram is asked for once per block,
so no shard is hotter than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from soukflow.llm.words import slices, spaced_words
from soukflow.session import cut_lineage

_BLOCK_BYTES = 12 << 20
#: N-grams are known by hashes of so many bits; the lowest one tells words (odd) from pairs (even).
_KEY_BITS = 56
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Held-out counts are summed up in steps of an eighth of an octave.
_STEPS = 8
_EM_ROUNDS = 60
_BUCKETS = 64

LEARNED, DELETED, UNSEEN = 0, 1, 2
BLOCK = "block long, doc_ids array<long>, parts array<int>, lengths array<long>, words binary, ids binary"


def _packed(values: np.ndarray) -> bytes:
    """Compressed by the place of bytes in their numbers, so that leading zeros cost nothing."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], size * width, "zstd", asbytes=True) if size else b""
    return np.frombuffer(planes, np.uint8).reshape(width, size).T.copy().view(kind).reshape(size)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _word_keys(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return hashes >> np.uint64(64 - _KEY_BITS) | np.uint64(1)


_END = _word_keys([b" end of text "])


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows of ``BLOCK``: documents with their part, token counts and tokens as numbers of the block's words.

    Blocks with odd numbers hold the ``DELETED`` documents, and no others do.
    """

    def encoded(batch: pa.RecordBatch, block: int) -> pa.RecordBatch:
        texts = [np.append(_word_keys(spaced_words(text)), _END) for text in batch.column("text").to_pylist()]
        words, ids = np.unique(np.concatenate(texts), return_inverse=True)
        row = {
            "block": block,
            "doc_ids": batch.column("doc_id").to_pylist(),
            "parts": batch.column("part").to_pylist(),
            "lengths": [len(text) for text in texts],
            "words": _packed_keys(words),
            "ids": _packed(ids.astype(np.uint32)),
        }
        return pa.RecordBatch.from_pylist([row], schema)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", _BLOCK_BYTES):
            deleted = pc.equal(batch.column("part"), DELETED)
            for odd, chosen in enumerate((pc.invert(deleted), deleted)):
                if (part := batch.filter(chosen)).num_rows:
                    yield encoded(part, block + odd)
            block += 2

    numbers = pa.list_(pa.int64())
    schema = pa.schema(
        [("block", pa.int64()), ("doc_ids", numbers), ("parts", pa.list_(pa.int32())), ("lengths", numbers)]
        + [("words", pa.binary()), ("ids", pa.binary())]
    )
    return docs.mapInArrow(per_batch, BLOCK)


@dataclass
class Tokens:
    """A block's distinct n-gram keys in order, and where each token finds its word, predecessor and pair."""

    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    starts: np.ndarray
    part: np.ndarray

    @classmethod
    def of(cls, block: dict) -> Tokens:
        words, ids = _unpacked_keys(block["words"]), _unpacked(block["ids"], np.uint32).astype(np.int64)
        lengths = np.array(block["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        # a text's first word follows the end of another one
        before = np.r_[0, ids[:-1]]
        before[starts] = np.searchsorted(words, _END)
        mixed = (words[before] * _ODD + words[ids]) * _MIX
        pairs, pair = np.unique(mixed >> np.uint64(65 - _KEY_BITS) << np.uint64(1), return_inverse=True)
        keys = np.concatenate([words, pairs])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        of_word = place[: len(words)]
        part = np.repeat(np.array(block["parts"], np.int64), lengths)
        return cls(keys[order], of_word[ids], of_word[before], place[len(words) :][pair], starts, part)

    def counted(self, part: int) -> np.ndarray:
        """For each key, how often it occurs in the block's documents of one part."""
        chosen, size = self.part == part, len(self.keys)
        both = np.concatenate([self.word[chosen], self.pair[chosen]])
        return np.bincount(both, minlength=size).astype(np.uint32)


def _counts(blocks: DataFrame) -> DataFrame:
    """``(block, shard, total, learned, n_words)``: corpus counts of each block's keys, in their order.

    Only the held-out blocks are told what was ``learned`` without them.  One row per shard has no block, and the number of distinct words learned there.
    """
    shards = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array([(shard << _KEY_BITS) // shards for shard in range(shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                tokens = Tokens.of(block)
                cuts = np.searchsorted(tokens.keys, bounds)[1:]
                counts = [tokens.counted(part) for part in (LEARNED, DELETED)]
                parts = [[_packed_keys(part) for part in np.split(tokens.keys, cuts)]]
                parts += [[_packed(part) for part in np.split(column, cuts)] for column in counts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(shards, dtype=np.int32)),
                        pa.array([block["block"]] * shards, pa.int64()),
                        *(pa.array(part, pa.binary()) for part in parts),
                    ],
                    ["shard", "block", "keys", "learned", "deleted"],
                )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(data) for data in asked["keys"].to_pylist()]
        distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        totals = []
        for name in ("learned", "deleted"):
            own = np.concatenate([_unpacked(data, np.uint32) for data in asked[name].to_pylist()])
            totals.append(np.bincount(of, own, len(distinct)).astype(np.uint64))
        n_words = int(((distinct & np.uint64(1) == 1) & (totals[0] + totals[1] > 0)).sum())
        size, blocks = asked.num_rows, asked["block"].to_pylist()
        learned = [_packed(t) if block % 2 else None for t, block in zip(np.split(totals[0][of], cuts), blocks, strict=True)]
        return pa.table(
            {
                "block": pa.array([*blocks, None], pa.int64()),
                "shard": pa.array([asked["shard"][0].as_py()] * (size + 1), pa.int32()),
                "total": pa.array([*(_packed(t) for t in np.split((totals[0] + totals[1])[of], cuts)), None], pa.binary()),
                "learned": pa.array([*learned, None], pa.binary()),
                "n_words": pa.array([None] * size + [n_words], pa.int64()),
            }
        )

    asked = blocks.mapInArrow(ask, "shard int, block long, keys binary, learned binary, deleted binary")
    return asked.groupBy("shard").applyInArrow(
        answer, "block long, shard int, total binary, learned binary, n_words long"
    )


@dataclass
class Estimates:
    """Each token's three maximum-likelihood estimates and the bucket of its predecessor's count."""

    estimates: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, counts: np.ndarray, n_tokens: int, n_words: int) -> Estimates:
        context = counts[tokens.context].astype(float)
        pair = counts[tokens.pair] / np.maximum(context, 1)
        word = counts[tokens.word] / max(n_tokens, 1)
        bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0)
        return cls(np.array([pair, word, np.full(len(pair), 1 / (n_words + 1))]), bucket)


def learn_weights(cells: list[tuple[int, int, int, int]], n_words: int) -> np.ndarray:
    """Mixture weights, one row of three per bucket, by expectation-maximisation.

    A cell holds a bucket, the logarithms of both estimates in steps (positive:
    the estimate is zero) and how many held-out tokens share them.  A bucket
    without tokens gets the weights of all tokens.
    """
    if not cells:
        return np.full((_BUCKETS, 3), 1 / 3)
    bucket, pair, word, n = np.array(cells, float).T
    estimates = np.array(
        [*(np.where(step > 0, 0, 2 ** (step / _STEPS)) for step in (pair, word)), np.full(len(n), 1 / (n_words + 1))]
    )
    bucket = bucket.astype(int)

    def fit(group: np.ndarray, groups: int) -> np.ndarray:
        weights = np.full((groups, 3), 1 / 3)
        for _ in range(_EM_ROUNDS):
            shares = weights[group].T * estimates
            shares *= n / shares.sum(axis=0)
            # one token more for each estimate keeps every weight above zero
            sums = np.array([np.bincount(group, share, groups) + 1 for share in shares]).T
            weights = sums / sums.sum(axis=1, keepdims=True)
        return weights

    weights = fit(bucket, _BUCKETS)
    weights[np.bincount(bucket, n, _BUCKETS) == 0] = fit(np.zeros_like(bucket), 1)[0]
    return weights


def _answered(block: pa.Table, answers: pa.Table, name: str) -> tuple[dict, Tokens, np.ndarray]:
    """The block, its tokens and the named counts of their keys."""
    row, counts = block.to_pylist()[0], answers.sort_by("shard")[name].to_pylist()
    return row, Tokens.of(row), np.concatenate([_unpacked(data, np.uint64) for data in counts])


def score_texts(docs: DataFrame, part: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, one row per row of ``docs``.

    ``part`` is ``LEARNED`` or ``DELETED`` for texts to learn from, the latter
    held out while weights are learned, and ``UNSEEN`` for others.  Tokens are
    a text's words and one end; a null text has the end only.  Scores are log10
    probabilities of the text: ``score`` by the mixture, ``base_score`` by word
    counts plus one.  Without texts to learn from all words are equally likely.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), part.cast("int").alias("part"))
    blocks = cut_lineage(_blocks(texts))
    counts = cut_lineage(_counts(blocks))
    n_words = counts.agg(F.sum("n_words")).first()[0] or 0
    sizes = (
        blocks.select(F.explode(F.arrays_zip("parts", "lengths")).alias("doc"))
        .groupBy("doc.parts")
        .agg(F.sum("doc.lengths").alias("n"))
        .collect()
    )
    n_tokens = {row.parts: row.n for row in sizes}
    n_learned = n_tokens.get(LEARNED, 0)
    n_all = n_learned + n_tokens.get(DELETED, 0)
    counts = counts.filter("block is not null")

    def answered(where: str):
        return blocks.filter(where).groupBy("block").cogroup(counts.filter(where).groupBy("block"))

    def held_out(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, tokens, learned = _answered(block, answers, "learned")
        found = Estimates.of(tokens, learned, n_learned, n_words)
        with np.errstate(divide="ignore"):
            logs = np.log2(found.estimates[:2]) * _STEPS
        steps = np.where(np.isfinite(logs), np.round(logs), 1).astype(np.int64)
        cells, n = np.unique(np.vstack([found.bucket, steps]), axis=1, return_counts=True)
        return pa.table(dict(zip(("bucket", "pair", "word", "n"), map(pa.array, [*cells, n]), strict=True)))

    cells = answered("block % 2 = 1").applyInArrow(held_out, "bucket long, pair long, word long, n long")
    cells = cells.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights([tuple(cell) for cell in cells], n_words)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, tokens, total = _answered(block, answers, "total")
        found = Estimates.of(tokens, total, n_all, n_words)
        mixture = (weights[found.bucket].T * found.estimates).sum(axis=0)
        of_word = total[tokens.word]
        base = (of_word + 1.0) / (n_all + n_words + 1)
        per_token = (of_word > 0).astype(np.int64), np.log10(base), np.log10(mixture)
        known, base_score, own_score = (np.add.reduceat(values, tokens.starts) for values in per_token)
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_tokens": pa.array(row["lengths"], pa.int64()),
                "n_known": pa.array(known),
                "train_tokens": pa.array([n_all] * len(known), pa.int64()),
                "base_score": pa.array(base_score),
                "score": pa.array(own_score),
            }
        )

    return answered("true").applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

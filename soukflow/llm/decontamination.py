"""Finds and removes benchmark passages in documents with an FM-index per shard.

A phrase is a run of ``window_words`` consecutive words of a benchmark item, or
the whole item if it has fewer.  Each task cuts its documents into shards of a
bounded size, indexes a shard's words and searches all phrases in it at once;
the words inside any occurrence form the spans to remove.

A word that no benchmark item has can be in no phrase, so the index keeps one
separator for each run of such words.  The benchmark reaches the tasks in
blocks of bounded size; a benchmark of several blocks takes one pass each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.llm.fm_index import FMIndex
from soukflow.llm.words import free_name, plain_word_bytes, plain_words, slices

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 6 << 20
FINDINGS = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"
_FINDINGS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class Phrases:
    """Phrases as rows of symbols, grouped by length, with the items that hold each."""

    symbols: dict[bytes, int]
    rows: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def compile_phrases(items: Iterable[tuple[str | None, str | None]], window_words: int) -> Phrases:
    """The distinct phrases of ``(item_id, text)`` rows; items without words or id give none."""
    symbols: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        numbers = [symbols.setdefault(word, len(symbols) + 1) for word in plain_words(text)]
        width = min(window_words, len(numbers))
        for start in range(len(numbers) - width + 1 if width and item_id is not None else 0):
            holders.setdefault(tuple(numbers[start : start + width]), set()).add(item_id)
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for phrase in holders:
        by_length.setdefault(len(phrase), []).append(phrase)
    return Phrases(
        symbols,
        {width: np.array(rows, np.int64) for width, rows in by_length.items()},
        {width: [sorted(holders[row]) for row in rows] for width, rows in by_length.items()},
    )


def merged(spans: np.ndarray) -> np.ndarray:
    """Rows ``(first, last)`` joined where they overlap or touch."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.r_[True, spans[1:, 0] > reach[:-1] + 1]
    return np.column_stack([spans[opens, 0], reach[np.r_[opens[1:], True]]])


def search_shard(texts: list[str | None], phrases: Phrases) -> list[tuple[int, np.ndarray, set[str]]]:
    """For each text: its number of words, the merged word spans of phrases, the items they come from."""
    words = [plain_words(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts + 1)  # a separator follows each text
    known = np.fromiter(
        map(phrases.symbols.get, chain.from_iterable(chain(w, (b"",)) for w in words), repeat(0)), np.int64, ends[-1]
    )
    kept = np.flatnonzero((known != 0) | np.r_[True, known[:-1] != 0])
    found: list[tuple[int, np.ndarray, set[str]]] = [(int(n), np.empty((0, 2), np.int64), set()) for n in counts]
    if not known.any() or not phrases.rows:
        return found
    index = FMIndex(known[kept])
    hits: dict[int, list[tuple[int, int]]] = {}
    for width, rows in phrases.rows.items():
        which, at = index.occurrences(rows)
        first = kept[at]
        text_of = np.searchsorted(ends, first, side="right")
        first = first - np.r_[0, ends][text_of]
        for text, row, start in zip(text_of.tolist(), which.tolist(), first.tolist(), strict=True):
            hits.setdefault(text, []).append((start, start + width - 1))
            found[text][2].update(phrases.items[width][row])
    for text, spans in hits.items():
        found[text] = (found[text][0], merged(np.array(spans, np.int64)), found[text][2])
    return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's distinct ``(item_id, text)`` rows, in lists of about ``block_bytes`` of text."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes) or 1
    for block in range(count):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield [(row.item_id, row.text) for row in part.collect()]


def with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    findings: str,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
    then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """``docs`` with a column ``findings``: the number of words, merged word spans and their items.

    ``benchmark`` has ``item_id`` and ``text``.  A null or wordless text has no
    words and no spans.  An empty benchmark, or one without words, finds nothing.
    ``then`` changes the batches once all is found, in the same Python process.
    """
    context = docs.sparkSession.sparkContext
    columns = docs.columns

    def scan(shared, then):
        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SHARD_BYTES):
                results = search_shard(batch.column("text").to_pylist(), shared.value)
                earlier = batch.column(findings).to_pylist()
                rows = []
                for (n_words, spans, items), seen in zip(results, earlier, strict=True):
                    if seen:
                        old = np.array([(s["first"], s["last"]) for s in seen["spans"]], np.int64).reshape(-1, 2)
                        spans, items = merged(np.concatenate([old, spans])), items.union(seen["items"])
                    rows.append(
                        {
                            "n_words": n_words,
                            "spans": [{"first": a, "last": b} for a, b in spans.tolist()],
                            "items": sorted(items),
                        }
                    )
                arrays = [batch.column(c) for c in columns] + [pa.array(rows, _FINDINGS_ARROW)]
                found = pa.RecordBatch.from_arrays(arrays, [*columns, findings])
                yield then(found) if then else found

        return per_batch

    out = docs.withColumn(findings, F.lit(None).cast(FINDINGS))
    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    for following in chain(blocks, [None]):
        shared = context.broadcast(compile_phrases(block, window_words))
        out = out.mapInArrow(scan(shared, then if following is None else None), out.schema)
        block = following
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``(doc_id, n_words, spans, items)``, one row per row of ``docs``."""
    found = with_findings(docs.select("doc_id", F.col("text").cast("string")), benchmark, "found", window_words)
    return found.select("doc_id", "found.n_words", "found.spans", "found.items")


def cut_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text without the given runs of words and what lies between their words."""
    at = [m.span() for m in re.finditer(rb"[^ ]+", _spaced(text))]
    data, kept, position = text.encode(), [], 0
    for first, last in spans:
        kept.append(data[position : at[first][0]])
        position = at[last][1]
    return b"".join([*kept, data[position:]]).decode()


def _spaced(text: str) -> bytes:
    return re.sub(rb"\s", b" ", plain_word_bytes(text))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` with the benchmark's passages cut from ``text``.

    A document keeps the rest of its text; one that consisted of such passages
    only, so that no word is left, is dropped.  Others stay as they are.  Passages
    are cut where they are found, so a task needs one Python process.
    """
    findings = free_name(docs.columns, "findings")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = [[(s["first"], s["last"]) for s in found["spans"]] for found in batch.column(findings).to_pylist()]
        if not any(runs):
            return batch
        at = batch.schema.get_field_index("text")
        texts = [cut_words(text, spans) if spans else text for text, spans in zip(batch[at].to_pylist(), runs, strict=True)]
        return batch.set_column(at, batch.schema.field(at), pa.array(texts, batch[at].type))

    found = with_findings(docs, benchmark, findings, window_words, then=cut)
    spans = F.col(f"{findings}.spans")
    is_hit = F.size(spans) > 0
    hit_words = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.filter(~is_hit | (hit_words < F.col(f"{findings}.n_words"))).select(docs.columns)

"""Near-duplicate documents by SimHash fingerprints and a multi-index of their segments.

A fingerprint's bit is the majority of that bit over the XXH64 values of the
document's word shingles.  Two documents link when their fingerprints differ
in few bits; groups are the connected components of these links.

The index has one table per segment of the fingerprint, keyed by the bits of all
other segments.  A look-up enumerates a small Hamming ball within each of the
segments before the table's own, fetches the table's matches, and verifies their
complete distance.  Two fingerprints that differ in two bits meet in the table of
the later one's segment.  A bucket holds only fingerprints that differ within a
single segment, so even thousands of near copies spread over many buckets.

Copies are reduced to one row per fingerprint before the index is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from soukflow.llm.words import free_name, slices, spaced_words, text_version
from soukflow.operators.components import component_stars
from soukflow.session import cut_lineage

BITS = 64
HASH_SEED = 42
_SHINGLES_AT_ONCE = 200_000
_SLICE_BYTES = 8 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as an unsigned number; zero for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, total, _SHINGLES_AT_ONCE):
        count = min(_SHINGLES_AT_ONCE, total - start)
        some = np.fromiter(islice(hashes, count), np.uint64, count)
        ones += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, version, bits)`` for every row of ``docs``.

    ``version`` tells apart the texts of rows that share a ``doc_id``; ``bits``
    is the fingerprint as a signed long.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            values = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            bits = pa.array(np.array(values, np.uint64).view(np.int64))
            columns = [batch.column("doc_id"), batch.column("version"), bits]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text_version(text).alias("version"), text.alias("text")).mapInArrow(
        per_batch, "doc_id long, version int, bits long"
    )


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segment_bits(segments: int) -> list[range]:
    """The bit places of each segment; the widths differ by one at most."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [range(low, high) for low, high in zip(cuts, cuts[1:], strict=False)]


def table_key(bits: Column, own: range) -> Column:
    """The key of a fingerprint in one segment's table: its bits outside the segment.

    Keys of different tables may coincide; the complete distance tells such matches apart.
    """
    return bits.bitwiseAND(F.lit(_signed(((1 << BITS) - 1) ^ sum(1 << place for place in own))))


def probe_keys(bits: Column, max_bits: int, segments: int) -> Column:
    """The keys to look up: in each table, the fingerprint's own and those one bit away in an earlier segment."""
    keys = []
    for own in _segment_bits(segments):
        ball = [0, *(1 << place for place in range(own.start))] if max_bits == 2 else [0]
        key = table_key(bits, own)
        keys += [key.bitwiseXOR(F.lit(_signed(flip))) for flip in ball]
    return F.array(*keys)


def linked_fingerprints(nodes: DataFrame, max_bits: int, segments: int = 4) -> DataFrame:
    """``(src, dst)`` fingerprints that differ in at most ``max_bits`` (0 to 2) bits.

    ``nodes`` has one row ``bits`` per distinct fingerprint.  Every such pair is
    found, some of them more than once.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are linked at 0, 1 or 2 differing bits")
    tables = F.array(*(table_key(F.col("bits"), own) for own in _segment_bits(segments)))
    stored = nodes.select(F.col("bits").alias("dst"), F.explode(tables).alias("key"))
    probes = nodes.select(F.col("bits").alias("src"), F.explode(probe_keys(F.col("bits"), max_bits, segments)).alias("key"))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))).between(1, max_bits)
    return probes.join(stored, (probes["key"] == stored["key"]) & near).select("src", "dst")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, version, bits, first)`` per row of ``docs``; ``first`` is its group's smallest ``(doc_id, version)``."""
    marked = cut_lineage(fingerprints(docs, shingle_words))
    nodes = cut_lineage(
        marked.filter(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min(F.struct("doc_id", "version")).alias("own"))
    )
    stars = component_stars(linked_fingerprints(nodes.select("bits"), max_bits))
    grouped = cut_lineage(
        nodes.join(stars, nodes["bits"] == stars["node"], "left").select(
            "bits", "own", F.coalesce("label", "bits").alias("group")
        )
    )
    firsts = grouped.groupBy("group").agg(F.min("own").alias("first"))
    return marked.join(cut_lineage(grouped.join(firsts, "group").select("bits", "first")), "bits", "left")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Texts without words, null texts among them, all
    have fingerprint zero and are linked like any others.  Rows that repeat a
    ``doc_id`` are kept and grouped by their own fingerprints.  A row without
    ``doc_id`` links nothing and has no component.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("first.doc_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` but not their text are judged each on their
    own; of copies of a row one stays.  Rows without ``doc_id`` all stay.
    """
    version = free_name(docs.columns, "version")
    kept = _grouped(docs, shingle_words, max_bits).filter("doc_id = first.doc_id and version = first.version")
    kept = cut_lineage(kept.select("doc_id", F.col("version").alias(version)).distinct())
    named = docs.withColumn(version, text_version(F.col("text"))).join(kept, ["doc_id", version], "left_semi")
    one = named.dropDuplicates(["doc_id", version]).select(docs.columns)
    return one.unionByName(docs.filter(F.col("doc_id").isNull()))

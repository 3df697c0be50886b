"""Words of UTF-8 texts, and Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD_BYTE = [chr(b).isalnum() if b < 128 else True for b in range(256)]
_PLAIN = bytes(low if _IS_WORD_BYTE[low] else 32 for low in _LOWER)


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case.  Null has none."""
    return text.encode().translate(_LOWER).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and any non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(_PLAIN).split() if text else []


def plain_word_bytes(text: str) -> bytes:
    """The text's bytes with every byte that is in no plain word replaced by a space."""
    return text.encode().translate(_PLAIN)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of at most ``max_rows`` rows whose texts hold about ``max_bytes``; one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (held + (size or 0) > max_bytes or i - start == max_rows):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def free_name(columns: Iterable[str], base: str) -> str:
    """``base``, with underscores added until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_version(text: Column) -> Column:
    """Tells apart the texts of rows that share a ``doc_id``, by a 32-bit hash."""
    return F.hash(text.cast("string"))

"""Content identity of legacy export records.

A record's id is the SHA-256 of its canonical JSON text: keys sorted at every
depth, ``", "`` between items and ``": "`` after keys, non-ASCII characters
as ``\\uXXXX`` escapes, integers as integers and other numbers in shortest
round-trip form keeping ``.0``.  That is exactly the text Python's standard
``json.dumps(value, sort_keys=True)`` writes, so the per-row work is one call
into the standard library, run over Arrow batches; hashing stays JVM-side.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# Ship this module's code with its UDFs, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _canonical_text(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def canonical_json(records: pd.Series) -> pd.Series:
    """Canonical JSON text of each record; NULL when the text is not JSON or is nested too deeply."""
    return records.map(_canonical_text)


def content_id(canonical: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical text's UTF-8 bytes."""
    return F.sha2(canonical, 256)


def _mended_text(line: str) -> str | None:
    try:
        event = json.loads(line)
    except (ValueError, RecursionError):
        return None
    if not isinstance(event, dict):
        return None
    if isinstance(event.get("payload"), str):
        try:
            event["payload"] = json.loads(event["payload"])
        except (ValueError, RecursionError):
            return None
    return json.dumps(event, sort_keys=True)


@F.pandas_udf(T.StringType())
def mended_json(lines: pd.Series) -> pd.Series:
    """Canonical text of each JSON object, where the last of repeated keys counts and a payload in quotes is unpacked.

    NULL when the line, or the quoted payload, is not JSON.
    """
    return lines.map(_mended_text)

"""Stand-ins for the email addresses in JSON payloads, the same for the same address everywhere."""

from __future__ import annotations

import hashlib
import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with its UDFs, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_DIGITS = 24
#: What Unicode calls white space; ``\s`` would count four control characters more.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# a match starts where a run does, so that a long run without an address is read once
_ADDRESS = re.compile(f"(?<![^{_SPACE}])[^{_SPACE}@]*+@[^{_SPACE}]*+")


def _replaced(value, secret: str) -> tuple[object, int]:
    """The JSON value with a token for each run that holds an ``@``, and how many there were."""
    if isinstance(value, str):
        return _ADDRESS.subn(lambda run: _token(run.group(), secret), value)
    if isinstance(value, dict):
        parts = [_replaced(part, secret) for part in value.values()]
        return dict(zip(value, (part for part, _ in parts), strict=True)), sum(n for _, n in parts)
    if isinstance(value, list):
        parts = [_replaced(part, secret) for part in value]
        return [part for part, _ in parts], sum(n for _, n in parts)
    return value, 0


def _token(address: str, secret: str) -> str:
    digest = hashlib.sha256((secret + address.lower()).encode("utf-8", "surrogatepass"))
    return "c_" + digest.hexdigest()[:TOKEN_DIGITS]


def without_addresses(payload: Column, secret: str) -> Column:
    """``struct<payload, replaced>``: canonical JSON text without addresses, and the number of runs replaced.

    Keys stay as they are.  A text that is not JSON, or is nested too deeply to be
    read, gives nulls, so that no address slips through.
    """

    @F.pandas_udf("payload string, replaced bigint")
    def copied(payloads: pd.Series) -> pd.DataFrame:
        rows = []
        for text in payloads:
            try:
                value, replaced = _replaced(json.loads(text), secret)
                rows.append((json.dumps(value, sort_keys=True), replaced))
            except (TypeError, ValueError, RecursionError):
                rows.append((None, None))
        return pd.DataFrame(rows, columns=["payload", "replaced"]).astype({"replaced": "Int64"})

    return copied(payload)

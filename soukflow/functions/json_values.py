"""Rules for reading values out of schemaless JSON payloads.

Payloads are parsed once into a VARIANT.  Three notions of "having a value"
matter and none of them is a plain ``coalesce``:

* present: the key exists, even when it holds JSON null;
* present and not null: the key exists and is not JSON null;
* truthy: as in Python's ``or`` chain, which skips a missing key, null,
  0, 0.0, "", false, [] and {} but keeps the string "0".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_path(dotted: str) -> str:
    """Turn a dotted payload path such as ``customer.email`` into a variant path."""
    parts = [p.replace("'", "\\'") for p in dotted.split(".")]
    return "$" + "".join(f"['{p}']" for p in parts)


def value_at(v: Column, dotted: str) -> Column:
    """The sub-value at ``dotted``: SQL NULL when missing, a variant null when JSON null."""
    return F.try_variant_get(v, variant_path(dotted), "variant")


def is_present(x: Column) -> Column:
    return x.isNotNull()


def is_json_null(x: Column) -> Column:
    return F.is_variant_null(x)


def has_value(x: Column) -> Column:
    """Present and not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def json_type(x: Column) -> Column:
    """STRING, BOOLEAN, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<..>, ARRAY<..> or VOID."""
    return F.schema_of_variant(x)


def is_object(x: Column) -> Column:
    return F.coalesce(json_type(x).startswith("OBJECT"), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


# JSON texts of falsy values: null, false, "", [], {} and any spelling of zero.
_FALSY_JSON = r'^(null|false|""|\[\]|\{\}|-?0+(\.0*)?([eE][-+]?[0-9]+)?)$'


def is_truthy(x: Column) -> Column:
    """Python truthiness of a JSON value; a missing key is falsy."""
    falsy = F.to_json(x).rlike(_FALSY_JSON)
    return x.isNotNull() & ~falsy


def as_text(x: Column) -> Column:
    """A JSON value as text: strings unquoted, other values as their JSON text."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))


def as_double(x: Column) -> Column:
    """Numbers as double; numeric text is cast, other text gives null."""
    return F.try_variant_get(x, "$", "double")


def first_truthy(v: Column, keys: Sequence[str]) -> Column:
    """The first of ``keys`` whose value is truthy, as a variant; NULL when none is."""
    expr = None
    for key in reversed(list(keys)):
        x = value_at(v, key)
        expr = F.when(is_truthy(x), x) if expr is None else F.when(is_truthy(x), x).otherwise(expr)
    return expr


def first_with_value(v: Column, paths: Sequence[str]) -> Column:
    """The first of ``paths`` that is present and not JSON null, as a variant."""
    expr = F.lit(None).cast("variant")
    for path in reversed(list(paths)):
        x = value_at(v, path)
        expr = F.when(has_value(x), x).otherwise(expr)
    return expr


def to_text_or_null(x: Column) -> Column:
    """A JSON string's text; NULL for any other value."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))

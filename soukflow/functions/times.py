"""Parsing the text times that envelopes and payloads carry.

All times are UTC.  Every parser normalises its input to ISO text with an
explicit ``Z`` before casting, so the result does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"
SLASH_FORM = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"
MINUTE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"


def _cast_utc(iso_without_zone: Column) -> Column:
    return F.concat(iso_without_zone, F.lit("Z")).try_cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """Envelope time rule.

    ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an optional ``Z``
    or ``+00:00``, or ``yyyy/MM/dd HH:mm:ss``; anything else gives NULL.
    """
    iso = _cast_utc(F.regexp_replace(text, r"(Z|\+00:00)$", ""))
    slash = _cast_utc(F.regexp_replace(text, r"^(\d{4})/(\d{2})/(\d{2}) ", "$1-$2-$3T"))
    return F.when(text.rlike(ISO_FORM), iso).when(text.rlike(SLASH_FORM), slash)


def parse_minute_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` read as UTC."""
    return F.when(
        text.rlike(MINUTE_FORM),
        _cast_utc(F.concat(F.regexp_replace(text, " ", "T"), F.lit(":00"))),
    )


def parse_payload_time(value: Column, value_format: str | None) -> Column:
    """A payload time (a variant) read in the vendor's declared format."""
    from soukflow.functions.json_values import to_text_or_null

    if value_format == "epoch_seconds":
        text = F.to_json(value)
        return F.when(
            text.rlike(r"^-?\d+$"), F.timestamp_seconds(F.try_variant_get(value, "$", "bigint"))
        )
    text = to_text_or_null(value)
    if value_format == "yyyy-MM-dd HH:mm":
        return parse_minute_time(text)
    if value_format == "yyyy/MM/dd HH:mm:ss":
        return F.when(text.rlike(SLASH_FORM), parse_event_time(text))
    if value_format == "iso":
        return F.when(text.rlike(ISO_FORM), parse_event_time(text))
    return F.lit(None).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)

"""Text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_key(email: Column) -> Column:
    """Customer key: the email trimmed of white space and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def trim_ws(text: Column) -> Column:
    """Strip leading and trailing white space of any kind (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def normalized_status(status: Column) -> Column:
    """Payment status for comparisons: trimmed and upper-cased."""
    return F.upper(trim_ws(status))

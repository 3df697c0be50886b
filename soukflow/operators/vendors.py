"""Alias-driven reading of the vendors' payloads.

Every vendor puts each field somewhere else, and about one payload in seven
uses a drifted shape with renamed keys.  The alias table says, per event type
and vendor, where each field lives (preference 1 is the base shape's path,
preference 2 its drifted rename).  It is configuration: a few hundred rows at
most, read once on the driver and compiled into a single projection of
variant look-ups, so the event data itself is read in one pass.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.functions.json_values import (
    as_double,
    as_text,
    first_with_value,
    has_value,
    value_at,
    variant_path,
)
from soukflow.functions.times import parse_event_time, parse_payload_time

TEXT_FIELDS = (
    "order_id",
    "email",
    "currency",
    "region",
    "status",
    "method",
    "transaction_id",
    "reason",
    "tracking",
    "change",
    "note",
)
LINE_FIELDS = ("line_sku", "line_qty", "line_amount")
NORMALIZED_COLUMNS = (
    "event_id",
    "event_type",
    "vendor",
    "event_ts",
    "order_id",
    "payload_ts",
    "email",
    "amount",
    "currency",
    "region",
    "status",
    "method",
    "transaction_id",
    "reason",
    "tracking",
    "change",
    "note",
    "drifted",
)
LINE_ITEM_COLUMNS = ("event_id", "order_id", "kind", "line_no", "sku", "qty", "unit_amount")
MAX_ALIAS_ROWS = 10_000


@dataclass(frozen=True)
class Alias:
    path: str
    value_format: str | None
    preference: int


class AliasBook:
    """The alias table as a lookup: shape -> field -> paths in preference order."""

    def __init__(self, rows):
        book: dict[tuple[str, str], dict[str, list[Alias]]] = defaultdict(lambda: defaultdict(list))
        for r in rows:
            book[(r["event_type"], r["vendor"])][r["field"]].append(
                Alias(r["json_path"], r["value_format"], int(r["preference"]))
            )
        for fields in book.values():
            for field, paths in fields.items():
                fields[field] = sorted(set(paths), key=lambda a: (a.preference, a.path))
        self.shapes = {k: dict(v) for k, v in book.items()}

    @classmethod
    def from_table(cls, aliases: DataFrame) -> "AliasBook":
        rows = aliases.limit(MAX_ALIAS_ROWS + 1).collect()
        if len(rows) > MAX_ALIAS_ROWS:
            raise ValueError(f"alias table exceeds {MAX_ALIAS_ROWS} rows; it is configuration")
        return cls([r.asDict() for r in rows])

    def restricted(self, event_types) -> "AliasBook":
        """The same aliases limited to some event types, so compiled projections stay small."""
        if event_types is None:
            return self
        keep = set(event_types)
        out = AliasBook([])
        out.shapes = {k: v for k, v in self.shapes.items() if k[0] in keep}
        return out

    def paths(self, shape, field) -> list[Alias]:
        return self.shapes.get(shape, {}).get(field, [])


def _shape_key(event_type: Column, vendor: Column) -> Column:
    return F.concat_ws("\u0001", event_type, vendor)


def _per_shape(book: AliasBook, build) -> Column:
    """CASE over the shapes, with ``build(shape)`` giving each branch (or None)."""
    key = F.col("_shape")
    expr = None
    for shape in sorted(book.shapes):
        branch = build(shape)
        if branch is None:
            continue
        cond = key == F.lit("\u0001".join(shape))
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr if expr is not None else F.lit(None)


def _lines(doc: Column, book: AliasBook, shape) -> Column | None:
    paths = book.paths(shape, "lines")
    if not paths:
        return None
    chosen = first_with_value(doc, [a.path for a in paths])
    return F.try_variant_get(chosen, "$", "array<variant>")


def _payload_time(doc: Column, paths: list[Alias]) -> Column | None:
    if not paths:
        return None
    expr = F.lit(None).cast("timestamp")
    for a in reversed(paths):
        x = value_at(doc, a.path)
        expr = F.when(has_value(x), parse_payload_time(x, a.value_format)).otherwise(expr)
    return expr


def _has_key(dotted: str):
    path = variant_path(dotted)

    def test(entry: Column) -> Column:
        return F.try_variant_get(entry, path, "variant").isNotNull()

    return test


def _drifted(doc: Column, book: AliasBook, shape) -> Column:
    checks = []
    lines = _lines(doc, book, shape)
    for field, paths in book.shapes[shape].items():
        for a in paths:
            if a.preference < 2:
                continue
            if field in LINE_FIELDS:
                if lines is not None:
                    checks.append(F.coalesce(F.exists(lines, _has_key(a.path)), F.lit(False)))
            else:
                checks.append(value_at(doc, a.path).isNotNull())
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def shaped_events(events: DataFrame, book: AliasBook) -> DataFrame:
    """Events whose (event_type, vendor) has aliases, with ``doc`` and ``_shape`` added."""
    keys = ["\u0001".join(s) for s in sorted(book.shapes)]
    return (
        events.withColumn("_shape", _shape_key(F.col("event_type"), F.col("vendor")))
        .filter(F.col("event_type").isNotNull() & F.col("vendor").isNotNull())
        .filter(F.col("_shape").isin(keys))
        .withColumn("doc", F.try_parse_json(F.col("payload")))
    )


def normalized_columns(book: AliasBook) -> dict[str, Column]:
    doc = F.col("doc")

    def field_value(field: str, convert) -> Column:
        def build(shape):
            paths = book.paths(shape, field)
            if not paths:
                return None
            return convert(first_with_value(doc, [a.path for a in paths]))

        return _per_shape(book, build)

    cols = {name: field_value(name, as_text).cast("string") for name in TEXT_FIELDS}
    cols["amount"] = field_value("amount", as_double).cast("double")
    cols["payload_ts"] = _per_shape(
        book, lambda shape: _payload_time(doc, book.paths(shape, "payload_time"))
    ).cast("timestamp")
    cols["drifted"] = _per_shape(book, lambda shape: _drifted(doc, book, shape)).cast("boolean")
    cols["line_count"] = F.coalesce(
        _per_shape(book, lambda shape: _line_count(doc, book, shape)), F.lit(0)
    ).cast("int")
    return cols


def _line_count(doc: Column, book: AliasBook, shape) -> Column | None:
    lines = _lines(doc, book, shape)
    return None if lines is None else F.coalesce(F.size(lines), F.lit(0))


def basket_skus(doc: Column, book: AliasBook) -> Column:
    """Distinct non-null SKU texts of an order's lines, sorted; empty when it has none."""

    def build(shape):
        lines = _lines(doc, book, shape)
        paths = [a.path for a in book.paths(shape, "line_sku")]
        if lines is None or not paths:
            return None
        skus = F.transform(lines, lambda e: as_text(first_with_value(e, paths)))
        return F.array_sort(F.array_distinct(F.filter(skus, lambda x: x.isNotNull())))

    return F.coalesce(_per_shape(book, build), F.array().cast("array<string>"))


def vendor_payload_normalize(
    live_events: DataFrame, book: AliasBook, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One typed row per live event of a known shape.

    ``extra`` names further computed columns to keep, such as ``line_count``.
    """
    cols = normalized_columns(book)
    shaped = shaped_events(live_events, book).withColumn(
        "event_ts", parse_event_time(F.col("event_time"))
    )
    names = list(NORMALIZED_COLUMNS) + list(extra)
    return shaped.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in names])


def order_line_items(live_events: DataFrame, book: AliasBook, with_context: bool = False) -> DataFrame:
    """One row per order line or partial-refund line; a NULL line list yields none."""
    kinds = {"order_created": "order", "refund_issued": "refund"}
    events = live_events.filter(F.col("event_type").isin(list(kinds)))
    shaped = shaped_events(events, book)
    doc = F.col("doc")
    order_id = normalized_columns(book)["order_id"]
    lines = _per_shape(book, lambda shape: _lines(doc, book, shape))

    def entry_field(field: str, convert):
        def build(shape):
            paths = book.paths(shape, field)
            if not paths:
                return None
            return convert(first_with_value(F.col("entry"), [a.path for a in paths]))

        return _per_shape(book, build)

    context = ["vendor", parse_event_time(F.col("event_time")).alias("event_ts")] if with_context else []
    exploded = shaped.select(
        "event_id",
        "_shape",
        order_id.alias("order_id"),
        F.when(F.col("event_type") == "order_created", "order").otherwise("refund").alias("kind"),
        *context,
        F.posexplode(lines).alias("line_no", "entry"),
    )
    extra = ["vendor", "event_ts"] if with_context else []
    return exploded.select(
        "event_id",
        "order_id",
        "kind",
        F.col("line_no").cast("bigint").alias("line_no"),
        entry_field("line_sku", as_text).cast("string").alias("sku"),
        entry_field("line_qty", lambda x: F.try_variant_get(x, "$", "bigint")).cast("bigint").alias("qty"),
        entry_field("line_amount", as_double).cast("double").alias("unit_amount"),
        *extra,
    )


def with_vendor_fields(live_events: DataFrame, book: AliasBook) -> DataFrame:
    """All live events with ``drifted`` and the normalised ``norm_order_id`` added.

    Events of an unknown shape keep their row, with ``drifted`` false and a
    NULL order id, so feed monitors can count them without a join.
    """
    cols = normalized_columns(book)
    return (
        live_events.withColumn("_shape", _shape_key(F.col("event_type"), F.col("vendor")))
        .withColumn("doc", F.try_parse_json(F.col("payload")))
        .withColumn("drifted", F.coalesce(cols["drifted"], F.lit(False)))
        .withColumn("norm_order_id", cols["order_id"])
        .drop("doc", "_shape")
    )


def top_level_keys(book: AliasBook, preference: int) -> Column:
    """Per shape, the top-level keys of the paths of one preference (line entry fields excepted)."""

    def build(shape):
        keys = sorted(
            {
                a.path.split(".")[0]
                for field, paths in book.shapes[shape].items()
                if not field.startswith("line_")
                for a in paths
                if a.preference == preference
            }
        )
        return F.array(*[F.lit(k) for k in keys]).cast("array<string>")

    return _per_shape(book, build)


def expected_keys(book: AliasBook) -> Column:
    """Per shape, the base shape's top-level keys."""
    return top_level_keys(book, 1)

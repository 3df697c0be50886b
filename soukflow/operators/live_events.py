"""Landing live JSONL lines: validation, quarantine and keep-latest dedup.

Input is a DataFrame of physical lines ``(source_file, line_no, line)``.
A blank line is skipped.  A non-blank line is valid when it is exactly one
JSON object with no key repeated at any depth, its ``event_id`` is a
non-empty string and its ``payload`` is an object.  Every other line goes to
quarantine with the first reason that applies.

Everything is evaluated JVM-side: the strict single-value test wraps the
line in a two-element array whose second element is a sentinel, the
duplicate-key test is the variant parser's own, and the payload's exact text
is cut out of the line with a possessive regular expression, or by counting braces
where it nests deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.functions.json_values import is_object, to_text_or_null, value_at
from soukflow.functions.times import parse_event_time

QUARANTINE_REASONS = ("malformed", "duplicate_key", "no_event_id", "bad_payload")
ENVELOPE_TEXT_FIELDS = ("event_type", "event_time", "vendor", "ingested_at")

_SENTINEL = "\\u0000end-of-line\\u0000"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALARS = r'[^{}\[\]",]++'


def _json_value_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_STRING}|{_SCALARS})"
    inner = _json_value_pattern(depth - 1)
    return rf"(?:{_STRING}|{_SCALARS}|\{{(?:{inner}|,)*+\}}|\[(?:{inner}|,)*+\])"


# Exact text of the top-level "payload" object, for values that nest a few levels
# deep; deeper ones are found by counting braces.
_PAYLOAD_TEXT = (
    rf"^\s*+\{{\s*+(?:{_STRING}\s*+:\s*+{_json_value_pattern(8)}*+\s*+,\s*+)*?"
    rf'"payload"\s*+:\s*+(\{{(?:{_json_value_pattern(6)}|,)*+\}})'
)


_TOKENS = rf'{_STRING}|[{{}}\[\]]|[^"{{}}\[\]]++'
_SEEKING, _AT_COLON, _AT_VALUE, _INSIDE, _DONE = range(5)


def _payload_at_any_depth(line: Column) -> Column:
    """Exact text of the top-level "payload" object of a valid line, however deep it nests."""
    start = F.struct(
        F.lit(1).alias("at"), *(F.lit(0).alias(name) for name in ("depth", "phase", "first", "last"))
    )

    def step(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        phase, closes = state["phase"], (state["phase"] == _INSIDE) & (depth == 1)
        opens = (phase == _AT_VALUE) & (token == "{")
        following = (
            F.when((phase == _SEEKING) & (state["depth"] == 1) & (token == '"payload"'), _AT_COLON)
            .when((phase == _AT_COLON) & (F.translate(token, " \t\r\n", "") == ":"), _AT_VALUE)
            .when(opens, _INSIDE)
            .when(closes, _DONE)
            .when(phase.isin(_AT_COLON, _AT_VALUE), _SEEKING)
            .otherwise(phase)
        )
        return F.struct(
            (state["at"] + F.length(token)).alias("at"),
            depth.alias("depth"),
            following.alias("phase"),
            F.when(opens, state["at"]).otherwise(state["first"]).alias("first"),
            F.when(closes, state["at"]).otherwise(state["last"]).alias("last"),
        )

    tokens = F.regexp_extract_all(line, F.lit(_TOKENS), F.lit(0))
    return F.aggregate(
        tokens,
        start,
        step,
        lambda end: F.when(end["phase"] == _DONE, F.substring(line, end["first"], end["last"] - end["first"] + 1)),
    )


def is_blank(line: Column) -> Column:
    return line.rlike(r"(?U)^\s*$")


_SENTINEL_VALUE = "\u0000end-of-line\u0000"


def _wrapped(line: Column) -> Column:
    return F.concat(F.lit("["), line, F.lit(f'\n,"{_SENTINEL}"]'))


def _single_json_value(line: Column) -> Column:
    """Jackson's reading, which tolerates repeated keys: exactly one value on the line."""
    wrapped = _wrapped(line)
    return (
        (F.json_array_length(wrapped) == 2)
        & (F.get_json_object(wrapped, "$[1]") == F.lit(_SENTINEL_VALUE))
        & ~line.contains(_SENTINEL)
    )


def parsed_line(line: Column) -> Column:
    """The line's single JSON value as a variant; NULL when malformed or a key repeats.

    The line is parsed once, wrapped as ``[line, sentinel]``: trailing text
    after the value either breaks the parse or displaces the sentinel.
    """
    w = F.try_parse_json(_wrapped(line))
    whole = (
        (F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL_VALUE))
        & F.try_variant_get(w, "$[2]", "variant").isNull()
        & ~line.contains(_SENTINEL)
    )
    return F.when(F.coalesce(whole, F.lit(False)), F.try_variant_get(w, "$[0]", "variant"))


def _starts_object(line: Column) -> Column:
    return line.rlike(r"^[ \t\r\n]*\{")


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, without a pushed-down filter.

    A ``Filter`` on a computed column is pushed below the projection that
    computes it, and the expression is then evaluated twice: once in the filter
    (which has no common-subexpression elimination, so every JSON parse inside
    repeats) and once in the projection.  Selecting through a generator keeps
    the classification a single projection evaluated once per line.
    """
    cols = [c for c in df.columns if c != flag]
    rows = F.filter(F.array(F.struct(*cols)), lambda _: F.coalesce(F.col(flag), F.lit(False)))
    return df.select(F.inline(rows))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its envelope fields and ``reason`` (NULL when valid).

    The line is parsed once, and its payload is cut out once, each in a
    projection before the columns that use it.  The Jackson-based checks that
    tell a malformed line from one with a repeated key run only for lines the
    variant parser rejected.  ``reason`` does not need the payload's text, so a
    job that reads nothing else does not cut it out.
    """
    line = F.col("line")
    doc = F.col("doc")
    exact = F.col("exact")
    # any object reads as a struct, whatever its keys; other values do not
    payload_is_object = F.try_variant_get(doc, "$['payload']", "struct<any:variant>").isNotNull()
    rejected = F.when(
        _starts_object(line) & F.coalesce(_single_json_value(line), F.lit(False)), "duplicate_key"
    ).otherwise("malformed")
    reason = (
        F.when(doc.isNull(), rejected)
        .when(~_starts_object(line), "malformed")
        .when(F.coalesce("event_id", F.lit("")) == "", "no_event_id")
        .when(~payload_is_object, "bad_payload")
    )
    fields = {name: to_text_or_null(value_at(doc, name)) for name in ENVELOPE_TEXT_FIELDS}
    payload = value_at(doc, "payload")
    payload_text = F.when(exact != "", exact).when(
        is_object(payload), F.coalesce(_payload_at_any_depth(line), F.to_json(payload))
    )
    carried = [c for c in lines.columns if c not in ("source_file", "line_no", "line")]
    return (
        lines.filter(~is_blank(line))
        .withColumn("doc", parsed_line(line))
        .withColumn("exact", F.regexp_extract(line, _PAYLOAD_TEXT, 1))
        .withColumn("event_id", to_text_or_null(value_at(doc, "event_id")))
        .select(
            "source_file",
            "line_no",
            "line",
            *carried,
            reason.alias("reason"),
            "event_id",
            fields["event_type"].alias("event_type"),
            fields["event_time"].alias("event_time"),
            fields["vendor"].alias("vendor"),
            payload_text.alias("payload"),
            fields["ingested_at"].alias("ingested_at"),
        )
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be landed, with the first failing reason."""
    return quarantined(classify_lines(lines))


def quarantined(classified: DataFrame, *carried: str) -> DataFrame:
    """The same from lines that are classified already, with the columns ``carried``.

    The generator would need every column, so those of sound lines go first.
    """
    rows = classified.select("source_file", "line_no", "reason", "line", *carried)
    return rows_where(rows.withColumn("_bad", F.col("reason").isNotNull()), "_bad")


def valid_deliveries(lines: DataFrame) -> DataFrame:
    """One row per valid line: the envelope's fields as given, plus parsed times."""
    return classified_deliveries(classify_lines(lines))


def classified_deliveries(classified: DataFrame) -> DataFrame:
    """The same from lines that are classified already."""
    return (
        rows_where(classified.withColumn("_ok", F.col("reason").isNull()), "_ok")
        .drop("reason")
        .withColumn("ingested_ts", parse_event_time(F.col("ingested_at")))
        .withColumn("batch_day", source_file_day(F.col("source_file")))
    )


def source_file_day(source_file: Column) -> Column:
    """The ingestion day named by a landing path ``.../<YYYY-MM-DD>/<file>.jsonl``."""
    return F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1).try_cast("date")


def delivery_rank(prefix: str = "") -> Column:
    """Ordering under which the kept delivery of an event id is the greatest.

    Latest ``ingested_at`` read as a UTC time, then the greatest
    ``(event_type, event_time, vendor, payload)`` text with nulls lowest, then
    the raw ``ingested_at`` text; among identical deliveries the earliest
    landing day wins.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        c("ingested_ts").alias("ingested_ts"),
        c("event_type").alias("event_type"),
        c("event_time").alias("event_time"),
        c("vendor").alias("vendor"),
        c("payload").alias("payload"),
        c("ingested_at").alias("ingested_at"),
        (-F.unix_date(c("batch_day"))).alias("earliest_day"),
    )


ENVELOPE_COLUMNS = ("event_id", "event_type", "event_time", "vendor", "payload", "ingested_at")


def ranked_columns(rank: str) -> list[Column]:
    """The envelope columns but the id, and the landing day, out of the struct column that ``delivery_rank`` made.

    The greatest rank holds the whole kept delivery, so payloads are shuffled once, not beside their rank.
    """
    day = F.date_from_unix_date(-F.col(f"{rank}.earliest_day"))
    return [F.col(f"{rank}.{c}").alias(c) for c in ENVELOPE_COLUMNS[1:]] + [day.alias("batch_day")]


def keep_latest(deliveries: DataFrame, *within: str) -> DataFrame:
    """One row per event id: the winning delivery, plus how many valid lines carried it.

    The columns ``within`` part the deliveries into sets that are judged each on
    their own.  Map-side partial aggregation sees to it that an id delivered many
    times never gathers its copies in one task.
    """
    kept = F.max(delivery_rank()).alias("kept")
    out = deliveries.groupBy(*within, "event_id").agg(kept, F.count(F.lit(1)).alias("deliveries"))
    return out.select(*within, "event_id", *ranked_columns("kept"), "deliveries")


def live_feed_ingest(lines: DataFrame) -> DataFrame:
    """The landed live events: one row per event id with its delivery count."""
    return keep_latest(valid_deliveries(lines)).select(*ENVELOPE_COLUMNS, "deliveries")

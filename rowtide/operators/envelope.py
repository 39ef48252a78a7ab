"""Change-message envelopes: one JSON parse per message, then plain projections.

A message value is ``{"before": ROW, "after": ROW, "source": {...}, "op": ..,
"ts_ms": .., "transaction": ..}``.  It is parsed once with ``from_json``
against a declared schema whose row leaves are text, which is what the audit
tables store: a string without quotes, a number as written, an object as
compact JSON.  Unreadable values (tombstones, truncated text, binary junk)
give null fields, never an error.  Jobs that want typed rows parse the same
message once against a schema whose images are typed like the stored table,
so a value that is not a fitting integral number is null, never wrapped or
guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.json_text import REWRITTEN, mark_numbers, unmark_numbers
from rowtide.schemas import DAILY_COLUMNS, LEDGER_COLUMNS, TableSpec

_IMAGE_FIELDS = tuple(dict.fromkeys(DAILY_COLUMNS + LEDGER_COLUMNS))
IMAGE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in _IMAGE_FIELDS])

SOURCE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("version", "connector", "name")]
    + [T.StructField("ts_ms", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("snapshot", "db", "sequence", "schema", "table")]
    + [T.StructField(c, T.LongType()) for c in ("txId", "lsn", "xmin")]
)

_CORE = [
    T.StructField("before", IMAGE_TEXT),
    T.StructField("after", IMAGE_TEXT),
    T.StructField("source", SOURCE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("transaction", T.StringType()),
]
ENVELOPE_CORE = T.StructType(_CORE)
# A converter that embeds schemas wraps the envelope as {"schema": .., "payload": ENVELOPE}.
ENVELOPE = T.StructType(_CORE + [T.StructField("payload", ENVELOPE_CORE)])

CHANGE_OPS = ("r", "c", "u", "d")


def payload_text(value: Column) -> Column:
    """Message payload bytes -> text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_list(text: Column, schema: T.DataType) -> Column:
    """The values of ``schema`` in JSON text: one if the text is a single value. See `parse_whole` and `only_value`."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))


def only_value(values: Column) -> Column:
    """The value that a text holds, or null if it holds several. Keep the list as a column first, or it is parsed twice."""
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def parse_whole(text: Column, schema: T.DataType) -> Column:
    """Parse JSON text that must be one complete value of ``schema``, else null.

    At the end of its input the JSON parser closes any object still open, so
    text cut short between two fields would yield the fields before the cut.
    Wrapped in brackets, a cut-short value meets a ``]`` where it needs a
    ``}`` and fails as a whole, as do trailing bytes after the value.
    """
    return F.try_element_at(parse_list(text, schema), F.lit(1))


def envelope_schema(spec: TableSpec | None = None) -> T.StructType:
    """The envelope with text images, or with images typed like ``spec``'s stored row.

    Typed images come straight from the parser: a value that is not an
    integral JSON number fitting the column (a quoted number, a fraction, an
    object, an out-of-range number) is null, and the other fields are kept.
    """
    if spec is None:
        return ENVELOPE
    core = [T.StructField(f.name, spec.row if f.name in ("before", "after") else f.dataType) for f in _CORE]
    return T.StructType(core + [T.StructField("payload", T.StructType(core))])


def with_envelope(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset"),
                  name: str = "env", spec: TableSpec | None = None) -> DataFrame:
    """Parse each message once into column ``name``, keeping the ``keep`` columns.

    The parsed row comes out of a one-row generator (``inline``).  Catalyst
    never pushes a filter on generator output below the generator, so a
    later predicate on a parsed field (op, server, time) cannot be copied
    under the parse and make Spark parse the payload a second time.
    """
    return _parsed(messages, payload_text(F.col("value")), envelope_schema(spec), keep, name)


def _parsed(messages: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str], name: str) -> DataFrame:
    values = messages.select(*keep, parse_list(text, schema).alias("_values"))
    return values.select(F.inline(F.array(F.struct(*keep, only_value(F.col("_values")).alias(name)))))


def audit_rows(messages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("topic", "partition", "offset"),
               source: Sequence[str] = ()) -> DataFrame:
    """Each message as text, numbers as written: ``keep``, pairs of ``fields``, the operation, and integers of its ``source``.

    Only these fields are parsed. The few messages with numbers that the
    parser would rewrite have them marked first.
    """
    image = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    origin = T.StructType([T.StructField(f, T.StringType()) for f in source])
    schema = T.StructType([T.StructField("before", image), T.StructField("after", image), T.StructField("op", T.StringType()),
                           *([T.StructField("source", origin)] if source else [])])
    text = payload_text(F.col("value"))
    text = F.when(text.rlike(REWRITTEN), mark_numbers(text)).otherwise(text)
    pairs = audit_columns(F.col("env"), fields)
    return _parsed(messages, text, schema, keep, "env").select(
        *keep, *[unmark_numbers(c).alias(n) for c, n in zip(pairs, audit_schema(fields).names)],
        *[unmark_numbers(F.col(f"env.source.{f}")).try_cast("bigint").alias(f) for f in source])


def unwrapped(env: Column) -> Column:
    """The envelope itself, or its payload when it came wrapped as {schema, payload}."""
    return F.when(env.getField("op").isNotNull(), env.dropFields("payload")).otherwise(env.getField("payload"))


def audit_columns(env: Column, fields: Sequence[str]) -> list[Column]:
    """``<f>_before``, ``<f>_updated`` text pairs for ``fields``, then ``operation``.

    The top level of the value is read as is: a wrapped message has no
    top-level images or operation, so its pairs are null.
    """
    cols: list[Column] = []
    for f in fields:
        cols.append(env.getField("before").getField(f).alias(f"{f}_before"))
        cols.append(env.getField("after").getField(f).alias(f"{f}_updated"))
    cols.append(env.getField("op").alias("operation"))
    return cols


def audit_schema(fields: Sequence[str]) -> T.StructType:
    out = []
    for f in fields:
        out += [T.StructField(f"{f}_before", T.StringType()), T.StructField(f"{f}_updated", T.StringType())]
    return T.StructType(out + [T.StructField("operation", T.StringType())])


def parse_changes(messages: DataFrame, spec: TableSpec, *, keep_position: bool = False,
                  keep_empty: bool = True, typed: bool = False) -> DataFrame:
    """Flatten messages into the audit rows of ``spec``: before/updated pairs and the operation.

    ``keep_position`` keeps topic, partition and offset in front (needed to
    tell messages apart); ``keep_empty=False`` drops rows whose audit columns
    are all null (tombstones, unreadable and wrapped values); ``typed`` gives
    values typed like the stored columns instead of text.
    """
    front = [F.col(c) for c in ("topic", "partition", "offset")] if keep_position else []
    if typed:
        out = with_envelope(messages, spec=spec).select(*front, *audit_columns(F.col("env"), spec.audit_fields))
    else:
        out = audit_rows(messages, spec.audit_fields).select(*front, *audit_schema(spec.audit_fields).names)
    if not keep_empty:
        names = [f.name for f in audit_schema(spec.audit_fields).fields]
        out = out.where(F.coalesce(*[F.col(n) for n in names]).isNotNull())
    return out

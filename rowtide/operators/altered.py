"""Finding captured values that a table, as declared, could not hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.json_text import NUMBER, NUMBER_MARK, mark_numbers, unmark_numbers
from rowtide.operators.envelope import payload_text
from rowtide.schemas import TableSpec
from rowtide.sources.changes import MESSAGE_ID, distinct_messages

_WIDTH = {T.IntegerType(): 31, T.LongType(): 63}


def _is_integral(number: Column) -> Column:
    """Whether a JSON number, given as text, has no fraction; exact for any number of digits."""
    whole, part, power = (F.regexp_extract(number, NUMBER, i) for i in (1, 2, 3))
    digits = F.concat(whole, part)
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    places = F.length(part) - F.coalesce(power.try_cast("int"), F.lit(0))
    return (zeros == F.length(digits)) | (places <= zeros)


def _fault(spec: TableSpec, required: tuple[str, ...]) -> Column:
    field, value, number = F.col("field"), F.col("value"), F.col("number")
    types = {f.name: f.dataType for f in spec.row.fields}
    integers = [c for c, kind in types.items() if kind in _WIDTH]
    number_value = number.try_cast("decimal(38,0)")
    fits = F.lit(False)
    for kind, bits in _WIDTH.items():
        columns = [c for c in integers if types[c] == kind]
        fits = fits | (field.isin(*columns) & F.coalesce(number_value.between(-2 ** bits, 2 ** bits - 1), F.lit(False)))
    return (F.when(value.isNull(), "missing").when(~field.isin(*types), "unknown")
            .when(F.is_variant_null(value), F.when(field.isin(*required), "null"))
            .when(~field.isin(*integers), F.when(F.col("text").isNull(), "type"))
            .when(number.isNull(), "type").when(~_is_integral(number), "fraction").when(~fits, "range"))


def value_faults(messages: DataFrame, spec: TableSpec, required: tuple[str, ...]) -> DataFrame:
    """One row for each field of a row image that ``spec`` could not store, with its first fault.

    Faults: ``missing`` and ``unknown`` fields, ``null`` in a ``required``
    one, a wrong ``type``, a number with a ``fraction`` or out of ``range``.
    ``content`` is the value as text, numbers as written. Each message is
    parsed once, into maps, since the names of its fields are not known.
    """
    # The parser accepts anything after a first value; an end mark in the right place shows that the message is one value.
    wrapped = F.concat(F.lit("["), mark_numbers(payload_text(F.col("value"))), F.lit(',"end"]'))
    parsed = messages.select(*MESSAGE_ID, F.try_parse_json(wrapped).alias("json"))
    whole = F.try_variant_get("json", "$[1]", "string") == "end"
    fields = "map<string,variant>"
    images = F.array(*[F.struct(F.lit(i).alias("image"), F.when(whole, F.try_variant_get("json", f"$[0].{i}", fields)).alias("fields"))
                       for i in ("before", "after")])
    images = distinct_messages(parsed).select(*MESSAGE_ID, F.inline(images)).where(F.col("fields").isNotNull())
    columns = F.array(*[F.lit(c) for c in spec.columns])
    missing = F.transform(F.array_except(columns, F.map_keys("fields")), lambda c: F.struct(c.alias("key"), F.lit(None).cast("variant").alias("value")))
    rows = images.select(*MESSAGE_ID, "image", F.inline(F.concat(F.map_entries("fields"), missing)).alias("field", "value"))
    string = F.when(F.schema_of_variant("value") == "STRING", F.try_variant_get("value", "$", "string"))
    rows = rows.select("*", string.alias("string")).select(
        *MESSAGE_ID, "image", "field", "value", F.when(F.col("string").rlike(f"^{NUMBER_MARK}"), F.substring("string", 2, 1 << 30)).alias("number"),
        F.when(~F.col("string").rlike(f"^{NUMBER_MARK}"), F.col("string")).alias("text"))
    content = F.coalesce("number", "text", F.when(~F.is_variant_null("value"), unmark_numbers(F.to_json("value"))))
    return rows.select(*MESSAGE_ID, "image", "field", _fault(spec, required).alias("fault"), content.alias("content")).where(F.col("fault").isNotNull())

"""Feed responses -> day records: parse, unnest, validate and pick the first per key.

A response body is parsed once, its records as variants, from which each job
reads the fields it needs. They keep the JSON type of every value: ``12`` and ``12.0`` are the integer 12, while ``"12"``,
``12.5``, ``true`` and ``1e40`` are wrong values. A record that is no object
has no key and no measures, and the records beside it are still read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.dates import normalize_iso_day
from rowtide.operators.envelope import parse_whole
from rowtide.functions.values import INT_MAX, INT_MIN, LONG_MAX, LONG_MIN
from rowtide.sources.feed import ok_responses

# Table column <- feed field.  The feed's names are Indonesian: "sembuh" is
# recovered (recover) and "dirawat" is under treatment (recovery).
MEASURE_FIELDS = {
    "death": "jumlah_meninggal",
    "recover": "jumlah_sembuh",
    "positive": "jumlah_positif",
    "recovery": "jumlah_dirawat",
    "death_cumulatif": "jumlah_meninggal_kum",
    "recover_cumulatif": "jumlah_sembuh_kum",
    "positive_cumulatif": "jumlah_positif_kum",
    "recovery_cumulatif": "jumlah_dirawat_kum",
}

FEED_BODY = T.StructType([
    T.StructField("update", T.StructType([T.StructField("harian", T.ArrayType(T.VariantType()))])),
])
_FIELDS = "struct<key:variant,key_as_string:string," + ",".join(
    f"{f}:struct<value:variant>" for f in MEASURE_FIELDS.values()) + ">"


def _integral(value: Column) -> Column:
    """A variant's number as bigint when it has no fraction and fits, else null."""
    kind = F.schema_of_variant(value)
    text, real = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    whole = F.try_variant_get(value, "$", "bigint")
    return (F.when(kind == "BIGINT", whole)
            .when(kind.startswith("DECIMAL"), F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), whole))
            .when(kind == "DOUBLE", F.when(real == F.floor(real), whole)))


def record_key(rec: Column) -> Column:
    """The record's key when it is an integral number within 64 bits, else null."""
    return _integral(F.try_variant_get(rec, "$.key", "variant"))


def _fields(record: Column) -> Column:
    def measure(field: str) -> Column:
        value = record.getField(field).getField("value")
        number = _integral(value)
        wrong = value.isNotNull() & (F.schema_of_variant(value) != "VOID") & number.isNull()
        return F.when(record.getField(field).isNotNull(),
                      F.struct(number.alias("value"), F.coalesce(wrong, F.lit(False)).alias("wrong"))).alias(field)

    return F.struct(_integral(record.getField("key")).alias("key"), record.getField("key_as_string").alias("key_as_string"),
                    *[measure(f) for f in MEASURE_FIELDS.values()])


def read_fields(records: DataFrame) -> DataFrame:
    """Turn ``rec`` from a variant into ``key``, ``key_as_string`` and one struct (value, wrong) per measure, null if absent.

    This reads and checks every measure, so pick the records first. The
    result leaves through a generator, which keeps Spark from repeating the
    reading in each expression that uses it.
    """
    others = [c for c in records.columns if c != "rec"]
    one = F.transform(F.array(F.try_variant_get("rec", "$", _FIELDS)), _fields)
    return records.select(*others, F.explode(one).alias("rec"))


def harian(body: Column) -> Column:
    """The records at ``update.harian`` as variants; null when the body is not JSON with that array."""
    return parse_whole(body, FEED_BODY).getField("update").getField("harian")


def unnest_records(docs: DataFrame, keep: tuple[str, ...] = ("doc_seq",)) -> DataFrame:
    """One row per element of ``update.harian``: ``keep`` columns, ``pos`` and ``rec``.

    Documents whose body has no such array give no rows.
    """
    # Filtering what the generator gives, not what it takes, keeps Spark from repeating the parse in a filter.
    return (docs.select(*keep, F.posexplode_outer(harian(F.col("body"))).alias("pos", "rec"))
            .where(F.col("pos").isNotNull()))


def measure_value(rec: Column, column: str, lo: int = LONG_MIN, hi: int = LONG_MAX, cast: str = "bigint") -> Column:
    """A measure's integral ``value`` within [lo, hi], else null; ``rec`` as `read_fields` gives it, here and below."""
    value = rec.getField(MEASURE_FIELDS[column]).getField("value")
    return F.when(value.between(lo, hi), value.cast(cast))


def missing_measures(rec: Column) -> Column:
    """Names of the table columns whose feed object is absent, in table order."""
    names = [F.when(rec.getField(f).isNull(), F.lit(c)) for c, f in MEASURE_FIELDS.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def bad_values(rec: Column) -> Column:
    """True when some present measure holds a value that is not an integer within 32 bits."""
    bad = F.lit(False)
    for f in MEASURE_FIELDS.values():
        m = rec.getField(f)
        bad = bad | F.coalesce(m.getField("wrong") | ~m.getField("value").between(INT_MIN, INT_MAX), F.lit(False))
    return bad


def reject_reason(rec: Column) -> Column:
    """Why a record cannot be stored, first failing rule first; null when it is valid."""
    return (F.when(normalize_iso_day(rec.getField("key_as_string")).isNull(), F.lit("bad_date"))
            .when(F.size(missing_measures(rec)) > 0, F.lit("missing_measure"))
            .when(bad_values(rec), F.lit("bad_value")))


def table_row(rec: Column) -> list[Column]:
    """A valid record as the daily table's columns (without server and scraping_id)."""
    cols = [rec.getField("key").alias("id"), normalize_iso_day(rec.getField("key_as_string")).alias("date")]
    for c in ("death", "recover", "positive", "recovery",
              "death_cumulatif", "recover_cumulatif", "positive_cumulatif", "recovery_cumulatif"):
        cols.append(measure_value(rec, c, INT_MIN, INT_MAX, "int").alias(c))
    return cols


def feed_records(feed_docs: DataFrame) -> DataFrame:
    """Every record of every status-200 response, measures unwrapped and renamed."""
    recs = read_fields(unnest_records(ok_responses(feed_docs)))
    rec = F.col("rec")
    return recs.select(
        "doc_seq", "pos", rec.getField("key").alias("key"), rec.getField("key_as_string").alias("key_as_string"),
        *[measure_value(rec, c).alias(c) for c in MEASURE_FIELDS],
        missing_measures(rec).alias("missing"),
    )


def first_per_key(records: DataFrame, keys: tuple[str, ...] = ("server", "key"),
                  order: tuple[str, ...] = ("doc_seq", "pos"), carry: tuple[str, ...] = ("rec",)) -> DataFrame:
    """The first record per key by ``order``.

    ``min`` and ``min_by`` are plain aggregates, so Spark combines them on
    the map side: a key repeated in every document costs one row per task
    before the shuffle.
    """
    place = F.struct(*order)
    first = records.groupBy(*keys).agg(F.min(place).alias("_at"), *[F.min_by(c, place).alias(c) for c in carry])
    return first.select(*keys, "_at.*", *carry)

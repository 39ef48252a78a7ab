"""Declared schemas of the tables the jobs read and write.

Every reader passes one of these to Spark instead of inferring a schema, so a
malformed file fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the daily counts table, in stored order.
DAILY_COLUMNS = (
    "id", "date", "death", "recover", "positive", "recovery",
    "death_cumulatif", "recover_cumulatif", "positive_cumulatif", "recovery_cumulatif",
    "scraping_id",
)
# Columns of the load-run ledger, in stored order.
LEDGER_COLUMNS = ("id", "last_get", "active")

# Fields the audit jobs pair as <field>_before / <field>_updated, in output order.
DAILY_AUDIT_FIELDS = ("id", "date", "positive", "death", "recovery", "recover", "scraping_id")
LEDGER_AUDIT_FIELDS = ("id", "last_get", "active")

MEASURES = ("death", "recover", "positive", "recovery")
CUMULATIVE = tuple(f"{m}_cumulatif" for m in MEASURES)

DAILY_ROW = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in DAILY_COLUMNS[2:]]
)
LEDGER_ROW = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("last_get", T.StringType()),
    T.StructField("active", T.StringType()),
])

DAILY_TABLE = T.StructType([T.StructField("server", T.StringType())] + DAILY_ROW.fields)
LEDGER_TABLE = T.StructType([T.StructField("server", T.StringType())] + LEDGER_ROW.fields)

# Columns of a message-bus source (the Kafka source's own schema).
MESSAGE_BUS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_DOCS = T.StructType([
    T.StructField("doc_seq", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CAPTURE_SOURCES = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("feed_endpoint", T.StringType()),
    T.StructField("snapshot_mode", T.StringType()),
    T.StructField("capture_started", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("region_name", T.StringType()),
])

STREAM_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

TABLES = {
    "change_messages": MESSAGE_BUS,
    "feed_docs": FEED_DOCS,
    "trial_feed_docs": FEED_DOCS,
    "daily_cases": DAILY_TABLE,
    "daily_cases_prev": DAILY_TABLE,
    "run_ledger": LEDGER_TABLE,
    "capture_sources": CAPTURE_SOURCES,
    "stream_offsets": STREAM_OFFSETS,
}


@dataclass(frozen=True)
class TableSpec:
    """A captured source table: its name, typed row, key and audited fields."""

    name: str
    row: T.StructType
    keys: tuple[str, ...] = ("id",)
    audit_fields: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.row.fields)

    def topic_suffix(self, schema: str = "public") -> str:
        return f".{schema}.{self.name}"


DAILY = TableSpec("covid_api", DAILY_ROW, ("id",), DAILY_AUDIT_FIELDS)
LEDGER = TableSpec("last_scratch", LEDGER_ROW, ("id",), LEDGER_AUDIT_FIELDS)

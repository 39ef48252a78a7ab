"""Feed and load jobs: responses, records, one load run, the ledger it leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.dates import ledger_clock_to_utc, normalize_iso_day
from rowtide.operators import feed as feed_ops
from rowtide.operators.capture import encode_changes
from rowtide.operators import ledger as ledger_ops
from rowtide.operators.envelope import audit_schema
from rowtide.operators.load import backfill_rows, registered_documents, usable_records
from rowtide.operators.load_store import LoadStore, run_ledger_only, run_load, run_name
from rowtide.operators.sequence import with_neighbors, with_prior_max
from rowtide.operators.topics import messages_path, publish
from rowtide.runtime import fresh_dir
from rowtide.schemas import DAILY, DAILY_COLUMNS, LEDGER
from rowtide.sources.feed import ok_responses, read_feed_responses
from rowtide.sources.tables import read_table
from rowtide.storage import read_parquet_or_empty
from rowtide.streaming.audit import audit_output_columns, run_audit
from rowtide.streaming.sinks import idempotent_parquet_sink

# The run time of the load jobs: 2024-01-01 15:55:00 UTC.
RUN_TIME = dt.datetime(2024, 1, 1, 15, 55, 0, tzinfo=dt.timezone.utc)


def run_time_column(run_time: dt.datetime = RUN_TIME) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    return F.timestamp_seconds(F.lit(int(run_time.timestamp())))


def load_store(spark: SparkSession, data_dir: str, path: str) -> LoadStore:
    """A store at ``path`` on top of the exported daily table and ledger."""
    return LoadStore(spark, path, read_table(spark, data_dir, "daily_cases"), read_table(spark, data_dir, "run_ledger"))


def _loaded(spark: SparkSession, data_dir: str) -> LoadStore:
    """A new store after one load run over all landed responses."""
    store = load_store(spark, data_dir, fresh_dir(spark, "load"))
    run_load(store, read_table(spark, data_dir, "feed_docs"), read_table(spark, data_dir, "capture_sources"), RUN_TIME)
    return store


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load over all landed responses; returns the daily rows it appended, stamped with the run opened for them."""
    return _loaded(spark, data_dir).of_run("daily", RUN_TIME)


def daily_table_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table after a load run: stored rows untouched plus the new rows."""
    return _loaded(spark, data_dir).daily()


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and records that a load run refused, each with one reason."""
    return _loaded(spark, data_dir).quarantine()


def load_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as a load run writes it: active runs closed, one new active run per source."""
    store = load_store(spark, data_dir, fresh_dir(spark, "load"))
    run_ledger_only(store, read_table(spark, data_dir, "capture_sources"), RUN_TIME)
    return store.ledger()


def multi_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added by replaying the landed feed as one load run per landing day."""
    return backfill_rows(read_table(spark, data_dir, "feed_docs"), read_table(spark, data_dir, "capture_sources"),
                         read_table(spark, data_dir, "daily_cases"), read_table(spark, data_dir, "run_ledger"))


FEED_RESPONSE_SCAN_SQL = """
SELECT d.doc_seq, s.server, d.fetched_at, d.status, d.body
FROM feed_docs d JOIN capture_sources s ON d.endpoint = s.feed_endpoint
"""

RESPONSE_STATUS_FILTER_SQL = """
SELECT doc_seq, endpoint, status FROM feed_docs WHERE status = 200
"""


def feed_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response tied to the registered source that fetches its endpoint."""
    return read_feed_responses(read_table(spark, data_dir, "feed_docs"), read_table(spark, data_dir, "capture_sources"))


def response_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with status exactly 200."""
    return ok_responses(read_table(spark, data_dir, "feed_docs", ["doc_seq", "endpoint", "status"]))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day record of every status-200 response, measures unwrapped and renamed."""
    return feed_ops.feed_records(read_table(spark, data_dir, "feed_docs"))


def _registered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = registered_documents(read_table(spark, data_dir, "feed_docs"), read_table(spark, data_dir, "capture_sources"))
    recs = usable_records(docs).where(F.col("rec").isNotNull())
    return recs.withColumn("key", feed_ops.record_key(F.col("rec"))).where(F.col("key").isNotNull())


def first_feed_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (server, key), the record landed first (smallest doc_seq, then position)."""
    return feed_ops.first_per_key(_registered_records(spark, data_dir), carry=()).select("server", "key", "doc_seq", "pos")


def new_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed days each source has not stored yet."""
    keys = _registered_records(spark, data_dir).select("server", F.col("key").alias("id")).distinct()
    stored = read_table(spark, data_dir, "daily_cases", ["server", "id"])
    return keys.join(stored, ["server", "id"], "left_anti")


def feed_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed day string and its table text, without any time-zone shift."""
    recs = feed_ops.unnest_records(ok_responses(read_table(spark, data_dir, "feed_docs")))
    texts = recs.select(F.try_variant_get("rec", "$.key_as_string", "string").alias("key_as_string")).where(F.col("key_as_string").isNotNull())
    return texts.distinct().select("key_as_string", normalize_iso_day(F.col("key_as_string")).alias("date"))


_MEASURE_COLS = tuple(feed_ops.MEASURE_FIELDS)


def _feed_measures(rec: Column) -> Column:
    """(measure, feed value) pairs of the measures whose object exists and whose value is integral or null."""
    items = []
    for c, f in feed_ops.MEASURE_FIELDS.items():
        obj = rec.getField(f)
        usable = obj.isNotNull() & ~obj.getField("wrong")
        items.append(F.when(usable, F.struct(F.lit(c).alias("measure"),
                                             feed_ops.measure_value(rec, c).alias("feed"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def feed_stored_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days whose values no longer match the newest feed response holding them."""
    recs = _registered_records(spark, data_dir)
    # Newest document first, then the first record within it.
    newest = recs.groupBy("server", "key").agg(F.max_by("rec", F.struct("doc_seq", -F.col("pos"))).alias("rec"))
    daily = read_table(spark, data_dir, "daily_cases")
    j = feed_ops.read_fields(daily.join(newest.withColumnRenamed("key", "id"), ["server", "id"]))
    stored = F.map_from_arrays(F.array(*[F.lit(c) for c in _MEASURE_COLS]),
                               F.array(*[F.col(c).cast("bigint") for c in _MEASURE_COLS]))
    pairs = j.select("server", "id", stored.alias("_s"), F.explode(_feed_measures(F.col("rec"))).alias("_m"))
    out = pairs.select("server", "id", F.col("_m.measure").alias("measure"),
                       F.element_at("_s", F.col("_m.measure")).alias("stored"), F.col("_m.feed").alias("feed"))
    return out.where(~F.col("stored").eqNullSafe(F.col("feed")))


def feed_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How successive responses of a source revise a day's measures."""
    recs = _registered_records(spark, data_dir)
    per_doc = feed_ops.first_per_key(recs, keys=("server", "key", "doc_seq"), order=("pos",))
    vals = feed_ops.read_fields(per_doc).select("server", "key", "doc_seq", _feed_measures(F.col("rec")).alias("m"))
    # A day can sit in every response of a source: neighbours come from the
    # hot-key-safe helper rather than one window per day.
    vals = with_neighbors(vals, ["server", "key"], ["doc_seq"], ["m"], materialize=True)
    cur = (vals.where(F.col("has_prev")).select("server", "key", "doc_seq", F.col("prev_m").alias("pm"),
                                                 F.explode("m").alias("x")))
    prev = F.filter(F.col("pm"), lambda p: p.getField("measure") == F.col("x.measure"))
    out = cur.select("server", F.col("key").alias("id"), F.col("x.measure").alias("measure"), "doc_seq",
                     F.explode(prev).alias("p"), F.col("x.feed").alias("new_value"))
    return (out.select("server", "id", "measure", "doc_seq", F.col("p.feed").alias("old_value"), "new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


LATEST_RUN_PER_SOURCE_SQL = """
SELECT s.server, max(l.id) AS latest_run
FROM capture_sources s LEFT JOIN run_ledger l ON l.server = s.server
GROUP BY s.server
"""

LEDGER_CLOSE_RUNS_SQL = """
SELECT server, id, last_get, CASE WHEN active = 'True' THEN 'False' ELSE active END AS active,
       coalesce(active = 'True', false) AS changed
FROM run_ledger
"""

LEDGER_OPEN_RUN_SQL = """
SELECT s.server, CAST(coalesce(max(l.id), 0) + 1 AS INTEGER) AS id, '01/01/2024 22:55:00' AS last_get,
       'True' AS active
FROM capture_sources s LEFT JOIN run_ledger l ON l.server = s.server
GROUP BY s.server
"""

LOAD_RUN_LEDGER_SQL = """
SELECT server, id, last_get, CASE WHEN active = 'True' THEN 'False' ELSE active END AS active FROM run_ledger
UNION ALL
""" + LEDGER_OPEN_RUN_SQL

ACTIVE_RUN_CHECK_SQL = """
SELECT s.server, count(l.id) FILTER (WHERE l.active = 'True') AS active_runs
FROM capture_sources s LEFT JOIN run_ledger l ON l.server = s.server
GROUP BY s.server
HAVING count(l.id) FILTER (WHERE l.active = 'True') <> 1
"""


def latest_run_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest run id of each registered source, as the load stamps it on new rows."""
    return ledger_ops.latest_run(read_table(spark, data_dir, "run_ledger"), read_table(spark, data_dir, "capture_sources"))


def ledger_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with every exactly-'True' run set to 'False', flagging the changed rows."""
    return ledger_ops.close_runs(read_table(spark, data_dir, "run_ledger")).table


def ledger_open_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One new active run per source, numbered after its highest run."""
    return ledger_ops.open_runs(read_table(spark, data_dir, "run_ledger"),
                                read_table(spark, data_dir, "capture_sources"), run_time_column()).table


def active_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose ledger does not have exactly one active run."""
    counts = ledger_ops.active_run_counts(read_table(spark, data_dir, "run_ledger"),
                                          read_table(spark, data_dir, "capture_sources"))
    return counts.where(F.col("active_runs") != 1)


def ledger_runs_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger clock text as real UTC times, flagging runs that sort before an earlier-numbered run."""
    ledger = read_table(spark, data_dir, "run_ledger").select("server", "id", ledger_clock_to_utc(F.col("last_get")).alias("run_at"))
    m = with_prior_max(ledger, ["server"], ["id"], "run_at", "_prior")
    flag = F.when(F.col("run_at").isNotNull(), F.coalesce(F.col("_prior") > F.col("run_at"), F.lit(False)))
    return m.select("server", "id", "run_at", flag.alias("out_of_order"))


def run_messages(store: LoadStore, sources: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The change messages of one committed run: ledger rows closed and opened, and inserted days.

    ``step`` orders them as the run did its work.
    """
    inserts = store.of_run("daily", run_time).select(
        "server", F.lit("c").alias("op"), F.lit(None).cast(DAILY.row.simpleString()).alias("before"), F.struct(*DAILY_COLUMNS).alias("after"))
    databases = sources.select("server", "db_name")
    at = F.unix_millis(run_time_column(run_time))
    daily = encode_changes(inserts.join(databases, "server", "left"), DAILY, F.col("db_name"), ts_ms=at)
    ledger = encode_changes(store.of_run("ledger_changes", run_time).join(databases, "server", "left"), LEDGER, F.col("db_name"), ts_ms=at)
    return ledger.unionByName(daily).withColumn("step", F.when(F.col("op") == "u", 0).otherwise(1))


def load_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change messages that a load run causes, for the topics of each source."""
    return run_messages(_loaded(spark, data_dir), read_table(spark, data_dir, "capture_sources"), RUN_TIME).drop("step")


_WAREHOUSE_FIELDS = tuple(dict.fromkeys(DAILY.audit_fields + LEDGER.audit_fields))


def run_daily_chain(store: LoadStore, feed_docs: DataFrame, sources: DataFrame, topics: str, warehouse: str, run_time: dt.datetime) -> None:
    """The whole daily run: load, publish what the load changed, and bring both audit tables up to date.

    Every step may be repeated after a crash: a committed load stays as it is,
    a published run is not published again, and the audits go on from their
    checkpoints, so they append only what is new on the topics.
    """
    spark = store.spark
    run_load(store, feed_docs, sources, run_time)
    publish(spark, run_messages(store, sources, run_time), topics, run_name(run_time), run_time_column(run_time), order=("step", "key"))
    for spec in (DAILY, LEDGER):
        run_audit(spark, messages_path(topics), spec, [idempotent_parquet_sink(f"{warehouse}/{spec.name}", audit_output_columns(spec))],
                  f"{warehouse}/checkpoints/{spec.name}")


def warehouse_audits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Both audit tables in one, with the union of their columns; ``audit_table`` names the source table."""
    pairs = [f"{f}_{side}" for f in _WAREHOUSE_FIELDS for side in ("before", "updated")]
    tables = [read_parquet_or_empty(spark, f"{warehouse}/{spec.name}", audit_schema(spec.audit_fields)).withColumn("audit_table", F.lit(spec.name))
              for spec in (DAILY, LEDGER)]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select("audit_table", *pairs, "operation")


def load_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new days, publish the changes this makes and audit them; returns both audit tables."""
    work = fresh_dir(spark, "daily-run")
    run_daily_chain(load_store(spark, data_dir, f"{work}/tables"), read_table(spark, data_dir, "feed_docs"),
                    read_table(spark, data_dir, "capture_sources"), f"{work}/topics", f"{work}/warehouse", RUN_TIME)
    return warehouse_audits(spark, f"{work}/warehouse")


# The jobs of this module, in the order they are listed.
JOBS = (
    "incremental_daily_load",
    "daily_table_after_load",
    "load_quarantine",
    "load_run_ledger",
    "multi_run_backfill",
    "feed_response_scan",
    "response_status_filter",
    "feed_records",
    "first_feed_record_per_key",
    "new_feed_keys",
    "feed_date_normalize",
    "feed_stored_conflicts",
    "feed_revision_report",
    "latest_run_per_source",
    "ledger_close_runs",
    "ledger_open_run",
    "active_run_check",
    "ledger_runs_ordered",
    "load_change_messages",
    "load_to_warehouse",
)

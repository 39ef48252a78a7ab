"""One incremental load run: feed responses -> new daily rows, quarantine and ledger.

The run is a set of DataFrame plans, which `rowtide.operators.load_store` writes once each:

* the ledger closes its active runs and opens one run per registered source;
* status-200 responses of registered endpoints are parsed against a declared
  schema and unnested into records;
* keys already stored for that server are dropped (anti join, never a list
  collected on the driver);
* per (server, key) the first record by (doc_seq, position) wins, valid or not;
* the winners are validated; invalid ones go to the quarantine with a reason;
* valid ones become daily rows stamped with the run just opened.

Loading the same responses again adds nothing, since every loaded key is then
stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.dates import epoch_ms_to_utc_date
from rowtide.operators.feed import first_per_key, harian, read_fields, record_key, reject_reason, table_row, unnest_records
from rowtide.operators.ledger import next_run_ids, run_load_ledger
from rowtide.runtime import scratch_root
from rowtide.schemas import DAILY_COLUMNS
from rowtide.sources.feed import ok_responses

QUARANTINE_COLUMNS = ("doc_seq", "pos", "server", "key", "reason")
# Eleven years of days: new days beyond this number are not looked for one by one.
MOST_DAYS = 4096


class LoadRun(NamedTuple):
    new_rows: DataFrame        # server + daily columns, ready to append
    quarantine: DataFrame      # doc_seq, pos, server, key, reason
    ledger: DataFrame          # the whole ledger after the run
    ledger_changes: DataFrame  # server, op, before, after


def registered_documents(feed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Status-200 responses with the server fetching their endpoint (null when none does)."""
    reg = sources.select(F.col("feed_endpoint").alias("endpoint"), "server")
    return ok_responses(feed_docs).join(reg, "endpoint", "left")


def usable_records(docs: DataFrame) -> DataFrame:
    """Records of registered documents: doc_seq, server, pos, key, rec (plus a document flag)."""
    parsed = (docs.where(F.col("server").isNotNull())
              .select("doc_seq", "server", harian(F.col("body")).alias("_h")))
    return parsed.select("doc_seq", "server", F.col("_h").isNull().alias("not_json"),
                         F.posexplode_outer("_h").alias("pos", "rec"))


def _quarantine(df: DataFrame, pos: Column, server: Column, key: Column, reason: Column) -> DataFrame:
    return df.select("doc_seq", pos.cast("int").alias("pos"), server.cast("string").alias("server"),
                     key.cast("bigint").alias("key"), reason.cast("string").alias("reason"))


def drop_stored(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Records whose key is not stored for their server yet.

    Each task keeps a hash table of its share of the stored keys and lets the
    records, which are much wider, stream past it: a merge join would sort them.
    """
    keys = stored.select("server", F.col("id").alias("key")).hint("shuffle_hash")
    return records.join(keys, ["server", "key"], "left_anti")


def new_days(keyed: DataFrame, stored: DataFrame) -> list[int] | None:
    """The days that some server has in its records but not stored yet; None if there are more than ``MOST_DAYS``.

    A source repeats its whole history in every response, while few days are
    new, and mostly the same ones for all servers.
    """
    keys = keyed.where(F.col("key").isNotNull()).select("server", "key").distinct()
    days = drop_stored(keys, stored).select("key").distinct().limit(MOST_DAYS + 1).collect()
    return [r.key for r in days] if len(days) <= MOST_DAYS else None


def winning_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """First record per (server, key), keys already stored for that server removed."""
    keyed = records.where(F.col("rec").isNotNull()).withColumn("key", record_key(F.col("rec")))
    return first_per_key(drop_stored(keyed.where(F.col("key").isNotNull()), stored))


def plan_load(feed_docs: DataFrame, sources: DataFrame, daily: DataFrame, ledger: DataFrame,
              run_time: Column, offset_hours: int = 7, *, materialize: bool = False) -> LoadRun:
    """Plan one load run over all given responses; nothing is written here.

    With ``materialize`` the parsed records are computed once into the
    checkpoint folder, so writing the new rows and the quarantine does not
    parse every response body twice. So are the winners, and only records of
    days that are new for some server are sent to be compared.
    """
    docs = registered_documents(feed_docs, sources)
    records = usable_records(docs).withColumn("key", record_key(F.col("rec")))
    candidates = records
    if materialize:
        scratch_root(records.sparkSession)
        candidates = records = records.checkpoint()
        days = new_days(records, daily)
        if days is not None:
            candidates = records.where(F.col("key").isin(days))

    unknown = _quarantine(docs.where(F.col("server").isNull()), F.lit(None), F.lit(None), F.lit(None),
                          F.lit("unknown_endpoint"))
    not_json = _quarantine(records.where("not_json"), F.lit(None), F.col("server"), F.lit(None),
                           F.lit("not_json"))
    null_key = _quarantine(records.where(F.col("rec").isNotNull() & F.col("key").isNull()), F.col("pos"), F.col("server"), F.lit(None),
                           F.lit("null_key"))

    winners = read_fields(winning_records(candidates, daily)).withColumn("reason", reject_reason(F.col("rec")))
    if materialize:
        winners = winners.checkpoint()
    invalid = _quarantine(winners.where(F.col("reason").isNotNull()), F.col("pos"), F.col("server"),
                          F.col("key"), F.col("reason"))

    runs = next_run_ids(ledger, sources)
    new_rows = (winners.where(F.col("reason").isNull())
                .select("server", *table_row(F.col("rec")))
                .join(runs, "server", "inner")
                .select("server", *DAILY_COLUMNS[:-1], F.col("run_id").alias("scraping_id")))

    ledger_after = run_load_ledger(ledger, sources, run_time, offset_hours)
    quarantine = unknown.unionByName(not_json).unionByName(null_key).unionByName(invalid)
    return LoadRun(new_rows, quarantine, ledger_after.table, ledger_after.changes)


def backfill_rows(feed_docs: DataFrame, sources: DataFrame, daily: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows loaded by replaying the feed as one run per landing day, each run seeing earlier runs' rows.

    Run k covers the k-th distinct UTC date of ``fetched_at`` and is numbered
    ``b + k`` per server (``b`` its highest ledger id).  A key is loaded by
    the first run whose own winning record for it is valid, unless it was
    stored before the replay; a stored or loaded key is never loaded again.
    That makes the replay a single aggregation instead of a loop of runs:
    per (server, key) take the valid run winners and keep the earliest run.
    """
    day = epoch_ms_to_utc_date(F.unix_millis(F.col("fetched_at")))
    days = feed_docs.select(day.alias("run_day")).distinct()
    # One row per landing day: a single-partition window over the calendar is bounded.
    ranked = days.select("run_day", F.dense_rank().over(Window.orderBy("run_day")).alias("k"))
    docs = registered_documents(feed_docs.withColumn("run_day", day), sources)
    records = unnest_records(docs.where(F.col("server").isNotNull()), ("doc_seq", "server", "run_day"))
    keyed = records.withColumn("key", record_key(F.col("rec")))
    unstored = drop_stored(keyed.where(F.col("key").isNotNull()), daily)
    per_run = first_per_key(unstored, keys=("server", "key", "run_day"))
    valid = (read_fields(per_run).where(reject_reason(F.col("rec")).isNull())
             .join(ranked, "run_day"))
    first_run = valid.groupBy("server", "key").agg(F.min_by(F.struct("k", "rec"), "k").alias("_w"))
    base = next_run_ids(ledger, sources).select("server", (F.col("run_id") - 1).alias("b"))
    return (first_run.join(base, "server")
            .select("server", *table_row(F.col("_w.rec")),
                    (F.col("b") + F.col("_w.k")).cast("int").alias("scraping_id"))
            .select("server", *DAILY_COLUMNS))

"""Jobs over the stored tables: statements, version diffs, publishing and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.dates import epoch_ms_to_utc_date
from rowtide.operators import quality
from rowtide.operators.capture import diff_changes, encode_changes, snapshot_changes
from rowtide.operators.mutate import delete_where, update_where
from rowtide.operators.topics import messages_path, publish
from rowtide.runtime import fresh_dir, table_path
from rowtide.schemas import DAILY, DAILY_COLUMNS, LEDGER, LEDGER_COLUMNS
from rowtide.sources.changes import read_changes, server_of
from rowtide.sources.tables import read_table

# The statement of the update job: day 2023-10-28 (UTC midnight, epoch ms).
UPDATE_DAY_ID = 1698451200000
# When the newer export was taken: 2023-11-17 12:00:00 UTC.
EXPORTED_AT = 1700222400


def daily_update_where(spark: SparkSession, data_dir: str, day_id: int = UPDATE_DAY_ID) -> DataFrame:
    """``SET positive = 0 WHERE id = day_id`` on every server; the 'u' change per matching row."""
    daily = read_table(spark, data_dir, "daily_cases")
    st = update_where(daily, F.col("id") == day_id, {"positive": F.lit(0)})
    return st.changes.select("server", "id", "op", F.col("before.positive").alias("positive_before"),
                             F.col("after.positive").alias("positive_after"))


# Stored dates must read YYYY-MM-DD 00:00:00 exactly.
CLEAN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"


DAILY_UPDATE_WHERE_SQL = """
SELECT server, id, 'u' AS op, positive AS positive_before, 0 AS positive_after
FROM daily_cases WHERE id = 1698451200000
"""

DAILY_DELETE_WHERE_SQL = """
SELECT server, id, 'd' AS op, date AS date_before, positive AS positive_before
FROM daily_cases WHERE NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00')
"""


def daily_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DELETE WHERE date is not YYYY-MM-DD 00:00:00``; the 'd' change per removed row."""
    daily = read_table(spark, data_dir, "daily_cases")
    st = delete_where(daily, ~F.col("date").rlike(CLEAN_DATE))
    return st.changes.select("server", "id", "op", F.col("before.date").alias("date_before"),
                             F.col("before.positive").alias("positive_before"))


def _version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    old = read_table(spark, data_dir, "daily_cases_prev")
    new = read_table(spark, data_dir, "daily_cases")
    return diff_changes(old, new, ["server", "id"], list(DAILY_COLUMNS))


def daily_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes with typed images between the two daily exports."""
    return _version_diff(spark, data_dir)


def change_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export diff as keyed JSON change messages, one topic per source table; returns what the topics hold."""
    sources = read_table(spark, data_dir, "capture_sources", ["server", "db_name"])
    changes = _version_diff(spark, data_dir).join(sources, "server", "left")
    at = F.timestamp_seconds(F.lit(EXPORTED_AT))
    topics = fresh_dir(spark, "topics")
    publish(spark, encode_changes(changes, DAILY, F.col("db_name"), ts_ms=F.unix_millis(at)), topics, "export", at)
    landed = read_changes(spark, messages_path(topics))
    value = F.col("value").cast("string")
    return landed.select("topic", F.col("key").cast("string").alias("key"), F.get_json_object(value, "$.op").alias("op"), value.alias("value"))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored daily and ledger row as a snapshot-read ('r') change message."""
    sources = read_table(spark, data_dir, "capture_sources", ["server", "db_name"])
    daily = snapshot_changes(read_table(spark, data_dir, "daily_cases"), ["server"], list(DAILY_COLUMNS))
    ledger = snapshot_changes(read_table(spark, data_dir, "run_ledger"), ["server"], list(LEDGER_COLUMNS))
    d = encode_changes(daily.join(sources, "server", "left"), DAILY, F.col("db_name"), snapshot="true")
    led = encode_changes(ledger.join(sources, "server", "left"), LEDGER, F.col("db_name"), snapshot="true")
    return d.unionByName(led)


ROWS_PER_RUN_SQL = """
SELECT server, scraping_id, count(*) AS rows, min(id) AS first_day, max(id) AS last_day
FROM daily_cases GROUP BY server, scraping_id
"""

DAILY_SERIES_GAPS_SQL = """
SELECT server, id + 86400000 AS gap_first, nxt - 86400000 AS gap_last,
       CAST((nxt - id) / 86400000 - 1 AS INTEGER) AS days
FROM (SELECT server, id, lead(id) OVER (PARTITION BY server ORDER BY id) AS nxt
      FROM (SELECT DISTINCT server, id FROM daily_cases))
WHERE nxt - id > 86400000
"""

CUMULATIVE_CONSISTENCY_CHECK_SQL = """
SELECT d.server, d.id, m.measure, m.expected, m.actual
FROM daily_cases d JOIN daily_cases p ON p.server = d.server AND p.id = d.id - 86400000,
LATERAL (VALUES
    ('death', CAST(p.death_cumulatif AS BIGINT) + d.death, CAST(d.death_cumulatif AS BIGINT)),
    ('recover', CAST(p.recover_cumulatif AS BIGINT) + d.recover, CAST(d.recover_cumulatif AS BIGINT)),
    ('positive', CAST(p.positive_cumulatif AS BIGINT) + d.positive, CAST(d.positive_cumulatif AS BIGINT)),
    ('recovery', CAST(p.recovery_cumulatif AS BIGINT) + d.recovery, CAST(d.recovery_cumulatif AS BIGINT))
) AS m(measure, expected, actual)
WHERE m.expected IS NOT NULL AND m.actual IS NOT NULL AND m.expected <> m.actual
"""

SOURCE_FRESHNESS_SQL = """
SELECT s.server,
       (SELECT CAST(to_timestamp(max(d.id) / 1000) AT TIME ZONE 'UTC' AS DATE)
          FROM daily_cases d WHERE d.server = s.server) AS last_stored_day,
       (SELECT max(m.timestamp) FROM change_messages m WHERE starts_with(m.topic, s.server || '.')) AS last_message_at,
       (SELECT max(f.fetched_at) FROM feed_docs f WHERE f.status = 200 AND f.endpoint = s.feed_endpoint)
           AS last_good_fetch
FROM capture_sources s
"""


def rows_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows per load run and server."""
    return quality.rows_per_run(read_table(spark, data_dir, "daily_cases", ["server", "scraping_id", "id"]))


def daily_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days in each server's stored daily series."""
    return quality.series_gaps(read_table(spark, data_dir, "daily_cases", ["server", "id"]))


def cumulative_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored running totals that are not the previous day's total plus the day's value."""
    return quality.cumulative_breaks(read_table(spark, data_dir, "daily_cases"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered source: newest stored day, newest change message, newest good response."""
    sources = read_table(spark, data_dir, "capture_sources", ["server", "feed_endpoint"])
    days = (read_table(spark, data_dir, "daily_cases", ["server", "id"]).groupBy("server")
            .agg(epoch_ms_to_utc_date(F.max("id")).alias("last_stored_day")))
    msgs = (read_changes(spark, table_path(data_dir, "change_messages")).select("topic", "timestamp")
            .where(F.col("topic").contains("."))
            .groupBy(server_of(F.col("topic")).alias("server")).agg(F.max("timestamp").alias("last_message_at")))
    fetches = (read_table(spark, data_dir, "feed_docs", ["endpoint", "status", "fetched_at"])
               .where(F.col("status") == 200).groupBy("endpoint").agg(F.max("fetched_at").alias("last_good_fetch"))
               .withColumnRenamed("endpoint", "feed_endpoint"))
    return (sources.join(days, "server", "left").join(msgs, "server", "left").join(fetches, "feed_endpoint", "left")
            .select("server", "last_stored_day", "last_message_at", "last_good_fetch"))


# The jobs of this module, in the order they are listed.
JOBS = (
    "daily_update_where",
    "daily_delete_where",
    "daily_version_diff",
    "change_event_publish",
    "snapshot_publish",
    "rows_per_run",
    "daily_series_gaps",
    "cumulative_consistency_check",
    "source_freshness",
)

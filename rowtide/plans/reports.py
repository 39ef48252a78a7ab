"""Reports over the loaded counts and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.dates import epoch_ms_to_utc_date
from rowtide.operators.altered import value_faults
from rowtide.operators.archive import archive_messages, manifest, read_archive
from rowtide.operators.events import change_events
from rowtide.operators.feed_trial import compare_versions
from rowtide.operators.snapshots import missed_changes
from rowtide.plans.changelog import events_sql
from rowtide.runtime import fresh_dir, table_path
from rowtide.schemas import DAILY, LEDGER
from rowtide.sources.changes import read_changes
from rowtide.sources.tables import read_table

SITUATION_REPORT_SQL = """
WITH r AS (
    SELECT server, CAST(make_timestamp(id * 1000) AS DATE) AS day, count(DISTINCT server) AS sources,
           sum(positive) AS positive, sum(recover) AS recover, sum(death) AS death
    FROM daily_cases GROUP BY GROUPING SETS ((server, day), (day))
)
SELECT server, day, sources, positive, recover, death,
       avg(positive) OVER (PARTITION BY server ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
FROM r
"""

LOAD_RUN_OUTCOMES_SQL = events_sql(None, per_lsn=True) + """
, l AS (
    SELECT server, CAST(id AS INTEGER) AS run_id, make_timestamp(min(source_ts_ms) FILTER (WHERE op = 'c') * 1000) AS opened_at,
           make_timestamp(min(source_ts_ms) FILTER (WHERE op = 'u' AND json_extract_string(b, '$.active') = 'True'
                                                      AND json_extract_string(a, '$.active') = 'False') * 1000) AS closed_at
    FROM k WHERE ends_with(topic, '.public.last_scratch') AND id IS NOT NULL GROUP BY server, id
), d AS (
    SELECT server, op, TRY_CAST(json_extract_string(CASE WHEN op = 'c' THEN a ELSE b END, '$.scraping_id') AS INTEGER) AS run_id
    FROM k WHERE ends_with(topic, '.public.covid_api')
)
SELECT l.server, l.run_id, opened_at, closed_at, count(*) FILTER (WHERE op = 'c'), count(*) FILTER (WHERE op = 'u'), count(*) FILTER (WHERE op = 'd')
FROM l LEFT JOIN d ON d.server = l.server AND d.run_id = l.run_id
GROUP BY l.server, l.run_id, opened_at, closed_at
"""

CHANGES_MISSED_AT_RESTART_SQL = events_sql(".public.covid_api", per_lsn=True) + """
, s AS (
    SELECT server, tx_id, min(lsn) AS first_lsn, lag(min(lsn)) OVER (PARTITION BY server ORDER BY min(lsn)) AS prior_lsn
    FROM k WHERE op = 'r' GROUP BY server, tx_id
), was AS (
    SELECT s.server, s.tx_id, k.id, max_by(k.op, k.lsn) AS op, max_by(CAST(k.a AS VARCHAR), k.lsn) AS a
    FROM s JOIN k ON k.server = s.server AND k.lsn >= s.prior_lsn AND k.lsn < s.first_lsn GROUP BY s.server, s.tx_id, k.id
), now AS (
    SELECT s.server, s.tx_id, k.id, CAST(k.a AS VARCHAR) AS a FROM s JOIN k ON k.server = s.server AND k.tx_id = s.tx_id AND k.op = 'r'
    WHERE s.prior_lsn IS NOT NULL
)
SELECT server, tx_id, id, CASE WHEN w.a IS NULL THEN 'c' WHEN n.a IS NULL THEN 'd' ELSE 'u' END
FROM (SELECT * FROM was WHERE op <> 'd') w FULL JOIN now n USING (server, tx_id, id)
WHERE w.a IS DISTINCT FROM n.a
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*), count(*) FILTER (WHERE value IS NULL),
       min("offset"), max("offset"), CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT)
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_messages)
GROUP BY ALL
"""


def situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases, recoveries and deaths per day, for each source and for all (``server`` null), with the average of seven calendar days."""
    counts = ("positive", "recover", "death")
    rows = read_table(spark, data_dir, "daily_cases", ["server", "id", *counts]).withColumn("day", epoch_ms_to_utc_date(F.col("id")))
    sums = rows.groupBy("server", "day").agg(*[F.sum(c).alias(c) for c in counts])
    # The report for all sources adds up the sums of each; a day is missing there only if no source has it.
    both = sums.groupingSets([("server", "day"), ("day",)], "server", "day").agg(
        F.count("*").alias("sources"), *[F.sum(c).alias(c) for c in counts], F.grouping("server").alias("_all"))
    week = Window.partitionBy("_all", "server").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return both.select("server", "day", "sources", *counts, F.avg("positive").over(week).alias("positive_avg7"))


def load_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each load run opened and closed, the days it added, and later edits and deletions of them.

    One parse and one aggregation: an event of either table tells its run,
    from the new image of an insert and the old image of an edit or deletion.
    """
    messages = read_changes(spark, table_path(data_dir, "change_messages"))
    events = change_events(messages, dedup=False, columns=("topic", "partition", "offset", "server", "id", "op", "lsn", "source_ts_ms", "before", "after"))
    ledger, op = F.col("topic").endswith(LEDGER.topic_suffix()), F.col("op")
    stamped = F.when(op == "c", F.col("after.scraping_id")).when(op.isin("u", "d"), F.col("before.scraping_id"))
    daily = F.col("topic").endswith(DAILY.topic_suffix())
    closes = (op == "u") & (F.col("before.active") == "True") & (F.col("after.active") == "False")
    # An event without a log position is only itself.
    change = F.coalesce(F.col("lsn").cast("string"), F.concat_ws(":", "topic", "partition", "offset"))
    facts = events.select(
        "server", change.alias("change"), F.when(ledger, F.col("id")).when(daily, stamped.try_cast("int")).cast("int").alias("run_id"), ledger.alias("is_run"),
        F.when(ledger & (op == "c"), F.col("source_ts_ms")).alias("opened"), F.when(ledger & closes, F.col("source_ts_ms")).alias("closed"),
        *[(daily & (op == kind)).alias(name) for name, kind in (("added", "c"), ("edited", "u"), ("deleted", "d"))])
    runs = facts.dropDuplicates(["server", "change"]).where(F.col("run_id").isNotNull()).groupBy("server", "run_id").agg(
        F.timestamp_millis(F.min("opened")).alias("opened_at"), F.timestamp_millis(F.min("closed")).alias("closed_at"),
        F.count_if("added").alias("days_added"), F.count_if("edited").alias("edits"), F.count_if("deleted").alias("deletions"), F.bool_or("is_run").alias("_run"))
    return runs.where("_run").drop("_run")


def changes_missed_at_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes that the log lacks, found by holding each restart's full snapshot against the log before it."""
    messages = read_changes(spark, table_path(data_dir, "change_messages"))
    events = change_events(messages, DAILY.topic_suffix(), dedup=False, typed=DAILY, columns=("server", "id", "op", "lsn", "tx_id", "after"))
    return missed_changes(spark, events)


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all landed change messages by topic and day; returns the archive's manifest."""
    path = fresh_dir(spark, "archive")
    archive_messages(spark, read_changes(spark, table_path(data_dir, "change_messages")), path)
    return manifest(read_archive(spark, path))


def migrated_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of databases with altered columns that the daily table as declared could not hold."""
    return value_faults(read_changes(spark, table_path(data_dir, "migrated_messages")), DAILY, ("id", "date"))


def feed_version_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the load would still take each day from the feed's next version, and with the same values."""
    return compare_versions(spark, *[read_table(spark, data_dir, name) for name in ("feed_docs", "trial_feed_docs", "capture_sources")])


# The jobs of this module, in the order they are listed.
JOBS = ("situation_report", "load_run_outcomes", "changes_missed_at_restart", "topic_archive", "migrated_value_check", "feed_version_trial")

"""Jobs that read the change log as events: replicas, history and log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions.dates import epoch_ms_to_utc_date
from rowtide.operators.events import change_events
from rowtide.operators.replica import image_columns, last_events, merge_changes, rebuild, replica_rows
from rowtide.operators.sequence import gap_runs, with_neighbors, with_prior_max
from rowtide.runtime import table_path
from rowtide.schemas import CUMULATIVE, DAILY, DAILY_AUDIT_FIELDS, DAILY_COLUMNS, LEDGER, TableSpec
from rowtide.sources.changes import MESSAGE_ID, distinct_messages, read_changes
from rowtide.sources.tables import read_table
from rowtide.storage import write_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, table_path(data_dir, "change_messages"))


def _events(spark: SparkSession, data_dir: str, spec: TableSpec | None, columns: tuple[str, ...], **kw) -> DataFrame:
    suffix = spec.topic_suffix() if spec is not None else None
    return change_events(_messages(spark, data_dir), suffix, columns=columns, **kw)


def _latest_events(spark: SparkSession, data_dir: str, spec: TableSpec, columns: tuple[str, ...]) -> DataFrame:
    """Events for "newest per key" answers.

    Copies of a change (landed twice or resent) carry the same lsn and the
    same images, so the newest event per key is the same with or without
    them: these jobs skip the de-duplicating shuffle and let the per-key
    ``max_by`` absorb the copies on the map side.
    """
    return _events(spark, data_dir, spec, columns, dedup=False, typed=spec)


_REPLICA_COLS = ("server", "id", "op", "lsn", "after")

# Reference SQL (DuckDB): readable events of the daily topics, one per (server, lsn),
# the newest per key, typed like the stored table.
_EVENTS_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, try(decode(value)) AS v
    FROM change_messages WHERE ends_with(topic, '.public.covid_api')
), o AS (
    SELECT topic, CASE WHEN json_valid(v) THEN (CASE WHEN json_type(v) = 'OBJECT' THEN v END) END AS v FROM m
), e AS (
    SELECT split_part(topic, '.', 1) AS server,
           CASE WHEN json_extract(v, '$.op') IS NULL AND json_type(json_extract(v, '$.payload')) = 'OBJECT'
                THEN json_extract(v, '$.payload')::VARCHAR ELSE v END AS v
    FROM o WHERE v IS NOT NULL
), ev AS (
    SELECT server, json_extract_string(v, '$.op') AS op,
           TRY_CAST(json_extract_string(v, '$.source.lsn') AS BIGINT) AS lsn,
           TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
           CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before')
                ELSE json_extract(v, '$.after') END AS kimg,
           json_extract(v, '$.after') AS a
    FROM e WHERE json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd')
), k AS (
    SELECT DISTINCT ON (server, lsn) server, lsn, source_ts_ms, op, a,
           TRY_CAST(json_extract_string(kimg, '$.id') AS BIGINT) AS id
    FROM ev
)
"""


def events_sql(suffix: str | None, *, per_lsn: bool, server_from_source: bool = False) -> str:
    """Reference SQL (DuckDB) CTEs ending in ``k``: one row per readable event.

    ``per_lsn`` keeps one event per (server, lsn); otherwise one per message.
    """
    where = f"WHERE ends_with(topic, '{suffix}')" if suffix else ""
    server = "json_extract_string(v, '$.source.name')" if server_from_source else "split_part(topic, '.', 1)"
    distinct = "DISTINCT ON (server, lsn)" if per_lsn else ""
    return f"""
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", try(decode(value)) AS v
    FROM change_messages {where}
), o AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(v) THEN (CASE WHEN json_type(v) = 'OBJECT' THEN v END) END AS v FROM m
), e AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_extract(v, '$.op') IS NULL AND json_type(json_extract(v, '$.payload')) = 'OBJECT'
                THEN json_extract(v, '$.payload')::VARCHAR ELSE v END AS v
    FROM o WHERE v IS NOT NULL
), ev AS (
    SELECT topic, "partition", "offset", {server} AS server, json_extract_string(v, '$.op') AS op,
           TRY_CAST(json_extract_string(v, '$.source.lsn') AS BIGINT) AS lsn,
           TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
           TRY_CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) AS ts_ms,
           TRY_CAST(json_extract_string(v, '$.source.txId') AS BIGINT) AS tx_id,
           json_extract_string(v, '$.source.table') AS source_table,
           CASE WHEN json_extract_string(v, '$.op') = 'd' THEN json_extract(v, '$.before')
                ELSE json_extract(v, '$.after') END AS kimg,
           json_extract(v, '$.before') AS b, json_extract(v, '$.after') AS a
    FROM e WHERE json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd')
), k AS (
    SELECT {distinct} *, TRY_CAST(json_extract_string(kimg, '$.id') AS BIGINT) AS id FROM ev
)
"""


def _int_sql(field: str) -> str:
    text = f"json_extract_string(a, '$.{field}')"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END AS {field}"


def _replica_sql(where: str) -> str:
    ints = ",\n       ".join(_int_sql(c) for c in DAILY_COLUMNS[2:])
    return _EVENTS_SQL + f"""
SELECT server, id, json_extract_string(a, '$.date') AS date,
       {ints}
FROM (SELECT *, row_number() OVER (PARTITION BY server, id ORDER BY lsn DESC) AS rn
      FROM k WHERE id IS NOT NULL{where})
WHERE rn = 1 AND op <> 'd'
"""


CHANGE_LOG_REPLICA_SQL = _replica_sql("")
POINT_IN_TIME_DAILY_STATE_SQL = _replica_sql(" AND source_ts_ms <= 1701388800000")
_AUDITED = ("id", "date", "positive", "death", "recovery", "recover", "scraping_id")


def _same_sql(fields, left: str, right: str) -> str:
    return " AND ".join(f"json_extract_string({left}, '$.{f}') IS NOT DISTINCT FROM json_extract_string({right}, '$.{f}')"
                        for f in fields)


SILENT_UPDATES_SQL = events_sql(".public.covid_api", per_lsn=True) + f"""
SELECT server, id, lsn, NOT ({_same_sql(CUMULATIVE, "b", "a")}) AS cumulative_changed
FROM k WHERE op = 'u' AND {_same_sql(_AUDITED, "b", "a")}
"""

FIELD_LEVEL_CHANGES_SQL = events_sql(".public.covid_api", per_lsn=True) + """
SELECT server, id, lsn, c.col AS "column",
       json_extract_string(b, '$.' || c.col) AS old_value, json_extract_string(a, '$.' || c.col) AS new_value
FROM k CROSS JOIN (VALUES """ + ", ".join(f"('{c}')" for c in DAILY_COLUMNS[1:]) + """) AS c(col)
WHERE op = 'u'
  AND json_extract_string(b, '$.' || c.col) IS DISTINCT FROM json_extract_string(a, '$.' || c.col)
"""

SCD2_DAILY_HISTORY_SQL = events_sql(".public.covid_api", per_lsn=True) + """
SELECT server, id, lsn AS valid_from_lsn, valid_to_lsn, make_timestamp(source_ts_ms * 1000) AS valid_from,
       json_extract_string(a, '$.date') AS date,
       """ + ",\n       ".join(_int_sql(c) for c in DAILY_COLUMNS[2:]) + """
FROM (SELECT *, lead(lsn) OVER (PARTITION BY server, id ORDER BY lsn) AS valid_to_lsn FROM k WHERE id IS NOT NULL)
WHERE op IN ('r', 'c', 'u')
"""

IMAGE_CHAIN_BREAKS_SQL = events_sql(".public.covid_api", per_lsn=True) + f"""
SELECT server, id, lsn, prev_lsn
FROM (SELECT *, lag(lsn) OVER w AS prev_lsn, lag(op) OVER w AS prev_op, lag(a) OVER w AS prev_a
      FROM k WHERE id IS NOT NULL
      WINDOW w AS (PARTITION BY server, id ORDER BY lsn))
WHERE op IN ('u', 'd') AND prev_lsn IS NOT NULL AND prev_op <> 'd'
  AND NOT ({_same_sql(DAILY_COLUMNS, "prev_a", "b")})
"""

TRANSACTION_SIZES_SQL = events_sql(None, per_lsn=True, server_from_source=True) + """
SELECT server, tx_id, count(*) AS changes, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       count(DISTINCT source_table) AS tables
FROM k WHERE server IS NOT NULL AND tx_id IS NOT NULL
GROUP BY server, tx_id
"""

SNAPSHOT_RUNS_SQL = events_sql(None, per_lsn=True, server_from_source=True) + """
SELECT server, tx_id, make_timestamp(min(source_ts_ms) * 1000) AS started_at,
       make_timestamp(max(source_ts_ms) * 1000) AS finished_at,
       count(*) FILTER (WHERE source_table = 'covid_api') AS daily_rows,
       count(*) FILTER (WHERE source_table = 'last_scratch') AS ledger_rows
FROM k WHERE op = 'r'
GROUP BY server, tx_id
"""

DEDUPLICATED_CHANGES_SQL = events_sql(None, per_lsn=False) + """
SELECT topic, lsn, arg_min("partition", "offset") AS "partition", min("offset") AS "offset", count(*) AS copies
FROM k GROUP BY topic, lsn
"""

LSN_ORDER_VIOLATIONS_SQL = events_sql(None, per_lsn=False) + """
SELECT topic, "partition", "offset", lsn, max_prior_lsn
FROM (SELECT *, max(lsn) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_lsn FROM k)
WHERE lsn < max_prior_lsn
"""

LATE_MESSAGE_REPORT_SQL = events_sql(None, per_lsn=False) + """
SELECT topic, "partition", "offset", ts_ms - source_ts_ms AS lag_ms FROM k WHERE ts_ms - source_ts_ms > 3600000
"""

INCREMENTAL_MERGE_FROM_EXPORT_SQL = events_sql(".public.covid_api", per_lsn=True) + """
, last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server, id ORDER BY lsn DESC) AS rn
                   FROM k WHERE id IS NOT NULL AND source_ts_ms > 1697630400000 AND source_ts_ms <= 1701388800000)
    WHERE rn = 1
)
SELECT p.* FROM daily_cases_prev p
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.server = p.server AND l.id = p.id)
UNION ALL
SELECT server, id, json_extract_string(a, '$.date') AS date,
       """ + ",\n       ".join(_int_sql(c) for c in DAILY_COLUMNS[2:]) + """
FROM last WHERE op <> 'd'
"""

MOST_CHANGED_ROWS_SQL = _EVENTS_SQL + """
SELECT server, id, updates, CAST(row_number() OVER (ORDER BY updates DESC, server, id) AS INTEGER) AS rank
FROM (SELECT server, id, count(*) AS updates FROM k WHERE op = 'u' AND id IS NOT NULL GROUP BY server, id
      ORDER BY updates DESC, server, id LIMIT 10)
"""


def change_log_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily tables of every server rebuilt from the change log (upsert, delete on 'd')."""
    return rebuild(_latest_events(spark, data_dir, DAILY, _REPLICA_COLS), DAILY)


def ledger_change_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current run ledgers of every server rebuilt from the change log."""
    return rebuild(_latest_events(spark, data_dir, LEDGER, _REPLICA_COLS), LEDGER)


# 2023-12-01 00:00:00 UTC in epoch milliseconds.
POINT_IN_TIME_MS = 1701388800000


def point_in_time_daily_state(spark: SparkSession, data_dir: str, as_of_ms: int = POINT_IN_TIME_MS) -> DataFrame:
    """The daily tables as they stood at ``as_of_ms``: only events committed by then count."""
    ev = _latest_events(spark, data_dir, DAILY, _REPLICA_COLS + ("source_ts_ms",))
    return rebuild(ev.where(F.col("source_ts_ms") <= as_of_ms), DAILY)


# Export time of the older daily table (2023-10-18 12:00 UTC) and the merge horizon.
EXPORT_PREV_MS = 1697630400000


def incremental_merge_from_export(spark: SparkSession, data_dir: str, since_ms: int = EXPORT_PREV_MS,
                                  until_ms: int = POINT_IN_TIME_MS) -> DataFrame:
    """Bring the older export forward with the events committed in (since_ms, until_ms]."""
    base = read_table(spark, data_dir, "daily_cases_prev")
    ev = _latest_events(spark, data_dir, DAILY, _REPLICA_COLS + ("source_ts_ms",))
    window = ev.where((F.col("source_ts_ms") > since_ms) & (F.col("source_ts_ms") <= until_ms))
    return write_table(spark, merge_changes(base, window, DAILY), "daily_merged")


def scd2_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every daily row with the log positions where it began and ended."""
    ev = _events(spark, data_dir, DAILY, ("server", "id", "op", "lsn", "source_ts_ms", "after"), typed=DAILY)
    ev = ev.where(F.col("id").isNotNull())
    n = with_neighbors(ev, ["server", "id"], ["lsn"], ["lsn"], materialize=True)
    versions = n.where(F.col("op").isin("r", "c", "u"))
    return versions.select(
        "server", "id",
        F.col("lsn").alias("valid_from_lsn"),
        F.col("next_lsn").alias("valid_to_lsn"),
        F.timestamp_millis("source_ts_ms").alias("valid_from"),
        *image_columns(F.col("after"), DAILY),
    )


_NON_KEY = tuple(c for c in DAILY_COLUMNS if c != "id")


def field_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per changed column of each daily update, with old and new text."""
    ev = _events(spark, data_dir, DAILY, ("server", "id", "op", "lsn", "before", "after"))
    ups = ev.where(F.col("op") == "u")
    changes = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column"),
                           F.col("before").getField(c).alias("old_value"),
                           F.col("after").getField(c).alias("new_value")) for c in _NON_KEY]),
        lambda x: ~x.getField("old_value").eqNullSafe(x.getField("new_value")),
    )
    return (ups.select("server", "id", "lsn", F.explode(changes).alias("c"))
            .select("server", "id", "lsn", "c.column", "c.old_value", "c.new_value"))


def _same(cols, left: str, right: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(left).getField(c).eqNullSafe(F.col(right).getField(c))
    return cond


def silent_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily updates whose audited fields are all unchanged; flags cumulative-only changes."""
    ev = _events(spark, data_dir, DAILY, ("server", "id", "op", "lsn", "before", "after"))
    ups = ev.where((F.col("op") == "u") & _same(DAILY_AUDIT_FIELDS, "before", "after"))
    return ups.select("server", "id", "lsn", (~_same(CUMULATIVE, "before", "after")).alias("cumulative_changed"))


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes whose old image is not what the key's previous change left behind."""
    ev = _events(spark, data_dir, DAILY, ("server", "id", "op", "lsn", "before", "after"))
    ev = ev.where(F.col("id").isNotNull())
    n = with_neighbors(ev, ["server", "id"], ["lsn"], ["lsn", "op", "after"], materialize=True)
    broken = n.where(F.col("op").isin("u", "d") & F.col("has_prev") & (F.col("prev_op") != "d")
                     & ~_same(DAILY_COLUMNS, "prev_after", "before"))
    return broken.select("server", "id", "lsn", F.col("prev_lsn").alias("prev_lsn"))


def most_changed_rows(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` daily rows updated most often, ranked by updates, then server and id."""
    ev = _events(spark, data_dir, DAILY, ("server", "id", "op"))
    counts = ev.where(F.col("op") == "u").groupBy("server", "id").agg(F.count("*").alias("updates"))
    best = counts.orderBy(F.col("updates").desc(), "server", "id").limit(top)
    w = Window.orderBy(F.col("updates").desc(), "server", "id")
    return best.select("server", "id", "updates", F.row_number().over(w).alias("rank"))


# Export time of the newer daily table (2023-11-17 12:00 UTC).
EXPORT_MS = 1700222400000


def replica_export_mismatches(spark: SparkSession, data_dir: str, as_of_ms: int = EXPORT_MS) -> DataFrame:
    """Keys where the log state at the export time disagrees with the export.

    Only servers with an event at or before that time take part.
    """
    ev = _latest_events(spark, data_dir, DAILY, _REPLICA_COLS + ("source_ts_ms",))
    ev = ev.where(F.col("source_ts_ms") <= as_of_ms)
    servers = ev.select("server").distinct()
    log = replica_rows(last_events(ev), DAILY).withColumn("_in_log", F.lit(True))
    export = (read_table(spark, data_dir, "daily_cases").join(servers, "server", "left_semi")
              .withColumn("_in_export", F.lit(True)))
    j = log.alias("l").join(export.alias("e"), ["server", "id"], "full_outer")
    differ = ~F.struct(*[F.col(f"l.{c}") for c in DAILY_COLUMNS[1:]]).eqNullSafe(
        F.struct(*[F.col(f"e.{c}") for c in DAILY_COLUMNS[1:]]))
    kind = (F.when(F.col("l._in_log").isNull(), F.lit("missing_in_log"))
            .when(F.col("e._in_export").isNull(), F.lit("missing_in_export"))
            .when(differ, F.lit("different")))
    return j.select("server", "id", kind.alias("kind")).where(F.col("kind").isNotNull())


def deduplicated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per captured change (topic, lsn): its lowest-offset message and how many copies it had."""
    ev = _events(spark, data_dir, None, ("topic", "partition", "offset", "lsn"), one_per_lsn=False)
    first = F.min(F.struct("offset", "partition"))
    changes = (ev.groupBy("topic", "lsn").agg(first.alias("_m"), F.count("*").alias("copies"))
               .select("topic", "lsn", "_m.partition", "_m.offset", "copies"))
    return write_table(spark, changes, "deduplicated_changes")


LOG_COMPACTION_SQL = """
SELECT topic, decode(key) AS key, "partition", "offset"
FROM (SELECT topic, key, "partition", "offset", value,
             row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn
      FROM change_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_first, nxt - 1 AS gap_last, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM change_messages))
WHERE nxt - "offset" > 1
"""


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest message per (topic, key); keys whose newest message is a tombstone are dropped."""
    msgs = _messages(spark, data_dir).where(F.col("key").isNotNull())
    newest = F.max_by(F.struct("partition", "offset", F.col("value").isNull().alias("tomb")), "offset")
    return (msgs.groupBy("topic", "key").agg(newest.alias("_n"))
            .where(~F.col("_n.tomb"))
            .select("topic", F.col("key").cast("string").alias("key"), "_n.partition", "_n.offset"))


def lsn_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived behind a later change (higher lsn) in the same topic partition."""
    ev = _events(spark, data_dir, None, ("topic", "partition", "offset", "lsn"), one_per_lsn=False)
    m = with_prior_max(ev, ["topic", "partition"], ["offset"], "lsn", "max_prior_lsn", materialize=True)
    return m.where(F.col("lsn") < F.col("max_prior_lsn"))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing between the first and last offset of each topic partition."""
    offsets = distinct_messages(_messages(spark, data_dir).select(*MESSAGE_ID))
    return gap_runs(offsets, ["topic", "partition"], "offset", materialize=True)


LATE_MS = 3_600_000


def late_message_report(spark: SparkSession, data_dir: str, late_ms: int = LATE_MS) -> DataFrame:
    """Events produced more than ``late_ms`` after their source commit."""
    ev = _events(spark, data_dir, None, ("topic", "partition", "offset", "ts_ms", "source_ts_ms"), one_per_lsn=False)
    lag = F.col("ts_ms") - F.col("source_ts_ms")
    return ev.select("topic", "partition", "offset", lag.alias("lag_ms")).where(F.col("lag_ms") > late_ms)


def capture_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per topic: number of lags and approximate 50th, 95th and 99th percentiles (ms)."""
    ev = _events(spark, data_dir, None, ("topic", "partition", "offset", "ts_ms", "source_ts_ms"), one_per_lsn=False)
    lags = ev.select("topic", (F.col("ts_ms") - F.col("source_ts_ms")).alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("topic").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def distinct_changed_rows_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic and UTC day of commit, an estimate of how many distinct rows changed."""
    ev = _events(spark, data_dir, None, ("topic", "id", "op", "source_ts_ms"), dedup=False)
    ch = ev.where(F.col("op").isin("c", "u", "d") & F.col("source_ts_ms").isNotNull())
    return (ch.groupBy("topic", epoch_ms_to_utc_date(F.col("source_ts_ms")).alias("day"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("rows_changed")))


def transaction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, log range and table count of each source transaction."""
    ev = _events(spark, data_dir, None, ("server", "tx_id", "lsn", "source_table"), server_from="source")
    ev = ev.where(F.col("server").isNotNull() & F.col("tx_id").isNotNull())
    return ev.groupBy("server", "tx_id").agg(
        F.count("*").alias("changes"), F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn"),
        F.count_distinct("source_table").alias("tables"))


def snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full snapshot a capture start emitted: time span and rows per table."""
    ev = _events(spark, data_dir, None, ("server", "tx_id", "op", "lsn", "source_ts_ms", "source_table"),
                 server_from="source")
    snaps = ev.where(F.col("op") == "r")
    return snaps.groupBy("server", "tx_id").agg(
        F.timestamp_millis(F.min("source_ts_ms")).alias("started_at"),
        F.timestamp_millis(F.max("source_ts_ms")).alias("finished_at"),
        F.count_if(F.col("source_table") == "covid_api").alias("daily_rows"),
        F.count_if(F.col("source_table") == "last_scratch").alias("ledger_rows"))


# Which topics each audit consumer group reads.
GROUP_TOPICS = {"audit_daily": DAILY.topic_suffix(), "audit_ledger": LEDGER.topic_suffix()}


CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM change_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY topic, "partition"),
g AS (SELECT * FROM (VALUES ('audit_daily', '.public.covid_api'), ('audit_ledger', '.public.last_scratch'))
      AS g(group_id, suffix)),
reads AS (SELECT g.group_id, e.topic, e."partition", e.end_offset FROM ends e JOIN g ON ends_with(e.topic, g.suffix)),
c AS (SELECT group_id, topic, "partition", max(next_offset) AS next_offset FROM stream_offsets
      GROUP BY group_id, topic, "partition")
SELECT r.group_id, r.topic, r."partition", c.next_offset, r.end_offset,
       (SELECT count(*) FROM m WHERE m.topic = r.topic AND m."partition" = r."partition"
          AND (c.next_offset IS NULL OR m."offset" >= c.next_offset)) AS pending
FROM reads r LEFT JOIN c ON c.group_id = r.group_id AND c.topic = r.topic AND c."partition" = r."partition"
"""


def consumer_lag(spark: SparkSession, data_dir: str, groups: dict[str, str] | None = None) -> DataFrame:
    """Per consumer group and topic partition: committed position, end of the log and messages still to read.

    A partition the group never committed is read from its first message, so
    all of its messages are pending.
    """
    groups = groups or GROUP_TOPICS
    msgs = distinct_messages(_messages(spark, data_dir).select(*MESSAGE_ID))
    ends = msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    group_rows = spark.createDataFrame(list(groups.items()), "group_id string, suffix string")
    reads = ends.join(group_rows, F.col("topic").endswith(F.col("suffix"))).drop("suffix")
    commits = (read_table(spark, data_dir, "stream_offsets").groupBy("group_id", "topic", "partition")
               .agg(F.max("next_offset").alias("next_offset")))
    pos = reads.join(commits, ["group_id", "topic", "partition"], "left")
    pending = (msgs.join(pos.select("group_id", "topic", "partition", "next_offset"), ["topic", "partition"])
               .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
               .groupBy("group_id", "topic", "partition").agg(F.count("*").alias("pending")))
    return (pos.join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "next_offset", "end_offset",
                    F.coalesce("pending", F.lit(0)).alias("pending")))


# The jobs of this module, in the order they are listed.
JOBS = (
    "change_log_replica",
    "ledger_change_replica",
    "point_in_time_daily_state",
    "incremental_merge_from_export",
    "scd2_daily_history",
    "field_level_changes",
    "silent_updates",
    "image_chain_breaks",
    "most_changed_rows",
    "replica_export_mismatches",
    "deduplicated_changes",
    "log_compaction",
    "lsn_order_violations",
    "offset_gap_report",
    "late_message_report",
    "capture_lag_percentiles",
    "distinct_changed_rows_approx",
    "transaction_sizes",
    "snapshot_runs",
    "consumer_lag",
)

"""Stateful streaming analyses of the change topics: windows, sessions, de-duplication.

The hourly volume and the edit sessions must count every event exactly once
however the log arrives, so they drop landed copies (and resent changes) with
``dropDuplicates`` on the message or change key, whose state remembers every
key seen; a late event is never dropped.  ``dedup_events`` is the bounded
variant: ``dropDuplicatesWithinWatermark`` remembers keys only within a
watermark delay, for endless streams whose copies arrive close together.
Large state is best kept in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.events import change_events
from rowtide.schemas import DAILY
from rowtide.sources.changes import MESSAGE_ID, read_changes

# Two messages of one session are at most 30 minutes apart; session windows
# end strictly before start + gap, so the gap is one millisecond wider.
SESSION_GAP = "1800001 milliseconds"


def _overwrite_each_batch(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


#: Merge session windows inside each input partition before the shuffle.
MERGE_SESSIONS = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _run(df: DataFrame, sink, checkpoint: str, mode: str) -> StreamingQuery:
    conf = df.sparkSession.conf
    before = conf.get(MERGE_SESSIONS)
    conf.set(MERGE_SESSIONS, "true")
    try:
        q = (df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        conf.set(MERGE_SESSIONS, before)
    return q


def hourly_volume(stream: DataFrame) -> DataFrame:
    """Streaming count of events per topic, operation and UTC hour of source commit."""
    ev = change_events(stream, None, dedup=False, columns=("topic", "partition", "offset", "op", "source_ts_ms"))
    ev = ev.dropDuplicates(list(MESSAGE_ID))
    return (ev.where(F.col("source_ts_ms").isNotNull())
            .groupBy("topic", "op", F.window(F.timestamp_millis("source_ts_ms"), "1 hour").alias("w"))
            .agg(F.count("*").alias("messages"))
            .select("topic", "op", F.col("w.start").alias("window_start"), "messages"))


def edit_sessions(stream: DataFrame) -> DataFrame:
    """Streaming sessions of updates to the same daily row, split by 30 minutes without edits.

    `run_to_table` merges sessions inside each input partition before the
    shuffle (see `MERGE_SESSIONS`), so a row edited in long bursts sends one partial session per burst and
    task, not every edit, to the task that owns its key.
    """
    ev = change_events(stream, DAILY.topic_suffix(), dedup=False,
                       columns=("server", "id", "op", "lsn", "source_ts_ms"))
    ev = (ev.where((F.col("op") == "u") & F.col("source_ts_ms").isNotNull())
          .withColumn("t", F.timestamp_millis("source_ts_ms"))
          .dropDuplicates(["server", "lsn"]))
    return (ev.groupBy("server", "id", F.session_window("t", SESSION_GAP).alias("s"))
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count("*").alias("edits"))
            .select("server", "id", "session_start", "session_end", "edits"))


def dedup_events(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Events of all topics with resent copies dropped: one per (server, lsn) within ``delay``.

    The watermark follows the time a message was put on the bus, not the time
    its change was committed, so a change that was captured late still comes
    through. ``delay`` must cover how far out of bus order files may land.
    """
    ev = change_events(stream, None, dedup=False,
                       columns=("topic", "partition", "offset", "server", "id", "op", "lsn", "source_ts_ms", "message_time"))
    return (ev.where(F.col("source_ts_ms").isNotNull())
            .withColumn("source_time", F.timestamp_millis("source_ts_ms"))
            .withWatermark("message_time", delay)
            .dropDuplicatesWithinWatermark(["server", "lsn"])
            .drop("message_time"))


def run_to_table(spark: SparkSession, df: DataFrame, path: str, checkpoint: str, mode: str) -> StreamingQuery:
    """Run a streaming result to its end: complete mode rewrites the table, append mode adds to it."""
    if mode == "complete":
        return _run(df, _overwrite_each_batch(path), checkpoint, mode)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _run(df, append, checkpoint, mode)


def read_stream_source(spark: SparkSession, messages_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_changes(spark, messages_path, stream=True, max_files_per_trigger=max_files_per_trigger)

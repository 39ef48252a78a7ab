"""Streaming jobs run to the end of the landed data, returning the table they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowtide.runtime import fresh_dir, table_path
from rowtide.schemas import DAILY, DAILY_TABLE
from rowtide.sources.tables import read_table
from rowtide.storage import read_parquet_or_empty
from rowtide.streaming import windows
from rowtide.streaming.feed_load import run_feed_stream
from rowtide.streaming.replica import ReplicaState, run_replica_stream


def replica_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily change stream into a replica batch by batch; return the final replica."""
    work = fresh_dir(spark, "replica_stream")
    state = ReplicaState(spark, f"{work}/state", DAILY)
    run_replica_stream(state, table_path(data_dir, "change_messages"), f"{work}/checkpoint")
    return state.rows()


VOLUME = T.StructType([T.StructField("topic", T.StringType()), T.StructField("op", T.StringType()),
                       T.StructField("window_start", T.TimestampType()), T.StructField("messages", T.LongType())])


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of change messages per topic, operation and hour of source commit."""
    work = fresh_dir(spark, "change_volume")
    agg = windows.hourly_volume(windows.read_stream_source(spark, table_path(data_dir, "change_messages")))
    windows.run_to_table(spark, agg, f"{work}/table", f"{work}/checkpoint", "complete")
    return read_parquet_or_empty(spark, f"{work}/table", VOLUME)


SESSIONS = T.StructType([T.StructField("server", T.StringType()), T.StructField("id", T.LongType()),
                         T.StructField("session_start", T.TimestampType()),
                         T.StructField("session_end", T.TimestampType()), T.StructField("edits", T.LongType())])


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sessions of edits to the same daily row, split by 30 minutes of quiet."""
    work = fresh_dir(spark, "edit_sessions")
    agg = windows.edit_sessions(windows.read_stream_source(spark, table_path(data_dir, "change_messages")))
    windows.run_to_table(spark, agg, f"{work}/table", f"{work}/checkpoint", "complete")
    return read_parquet_or_empty(spark, f"{work}/table", SESSIONS)


DEDUPED = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                        T.StructField("offset", T.LongType()), T.StructField("server", T.StringType()),
                        T.StructField("id", T.LongType()), T.StructField("op", T.StringType()),
                        T.StructField("lsn", T.LongType()), T.StructField("source_ts_ms", T.LongType()),
                        T.StructField("source_time", T.TimestampType())])


def streaming_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events with resent copies dropped in the stream, within a one-day watermark."""
    work = fresh_dir(spark, "dedup_stream")
    ev = windows.dedup_events(windows.read_stream_source(spark, table_path(data_dir, "change_messages")))
    windows.run_to_table(spark, ev, f"{work}/table", f"{work}/checkpoint", "append")
    return read_parquet_or_empty(spark, f"{work}/table", T.StructType(DEDUPED.fields + [T.StructField("batch_id", T.LongType())])).drop("batch_id")


def streaming_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses as they land, one run per micro-batch; return every row the runs added."""
    work = fresh_dir(spark, "feed_stream")
    run_feed_stream(spark, table_path(data_dir, "feed_docs"), read_table(spark, data_dir, "capture_sources"),
                    read_table(spark, data_dir, "daily_cases"), read_table(spark, data_dir, "run_ledger"),
                    f"{work}/out", f"{work}/checkpoint")
    rows = read_parquet_or_empty(spark, f"{work}/out/rows",
                                 T.StructType(DAILY_TABLE.fields + [T.StructField("batch_id", T.LongType())]))
    return rows.drop("batch_id")


# The jobs of this module, in the order they are listed.
JOBS = (
    "replica_stream_upsert",
    "change_volume_hourly",
    "edit_sessions",
    "streaming_dedup_watermark",
    "streaming_feed_load",
)

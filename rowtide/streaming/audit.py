"""The audit jobs: change topic -> flat before/updated text rows -> append-only tables.

One Structured Streaming query per source table.  Every message is parsed with
a single ``from_json`` and cut to the audit columns; the stream then drops
landed copies by (topic, partition, offset), whichever batches they land in,
and each batch is persisted once and handed to every sink in turn.  The state
is one short key per message: long-running deployments keep it in the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).  The checkpoint makes a restart continue where
the last committed batch ended; a fresh checkpoint replays the whole topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.envelope import audit_rows, audit_schema
from rowtide.schemas import TableSpec
from rowtide.sources.changes import MESSAGE_ID, distinct_messages, read_changes, topic_filter
from rowtide.streaming.sinks import BatchSink


def audit_frame(messages: DataFrame, spec: TableSpec, *, extra: Sequence[str] = ()) -> DataFrame:
    """Position columns plus the audit columns of ``spec`` (works on streams and batches)."""
    return audit_rows(messages.where(topic_filter(spec.topic_suffix())), spec.audit_fields, [*MESSAGE_ID, *extra])


def resume_from(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Keep messages at or after the group's committed next offset per topic partition.

    Partitions the group never committed keep all their messages.  The commit
    table has one row per topic partition, so the join adds no skew.
    """
    pos = (commits.where(F.col("group_id") == group_id)
           .groupBy("topic", "partition").agg(F.max("next_offset").alias("_next")))
    return (messages.join(pos, ["topic", "partition"], "left")
            .where(F.col("_next").isNull() | (F.col("offset") >= F.col("_next")))
            .drop("_next"))


def run_audit(spark: SparkSession, messages_path: str, spec: TableSpec, sinks: Sequence[BatchSink],
              checkpoint: str, *, commits: DataFrame | None = None, group_id: str | None = None,
              available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the audit stream of ``spec`` and, with ``available_now``, wait until it has read everything."""
    stream = read_changes(spark, messages_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    stream = stream.where(topic_filter(spec.topic_suffix()))
    if commits is not None:
        stream = resume_from(stream, commits, group_id or "")
    stream = distinct_messages(audit_frame(stream, spec))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            for sink in sinks:
                sink(rows, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def audit_output_columns(spec: TableSpec) -> list[str]:
    return [f.name for f in audit_schema(spec.audit_fields).fields]


def kafka_starting_offsets(commits: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """The ``startingOffsets`` JSON that resumes a consumer group on a live Kafka source.

    ``partitions`` gives each subscribed topic's partition count, since the
    Kafka source wants every partition named; partitions without a commit
    start from the earliest offset (``-2``).  The commit table has one row
    per topic partition, which is all that is brought to the driver.
    """
    import json

    rows = (commits.where((F.col("group_id") == group_id) & F.col("topic").isin(*partitions))
            .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")).collect())
    committed = {(r["topic"], r["partition"]): int(r["next_offset"]) for r in rows}
    out = {t: {str(p): committed.get((t, p), -2) for p in range(n)} for t, n in partitions.items()}
    return json.dumps(out, sort_keys=True)

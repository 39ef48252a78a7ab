"""Change topics: landed message-bus rows read as a batch or as a stream.

A landed topic has the Kafka source's own columns.  The same functions serve a
live ``format("kafka")`` source, whose rows have that schema already.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.schemas import MESSAGE_BUS

MESSAGE_ID = ("topic", "partition", "offset")


def stream_glob(path: str) -> str:
    """Spark's file stream source wants a folder or a glob, not a file name."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, tail = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, "{" + tail + "}")


def read_changes(spark: SparkSession, path: str, *, stream: bool = False,
                 max_files_per_trigger: int | None = None, spread_partitions: int | None = None) -> DataFrame:
    """Read landed change messages, declared schema, from the earliest one kept.

    With ``stream=True`` this is a Structured Streaming source: every file
    already landed is read first, then new files as they arrive;
    ``spread_partitions`` deals each micro-batch over that many tasks before
    it is parsed.
    """
    if not stream:
        return spark.read.schema(MESSAGE_BUS).parquet(path)
    reader = spark.readStream.schema(MESSAGE_BUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(stream_glob(path))
    return df.repartition(spread_partitions) if spread_partitions else df


def read_kafka_changes(spark: SparkSession, bootstrap: str, topics: list[str] | str, *,
                       starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                       stream: bool = True) -> DataFrame:
    """Subscribe to live change topics; needs the Kafka connector on the class path."""
    reader = spark.readStream if stream else spark.read
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "startingOffsets": starting_offsets,
    }
    if isinstance(topics, str):
        opts["subscribePattern"] = topics
    else:
        opts["subscribe"] = ",".join(topics)
    if max_offsets_per_trigger and stream:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    # Split offset ranges over at least as many tasks as the cluster has cores.
    opts["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    return reader.format("kafka").options(**opts).load()


def topic_filter(suffix: str | None) -> Column:
    """Predicate for topics ending with ``suffix`` (case matters); all topics when None."""
    if suffix is None:
        return F.lit(True)
    return F.col("topic").endswith(suffix)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): identical landed copies count once.

    Apply it after projecting to the columns a job needs, so the shuffle only
    carries those.  Resent copies at new offsets stay separate messages.
    """
    return df.dropDuplicates(list(MESSAGE_ID))


def server_of(topic: Column) -> Column:
    """The capture server: the topic name before its first dot."""
    return F.substring_index(topic, ".", 1)

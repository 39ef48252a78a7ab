"""An archive of change messages by day and topic, kept when the message bus drops them.

Each day has a folder, and its files are sorted by topic: a reader of one
topic's day opens that folder and skips the parts that hold other topics. A
folder for each topic as well would leave millions of tiny files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.schemas import MESSAGE_BUS
from rowtide.sources.changes import MESSAGE_ID, distinct_messages
from rowtide.storage import read_parquet_or_empty

ARCHIVE = T.StructType([*MESSAGE_BUS.fields, T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived messages; filters on ``day`` and ``topic`` keep Spark from reading the rest."""
    return read_parquet_or_empty(spark, path, ARCHIVE)


def archive_messages(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Add the messages that the archive lacks, unchanged, each once.

    Archived files are never touched, so repeating a run, or one that was cut
    off, adds only what is missing. Tasks take ranges of messages, so a busy
    day or topic is split over several files.
    """
    day = F.to_date(F.timestamp_micros(F.unix_micros("timestamp")))
    known = read_archive(spark, path).select(*MESSAGE_ID)
    new = distinct_messages(messages).join(known, list(MESSAGE_ID), "left_anti").withColumn("day", day)
    order = ("day", "topic", "partition", "offset")
    new.select(*ARCHIVE.names).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("day").parquet(path)


def manifest(archive: DataFrame) -> DataFrame:
    """What the archive holds of each topic partition and day."""
    return archive.groupBy("topic", "partition", "day").agg(
        F.count("*").alias("messages"), F.count_if(F.col("value").isNull()).alias("tombstones"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"))

"""Change topics kept as files, with the columns of a message bus.

Messages get gapless offsets in each topic partition, and a key always goes to
the same partition. The positions reached are recorded after the messages are
written. A publish that was cut off starts from the recorded positions again,
so its messages repeat at the offsets they had, and readers take copies of one
offset as one message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.numbering import number_rows
from rowtide.schemas import MESSAGE_BUS
from rowtide.storage import read_parquet_or_empty

#: Partitions of each topic.
PARTITIONS = 3
_POSITIONS = T.StructType([T.StructField("batch", T.StringType()), T.StructField("topic", T.StringType()),
                           T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])


def messages_path(path: str) -> str:
    """The folder that readers of the topics follow."""
    return f"{path}/messages"


def publish(spark: SparkSession, messages: DataFrame, path: str, batch: str, at: Column, order: Sequence[str] = ("key",)) -> None:
    """Append messages (``topic``, ``key``, ``value``, and what they are ordered by) to the topics below ``path``.

    ``batch`` names the publish: once its positions are recorded, repeating it
    does nothing. ``order`` must tell the messages of a topic apart, and ``at``
    and the values must not change between tries. Nothing is collected, and a
    topic that gets most messages is numbered by many tasks.
    """
    positions = read_parquet_or_empty(spark, f"{path}/positions", _POSITIONS)
    if not positions.where(F.col("batch") == batch).isEmpty():
        return
    keyed = messages.withColumn("partition", F.pmod(F.hash("key"), F.lit(PARTITIONS)))
    reached = positions.groupBy("topic", "partition").agg(F.max("next_offset").alias("_from"))
    numbered = number_rows(spark, keyed, ["topic", "partition"], order).join(reached, ["topic", "partition"], "left").withColumn(
        "_from", F.coalesce("_from", F.lit(0)))
    rows = numbered.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition",
                           (F.col("_from") + F.col("index")).alias("offset"), at.alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.select(*MESSAGE_BUS.names).write.mode("append").parquet(messages_path(path))
    # One row for each topic partition, in one file, which appears as a whole.
    ends = numbered.groupBy("topic", "partition").agg(F.max(F.col("_from") + F.col("total")).alias("next_offset"))
    ends.select(F.lit(batch).alias("batch"), "topic", "partition", "next_offset").coalesce(1).write.mode("append").parquet(f"{path}/positions")

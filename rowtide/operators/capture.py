"""Change capture from table versions, and encoding of changes as bus messages.

A log reader sees every statement; comparing two exports only sees their
difference.  ``diff_changes`` is that weaker capture: inserts, deletes and
updates that changed something, each with full typed images.  ``encode``
turns change rows into keyed JSON messages with explicit nulls, routed to one
topic per server and table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.schemas import TableSpec

_JSON_OPTS = {"ignoreNullFields": "false"}


def diff_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Changes turning ``old`` into ``new``, keyed by ``keys``: op c, u or d with images.

    Rows equal in every column (null equal to null) give nothing.  Both sides
    are shuffled once on the key; nothing is broadcast, since either version
    may be large.
    """
    o = old.select(*keys, F.struct(*columns).alias("before"), F.lit(True).alias("_o"))
    n = new.select(*keys, F.struct(*columns).alias("after"), F.lit(True).alias("_n"))
    j = o.join(n, list(keys), "full_outer")
    op = (F.when(F.col("_o").isNull(), F.lit("c"))
          .when(F.col("_n").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return (j.select(*keys, op.alias("op"), "before", "after").where(F.col("op").isNotNull()))


def snapshot_changes(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every existing row as a snapshot read ('r'): null before, the row as after."""
    image = F.struct(*columns)
    return df.select(*keys, F.lit("r").alias("op"), F.lit(None).cast(df.select(image.alias("x")).schema["x"].dataType)
                     .alias("before"), image.alias("after"))


def encode_changes(changes: DataFrame, spec: TableSpec, db: Column, *, server: Column | None = None,
                   snapshot: str = "false", ts_ms: Column | None = None, schema: str = "public") -> DataFrame:
    """Change rows -> (topic, key, op, value) JSON text, explicit nulls kept.

    ``key`` is ``{"id":N}``; ``value`` holds before, after, source (origin of
    the change), op and ts_ms.  Log positions are unknown to a diff and left null.
    """
    server = server if server is not None else F.col("server")
    ts = ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())
    source = F.struct(
        F.lit("rowtide").alias("version"), F.lit("spark").alias("connector"), server.alias("name"),
        ts.alias("ts_ms"), F.lit(snapshot).alias("snapshot"), db.alias("db"),
        F.lit(None).cast("string").alias("sequence"), F.lit(schema).alias("schema"), F.lit(spec.name).alias("table"),
        F.lit(None).cast("bigint").alias("txId"), F.lit(None).cast("bigint").alias("lsn"),
        F.lit(None).cast("bigint").alias("xmin"))
    key_image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    envelope = F.struct(F.col("before"), F.col("after"), source.alias("source"), F.col("op"),
                        ts.alias("ts_ms"), F.lit(None).cast("string").alias("transaction"))
    return changes.select(
        F.concat(server, F.lit(f".{schema}.{spec.name}")).alias("topic"),
        F.to_json(F.struct(key_image.getField("id").alias("id"))).alias("key"),
        "op",
        F.to_json(envelope, _JSON_OPTS).alias("value"),
    )


def publish_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Send messages to their topics on a Kafka cluster (needs the Kafka connector)."""
    (messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save())

"""Change events: readable messages with a known operation, one per captured change.

Most analyses read the log as events rather than raw messages:

* a message is one distinct (topic, partition, offset); landed copies count once;
* its value must parse as a JSON object with op r, c, u or d, and a
  {schema, payload} wrapper counts as its payload;
* ``server`` is the topic before its first dot, ``id`` the after image's id
  (the before image's for a delete);
* with ``one_per_lsn`` a change resent at new offsets counts once, since
  (server, source.lsn) names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.values import checked_long
from rowtide.operators.envelope import CHANGE_OPS, unwrapped, with_envelope
from rowtide.schemas import TableSpec
from rowtide.sources.changes import MESSAGE_ID, server_of, topic_filter

EVENT_COLUMNS = ("topic", "partition", "offset", "server", "id", "op", "lsn", "source_ts_ms",
                 "ts_ms", "tx_id", "source_name", "source_table", "snapshot", "before", "after")


def change_events(messages: DataFrame, suffix: str | None = None, *, one_per_lsn: bool = True,
                  columns: tuple[str, ...] = EVENT_COLUMNS, server_from: str = "topic",
                  dedup: bool = True, typed: TableSpec | None = None) -> DataFrame:
    """Events of the topics ending with ``suffix`` (all topics when None).

    Only ``columns`` are carried through the de-duplicating shuffle, so
    callers that need no images do not move them.  ``server_from="source"``
    takes the server from ``source.name`` instead of the topic.  ``dedup=False``
    skips de-duplication for callers whose result does not depend on copies
    (distinct counts, for instance), saving a shuffle.  With ``typed`` the
    images are parsed typed like that table's stored row instead of as text.
    """
    keep = ["topic", "partition", "offset"] + (["timestamp"] if "message_time" in columns else [])
    staged = (with_envelope(messages.where(topic_filter(suffix)), keep, "_env", typed)
              .select(*keep, unwrapped(F.col("_env")).alias("_e")))
    e = F.col("_e")
    op = e.getField("op")
    src = e.getField("source")
    key_image = F.when(op == "d", e.getField("before")).otherwise(e.getField("after"))
    exprs: dict[str, Column] = {
        "topic": F.col("topic"),
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "server": server_of(F.col("topic")) if server_from == "topic" else src.getField("name"),
        "id": (key_image.getField("id").cast("bigint") if typed is not None
               else checked_long(key_image.getField("id"))),
        "op": op,
        "lsn": src.getField("lsn"),
        "source_ts_ms": src.getField("ts_ms"),
        "ts_ms": e.getField("ts_ms"),
        "tx_id": src.getField("txId"),
        "source_name": src.getField("name"),
        "source_table": src.getField("table"),
        "snapshot": src.getField("snapshot"),
        "before": e.getField("before"),
        "after": e.getField("after"),
        "message_time": F.col("timestamp"),
    }
    need = list(dict.fromkeys(list(columns) + list(MESSAGE_ID) + ["op"] + (["server", "lsn"] if one_per_lsn else [])))
    events = staged.select(*[exprs[c].alias(c) for c in need])
    # The operation filter stays above the parse: pushed below it, it would
    # parse every payload a second time.  After de-duplication it cannot be
    # pushed; without it, the rows are filtered inside one generator call.
    is_event = F.col("op").isin(*CHANGE_OPS)
    if not dedup:
        return events.select(F.inline(F.filter(F.array(F.struct(*need)), lambda r: r.getField("op").isin(
            *CHANGE_OPS)))).select(*columns)
    if one_per_lsn:
        # (server, lsn) names a change; an event without lsn is only itself.
        # Messages that are not events keep their own key, so they never
        # displace an event that shares their lsn.
        alone = F.col("lsn").isNull() | ~F.coalesce(is_event, F.lit(False))
        events = (events
                  .withColumn("_t", F.when(alone, F.col("topic")))
                  .withColumn("_p", F.when(alone, F.col("partition")))
                  .withColumn("_o", F.when(alone, F.col("offset")))
                  .dropDuplicates(["server", "lsn", "_t", "_p", "_o"])
                  .drop("_t", "_p", "_o"))
    else:
        events = events.dropDuplicates(list(MESSAGE_ID))
    return events.where(is_event).select(*columns)

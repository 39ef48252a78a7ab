"""What a capture restart reveals: row changes that never reached the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.storage import write_table


def missed_changes(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Compare each full snapshot of a server, but its first, with the state that the log had led to.

    ``events``: ``server``, ``id``, ``op``, ``lsn``, ``tx_id`` and ``after`` (a
    struct to compare). A server's snapshots cut its log into intervals, and
    every event falls into one by its log position. One aggregation finds
    each row's last event in an interval and its image in the snapshot that
    opened it; the end of one interval is then held against the snapshot after
    it. All of it works per row and interval, so one busy server or row is
    spread over all tasks. Copies of an event change nothing.
    Result: ``server``, ``snapshot_tx``, ``id`` and ``missed_op`` (c, u or d).
    """
    events = write_table(spark, events.where(F.col("lsn").isNotNull() & F.col("id").isNotNull()), "events")
    # A few numbers for each capture start.
    starts = events.where("op = 'r'").groupBy("server", "tx_id").agg(F.min("lsn").alias("lsn"))
    starts = starts.groupBy("server").agg(F.sort_array(F.collect_list(F.struct("lsn", "tx_id"))).alias("starts"))
    placed = events.join(starts, "server").withColumn("interval", F.size(F.filter("starts", lambda s: s["lsn"] <= F.col("lsn"))))
    own = F.when(F.col("op") == "r", F.array_position(F.transform("starts", lambda s: s["tx_id"]), F.col("tx_id")).cast("int"))
    last = F.struct("lsn", F.when(F.col("op") != "d", F.col("after")).alias("image"))
    sides = F.array(F.struct((F.col("interval") + 1).alias("snapshot"), last.alias("before"), F.lit(None).cast(events.select(last).schema[0].dataType).alias("now")),
                    F.struct(own.alias("snapshot"), F.lit(None).cast(events.select(last).schema[0].dataType).alias("before"), last.alias("now")))
    sides = placed.select("server", "id", "starts", F.inline(sides)).where(F.col("snapshot").between(2, F.size("starts")))
    pairs = sides.groupBy("server", "id", "snapshot").agg(
        F.max_by("before", "before.lsn").alias("before"), F.max_by("now", "now.lsn").alias("now"), F.any_value("starts").alias("starts"))
    before, now = F.col("before.image"), F.col("now.image")
    op = F.when(before.isNull() & now.isNotNull(), "c").when(before.isNotNull() & now.isNull(), "d").when(~before.eqNullSafe(now), "u")
    return pairs.select("server", F.get("starts", F.col("snapshot") - 1)["tx_id"].alias("snapshot_tx"), "id", op.alias("missed_op")).where(
        F.col("missed_op").isNotNull())

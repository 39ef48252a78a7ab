"""Keep a replica current by merging the change stream into it, batch by batch.

The replica's state is split by key into parts. Parquet cannot update rows in
place, so a batch rewrites the parts that hold its keys, each merged with the
newest event per key, and leaves all others alone. The new versions count once
the log has the batch's row, so readers see a batch as a whole or not at all.
The state keeps the applied lsn and the operation of every key, deletes
included: an event that arrives later with a lower lsn changes nothing, a
deleted key is not brought back by a stale update, and a retried batch finds
its events applied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.events import change_events
from rowtide.operators.replica import KEY, image_columns, last_events
from rowtide.schemas import TableSpec
from rowtide.sources.changes import read_changes
from rowtide.storage import read_parquet_or_empty

_LOG = T.StructType([T.StructField("number", T.LongType()), T.StructField("version", T.StringType()),
                     T.StructField("of_parts", T.IntegerType()), T.StructField("parts", T.ArrayType(T.IntegerType()))])


def state_schema(spec: TableSpec) -> T.StructType:
    fields = [T.StructField("server", T.StringType()), T.StructField("lsn", T.LongType()),
              T.StructField("op", T.StringType())]
    return T.StructType(fields + list(spec.row.fields))


def newest_images(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest event of each key as a row of the state."""
    id_type = spec.row["id"].dataType.simpleString()
    rows = last_events(events).select(
        "server", F.col("id").try_cast(id_type).alias("id"), "lsn", "op", *image_columns(F.col("after"), spec))
    return rows.where(F.col("id").isNotNull())


def merge_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The state after applying newer rows: per key the one with the higher lsn wins, the current one on a tie."""
    j = current.alias("c").join(incoming.alias("i"), list(KEY), "full_outer")
    newer = F.col("c.lsn").isNull() | (F.col("i.lsn") > F.col("c.lsn"))
    take_new = F.col("i.op").isNotNull() & (F.col("c.op").isNull() | F.coalesce(newer, F.lit(False)))
    return j.select(*[F.col(c) if c in KEY else F.when(take_new, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                      for c in current.columns])


@dataclass(frozen=True)
class ReplicaState:
    """The state in a folder. One stream at a time may write to it.

    A part should fit a task: raise ``parts`` with the table. It is fixed once the state has rows.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    parts: int = 64

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*KEY), F.lit(self.parts)).cast("int")

    def _log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.path}/log", _LOG)

    def versions(self) -> dict[int, str]:
        """The version that counts of each part: one short row for each part comes to the driver."""
        newest = (self._log().select("number", "version", "of_parts", F.explode("parts").alias("part"))
                  .groupBy("part").agg(F.max_by("version", "number").alias("version"), F.max("of_parts").alias("of_parts")).collect())
        if any(r.of_parts != self.parts for r in newest):
            raise ValueError(f"the state at {self.path} has {newest[0].of_parts} parts, not {self.parts}")
        return {r.part: r.version for r in newest}

    def _read(self, versions: dict[int, str]) -> DataFrame:
        schema = state_schema(self.spec)
        folders = [f"{self.path}/rows/{version}/part={part}" for part, version in sorted(versions.items())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """The replica: keys whose last applied event is not a delete."""
        return self._read(self.versions()).where(F.col("op") != "d").select("server", *self.spec.columns)

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Batch sink: apply typed change events."""
        incoming = newest_images(events, self.spec).persist()
        try:
            touched = [r.part for r in incoming.select(self._part().alias("part")).distinct().collect()]
            if not touched:
                return
            versions = self.versions()
            merged = merge_rows(self._read({p: v for p, v in versions.items() if p in touched}), incoming)
            version = f"v{uuid.uuid4().hex}"
            # Each part is written by one task, into one file.
            self._write(merged.withColumn("part", self._part()).repartition("part"), f"rows/{version}", "part")
        finally:
            incoming.unpersist()
        number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
        # One row in one file, which appears as a whole.
        self._write(self.spark.createDataFrame([(number, version, self.parts, touched)], _LOG).coalesce(1), "log")

    def _write(self, df: DataFrame, folder: str, *by: str) -> None:
        df.write.mode("append").partitionBy(*by).parquet(f"{self.path}/{folder}")


def run_replica_stream(state: ReplicaState, messages_path: str, checkpoint: str, *,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the merge stream until everything landed so far is applied."""
    stream = read_changes(state.spark, messages_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    events = change_events(stream, state.spec.topic_suffix(), dedup=False,
                           columns=("server", "id", "op", "lsn", "after"), typed=state.spec)
    q = (events.writeStream.foreachBatch(state.merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q

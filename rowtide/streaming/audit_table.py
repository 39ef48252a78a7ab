"""An audit table that knows which messages it holds, so that any later run can append to it.

A batch is written to a folder of its own and counts once the position log has
a row for it, which also holds the next offset of each topic partition. Rows
and positions therefore appear together, and both outlive the checkpoint of
the stream that wrote them. A message the table holds already is not appended
again, be it from a retried batch, a run with a new checkpoint or a copy that
lands later; one that lands late, behind the positions, still is. One stream
at a time may write to a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.envelope import audit_schema
from rowtide.schemas import TableSpec
from rowtide.sources.changes import MESSAGE_ID
from rowtide.storage import read_parquet_or_empty

_PLACE = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType())]
_LOG = T.StructType([T.StructField("batch", T.StringType()), T.StructField("positions", T.ArrayType(
    T.StructType([*_PLACE, T.StructField("next_offset", T.LongType())])))])


@dataclass(frozen=True)
class AuditTable:
    """The audit of one source table, kept in a folder."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def _log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.path}/positions", _LOG)

    def _held(self) -> DataFrame:
        """Rows of the batches in the log, with their message's topic, partition and offset."""
        fields = [*_PLACE, T.StructField("offset", T.LongType()), *audit_schema(self.spec.audit_fields).fields]
        rows = read_parquet_or_empty(self.spark, f"{self.path}/rows", T.StructType([*fields, T.StructField("batch", T.StringType())]))
        return rows.join(self._log().select("batch"), "batch", "left_semi").drop("batch")

    def rows(self) -> DataFrame:
        """The audit rows."""
        return self._held().drop(*MESSAGE_ID)

    def positions(self) -> DataFrame:
        """The next offset to read of each topic partition."""
        return (self._log().select(F.inline("positions")).groupBy("topic", "partition")
                .agg(F.max("next_offset").alias("next_offset")))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Batch sink: append the messages that the table does not hold.

        Only a batch with messages behind the positions is held against the
        table, so a stream that reads on in order never reads the table.
        """
        behind = batch.join(self.positions(), ["topic", "partition"]).where(F.col("offset") < F.col("next_offset"))
        if not behind.isEmpty():
            batch = batch.join(self._held().select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti")
        name = f"b{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/batch={name}"
        self._write(batch, folder)
        written = self.spark.read.schema(batch.schema).parquet(folder)
        ends = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        # One row in one file, which appears as a whole.
        log = ends.agg(F.collect_list(F.struct("topic", "partition", "next_offset")).alias("positions"))
        self._write(log.select(F.lit(name).alias("batch"), "positions").coalesce(1), f"{self.path}/positions")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.mode("append").parquet(folder)

"""Load feed responses as they land: one load run per micro-batch of new documents.

Each batch plans a load run (see ``rowtide.operators.load``) against the
daily table as earlier batches left it and the newest ledger version, then
writes, once each: the new rows to ``<out>/rows/batch_id=<n>``, the ledger to
``<out>/ledger/v=<n>`` and the refusals to ``<out>/quarantine/batch_id=<n>``.
Writing per batch id makes a retried batch replace its own output, and rows
of a batch never count as stored for that same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.load import plan_load
from rowtide.schemas import DAILY_TABLE, FEED_DOCS, LEDGER_TABLE
from rowtide.sources.changes import stream_glob
from rowtide.storage import list_versions, path_exists


def _loaded_rows(spark: SparkSession, out: str, before: int) -> DataFrame:
    path = f"{out}/rows"
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_TABLE)
    schema = T.StructType(DAILY_TABLE.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("batch_id") < before).drop("batch_id")


def _ledger(spark: SparkSession, out: str, base: DataFrame, before: int) -> DataFrame:
    versions = [v for v in list_versions(spark, f"{out}/ledger") if v < before]
    if not versions:
        return base
    return spark.read.schema(LEDGER_TABLE).parquet(f"{out}/ledger/v={versions[-1]}")


def run_feed_stream(spark: SparkSession, feed_path: str, sources: DataFrame, daily: DataFrame, ledger: DataFrame,
                    out: str, checkpoint: str, *, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the streaming loader until every landed response is loaded."""
    reader = spark.readStream.schema(FEED_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.parquet(stream_glob(feed_path))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read anew for each use: cached, its response texts would fill the executors' memory.
        # The run time travels as epoch microseconds, free of any time zone.
        run_at = batch.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        if run_at is None:
            return
        current = daily.unionByName(_loaded_rows(spark, out, batch_id))
        run = plan_load(batch, sources, current, _ledger(spark, out, ledger, batch_id),
                        F.timestamp_micros(F.lit(run_at)), materialize=True)
        run.new_rows.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        run.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        run.ledger.write.mode("overwrite").parquet(f"{out}/ledger/v={batch_id}")

    q = (docs.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q

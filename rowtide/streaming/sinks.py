"""Batch sinks for ``foreachBatch``: each is ``sink(df, batch_id)``.

The micro-batch handed to a sink carries topic, partition and offset besides
the output columns, for sinks that need to know which messages they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchSink = Callable[[DataFrame, int], None]

# CSV text that stands for SQL NULL, so that empty text survives a round trip.
CSV_NULL = "\\N"


def idempotent_parquet_sink(path: str, columns: Sequence[str]) -> BatchSink:
    """Write each batch to its own ``batch_id=<n>`` folder, replacing an earlier try.

    A retried batch overwrites only its own folder, and the checkpoint never
    re-runs a committed batch, so every row lands exactly once.  Readers load
    the table folder; ``batch_id`` becomes a partition column they can drop.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        df.select(*columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return sink


def csv_batch_sink(path: str, columns: Sequence[str], files: int | None = None) -> BatchSink:
    """Write each batch as comma-separated files with a header line, in its own ``batch_id=<n>`` folder.

    As with Parquet, a retried batch replaces its own files only.
    Nulls are written as ``\\N`` and empty text as ``""``, and blanks around
    values are kept, so values survive a round trip; ``files`` sets the file
    count per batch only when asked.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        out = df.select(*columns)
        if files:
            out = out.repartition(files)
        (out.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL)
         .option("emptyValue", '""').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{path.rstrip('/')}/batch_id={batch_id}"))

    return sink


def read_csv_log(spark, path: str, schema) -> DataFrame:
    """Read a folder written by ``csv_batch_sink`` back with the same conventions."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", CSV_NULL)
            .option("emptyValue", "").option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
            .select(*schema.names))


def jdbc_append_sink(url: str, table: str, properties: dict[str, str], columns: Sequence[str], *,
                     batchsize: int = 10_000, num_partitions: int | None = None) -> BatchSink:
    """Append each batch to a database table; the writer creates it, text columns, when absent."""

    def sink(df: DataFrame, batch_id: int) -> None:
        out = df.select(*columns)
        w = out.write.mode("append").option("batchsize", str(batchsize))
        if num_partitions:
            w = w.option("numPartitions", str(num_partitions))
        w.jdbc(url, table, properties=properties)

    return sink


def preview_sink(columns: Sequence[str], n: int = 20) -> BatchSink:
    """Print the first ``n`` rows of each batch without cutting long values."""

    def sink(df: DataFrame, batch_id: int) -> None:
        df.select(*columns).show(n, truncate=False)

    return sink

"""Dense row numbers over tables of any size, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rowtide.storage import write_table


def number_rows(spark: SparkSession, df: DataFrame, within: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``index``, gapless from 0 in ``order`` for each value of the columns ``within``, and ``total``, their rows.

    The rows are stored sorted by range, so a value that holds most rows is
    spread over many tasks; what each task wrote is counted, and a running
    total over those counts gives each task its first number. Nulls come
    first and count as one value. Rows equal in all these columns are
    numbered in any order. ``df`` is read twice, so store it first if it is
    costly. A column of ``df`` named ``index`` or ``total`` is replaced.
    """
    keys = [*within, *order]
    rows = df.drop("index", "total").repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = write_table(spark, rows.withColumn("_line", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_line", 33)
    counts = stored.groupBy(*[F.col(c).alias(f"_{i}") for i, c in enumerate(within)], task.alias("_task")).agg(
        F.count("*").alias("_rows"), F.min("_line").alias("_first"))
    same = [f"_{i}" for i in range(len(within))]
    earlier = W.partitionBy(*same).orderBy("_task").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(*same, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(W.partitionBy(*same)).alias("total"))
    matches = task == F.col("_task")
    for column, key in zip(within, same):
        matches = matches & F.col(column).eqNullSafe(F.col(key))
    return stored.join(starts, matches).select(
        *[stored[f"`{c}`"] for c in stored.columns if c != "_line"], (F.col("_line") + F.col("_shift")).alias("index"), "total")

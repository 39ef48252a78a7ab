"""Data-quality checks of the stored daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.sequence import gap_runs
from rowtide.schemas import MEASURES

DAY_MS = 86_400_000


def rows_per_run(daily: DataFrame) -> DataFrame:
    """Rows each load run contributed per server, with the first and last day key."""
    return daily.groupBy("server", "scraping_id").agg(
        F.count("*").alias("rows"), F.min("id").alias("first_day"), F.max("id").alias("last_day"))


def series_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing days between each server's first and last stored day."""
    days = daily.select("server", "id").distinct()
    g = gap_runs(days, ["server"], "id", DAY_MS)
    return g.select("server", "gap_first", "gap_last", F.col("missing").cast("int").alias("days"))


def cumulative_breaks(daily: DataFrame) -> DataFrame:
    """Rows whose running total is not the previous day's total plus the day's value."""
    prev = daily.select("server", (F.col("id") + DAY_MS).alias("id"),
                        *[F.col(f"{m}_cumulatif").alias(f"prev_{m}") for m in MEASURES])
    j = daily.join(prev, ["server", "id"])
    checks = F.array(*[F.struct(F.lit(m).alias("measure"),
                                (F.col(f"prev_{m}").cast("bigint") + F.col(m).cast("bigint")).alias("expected"),
                                F.col(f"{m}_cumulatif").cast("bigint").alias("actual")) for m in MEASURES])
    bad = F.filter(checks, lambda c: c.getField("expected").isNotNull() & c.getField("actual").isNotNull()
                   & (c.getField("expected") != c.getField("actual")))
    return (j.select("server", "id", F.explode(bad).alias("c"))
            .select("server", "id", "c.measure", "c.expected", "c.actual"))

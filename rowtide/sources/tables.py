"""Batch reads of the landed Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.runtime import table_path
from rowtide.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table with its declared schema.

    Selecting ``columns`` here keeps the Parquet ``ReadSchema`` narrow even
    before Catalyst prunes the rest of the plan.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], *,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column`` (its key, usually).

    Selecting ``columns`` lets Spark ask the database for those columns only.
    """
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=num_partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return df.select(*columns) if columns else df

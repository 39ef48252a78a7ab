"""Table statements as DataFrames: each returns the new table and the changes it caused.

Parquet files cannot be updated in place, so a statement yields the next
version of the table (for the caller to write to a new location) together
with change rows carrying full old and new images, ready for change capture.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ledger import Statement


def _image(columns: Sequence[str], values: Mapping[str, Column] | None = None) -> Column:
    values = values or {}
    return F.struct(*[values.get(c, F.col(c)).alias(c) for c in columns])


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column], keys: Sequence[str] = ("server", "id"),
                 image_columns: Sequence[str] | None = None) -> Statement:
    """``UPDATE df SET assignments WHERE cond``; a null condition does not match.

    Every matching row yields a 'u' change, even when the new values equal
    the old ones, as a database statement would.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = list(image_columns or [c for c in df.columns if c not in keys or c == "id"])
    table = df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                        for c in df.columns])
    changes = df.where(hit).select(*[k for k in keys], F.lit("u").alias("op"), _image(cols).alias("before"),
                                   _image(cols, assignments).alias("after"))
    return Statement(table, changes)


def delete_where(df: DataFrame, cond: Column, keys: Sequence[str] = ("server", "id"),
                 image_columns: Sequence[str] | None = None) -> Statement:
    """``DELETE FROM df WHERE cond``; a row whose condition is null is kept."""
    hit = F.coalesce(cond, F.lit(False))
    cols = list(image_columns or [c for c in df.columns if c not in keys or c == "id"])
    changes = df.where(hit).select(*keys, F.lit("d").alias("op"), _image(cols).alias("before"),
                                   F.lit(None).cast(df.select(_image(cols).alias("x")).schema["x"].dataType)
                                   .alias("after"))
    return Statement(df.where(~hit), changes)

"""Replicas rebuilt from a change log: the upsert view instead of the audit view.

Events must carry typed images (``change_events(..., typed=spec)``).
Every function works per key (server, id) with an aggregation (``max_by`` on
the log position), which Spark pre-aggregates on the map side, so a key that
changes very often costs one row per task before the shuffle, not one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.schemas import TableSpec

KEY = ("server", "id")


def last_events(events: DataFrame) -> DataFrame:
    """The newest event (highest lsn) of each (server, id): columns server, id, lsn, op, after."""
    latest = F.max_by(F.struct("lsn", "op", "after"), "lsn")
    return (events.where(F.col("id").isNotNull())
            .groupBy(*KEY).agg(latest.alias("_e"))
            .select(*KEY, "_e.lsn", "_e.op", "_e.after"))


def image_columns(after: Column, spec: TableSpec) -> list[Column]:
    """The non-key columns of a typed after image (events parsed with ``typed=spec``)."""
    return [after.getField(f.name).alias(f.name) for f in spec.row.fields if f.name != "id"]


def replica_rows(latest: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of the keys whose newest event is not a delete, typed like the stored table."""
    id_type = spec.row["id"].dataType.simpleString()
    return (latest.where(F.col("op") != "d")
            .select("server", F.col("id").try_cast(id_type).alias("id"),
                    *image_columns(F.col("after"), spec)))


def rebuild(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The current table of every server: one row per key whose last event is not a delete."""
    return replica_rows(last_events(events), spec)


def merge_changes(base: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Bring ``base`` forward: a key with events takes its last event's image or is deleted."""
    latest = last_events(events)
    untouched = base.join(latest.select(*KEY), list(KEY), "left_anti")
    cols = base.columns
    return untouched.unionByName(replica_rows(latest, spec).select(*cols))

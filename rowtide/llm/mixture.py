"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes over training time. Its integral sets
the source's share of all words; inverting the cumulative demand tells when
each document is due, and sorting by that time gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Slices of each source, so that no window holds more than a small part of one.
SLICES = 4096


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source_size``, its ``target`` in words and its weights over time.

    ``sizes`` has ``source``, ``size``. In order of code points, null last,
    sources weigh 1, 2, 3 and so on again; the weight rises by half over the
    training for heavy sources and falls by half for light ones, with the
    same mean. No target exceeds ``max_repeats`` times the source; what is
    cut there goes to the others by weight, until none is above. The table
    has one row per source, which a single task can rank.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns({
        "weight": ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"), "most": F.col("source_size") * max_repeats})
    # From the source that fills up first: each is full if its share of what the earlier ones left exceeds its limit.
    first = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = first.rowsBetween(W.unboundedPreceding, -1), first.rowsBetween(0, W.unboundedFollowing)
    ranked = sources.withColumns({
        "left": F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0)),
        "rest": F.sum("weight").over(after)})
    ranked = ranked.withColumn("open", F.col("left") / F.col("rest")).withColumn(
        "is_open", F.col("weight") * F.col("open") <= F.col("most"))
    level = F.first(F.when(F.col("is_open"), F.col("open")), ignorenulls=True).over(
        first.rowsBetween(W.unboundedPreceding, 0))
    tilt = (F.col("weight") - 2) / 2
    return ranked.withColumn("target", F.coalesce(F.col("weight") * level, F.col("most").cast("double"))).select(
        "source", "source_size", "target", (1 - tilt).alias("weight_first"), (1 + tilt).alias("weight_last"))


def due_time(share: Column, first: Column, last: Column) -> Column:
    """When a source has met ``share`` of its demand, its weight moving straight from ``first`` to ``last``.

    Demand by time t is ``first*t + (last-first)*t*t/2`` with a mean weight
    of one; this is its inverse, in the form that also holds for equal weights.
    """
    return 2 * share / (first + F.sqrt(F.greatest(first * first + 2 * (last - first) * share, F.lit(0.0))))


def mix(docs: DataFrame, targets: DataFrame, order: list[str], ties: list[str] | None = None) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``due`` to documents with ``source`` and ``size``.

    The documents of a source are laid end to end in an order hashed from the
    columns ``order``, equal ones by the columns ``ties``, and as often as its
    target asks for. ``due`` lists the
    times, from 0 to 1, at which a document is read; ``taken`` is its words
    times their number. A document at the end of the target is taken if at
    least half of it fits. Empty documents and those beyond the target have
    an empty list. Running sums go by slices of a source, so that a source
    with most documents is shared among tasks.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    place = docs.select(*kept, F.xxhash64(*order).alias("_hash"))
    place = place.withColumn("_slice", F.pmod("_hash", F.lit(SLICES)))
    slices = place.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    ahead = W.partitionBy("source").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    known = slices.withColumn("_ahead", F.coalesce(F.sum("_words").over(ahead), F.lit(0))).alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_slice").alias("_known"), "_ahead", "source_size", "target", "weight_first", "weight_last")
    within = W.partitionBy("source", "_slice").orderBy("_hash", *order, "size", *(ties or [])).rowsBetween(W.unboundedPreceding, -1)
    place = place.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = place.join(known, place["source"].eqNullSafe(known["_source"]) & (place["_slice"] == known["_known"]))
    middle = F.col("_ahead") + F.col("_within") + F.col("size") / 2
    rounds = F.when(F.col("size") > 0, F.floor((F.col("target") - middle) / F.col("source_size")) + 1).otherwise(0)
    joined = joined.withColumns({"_middle": middle, "_rounds": F.greatest(rounds, F.lit(0)).cast("int")})
    due = F.transform(
        F.when(F.col("_rounds") > 0, F.sequence(F.lit(0), F.col("_rounds") - 1)).otherwise(F.array().cast("array<int>")),
        lambda k: due_time((F.col("_middle") + k * F.col("source_size")) / F.col("target"), F.col("weight_first"), F.col("weight_last")))
    return joined.select(*kept, "source_size", "target", (F.col("size") * F.col("_rounds")).alias("taken"), due.alias("due"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is read, range-sorted by ``position`` (0 to 1)."""
    return mixed.withColumn("position", F.explode("due")).drop("due").orderBy("position")


def text_size(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")

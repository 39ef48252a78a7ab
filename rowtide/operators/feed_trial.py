"""Holding a feed's next version against the present one, before its sources switch.

The question is what the load would make of each day: whether it still takes
it, and with the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.feed import MEASURE_FIELDS, measure_value, read_fields, record_key, reject_reason
from rowtide.operators.load import registered_documents, usable_records
from rowtide.storage import write_table


def newest_records(present: DataFrame, trial: DataFrame, sources: DataFrame) -> DataFrame:
    """Each server and key with its record in the newest response that has it: ``old``, ``new``, and ``tried``.

    ``tried`` tells whether the trial has a readable response behind the row.
    Rows with a null key stand for responses and records without one. The two
    sides meet in one aggregation, combined before the shuffle.
    """
    sides = [usable_records(registered_documents(docs, sources)).withColumn("is_new", F.lit(new))
             for docs, new in ((present, False), (trial, True))]
    keyed = sides[0].unionByName(sides[1]).withColumn("key", record_key(F.col("rec")))
    place = F.struct(-F.col("doc_seq"), F.col("pos"))
    return keyed.groupBy("server", "key").agg(
        F.min_by("rec", F.when(~F.col("is_new"), place)).alias("old"), F.min_by("rec", F.when(F.col("is_new"), place)).alias("new"),
        F.bool_or(F.col("is_new") & ~F.col("not_json")).alias("tried"))


def compare_versions(spark: SparkSession, present: DataFrame, trial: DataFrame, sources: DataFrame) -> DataFrame:
    """``server``, ``id`` and ``outcome`` for each day of the servers that the trial has readable responses for.

    A day is ``dropped`` if the trial lacks it, ``refused`` if the load would
    refuse it there, ``added`` if the load takes it only there, ``changed`` if
    a measure differs, else ``same``.
    """
    days = newest_records(present, trial, sources)
    for side in ("old", "new"):
        rec = F.col("rec")
        measures = F.struct(*[measure_value(rec, c).alias(c) for c in MEASURE_FIELDS])
        others = [c for c in days.columns if c != side]
        days = read_fields(days.withColumnRenamed(side, "rec")).select(
            *others, F.struct(rec.getField("key").isNotNull().alias("there"), reject_reason(rec).isNull().alias("valid"), measures.alias("measures")).alias(side))
    outcome = (F.when(~F.col("new.there"), "dropped").when(~F.col("new.valid"), "refused").when(~F.col("old.valid"), "added")
               .when(~F.col("old.measures").eqNullSafe(F.col("new.measures")), "changed").otherwise("same"))
    # One short row a day, stored so that no response is parsed again to find the servers.
    stored = write_table(spark, days.select("server", F.col("key").alias("id"), outcome.alias("outcome"), "tried"), "feed_trial")
    servers = stored.where("tried").select("server").distinct()
    return stored.where(F.col("id").isNotNull()).join(servers, "server", "left_semi").drop("tried")

"""Shuffling a corpus of any size into shards of equal row counts, in two passes.

The first pass scatters rows by a seeded hash into buckets that fit a task's
memory. The second shuffles each bucket by itself and writes it. Laid end to
end, the buckets are a random order of the whole corpus, which is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.rows import placed
from rowtide.runtime import fresh_dir

#: Bytes of text in a bucket, which a task holds in memory.
BUCKET_BYTES = 24 << 20


def fisher_yates(count: int, seed: int, bucket: int) -> np.ndarray:
    """A random order of ``count`` rows: each place in turn swaps with a random one not yet settled."""
    return np.random.default_rng([seed, bucket]).permutation(count)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, shards: int = 16, seed: int = 17, path: str | None = None) -> DataFrame:
    """Write a stored table with ``text`` in random order as folders ``shard=0`` and so on, and read it back.

    Columns: ``slot``, gapless from 0 in each shard and rising within a file;
    ``row``, the whole row (so columns of any name do no harm); ``shard``.
    A row's place follows from the seed and the file and line it is read
    from: repeated rows and null ids are spread like all others, and reruns
    and repeated tasks agree. An empty table gives no shards.
    """
    rows = placed(docs).withColumn("text_bytes", F.coalesce(F.octet_length("row.text"), F.lit(0)))
    buckets = int((rows.agg(F.sum("text_bytes")).first()[0] or 0) // BUCKET_BYTES + 1)
    rows = rows.select(F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).alias("bucket"), "place", "row")
    counts = rows.groupBy("bucket").count()
    # One short row for each bucket.
    starts = counts.select("bucket", (F.sum("count").over(W.orderBy("bucket")) - F.col("count")).alias("start"),
                           F.sum("count").over(W.partitionBy()).alias("total"))

    def shuffled(bucket: pa.Table, start: pa.Table) -> pa.Table:
        # Rows arrive in any order: settle it first, so that a repeated task gives the same shuffle.
        file, line = (bucket["place"].combine_chunks().field(i) for i in (0, 1))
        order = pc.sort_indices(pa.table({"file": file, "line": line}), [("file", "ascending"), ("line", "ascending")])
        order = order.take(pa.array(fisher_yates(len(order), seed, bucket["bucket"][0].as_py())))
        first, total = start["start"][0].as_py(), start["total"][0].as_py()
        position = np.arange(first, first + len(order))
        shard = ((position + 1) * shards - 1) // total
        return pa.table({"slot": position - shard * total // shards, "row": bucket["row"].take(order), "shard": shard.astype(np.int32)})

    schema = T.StructType([T.StructField("slot", T.LongType()), rows.schema["row"], T.StructField("shard", T.IntegerType())])
    out = rows.groupBy("bucket").cogroup(starts.groupBy("bucket")).applyInArrow(shuffled, schema)
    path = path or fresh_dir(spark, "shards")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)

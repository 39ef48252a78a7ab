"""Per-key ordered neighbours and running maxima that survive hot keys.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task,
so one key holding a third of a table stalls the job.  These helpers split
each key by order buckets: approximate quantiles of the order column give
bucket bounds (one small aggregation), and every row's bucket is a pure
function of its order value and those bounds, so every branch of the plan,
and every retried task, puts a row in the same bucket.

The window then runs per (key, bucket), which bounds the rows one task sorts
by the bucket's share of the whole table, whatever the key.  The rows at the
edge of a bucket take their neighbour (or the running maximum so far) from a
small table with one row per (key, bucket), whose size is bounded by the
number of keys times the number of buckets, never by a key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.runtime import scratch_root

_B = "_order_bucket"
_FANOUT = 64


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4, min(4 * n, _FANOUT * _FANOUT))


def order_bounds(df: DataFrame, order: str, buckets: int) -> list[float]:
    """Approximate quantile bounds splitting ``order`` into ``buckets`` parts of similar size."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.select(F.percentile_approx(F.col(order).cast("double"), probs, 10_000).alias("b")).first()
    return sorted(set(row.b or []))


def bucket_of(value: Column, bounds: list[float]) -> Column:
    """Index of the bucket holding ``value``: how many bounds are <= value (nulls go to 0).

    Bounds are grouped in blocks of 64 so a row is compared with at most
    64 block heads and 64 bounds of its block.
    """
    if not bounds:
        return F.lit(0)
    v = F.coalesce(value.cast("double"), F.lit(float("-inf")))
    blocks = [bounds[i:i + _FANOUT] for i in range(0, len(bounds), _FANOUT)]
    heads = F.array(*[F.lit(float(b[0])) for b in blocks])
    block = F.size(F.filter(heads, lambda h: h <= v))
    inner = F.array(*[F.array(*[F.lit(float(x)) for x in b]) for b in blocks])
    within = F.when(block > 0, F.size(F.filter(F.element_at(inner, F.greatest(block, F.lit(1))), lambda x: x <= v)))
    return F.when(block == 0, F.lit(0)).otherwise((block - 1) * _FANOUT + within)


def _bucketed(df: DataFrame, order: Sequence[str], buckets: int | None, materialize: bool = False) -> DataFrame:
    if materialize:
        # Read the input once: the bounds, the rows and the edges all come
        # from this copy in the checkpoint folder instead of recomputing it.
        scratch_root(df.sparkSession)
        df = df.checkpoint()
    bounds = order_bounds(df, order[0], _bucket_count(df, buckets))
    # The bucket leaves through a one-row generator: Catalyst then keeps no
    # equation between the bucket and the order column, which it would
    # otherwise copy across the edge join into a side that lacks the column.
    row = F.struct(*[F.col(c) for c in df.columns], bucket_of(F.col(order[0]), bounds).alias(_B))
    return df.select(F.inline(F.array(row)))


def _join_edges(local: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the per-(key, bucket) edge rows back onto the rows.

    Both sides descend from the same input, so the edge columns are renamed
    first: the join then names distinct columns and never has to tell apart
    two copies of one attribute.
    """
    renamed = edges.select(*[F.col(c).alias(f"_e{i}") for i, c in enumerate([_B, *keys])],
                           *[c for c in edges.columns if c != _B and c not in keys])
    cond = F.col(_B) == F.col("_e0")
    for i, k in enumerate(keys, start=1):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_e{i}"))
    joined = local.join(renamed, cond, "left")
    return joined.drop(*[f"_e{i}" for i in range(len(keys) + 1)])


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], *,
                   buckets: int | None = None, materialize: bool = False) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` for each ``c`` in ``carry`` and flags ``has_prev``/``has_next``.

    Neighbours are the adjacent rows of the same key in ``order`` (whose first
    column must be numeric); ``order`` should be unique within a key.  With
    ``materialize`` a costly input is computed once into the checkpoint
    folder rather than once per branch of the plan.
    """
    r = _bucketed(df, order, buckets, materialize)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    local = r.select(
        "*",
        F.lag(F.lit(True)).over(w).isNotNull().alias("_hp"),
        F.lead(F.lit(True)).over(w).isNotNull().alias("_hn"),
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"_ln_{c}") for c in carry],
    )
    ordkey = F.struct(*order)
    payload = F.struct(*carry)
    edges = (r.groupBy(*keys, _B)
             .agg(F.min_by(payload, ordkey).alias("_first"), F.max_by(payload, ordkey).alias("_last")))
    we = Window.partitionBy(*keys).orderBy(_B)
    edges = edges.select(*keys, _B, F.lag("_last").over(we).alias("_pl"), F.lead("_first").over(we).alias("_nf"))
    j = _join_edges(local, edges, keys)
    return j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_hp"), F.col(f"_lp_{c}")).otherwise(F.col("_pl").getField(c)).alias(f"prev_{c}")
          for c in carry],
        *[F.when(F.col("_hn"), F.col(f"_ln_{c}")).otherwise(F.col("_nf").getField(c)).alias(f"next_{c}")
          for c in carry],
        (F.col("_hp") | F.col("_pl").isNotNull()).alias("has_prev"),
        (F.col("_hn") | F.col("_nf").isNotNull()).alias("has_next"),
    )


def with_prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, *,
                   buckets: int | None = None, materialize: bool = False) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the earlier rows of the same key (null when none)."""
    r = _bucketed(df, order, buckets, materialize)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("_lm", F.max(value).over(w))
    edges = r.groupBy(*keys, _B).agg(F.max(value).alias("_gm"))
    we = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, _B, F.max("_gm").over(we).alias("_carry"))
    j = _join_edges(local, edges, keys)
    return j.select(*[F.col(c) for c in df.columns], F.greatest("_lm", "_carry").alias(out))


def gap_runs(df: DataFrame, keys: Sequence[str], position: str, step: int = 1, *,
             buckets: int | None = None, materialize: bool = False) -> DataFrame:
    """Maximal runs of missing positions between the smallest and largest present one, per key.

    ``position`` holds distinct integers (after any de-duplication); a run is
    reported as ``gap_first``, ``gap_last`` and ``missing`` (the count of
    missing steps).
    """
    n = with_neighbors(df.select(*keys, position), keys, [position], [position], buckets=buckets,
                       materialize=materialize)
    nxt = F.col(f"next_{position}")
    gaps = n.where(F.col("has_next") & (nxt - F.col(position) > step))
    return gaps.select(*keys,
                       (F.col(position) + step).alias("gap_first"),
                       (nxt - step).alias("gap_last"),
                       ((nxt - F.col(position)) / step - 1).cast("bigint").alias("missing"))

"""Near copies by SimHash, found through covering masks.

A text's fingerprint has a bit set where most hashes of its word shingles have
it set, so similar texts differ in few bits. A family of bit masks built from
random vectors covers every way in which up to ``radius`` bits can differ: two
fingerprints that close agree under at least one mask. Grouping by masked
fingerprint therefore finds every pair, with no chance of a miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.rows import as_bytes, in_parts
from rowtide.storage import write_table

RADIUS = 3
SHINGLE = 3
#: Bytes of text taken from a batch at a time.
PART = 1 << 22


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    A to Z are lower-cased and ASCII white space parts the words; a text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first = [0, *ends.tolist()]
    last = (ends[shingle - 1:] - 1).tolist() or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += block.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, a long with the 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text, PART):
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column(text))], dtype=np.uint64)
            others = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(prints.view(np.int64))], [*others, "fingerprint"])

    schema = docs.drop(text).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.mapInArrow(run, schema)


def covering_masks(radius: int = RADIUS, seed: int = 7) -> list[int]:
    """``2**(radius+1) - 1`` masks of 64 bits that cover every difference of up to ``radius`` bits.

    Each bit position gets a vector over GF(2) of ``radius + 1`` components;
    mask v keeps the positions whose product with v is 1. Any ``radius``
    vectors leave some v orthogonal to all of them, whose mask keeps none of
    the differing positions. Dealing the non-zero vectors evenly keeps about
    half of the bits in each mask.
    """
    size = 1 << (radius + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (size - 1) + 1)
    return [sum(1 << i for i, x in enumerate(vectors.tolist()) if (x & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _tree(group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected in a group, no more than one for each member.

    Members still unreached are compared with one reached member at a time,
    so a cluster of near copies is used up in a few steps.
    """
    a, b = [], []
    rest, reached = group[1:], [group[0]]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        one = reached.pop()
        near = np.bitwise_count(rest ^ one) <= radius
        found = rest[near]
        if len(found):
            a.append(np.full(len(found), one))
            b.append(found)
            reached.extend(found)
            rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (group[:0], group[:0])


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``radius`` bits of each other.

    Fingerprints that agree under a mask form a group. Within a group only
    the links of a spanning tree come out, so the result is at most one row
    per fingerprint and mask, however dense a cluster is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.empty((0, 3), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                left = np.concatenate([left, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if not len(left):
                continue
            change = np.flatnonzero((left[1:, :2] != left[:-1, :2]).any(axis=1)) + 1
            starts = np.concatenate([[0], change, [len(left)]] if batch is None else [[0], change])
            values = left[:, 2].astype(np.uint64)
            sizes = np.diff(starts)
            links = [_tree(values[s:s + n], radius) for s, n in zip(starts[:-1][sizes > 1], sizes[sizes > 1])]
            if links:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            left = left[starts[-1]:]

    masks = F.array(*[F.struct(F.lit(k).cast("long").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                      for k, m in enumerate(covering_masks(radius))])
    grouped = (prints.select("fingerprint", F.explode(masks).alias("m")).select("m.mask", "m.bits", "fingerprint")
               .repartition("mask", "bits").sortWithinPartitions("mask", "bits"))
    return grouped.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of ``links``: each linked node with its ``root``, the smallest node.

    Rounds of two steps: every larger neighbour of a node is linked to the
    node's smallest neighbour, then every smaller one. The number of links
    never grows, and after a number of rounds that is logarithmic in practice
    each node hangs on its root. Each round is written, so a lost executor
    costs one round at most.
    """
    def hang(rows: DataFrame, larger: bool) -> DataFrame:
        """``rows`` (a, b): link each b of a node a to the smallest of a and its b."""
        least = rows.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        found = rows.join(least, "a")
        if larger:
            return found.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return found.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))).filter("a != b")

    both = lambda rows: rows.union(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
    down = lambda rows: rows.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = write_table(spark, down(links.filter("a != b")), "links")
    before = mark(links)
    while before[0]:
        links = write_table(spark, down(hang(down(hang(both(links), True)), False)), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_copy_groups(spark: SparkSession, docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``group`` and ``component_id`` to documents with ``doc_id`` and ``fingerprint``.

    ``group`` numbers what is linked by steps of up to ``radius`` bits, and
    ``component_id`` is the smallest doc_id in it.

    ``docs`` should be a stored table. Copies fall together before any search,
    so a text that fills a third of the table is one fingerprint here. Null
    ids count as none; a group of them only has a null component.
    """
    prints = write_table(spark, docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = components(spark, close_pairs(prints, radius))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    known = rooted.join(groups, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return docs.join(known, "fingerprint")

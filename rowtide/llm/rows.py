"""Helpers the text operators share: row numbers, texts as bytes, hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.runtime import table_path

#: Bytes hashed at a time; their arrays fit a processor's cache.
SLICE = 1 << 16
#: Bytes of text that a task holds at a time when documents are dealt into blocks.
BLOCK_BYTES = 12 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def placed(docs: DataFrame) -> DataFrame:
    """Each row of a stored table as ``row`` with its ``place``: the name of the file and the line it is read from."""
    meta = docs.metadataColumn("_metadata")
    place = F.struct(meta["file_name"].alias("file"), meta["row_index"].alias("line"))
    return docs.select(place.alias("place"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def deal(docs: DataFrame) -> tuple[DataFrame, int]:
    """Number the ``block`` of each document by hash, about `BLOCK_BYTES` of text to a block; also how many there are."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(total // BLOCK_BYTES + 1)
    return docs.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"), "doc_id", "text"), blocks


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def in_parts(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``limit`` bytes of text (a longer text is a part of its own)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                yield batch.slice(first, end - first)


def word_bounds(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; ``in_word`` says which byte values form words."""
    mask = np.zeros(len(data) + 2, dtype=np.int8)
    mask[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(mask))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, taken slice by slice to bound memory."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE)))
        begin, sizes = starts[first:last], ends[first:last] - starts[first:last]
        offsets = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(offsets, sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _MULTIPLIER))
        values = data[place + np.repeat(begin, sizes)].astype(np.uint64) + np.uint64(1)
        out[first:last] = np.add.reduceat(values * powers[place], offsets)
        first = last
    return scramble(out)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, np.uint64(size))
    for k in range(size):
        out = out * _MULTIPLIER + words[k:k + count]
    return scramble(out)

"""Counting 64-bit keys across blocks of documents.

Each block asks for its distinct keys, cut into buckets by their leading bits.
A bucket adds up what all blocks asked and answers each in its own order. Keys
travel as packed differences, once per block that has them. A block sends no
row to a bucket in which it has no key, so there are never more rows than keys.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

ASKED = "bucket long, block long, keys binary, counts binary"
ANSWERED = "block long, bucket long, totals binary"
#: How long counts are stored.
LONG = "<i8"


def pack(keys: np.ndarray) -> bytes:
    """Ascending keys: the first, then differences of as few bytes as the largest needs."""
    steps = np.diff(keys)
    width = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    return keys[:1].astype("<u8").tobytes() + bytes([width]) + np.ascontiguousarray(steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, dtype=np.uint8, offset=9).reshape(-1, data[8])
    steps = np.zeros((len(parts), 8), dtype=np.uint8)
    steps[:, :data[8]] = parts
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], dtype="<u8"), steps.reshape(-1).view("<u8")]), dtype=np.uint64)


def shrink(numbers: np.ndarray) -> bytes:
    """Compress mostly small numbers: first the lowest byte of each, then the next, and so on."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def expand(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)


def ask_counts(block: int, keys: np.ndarray, bits: int) -> pa.Table:
    """What a block asks for its sorted keys, repeats included, of ``2**bits`` buckets."""
    first = runs(keys)
    counts = np.diff(first, append=len(keys)).astype("<u4")
    keys = keys[first]
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    parts = [(bucket, k, c) for bucket, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
    return pa.table({
        "bucket": pa.array([bucket for bucket, _, _ in parts], pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
        "keys": pa.array([pack(k) for _, k, _ in parts], pa.binary()),
        "counts": pa.array([shrink(c) for _, _, c in parts], pa.binary())})


def answer_counts(table: pa.Table) -> pa.Table:
    """The counts of all blocks for the keys of one bucket, returned to each block that asked; they stop at 32 bits."""
    return _answer(table, "<u4")


def answer_long_counts(table: pa.Table) -> pa.Table:
    """The same with counts of 64 bits."""
    return _answer(table, LONG)


def _answer(table: pa.Table, kind: str) -> pa.Table:
    asked = [unpack(x) for x in table["keys"].to_pylist()]
    counts = np.concatenate([expand(x, "<u4") for x in table["counts"].to_pylist()])
    keys = np.concatenate(asked)
    by_key = np.argsort(keys)
    first = runs(keys[by_key])
    known = np.zeros(len(keys), dtype=np.int64)
    if len(first):
        known[by_key] = np.repeat(np.add.reduceat(counts[by_key].astype(np.int64), first), np.diff(first, append=len(keys)))
    parts = np.split(np.minimum(known, np.iinfo(kind).max).astype(kind), np.cumsum([len(x) for x in asked])[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "totals": pa.array([shrink(x) for x in parts], pa.binary())})


def read_totals(answers: pa.Table, kind: str = "<u4") -> np.ndarray:
    """The answers to a block, in the order of its distinct keys."""
    ordered = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()))
    return np.concatenate([np.zeros(0, dtype=kind), *[expand(x, kind) for _, x in ordered]])

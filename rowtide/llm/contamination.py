"""Benchmark passages in documents, found by winnowing.

Texts become words; of the hashes of all short word runs in a window the
smallest is kept. Equal windows keep equal hashes, so a join on them finds
every shared window, and comparing the window's words settles each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.rows import as_bytes, gram_hashes, in_parts, word_bounds, word_hashes
from rowtide.storage import write_table

WINDOW = 10
GRAM = 5
#: Bits of a kept hash that address the map of the benchmark's hashes: 2 MB, whatever the benchmark's size.
MAP_BITS = 24
PART = 1 << 22
#: Copies of the benchmark's windows, so that a passage in very many documents is joined by several tasks.
SALTS = 8

#: A to Z become lower case; what is neither letter, digit nor outside ASCII becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_IN_WORD = np.array([b != 32 for b in range(256)])


def _places(kept: np.ndarray) -> np.ndarray:
    return (kept >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _windows(texts: list[bytes], sizes: list[int], seen: np.ndarray | None) -> tuple[np.ndarray, list[list[dict]]]:
    """Words in each text, and its windows of the given sizes with their kept hash and words.

    With ``seen``, the map of hashes to look for, only windows it may hold
    come out. Without, the texts are benchmark items: one of fewer words than
    the full window is a single window.
    """
    data = b"".join(t.translate(_PLAIN) + b" " for t in texts)
    codes = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_bounds(codes, _IN_WORD)
    hashes = word_hashes(codes, starts, ends)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    found: list[list[dict]] = [[] for _ in texts]
    for size in sizes:
        count = len(hashes) - size + 1
        if count <= 0:
            continue
        grams = gram_hashes(hashes, GRAM if size == WINDOW else size)
        kept = grams[:count]
        for later in range(1, len(grams) - count + 1):
            kept = np.minimum(kept, grams[later:later + count])
        wanted = text[:count] == text[size - 1:]
        if seen is not None:
            place = _places(kept)
            wanted &= (seen[place >> 3] >> (place & 7) & 1).astype(bool)
        elif size < WINDOW:
            wanted &= n_words[text[:count]] == size
        for i in np.flatnonzero(wanted).tolist():
            found[text[i]].append({"start": i - int(first[text[i]]), "size": size, "kept": int(kept[i].astype(np.int64)),
                                   "words": b" ".join(data[starts[i]:ends[i + size - 1]].split()).decode()})
    return n_words, found


def with_windows(texts: DataFrame, sizes: list[int], seen: bytes | None = None, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``n_words`` and the list ``windows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if seen is None else np.frombuffer(seen, dtype=np.uint8)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("kept", pa.int64()), ("words", pa.string())]))
        for part in in_parts(batches, text, PART):
            n_words, found = _windows(as_bytes(part.column(text)), sizes, bits)
            others = [c for c in part.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(n_words, pa.int64()), pa.array(found, kind)],
                                             [*others, "n_words", "windows"])

    windows = F.lit(None).cast("array<struct<start:long,size:int,kept:long,words:string>>")
    return texts.mapInArrow(run, texts.drop(text).withColumns({"n_words": F.lit(None).cast("long"), "windows": windows}).schema)


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its columns but the text, ``n_words``, ``n_hit`` and ``items``.

    ``docs`` has ``text`` and any other columns but these three;
    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in
    ten consecutive words that an item has too; an item of fewer words must
    occur whole. ``items`` lists the items found, sorted as text. A null or
    wordless text has and causes no hits, and an item without id is never
    listed, but its words count as hit.
    """
    items = write_table(spark, with_windows(benchmark.select("item_id", "text"), list(range(1, WINDOW + 1))), "benchmark-windows")
    windows = items.select("item_id", F.explode("windows").alias("w")).select("item_id", "w.size", "w.kept", "w.words").distinct()
    sizes = sorted({WINDOW, *(r[0] for r in windows.select("size").distinct().collect())})
    # The map's bytes are few whatever the benchmark; it only spares the join windows that cannot match.
    place = F.call_function("shiftrightunsigned", F.col("kept"), F.lit(64 - MAP_BITS)).cast("int")
    seen = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    for byte, bits in windows.select(F.shiftright(place, 3).alias("byte"), F.call_function("shiftleft", F.lit(1), place.bitwiseAND(7)).alias("bit")).groupBy(
            "byte").agg(F.bit_or("bit")).toLocalIterator():
        seen[byte] = bits
    read = with_windows(docs, sizes, seen.tobytes()).withColumn("_rid", F.monotonically_increasing_id())
    read = write_table(spark, read, "document-windows")
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    hits = read.select("_rid", F.pmod("_rid", F.lit(SALTS)).cast("int").alias("salt"), F.explode("windows").alias("w")).select(
        "_rid", "salt", "w.start", "w.size", "w.kept", "w.words").join(
        windows.select("*", salt), ["salt", "kept", "size", "words"])
    spans = F.collect_set(F.struct("start", "size"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    per_doc = hits.groupBy("_rid").agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                                       F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return read.drop("windows").join(per_doc, "_rid", "left").drop("_rid").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<string>"))})

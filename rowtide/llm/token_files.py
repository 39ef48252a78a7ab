"""Token ids as compact files for training.

Ids are replaced by their rank of frequency over the whole corpus, so most
take one byte. A control byte holds the byte lengths of four ids, two bits
each, apart from the data bytes; a reader turns each control byte into four
lengths with one table lookup and so decodes without branches.

A file set is two tables: ``ranks`` (rank, id) and ``documents`` (place,
shard, n_tokens, control, data), in order and split into shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.rows import in_parts
from rowtide.runtime import fresh_dir
from rowtide.storage import write_table

END_ID = 2
#: Bytes of text whose distinct words are looked up together.
PART = 1 << 25
#: Words handed to the tokenizer at a time.
WORDS = 50_000
#: Latin letters, but for the dotted capital I, which becomes a letter and a mark in lower case.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
#: ASCII marks; those after a word's letters are a word of their own to the tokenizer.
MARKS = r"!-/:-@\[-`{-~"

#: Byte lengths of the four ids of each control byte.
LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    sizes = 1 + (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[:len(ids)] = sizes - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), ids.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ids(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The integers that `encode_ids` wrote."""
    sizes = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(-1).view("<u4")


@lru_cache(maxsize=1)
def _models(tokenizer: str) -> tuple:
    """The tokenizer, one for lower-case Latin words only, and which ids end a word.

    The second parts words at white space and does without the first one's
    slower patterns, which find nothing to change or part in such words.
    """
    from tokenizers import Tokenizer, pre_tokenizers
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    full = Tokenizer.from_str(tokenizer)
    latin = Tokenizer(full.model)
    latin.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    ends = np.zeros(full.get_vocab_size(), dtype=bool)
    ends[[i for token, i in full.get_vocab().items() if token.endswith(full.model.end_of_word_suffix)]] = True
    return full, latin, ends


def _latin_ids(words: pa.Array, tokenizer: str) -> pa.Array:
    """Ids of lower-case Latin words, asked for many at a time and cut where a word ends."""
    _, latin, ends = _models(tokenizer)
    cuts = pa.array([*range(0, len(words), WORDS), len(words)], pa.int32())
    asked = pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist()
    ids = np.concatenate([np.zeros(0, dtype="<u4"), *(
        np.array(latin.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4") for text in asked)])
    bounds = np.concatenate([[0], 4 * np.flatnonzero(ends[ids]) + 4]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


def _word_ids(words: pa.Array, tokenizer: str) -> pa.Array:
    """Ids of each word, as bytes."""
    full = _models(tokenizer)[0]
    encode = lambda texts: pa.array([np.array(e.ids, dtype="<u4").tobytes() for e in full.encode_batch_fast(
        texts.to_pylist(), add_special_tokens=False)], pa.binary())
    parts = pc.extract_regex(words, f"^(?P<letters>[{LATIN}]+)(?P<marks>[{MARKS}]*)$")
    is_latin = parts.is_valid()
    latin, others = parts.filter(is_latin), words.filter(pc.invert(is_latin))
    letters, marks = pc.utf8_lower(latin.field("letters")).dictionary_encode(), latin.field("marks").dictionary_encode()
    found = pc.binary_join_element_wise(
        _latin_ids(letters.dictionary, tokenizer).take(letters.indices), encode(marks.dictionary).take(marks.indices), b"")
    flags = is_latin.to_numpy(zero_copy_only=False)
    place = np.where(flags, np.cumsum(flags) - 1, len(latin) + np.cumsum(~flags) - 1)
    return pa.concat_arrays([found, encode(others)]).take(pa.array(place))


def text_ids(texts: pa.Array, tokenizer: str) -> pa.Array:
    """Ids of each text and the end id as 32-bit integers; equal to encoding each text in one piece.

    The tokenizer splits at white space first, so a text's ids are those of
    its words in turn, and each distinct word is asked for once.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    ids = _word_ids(words.dictionary, tokenizer).take(words.indices)
    joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")
    return pc.binary_join_element_wise(joined, np.array([END_ID], dtype="<u4").tobytes(), b"")


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``ids``, its token ids and the end id as 32-bit integers.

    ``tokenizer`` is the JSON of a tokenizer that lower-cases letters, parts
    words at white space and has tokens of their own for the end of a word.
    A null text has the end id only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, text, PART):
            others = [c for c in part.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(part.column, others), text_ids(part.column(text), tokenizer)], [*others, "ids"])

    return docs.mapInArrow(run, docs.drop(text).withColumn("ids", F.lit(None).cast("binary")).schema)


def frequency_ranks(tokens: DataFrame) -> DataFrame:
    """One row per id: ``id`` and ``rank``, from 0 for the most frequent; ties go by id.

    The table is as small as the tokenizer's vocabulary, whatever the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                more = np.bincount(np.frombuffer(ids, dtype="<u4"))
                if len(more) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(more) - len(counts), dtype=np.int64)])
                counts[:len(more)] += more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])

    from pyspark.sql import Window as W
    counted = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counted.select("id", (F.row_number().over(W.orderBy(F.desc("n"), "id")) - 1).cast("long").alias("rank"))


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, order: list[str], path: str) -> None:
    """Encode the ``text`` of ``docs`` below ``path``, ranged by the columns ``order``.

    ``documents`` keeps the columns of ``order`` and ``doc_id``. Texts are tokenized once, into a
    table of plain ids from which ranks are counted and the files written.
    """
    keys = list(dict.fromkeys([*order, "doc_id"]))
    ranged = docs.select(*keys, "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    numbered = tokenize(ranged, tokenizer).withColumns({"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    tokens = write_table(spark, numbered, "tokens")
    frequency_ranks(tokens).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(1 + max((r[0] for r in spark.read.parquet(f"{path}/ranks").agg(F.coalesce(F.max("id"), F.lit(0))).collect())), dtype=np.uint32)
    for one in spark.read.parquet(f"{path}/ranks").toLocalIterator():
        ranks[one["id"]] = one["rank"]
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c != "ids"]
            ids = [np.frombuffer(x, dtype="<u4") for x in batch.column("ids").to_pylist()]
            control, data = zip(*[encode_ids(shared.value[x]) for x in ids]) if ids else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array([len(x) for x in ids], pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary())],
                [*others, "n_tokens", "control", "data"])

    none = F.lit(None)
    schema = tokens.drop("ids").withColumns({"n_tokens": none.cast("long"), "control": none.cast("binary"), "data": none.cast("binary")}).schema
    tokens.mapInArrow(run, schema).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: its keys, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Shards are summed
    first and documents within a shard, so no task sees them all; the table
    of shards is as small as their number.
    """
    from pyspark.sql import Window as W
    files = spark.read.parquet(f"{path}/documents")
    ids = np.zeros(1, dtype=np.uint32)
    for one in spark.read.parquet(f"{path}/ranks").orderBy(F.desc("rank")).toLocalIterator():
        if len(ids) <= one["rank"]:
            ids = np.zeros(one["rank"] + 1, dtype=np.uint32)
        ids[one["rank"]] = one["id"]
    shared = spark.sparkContext.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c not in ("control", "data")]
            sums = [zlib.crc32(shared.value[decode_ids(c, d, n)].astype("<u4").tobytes())
                    for c, d, n in zip(*(batch.column(x).to_pylist() for x in ("control", "data", "n_tokens")))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(sums, pa.int64())], [*others, "ids_crc32"])

    read = files.mapInArrow(run, files.drop("control", "data").withColumn("ids_crc32", F.lit(None).cast("long")).schema)
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = W.partitionBy("shard").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    return read.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(shards, "shard").withColumn(
        "start", F.col("ahead") + F.col("within")).drop("shard", "place", "within", "ahead")


def encode_corpus(spark: SparkSession, docs: DataFrame, tokenizer: str, order: list[str]) -> DataFrame:
    """Write ``docs`` as a new file set in the shared folder and return what its files hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark, docs, tokenizer, order, path)
    return read_token_files(spark, path)

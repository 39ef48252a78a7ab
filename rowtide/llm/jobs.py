"""The text operators applied to the landed ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (backoff_model, contamination, language, manifest, mixture, near_copies, personal_data, quality, repeated_text, secrets,
                         sharding, token_files)
from rowtide.llm.rows import read_texts
from rowtide.storage import write_table


def default_tokenizer() -> str:
    """JSON of the tokenizer ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids in files sorted by doc_id, and what they read back as."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return token_files.encode_corpus(spark, docs, default_tokenizer(), ["doc_id"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, in training order."""
    docs = read_texts(spark, data_dir)
    sizes = write_table(spark, docs.select("doc_id", "source", mixture.text_size(docs["text"]).alias("size")), "sizes")
    mixed = mixture.mix(sizes, mixture.source_targets(sizes), ["doc_id"])
    first = F.get("due", F.lit(0))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("position")).orderBy(F.asc_nulls_last("position"), "doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, its host's failures included."""
    docs = read_texts(spark, data_dir).select("doc_id", "source", "text")
    measured = write_table(spark, quality.measure(docs, docs["text"]).drop("text"), "measures")
    return quality.judge(measured, "source").select("doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark items hold too, and which items."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    hits = contamination.benchmark_hits(spark, docs, read_texts(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    prints = write_table(spark, near_copies.with_fingerprints(docs), "document-fingerprints")
    return near_copies.near_copy_groups(spark, prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the n-grams of the rest of the corpus predict each document."""
    return backoff_model.score_documents(spark, read_texts(spark, data_dir).select("doc_id", "text"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, parted by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    found = F.transform(spans, lambda s: s["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those in plain text, and all spans."""
    found = secrets.with_secrets(read_texts(spark, data_dir).select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["plain"])
    return found.select("doc_id", "secrets", plain.alias("plain")).select(
        "doc_id", *_counts(F.col("plain"), secrets.KINDS), F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of strict finds, and all spans."""
    found = personal_data.personal_data(spark, read_texts(spark, data_dir).select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", "spans", strict.alias("strict")).select(
        "doc_id", *_counts(F.col("strict"), personal_data.KINDS), F.sha2(_joined(F.col("strict")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest are held out."""
    docs = read_texts(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", language.is_held_out(F.col("doc_id")))
    model = language.fit(docs.filter("not held_out"))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that an earlier one has are cut."""
    return repeated_text.without_repeats(read_texts(spark, data_dir).select("doc_id", "text")).drop("kept")


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after shuffling the corpus into 16 shards of equal row counts."""
    written = sharding.shuffle_into_shards(spark, read_texts(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def manifest_check(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Build a manifest of ``docs`` and test each row's ``found_text``, its text as found later, against it."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.row_hash(*[F.col(c) for c in fields], F.col("text")).alias("leaf"),
                         manifest.row_hash(*[F.col(c) for c in fields], F.col("found_text")).alias("found"))
    proven = manifest.with_proofs(*manifest.build_manifest(spark, write_table(spark, leaves, "leaves")))
    return proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))

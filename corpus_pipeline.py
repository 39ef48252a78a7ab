"""From raw documents to token files, in five stages.

Each stage reads the documents that the one before it kept. `run` writes what
a stage returns as Parquet in the shared folder and hands the next stage the
table read back; the last stage returns what its token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import contamination, jobs, mixture, near_copies, quality, token_files
from rowtide.llm.rows import read_texts
from rowtide.storage import write_table


def _placed(docs: DataFrame) -> DataFrame:
    """Each row of a stored table as ``row`` with its ``place``: the file and the line it is read from.

    Decisions join back to whole rows by place, so repeated or null ids and
    columns of any name do no harm, and no numbered copy of the texts is needed.
    """
    meta = docs.metadataColumn("_metadata")
    place = F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("line"))
    return docs.select(place.alias("place"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The placed rows whose ``place`` is chosen, with their own columns."""
    return rows.join(chosen, "place", "left_semi").select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, by themselves or for their host."""
    rows = _placed(docs)
    texts = rows.select("place", F.col("row.source").alias("host"), F.col("row.text").alias("text"))
    measured = write_table(spark, quality.measure(texts, F.col("text")).drop("text"), "measures")
    return _only(rows, quality.judge(measured, "host").filter("kept").select("place"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id."""
    rows = _placed(docs)
    prints = near_copies.with_fingerprints(rows.select("place", F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text")))
    groups = near_copies.near_copy_groups(spark, write_table(spark, prints, "document-fingerprints"))
    first = F.min_by("place", F.struct(F.col("doc_id").isNull(), "doc_id", "place"))
    return _only(rows, groups.groupBy("group").agg(first.alias("place")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    rows = _placed(docs)
    hits = contamination.benchmark_hits(spark, rows.select("place", F.col("row.text").alias("text")), read_texts(spark, data_dir, "benchmark"))
    return _only(rows, hits.filter("n_hit = 0").select("place"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight: documents as often as the mix reads them, in training order."""
    rows = _placed(docs)
    sizes = write_table(spark, rows.select(
        "place", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"),
        mixture.text_size(F.col("row.text")).alias("size")), "sizes")
    mixed = mixture.mix(sizes, mixture.source_targets(sizes), ["doc_id"], ["place"])
    order = mixed.select("place", F.explode("due").alias("position"))
    return rows.join(order, "place").orderBy("position", "place").select("row.*")


def token_id_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files in the order of the table they come from."""
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("line"))
    return token_files.encode_corpus(spark, placed, jobs.default_tokenizer(), ["file", "line"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality rules", good_quality),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("token files", token_id_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_texts(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = write_table(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

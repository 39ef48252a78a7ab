"""Shards against the law they keep: every row once, counts at most one apart, gapless slots, the same order again."""

import zlib
from collections import Counter

import numpy as np
import pytest

from rowtide.llm import jobs, sharding
from rowtide.storage import write_table
from tests.llm.made_up import by_row, documents


@pytest.fixture()
def small_buckets(monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_shards(spark, small_buckets, shards):
    docs = write_table(spark, documents(spark).selectExpr("*", "'x' slot", "'y' `place`", "'z' shard", "1 `row`", "2 `a.b`").repartition(3), "docs")
    out = sharding.shuffle_into_shards(spark, docs, shards).cache()
    columns = docs.columns
    assert by_row(out.select("row.*"), columns) == by_row(docs, columns)
    slots = {}
    for r in out.select("shard", "slot").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(spark, docs, shards)
    assert by_row(again.select("shard", "slot", "row.doc_id"), ["shard", "slot", "doc_id"]) == by_row(
        out.select("shard", "slot", "row.doc_id"), ["shard", "slot", "doc_id"])
    other = sharding.shuffle_into_shards(spark, docs, shards, seed=5)
    assert by_row(other.select("shard", "slot", "row.doc_id"), ["shard", "slot", "doc_id"]) != by_row(
        out.select("shard", "slot", "row.doc_id"), ["shard", "slot", "doc_id"])


def test_no_rows(spark):
    empty = write_table(spark, documents(spark).filter("false"), "docs")
    assert sharding.shuffle_into_shards(spark, empty).count() == 0


def test_every_order_is_as_likely():
    seen = Counter(tuple(sharding.fisher_yates(3, 1, b).tolist()) for b in range(6000))
    assert len(seen) == 6 and all(abs(n - 1000) < 150 for n in seen.values())
    assert np.array_equal(sharding.fisher_yates(50, 1, 2), sharding.fisher_yates(50, 1, 2))


def test_columns(spark, data_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for r in jobs.sharded_corpus(spark, data_dir).collect():
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "rows", None)

"""The manifest against a tree built in one go in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rowtide.llm import jobs, manifest
from rowtide.storage import write_table
from tests.llm.made_up import by_row, documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root of a list of hashes and the siblings of each, from the bottom up."""
    proofs, nodes, at = [""] * len(leaves), list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, k in enumerate(at):
            proofs[i] += "".join(m for p, m in enumerate(runs[k // 16]) if p != k % 16)
        nodes, at = [sha("".join(r)) for r in runs], [k // 16 for k in at]
    return (nodes or [None])[0], proofs


def plain_manifest(rows, found):
    """(doc_id, leaf, subroot, root, proof digest, folded root is root) of each row."""
    by_source = {}
    for r, f in zip(rows, found):
        leaf = plain_leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])
        by_source.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf, f == r["text"]))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(by_source[s])]) for s in names]
    root, above = plain_tree([t[0] for t in trees])
    return [(i if known else None, leaf, subroot, root, sha(p + above[n]), same)
            for n, (s, (subroot, proofs)) in enumerate(zip(names, trees)) for (known, i, leaf, same), p in zip(sorted(by_source[s]), proofs)]


COLUMNS = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "verified"]


@pytest.mark.parametrize("block", [16, 4096])
def test_manifest(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    made = documents(spark)
    many = spark.range(1000, 1700).selectExpr("id doc_id", "concat('T', id) text", "'en' lang", "if(id < 1017, 'seventeen', if(id = 1017, '', 'hot')) source", "id n_chars")
    docs = write_table(spark, made.union(many).selectExpr(
        "*", "if(doc_id % 5 = 0, lower(text), text) found_text", "1 tree", "2 `index`", "3 `row`", "4 `found`", "5 leaf"), "docs")
    rows = docs.collect()
    got = jobs.manifest_check(spark, docs)
    assert by_row(got, COLUMNS) == sorted(plain_manifest(rows, [r["found_text"] for r in rows]), key=repr)
    assert 0 < got.filter("not verified").count() < 300
    assert got.filter("verified != (folded_root = root)").count() == 0


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_rows(spark, count):
    docs = write_table(spark, spark.range(count).selectExpr("id doc_id", "'t' text", "'en' lang", "string(null) source", "1 n_chars", "'t' found_text"), "docs")
    rows = docs.collect()
    assert by_row(jobs.manifest_check(spark, docs), COLUMNS) == sorted(plain_manifest(rows, ["t"] * count), key=repr)


def test_some_leaves_need_only_what_they_cannot_derive(spark):
    leaves = spark.range(600).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), manifest.row_hash(F.col("id")).alias("leaf"), F.lit("x").alias("more"))
    placed, runs = manifest.build_manifest(spark, write_table(spark, leaves, "leaves"))
    some = manifest.with_proofs(placed.filter("doc_id in (3, 4, 599)").withColumn("found", F.col("leaf")), runs).collect()
    root, proofs = plain_tree([plain_leaf(i) for i in range(600)])
    assert {r["row"]["doc_id"]: (r["proof"], r["root"], r["folded_root"], r["row"]["more"]) for r in some} == {i: (proofs[i], root, root, "x") for i in (3, 4, 599)}
    needs = list(manifest.missing([3, 4, 599], 600))
    assert [(level, run, len(places)) for level, run, places in needs] == [(0, 0, 14), (0, 37, 7), (1, 0, 15), (1, 2, 5), (2, 0, 1)]

"""A Merkle manifest of a corpus: one root hash vouches for every document.

The documents of each source are the leaves of a tree, and the roots of the
sources are the leaves of one more. Up to `ARITY` neighbours form a run, and
the hash of a run is a node of the level above, until one node is left.

Proofs are made for whole blocks of leaves at a time. A block first works out
which members of which runs it cannot derive from its own leaves, fetches
those once, derives the nodes that its leaves share, and only then writes out
the proof of each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.numbering import number_rows
from rowtide.storage import write_table

#: Members of a full run.
ARITY = 16
#: Leaves that share one set of fetched nodes.
BLOCK = ARITY ** 3
#: The tree above the sources; theirs are numbered from 0.
TOP = -1
_HEX = 64


def row_hash(*values: Column) -> Column:
    """SHA-256 of values as text, each with its length in bytes before it, so that no two rows read alike; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(members: str) -> str:
    return hashlib.sha256(members.encode()).hexdigest()


def steps(index: int, total: int) -> Iterator[tuple[int, int, int]]:
    """The way from a leaf to the root of its tree: the run it stands in, its place there and the run's size, level by level."""
    while total > 1:
        run, place = divmod(index, ARITY)
        yield run, place, min(ARITY, total - run * ARITY)
        index, total = run, -(-total // ARITY)


def missing(leaves: Iterable[int], total: int) -> Iterator[tuple[int, int, list[int]]]:
    """What a set of leaves needs from the rest of its tree: level, run and the places in it, each once."""
    known, level = set(leaves), 0
    while total > 1:
        for run in sorted({index // ARITY for index in known}):
            places = [p for p in range(min(ARITY, total - run * ARITY)) if run * ARITY + p not in known]
            if places:
                yield level, run, places
        known, total, level = {index // ARITY for index in known}, -(-total // ARITY), level + 1


def fold(leaf: str, proof: str, path: Iterable[tuple[int, int, int]]) -> str:
    """The root that a leaf and the hashes of its siblings lead to."""
    first = 0
    for _, place, size in path:
        cut, end = first + place * _HEX, first + (size - 1) * _HEX
        leaf, first = _hash(proof[first:cut] + leaf + proof[cut:end]), end
    return leaf


def _build(spark: SparkSession, nodes: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """All runs above ``nodes`` (``tree``, ``index``, ``total``, ``hash``), and the root of each tree."""
    levels, total = [], nodes.agg(F.max("total")).first()[0] or 0
    roots = nodes.filter("total = 1")
    while total > 1:
        members = F.transform(F.sort_array(F.collect_list(F.struct("index", "hash"))), lambda m: m["hash"])
        runs = nodes.filter("total > 1").groupBy("tree", F.expr(f"index div {ARITY}").alias("run")).agg(members.alias("members"), F.max("total").alias("total"))
        runs = write_table(spark, runs, "runs")
        levels.append(runs.select("tree", F.lit(len(levels)).alias("level"), "run", "members"))
        nodes = runs.select("tree", F.col("run").alias("index"), F.expr(f"(total + {ARITY - 1}) div {ARITY}").alias("total"),
                            F.sha2(F.array_join("members", ""), 256).alias("hash"))
        roots, total = roots.unionByName(nodes.filter("total = 1")), -(-total // ARITY)
    return _union(levels), roots


def _union(tables: list[DataFrame]) -> DataFrame | None:
    out = None
    for table in tables:
        out = table if out is None else out.unionByName(table)
    return out


def build_manifest(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order the leaves of a corpus and hash them up to one root.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` (see `row_hash`); other
    columns are kept. Sources stand in the order of their bytes, leaves by
    doc_id and then hash, nulls first; a repeated row is a leaf of its own.
    Returns the leaves with their places (``tree`` of ``trees``, ``index`` of
    ``total``), and the runs (``tree``, ``level``, ``run``, ``members``).
    """
    placed = number_rows(spark, leaves.drop("tree", "trees"), ["source"], ["doc_id", "leaf"])
    sources = number_rows(spark, placed.filter("index = 0").select("source"), [], ["source"]).select(
        F.col("source").alias("_source"), F.col("index").alias("tree"), F.col("total").alias("trees"))
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    runs, roots = _build(spark, placed.select("tree", "index", "total", F.col("leaf").alias("hash")))
    above, _ = _build(spark, roots.join(sources, "tree").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.col("trees").alias("total"), "hash"))
    none = spark.createDataFrame([], "tree long, level int, run long, members array<string>")
    return placed, _union([none, *[r for r in (runs, above) if r is not None]])


def _needs(block: pa.Table) -> pa.Table:
    """The members of runs that a block of leaves cannot derive."""
    tree, trees, total, number = (block[c][0].as_py() for c in ("tree", "trees", "total", "block"))
    rows = [(tree, *need) for need in missing(block["index"].to_pylist(), total)] + [(TOP, *need) for need in missing([tree], trees)]
    columns = list(zip(*rows)) or [[]] * 4
    same = len(rows)
    return pa.table([pa.array([tree] * same, pa.int64()), pa.array([number] * same, pa.int64()), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int32()))],
                    names=["tree", "block", "in_tree", "level", "run", "places"])


def _expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """Derive what the leaves of a block share, then write out the proof of each."""
    tree, trees, total = (block[c][0].as_py() for c in ("tree", "trees", "total"))
    given = {(r["in_tree"], r["level"], r["run"]): dict(zip(r["places"], r["hashes"])) for r in fetched.to_pylist()}
    indexes, leaves = block["index"].to_pylist(), block["leaf"].to_pylist()
    runs = {}

    def climb(number: int, nodes: dict[int, str], count: int) -> str:
        level = 0
        while count > 1:
            above = {}
            for run in {index // ARITY for index in nodes}:
                others = given.get((number, level, run), {})
                members = "".join(others.get(p) or nodes[run * ARITY + p] for p in range(min(ARITY, count - run * ARITY)))
                runs[number, level, run] = members
                above[run] = _hash(members)
            nodes, count, level = above, -(-count // ARITY), level + 1
        return next(iter(nodes.values()))

    subroot = climb(tree, dict(zip(indexes, leaves)), total)
    root = climb(TOP, {tree: subroot}, trees)
    top = list(steps(tree, trees))
    proofs, folded = [], []
    for index, found in zip(indexes, block["found"].to_pylist()):
        own = list(steps(index, total))
        parts = []
        for number, path in ((tree, own), (TOP, top)):
            for level, (run, place, _) in enumerate(path):
                members = runs[number, level, run]
                parts += members[:place * _HEX], members[(place + 1) * _HEX:]
        proofs.append("".join(parts))
        folded.append(fold(found, proofs[-1], own + top))
    same = len(proofs)
    return pa.table({"row": block["row"], "leaf": block["leaf"], "subroot": [subroot] * same, "root": [root] * same, "proof": proofs, "folded_root": folded})


def with_proofs(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """Prove leaves of a manifest, all or any of them, and test what was found in their place.

    ``leaves`` come from `build_manifest`; a column ``found`` holds the hash of
    each row as it is now. Returns ``row`` (the leaf's columns), ``leaf``,
    ``subroot``, ``root``, ``proof`` (hashes of the siblings from the leaf up,
    left to right) and ``folded_root``, which ``found`` and the proof lead to:
    it equals ``root`` only for a row that has not changed.
    """
    block = F.expr(f"index div {BLOCK}").alias("block")
    needs = leaves.select("tree", "trees", "index", "total", block).groupBy("tree", "block").applyInArrow(
        _needs, "tree long, block long, in_tree long, level int, run long, places array<int>")
    runs = runs.select(F.col("tree").alias("in_tree"), "level", "run", "members")
    fetched = needs.join(runs, ["in_tree", "level", "run"]).select(
        "tree", "block", "in_tree", "level", "run", "places", F.transform("places", lambda p: F.get("members", p)).alias("hashes"))
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(row.alias("row"), "tree", "trees", "index", "total", "leaf", "found", block)
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _expand, f"row {row_type}, leaf string, subroot string, root string, proof string, folded_root string")

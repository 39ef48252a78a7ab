"""Stupid-backoff scores of documents under the corpus's own n-gram counts.

Documents are dealt into blocks. Each block sends its distinct n-grams to
count tables partitioned by hash; the tables add up the counts of all blocks
and answer each block in the order it asked, and the block's documents add up
their words' scores. Only distinct n-grams travel, never a row for each word.

Words and pairs are counted first. A longer n-gram can only recur if the two
n-grams within it do, so only those that may recur are sent; most never are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.key_counts import ANSWERED, ASKED, LONG, answer_long_counts, ask_counts, read_totals, runs
from rowtide.llm.rows import as_bytes, deal, gram_hashes, word_bounds, word_hashes
from rowtide.storage import write_table

ORDER = 3
BACKOFF = 0.4

_IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Text of each word, the key of the n-gram that ends at it for each n, and where n-grams stay in one text."""
    data = np.frombuffer(b"\n".join(t.lower() for t in texts) + b"\n", dtype=np.uint8)
    starts, ends = word_bounds(data, _IN_WORD)
    words = word_hashes(data, starts, ends)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    place = np.arange(len(words)) - np.searchsorted(text, text)
    grams = []
    for n in range(1, order + 1):
        key = np.zeros(len(words), dtype=np.uint64)
        key[n - 1:] = gram_hashes(words, n)
        grams.append(key)
    return text, grams, place


def _stages(order: int) -> list[range]:
    """Which n-grams are counted together, by the number of words before the last."""
    return [range(min(2, order)), *(range(n, n + 1) for n in range(2, order))]


def _elsewhere(grams: list[np.ndarray], place: np.ndarray, answers: pa.Table | None, stages: int) -> tuple[list[np.ndarray], np.ndarray]:
    """How often each n-gram of the ``stages`` answered so far occurs elsewhere, and the sorted keys to ask for next."""
    seen, keys = [], np.zeros(0, dtype=np.uint64)
    for stage, sizes in enumerate(_stages(len(grams))):
        may_recur = []
        for n in sizes:
            fits = place >= n
            if n > 1:
                recurs = seen[n - 1] > 0
                fits = fits & recurs & np.concatenate([[False], recurs[:-1]])[:len(recurs)]
            may_recur.append(fits)
        keys = np.sort(np.concatenate([grams[n][fits] for n, fits in zip(sizes, may_recur)]))
        if stage == stages:
            break
        keys = keys[runs(keys)]
        totals = read_totals(answers.filter(pc.equal(answers["stage"], stage)), LONG).astype(np.float64) - 1
        for n, fits in zip(sizes, may_recur):
            seen.append(np.zeros(len(place)))
            seen[n][fits] = totals[np.searchsorted(keys, grams[n][fits])]
    return seen, keys


def score_documents(spark: SparkSession, docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` of each document with ``doc_id`` and ``text``.

    A word scores its relative frequency after the ``order - 1`` words before
    it; if that n-gram occurs nowhere else, `BACKOFF` times the score after
    one word fewer, and so on. The occurrence that is scored never counts
    itself, so a text is not its own evidence; a word found nowhere else
    counts as seen once. ``log_score`` is the sum of natural logarithms. A
    text without words scores 0 and has a null mean.
    """
    dealt, blocks = deal(docs)
    bits = blocks.bit_length() + 1

    def asking(stage: int) -> Callable[[pa.Table, pa.Table | None], pa.Table]:
        def ask(table: pa.Table, answers: pa.Table | None) -> pa.Table:
            _, grams, place = _grams(as_bytes(table["text"].combine_chunks()), order)
            return ask_counts(table["block"][0].as_py(), _elsewhere(grams, place, answers, stage)[1], bits)
        return ask

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        texts = as_bytes(left["text"].combine_chunks())
        text, grams, place = _grams(texts, order)
        logs, alone = np.zeros(len(text)), np.ones(len(text), dtype=bool)
        before = None
        for n, seen in enumerate(_elsewhere(grams, place, right, len(_stages(order)))[0]):
            if before is None:
                logs = np.log(np.maximum(seen, 1))
            else:
                context = np.concatenate([[1.0], before[:-1]])
                found = seen > 0
                logs = np.where(found, np.log(np.maximum(seen, 1)) - np.log(np.maximum(context, 1)), logs + (place >= n) * np.log(BACKOFF))
                alone &= ~found
            before = seen
        return pa.table({"doc_id": left["doc_id"], "n_words": pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
                         "part": pa.array(np.bincount(text, logs, len(texts))), "n_alone": pa.array(np.bincount(text, alone, len(texts)))})

    by_block, answers = dealt.groupBy("block"), None
    for stage in range(len(_stages(order))):
        if answers is None:
            asked = by_block.applyInArrow(lambda table: asking(0)(table, None), ASKED)
        else:
            asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(asking(stage), ASKED)
        answered = asked.groupBy("bucket").applyInArrow(answer_long_counts, ANSWERED).withColumn("stage", F.lit(stage))
        answers = answered if answers is None else answers.union(answered)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    parts = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {doc_id}, n_words long, part double, n_alone double")
    parts = write_table(spark, parts, "document-scores")
    # Words scored without context are measured against the words of the whole corpus.
    words = parts.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("part") - F.col("n_alone") * float(np.log(words))
    return parts.select("doc_id", "n_words", log_score.alias("log_score"),
                        F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))

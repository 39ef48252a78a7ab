"""Quality rules for documents and for the hosts they come from.

Every document is measured once. Rules on the measures give failures, the
failures of a host are set against those of all hosts, and a host whose
failure rate stays too high even after shrinkage loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    The hash of each window and its place share one long, so that sorting
    brings equal windows together; neighbours are then compared word by word.
    """
    bits = F.length(F.bin(F.size(words)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def same(a: Column, b: Column) -> Column:
        p, q = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        equal = [F.get(words, p + k) == F.get(words, q + k) for k in range(3)]
        near = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
        return F.coalesce(F.when(near, equal[0] & equal[1] & equal[2]), F.lit(False))

    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
                          .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    ordered = F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    twice = _let(ordered, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))))
    places = F.transform(twice, lambda x: x.bitwiseAND(low))
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))


def measure(docs: DataFrame, text: Column) -> DataFrame:
    """Add the measures of ``text``, all long; a null text measures as an empty one.

    ``n_words`` words, ``word_chars`` characters in them, ``n_symbols`` of
    ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one (blank lines
    aside), ``n_repeat_words`` words in three-word windows found twice or more.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns]
    whole = F.coalesce(text, F.lit(""))
    split = docs.select(*kept, whole.alias("_text"), F.split(F.btrim(whole, F.lit(SPACES)), f"[{SPACES}]+").alias("_words"))
    unspaced = F.col("_text")
    for space in SPACES:
        unspaced = F.replace(unspaced, F.lit(space), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return split.select(
        *kept,
        F.when(F.col("_words")[0] == "", 0).otherwise(F.size("_words")).cast("long").alias("n_words"),
        F.length(unspaced).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short to judge, or mostly repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules_failed() -> Column:
    """Any document rule: the base rules, symbols for every tenth word, or words of an unlikely mean length."""
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words"))
            | (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: its documents, failures and failure rate shrunk towards all hosts.

    The prior is a beta distribution fitted to how much the hosts' rates differ
    beyond what chance gives for their numbers of documents. A host with few
    documents is judged mostly by the rest; if chance explains all differences,
    every host gets the common rate.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(rules_failed().cast("long")).alias("n_failed"))
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed")
    n_hosts, total, squares, shares = hosts.agg(F.count("*"), F.sum(failed / n), F.sum((failed / n) ** 2), F.sum(1 / n)).first()
    mean = total / n_hosts if n_hosts else 0.0
    one, noise = mean * (1 - mean), (shares or 0.0) * (1 - 1 / max(n_hosts, 1))
    # The correlation of failures within a host: 0 if hosts are alike, 1 if each fails always or never.
    alike = ((squares - n_hosts * mean ** 2) / one - noise) / (n_hosts - 1 - noise) if one > 0 and n_hosts - 1 - noise > 1e-9 else 0.0
    if alike <= 0:
        return hosts.withColumn("host_rate", F.lit(mean))
    strength = max(1 / alike - 1, 0.0)
    return hosts.withColumn("host_rate", (failed + mean * strength) / (n + strength))


def judge(measured: DataFrame, host: str, max_host_rate: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``host_rate`` and ``kept`` to measured documents.

    ``measured`` should be a stored table: it is read once for the hosts and
    once for the documents. A null host counts as one host. A document is
    kept if no rule fails and its host's rate is at most ``max_host_rate``.
    """
    hosts = host_rates(measured, host).select("host", "host_rate")
    joined = measured.join(hosts, measured[host].eqNullSafe(hosts["host"]), "left").drop("host")
    return joined.withColumns({"base_failed": base_failed(), "kept": ~rules_failed() & (F.col("host_rate") <= max_host_rate)})

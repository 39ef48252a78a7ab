"""The operators of the corpus pipeline against row-by-row statements of their rules."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from rowtide.llm import contamination, jobs, mixture, near_copies, quality, token_files
from rowtide.storage import write_table
from tests.llm.made_up import by_row, documents, sentence

SPACES = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def docs(spark):
    return write_table(spark, documents(spark), "made-up")


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(docs):
    got = quality.measure(docs, docs["text"])
    expected = sorted(((r["doc_id"], *measures(r["text"])) for r in docs.collect()), key=repr)
    assert by_row(got, ["doc_id", *quality.MEASURES]) == expected


def test_bad_host_loses_its_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "# " * 60
    rows = [(i, good if i % 50 or i < 100 else bad, "en", "fine", 0) for i in range(200)]
    rows += [(1000 + i, bad if i % 10 else good, "en", None, 0) for i in range(100)]
    measured = write_table(spark, quality.measure(df := documents(spark, rows), df["text"]), "measured")
    kept = {r["doc_id"] for r in quality.judge(measured, "source").filter("kept").collect()}
    assert kept == {i for i in range(200) if rows[i][1] == good}


@pytest.mark.parametrize("bad_host", [False, True])
def test_chance_failures_of_small_hosts(spark, bad_host):
    """400 hosts of three documents that all fail equally often lose no good document; a truly bad host does."""
    good, bad, rng = " ".join(f"word{i}" for i in range(80)), "# " * 60, random.Random(3)
    rows = [(i, bad if rng.random() < 0.3 else good, "en", f"h{i // 3}", 0) for i in range(1200)]
    if bad_host:
        rows += [(2000 + i, bad if i % 20 else good, "en", "worst", 0) for i in range(400)]
    measured = write_table(spark, quality.measure(df := documents(spark, rows), df["text"]), "measured")
    kept = {r["doc_id"] for r in quality.judge(measured, "source").filter("kept").collect()}
    assert kept == {r[0] for r in rows if r[1] == good and r[3] != "worst"}


def test_fingerprints_and_groups(spark, docs):
    def rule(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r["doc_id"], rule(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        least[g].append(doc_id)
    least = {g: min((x for x in ids if x is not None), default=None) for g, ids in least.items()}
    prints = write_table(spark, near_copies.with_fingerprints(docs.select("doc_id", "text")), "prints")
    got = by_row(near_copies.near_copy_groups(spark, prints), ["doc_id", "fingerprint", "component_id"])
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    assert got == sorted(((i, signed(p), least[g]) for g, (i, p) in zip(group, rows)), key=repr)


def test_masks_cover_every_difference_of_three_bits():
    masks = near_copies.covering_masks()
    for a in range(64):
        for b in range(a, 64):
            free = [m for m in masks if not m >> a & 1 and not m >> b & 1]
            assert all(any(not m >> c & 1 for m in free) for c in range(b, 64))
    assert min(m.bit_count() for m in masks) >= 28


def test_chain_and_dense_cluster_are_one_group(spark):
    chain = [0b111 << 3 * k for k in range(20)]
    chain = [int(np.bitwise_xor.reduce(chain[:k + 1])) for k in range(20)]
    dense = [(0x5A5A << 40) ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    prints = spark.createDataFrame([(i, x) for i, x in enumerate(chain + dense)], "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(spark, write_table(spark, prints, "p")).collect()}
    assert set(got.values()) == {0, len(chain)}


def hits(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), tuple(sorted(str(x) for x in found if x is not None))


def test_benchmark_hits(spark, docs):
    texts = [r["text"] for r in docs.collect()]
    long = next(t for t in texts if t and len(t.split()) > 100)
    items = [(1, " ".join(long.split()[20:45])), (2, " ".join(long.upper().split()[30:60])), (10, "w1 w2"), (3, None), (4, ""), (None, "word"),
             (5, " ".join(long.split()[:10]) + " other"), (6, "a-b, C"), (6, "two words"), (7, "straße"), (8, "never seen words in here"),
             (9, " ".join(texts[-4].split()[29000:29030]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.benchmark_hits(spark, docs.select("doc_id", "text"), benchmark)
    rows = sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got.collect()), key=repr)
    assert rows == sorted(((r["doc_id"], *hits(r["text"], items)) for r in docs.collect()), key=repr)
    assert sum(r[2] > 0 for r in rows) >= 5


def test_mixture_meets_its_targets(spark):
    import random
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 60) if i % 11 else 0, ["a", "b", "c", "Z", None][min(4, int(rng.expovariate(1)))]) for i in range(6000)]
    sizes = write_table(spark, spark.createDataFrame(rows, "doc_id long, size long, source string"), "sizes")
    totals = Counter()
    for _, size, source in rows:
        totals[source] += size
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    full = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        share = (sum(totals.values()) - sum(full.values())) / sum(left.values())
        above = {s: 3 * totals[s] for s in left if left[s] * share > 3 * totals[s]}
        if not above:
            break
        full |= above
    targets = full | {s: w * share for s, w in left.items()}
    mixed = mixture.mix(sizes, mixture.source_targets(sizes), ["doc_id"])
    taken = Counter()
    for r in mixed.collect():
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == totals[r["source"]]
        assert r["taken"] == r["size"] * len(r["due"]) <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in totals)
    order = [(r["source"], r["position"]) for r in mixture.training_order(mixed).collect()]
    assert [p for _, p in order] == sorted(p for _, p in order) and 0 <= order[0][1] and order[-1][1] <= 1
    # Sources of weight 3 are read later than those of weight 1.
    mean = lambda w: np.mean([p for s, p in order if weights[s] == w])
    assert mean(1) < 0.45 < 0.55 < mean(3)


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, []
    for r in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "")):
        ids = [*model.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = token_files.encode_corpus(spark, docs.select("doc_id", "text"), jobs.default_tokenizer(), ["doc_id"])
    assert by_row(got, ["start", "doc_id", "n_tokens", "ids_crc32"]) == sorted(((s, i, n, c) for i, s, n, c in expected), key=repr)


def test_integers_of_all_byte_lengths():
    ids = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 1], dtype=np.uint32)
    for n in range(len(ids) + 1):
        assert token_files.decode_ids(*token_files.encode_ids(ids[:n]), n).tolist() == ids[:n].tolist()


def test_empty_tables(spark):
    empty = write_table(spark, documents(spark, []), "empty")
    measured = write_table(spark, quality.measure(empty, empty["text"]), "measured")
    assert quality.judge(measured, "source").count() == 0
    prints = write_table(spark, near_copies.with_fingerprints(empty.select("doc_id", "text")), "prints")
    assert near_copies.near_copy_groups(spark, prints).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_hits(spark, empty.select("doc_id", "text"), items).count() == 0
    sizes = spark.createDataFrame([], "doc_id long, size long, source string")
    assert mixture.mix(sizes, mixture.source_targets(sizes), ["doc_id"]).count() == 0
    assert token_files.encode_corpus(spark, empty.select("doc_id", "text"), jobs.default_tokenizer(), ["doc_id"]).count() == 0


def test_words_are_encoded_like_whole_texts():
    tokenizer = jobs.default_tokenizer()
    ends = ("", ",", "!?", "'s x", "a.b", "\u0331", "\u00a0B")
    texts = [f"Word {chr(c)}{end} {chr(c)}on." for c in range(1, 0x600) for end in ends]
    texts += ["", " ", "\t two  words\n", "<|endoftext|> <|ENDOFTEXT|>", "I\u0307, \u212a, \u0958, \u4e2d\u6587\u3000x"]
    whole = Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)
    got = token_files.text_ids(pa.array([None, *texts]), tokenizer).to_pylist()
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in got] == [[2], *(e.ids + [2] for e in whole)]

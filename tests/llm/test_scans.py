"""Secrets, personal data, languages, n-gram scores and repeated passages against plain statements of their rules."""

import base64
import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import backoff_model, key_counts, language, personal_data, repeated_text, rows, secrets
from rowtide.storage import write_table
from tests.llm.made_up import by_row, documents, sentence, texts

# The credentials, addresses and numbers below are made up for these tests.
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef" * 2
FOUND = [f'x password = "hunter2hunter2" and {KEY}.', f"API_KEY:{HEX} token: short secret=é", f"é {HEX}0 g{HEX} AKIA123 Token='a1b2c3d4'"]
PERSONAL = [
    "mail a.b@c-d.org, x@y.z_w@v.u.t and no@dot or a@b@c.de", "ip 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 000001.2.3.4", "é card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 1",
    "call +49 (30) 123-4567 or +1 2 3 or +123456789012345678", "+" * 50 + "1" * 3000 + " " + "a" * 3000 + "@", "user (at) host (dot) org, 030 123 4567",
    "+4  9  3  0  1  2  3  4"]


@pytest.fixture(scope="module")
def docs(spark):
    more = [(2000 + i, t, "en", "s", 0) for i, t in enumerate(FOUND + PERSONAL)]
    many = [(3000 + i, f"mail u{i}@h{i}.org ip 10.0.{i}.1 and {i}.300.1.2 phone +49 30 1234{i:03d} or card 4111 1111 1111 {1000 + i}", "en", "s", 0) for i in range(200)]
    made = documents(spark).union(documents(spark, more + many))
    return write_table(spark, made.select("doc_id", "text"), "made-up")


def plain_secrets(text):
    text = text or ""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A | re.I) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return tuple(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_plain_secrets(docs):
    got = [(r["doc_id"], tuple(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["secrets"] if s["plain"])) for r in secrets.with_secrets(docs).collect()]
    assert sorted(got, key=repr) == sorted(((r["doc_id"], plain_secrets(r["text"])) for r in docs.collect()), key=repr)
    assert sum(len(s) for _, s in got) >= 7


@pytest.mark.parametrize("wrap", [
    lambda t: base64.b64encode(t.encode()).decode(), lambda t: base64.b64encode(gzip.compress(t.encode())).decode(),
    lambda t: "".join(f"%{b:02X}" for b in t.encode()), lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
    lambda t: quote(base64.b64encode(base64.b64encode(t.encode())).decode().replace("=", "") + "%"),
])
def test_encoded_secrets_map_to_their_place(wrap):
    hidden = wrap(f"my key is {KEY} ok")
    text = f"before é {hidden} after"
    found = [x for x in secrets.find(text) if x[1] == 1]
    assert len(found) == 1 and not found[0][3]
    assert 9 <= found[0][0] < found[0][2] <= 9 + len(hidden)


def test_repeated_encoded_secrets_are_all_found():
    inner = base64.b64encode(f"my key is {KEY} ok".encode()).decode()
    outer = base64.b64encode(f"see {inner} here".encode()).decode()
    text = f"{inner} and {inner} or {outer}, {outer}"
    places = [m.span() for m in re.finditer(r"[A-Za-z0-9+/]{16,}=*", text)]
    found = [x for x in secrets.find(text) if x[1] == 1]
    assert len(found) == len(places) == 4
    assert all(a <= x[0] < x[2] <= b for x, (a, b) in zip(found, places))


@pytest.mark.parametrize("text", [
    '"token": "' + "".join(f"\\u{ord(c):04x}" for c in "abcdefgh12") + '"', "pass\\u0077ord = hunter2hunter2", "pass\\\\u0077ord = hunter2hunter2",
    "pass%252577ord = hunter2hunter2"])
def test_escapes_beside_spaces(text):
    assert [x[1:] for x in secrets.find(f"é {text}")] == [(0, 2 + len(text.rstrip('"')), False)]


def test_escapes_late_in_a_long_run():
    rng = random.Random(4)
    packed = base64.b64encode(gzip.compress((" ".join(str(rng.random()) for _ in range(60)) + f" {KEY}").encode())).decode()
    late = packed[:400] + "".join(f"%{ord(c):02X}" for c in packed[400:])
    assert [x[1] for x in secrets.find(f"a {late} b") if not x[3]] == [1]


@pytest.mark.parametrize("data", [
    "contraseña: password=hunter2hunter2".encode(), "\ufeffñ \x1b[1m password=hunter2hunter2".encode(), "password=hunter2hunter2".encode("utf-16"),
    "ñ password=hunter2hunter2".encode("utf-16-be"), "ñ password=hunter2hunter2".encode("latin-1")])
def test_packed_text_of_any_characters(data):
    assert [x[1] for x in secrets.find(f"é {base64.b64encode(data).decode()}")] == [0]


def lines(data, size=76, end="\n"):
    packed = base64.b64encode(data).decode()
    return end.join(packed[i:i + size] for i in range(0, len(packed), size))


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    ", "\\n"])
def test_packed_lines_are_joined(end):
    rng = random.Random(6)
    filler = " ".join(str(rng.random()) for _ in range(60))
    for data in (f"{'.' * 50} {KEY} {filler}".encode(), gzip.compress(f"{filler} {KEY}".encode()), zlib.compress(f"{filler} {KEY}".encode())):
        assert [x[1] for x in secrets.find(f"data:\n{lines(data, end=end)}\nThe end.")] == [1]


@pytest.mark.parametrize("before", ["/a/", "file_", "ab-", "/v1/files/", "abcdefghijklmnopq\n"])
def test_packed_part_of_a_path(before):
    for data in (f"my key is {KEY} ok".encode(), gzip.compress(f"my key is {KEY} ok".encode())):
        assert [x[1] for x in secrets.find(before + lines(data, 1000))] == [1]


def test_large_unpacked_data():
    data = b". " * (33 << 20) + KEY.encode() + b" ." * 1000
    assert [x[1] for x in secrets.find(lines(gzip.compress(data)))] == [1]


ESCAPED = lambda b: "".join(f"%25{c:02X}" for c in b).encode()


@pytest.mark.parametrize("wraps", [
    [gzip.compress], [zlib.compress], [base64.b64encode, gzip.compress], [gzip.compress, gzip.compress], [gzip.compress, ESCAPED, gzip.compress],
    [lambda b: lines(b).encode(), gzip.compress], [lambda b: base64.b64encode(b).decode().encode("utf-16-le"), gzip.compress]])
@pytest.mark.parametrize("piece", [1 << 24, 5000])
def test_packed_data_across_pieces(monkeypatch, wraps, piece):
    """A made-up key at the end of compressed data that many pieces of other layers cut."""
    monkeypatch.setattr(secrets, "PIECE", piece)
    monkeypatch.setattr(secrets, "OVERLAP", 300)
    rng = random.Random(8)
    data = gzip.compress((" ".join(str(rng.random()) for _ in range(4000)) + f" {KEY} .").encode())
    for wrap in wraps:
        data = wrap(data)
    found = {x[1] for x in secrets.find(f"é {base64.b64encode(data).decode()} .") if not x[3]}
    # Noise that looks compressed shows at its end, which tiny pieces do not wait for.
    assert found == {1} if piece > 5000 else 1 in found


def test_unwrapping_ends():
    assert secrets.find("%2525252541" * 50 + "\\u005cu0041" + base64.b64encode(b"\xff" * 90).decode()) == []


def strict_personal(text):
    text, found = text or "", []
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, holds in [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]:
        found += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if holds(m)]
    return tuple(found)


def test_personal_data(spark, docs):
    found = personal_data.personal_data(spark, docs).collect()
    got = [(r["doc_id"], tuple(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["strict"])) for r in found]
    assert sorted(got, key=repr) == sorted(((r["doc_id"], strict_personal(r["text"])) for r in docs.collect()), key=repr)
    for r in found:
        strict = [s for s in r["spans"] if s["strict"]]
        assert not any(a["start"] < b["end"] and b["start"] < a["end"] for a in r["spans"] if not a["strict"] for b in strict)


def test_real_look_alikes_are_added(spark):
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("23456789") for _ in range(n))
    strict = [f"{sentence(rng, 9)} +1 ({number(3)}) {number(3)}-{number(4)} or u{i}.x@mail{i % 9}.example.org {sentence(rng, 5)}" for i in range(600)]
    other = [f"{sentence(rng, 9)} 20{rng.randrange(10, 30)}-0{rng.randrange(1, 10)}-1{i % 10} at 10.{number(2)}.{number(2)}.{number(2)} {number(16)}0001 {sentence(rng, 5)}" for i in range(600)]
    planted = [(f"({number(3)}) {number(3)}-{number(4)}", f"jane{i} (at) host{i % 7} (dot) org") for i in range(100)]
    hidden = [f"{sentence(rng, 9)} {phone} or {email} {sentence(rng, 5)}" for phone, email in planted]
    table = spark.createDataFrame(list(enumerate(hidden + strict + other)), "doc_id long, text string")
    added = {(r["doc_id"], s["kind"], s["start"], s["end"]) for r in personal_data.personal_data(spark, write_table(spark, table, "look-alikes")).collect()
             for s in r["spans"] if not s["strict"]}
    expected = {(i, kind, hidden[i].index(x), hidden[i].index(x) + len(x)) for i, pair in enumerate(planted) for kind, x in zip(("phone", "email"), pair)}
    assert len(added & expected) >= 0.95 * len(expected)
    assert len(added - expected) <= 0.01 * len(added)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": "th er on an re he in ed nd ha", "bb": "sch ein ung ich ver lich keit ge ber zu", "cc": "ou eau eux ment tion que é è ai oi"}
    word = lambda lang: "".join(rng.choice(parts[lang].split()) for _ in range(rng.randrange(1, 5)))
    made = [(i, " ".join(word(lang) for _ in range(rng.randrange(8, 200))), lang, "s", 0) for i, lang in enumerate(sorted(parts) * 80)]
    odd = [(1000, None, "aa", "s", 0), (1001, "12 34 !", "aa", "s", 0), (1002, "", None, "s", 0), (None, made[0][1], None, "s", 0), (1003, "漢字 漢字", "aa", "s", 0)]
    table = write_table(spark, documents(spark, made + odd), "languages")
    held = language.is_held_out(table["doc_id"])
    got = language.with_language(table.select("doc_id", "text", "lang", held.alias("held")), language.fit(table.filter(~held))).collect()
    tested = [r["lang"] == r["lang_pred"] for r in got if r["held"] and r["doc_id"] < 1000]
    assert len(tested) > 50 and sum(tested) >= 0.98 * len(tested)
    assert [r["lang_pred"] for r in got if r["doc_id"] in (1000, 1001, 1002)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_sample_without_ids(spark, monkeypatch):
    copies = spark.range(5000).selectExpr("cast(null as long) doc_id", "'the same text in every row' text", "'aa' lang")
    others = spark.range(5000).selectExpr("cast(null as long) doc_id", "concat('text number ', id) text", "'aa' lang")
    brought, collect = [], type(others).collect

    def count(df):
        rows = collect(df)
        brought.append(len(rows))
        return rows

    monkeypatch.setattr(type(others), "collect", count)
    model = language.fit(copies.union(others))
    assert model.languages == ["aa"] and 20 < max(brought) < 3 * language.SAMPLE_DOCS


def test_automaton_holds_exactly_the_substrings():
    rng = random.Random(2)
    text = [rng.randrange(3) for _ in range(60)]
    table = language.suffix_automaton(text, 4)
    inside = {tuple(text[i:j]) for i in range(61) for j in range(i + 1, 61)}
    for _ in range(500):
        state, word = 0, [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        for c in word:
            state = table[state, c] if state >= 0 else state
        assert (state >= 0) == (tuple(word) in inside)


@pytest.mark.parametrize("block_bytes", [1 << 24, 20_000])
def test_backoff_scores(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(rows, "BLOCK_BYTES", block_bytes)
    words = [(r["doc_id"], [w.decode() for w in (r["text"] or "").encode().lower().split()]) for r in docs.collect()]
    seen = Counter(tuple(t[i:i + n]) for _, t in words for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(len(t) for _, t in words)

    def chance(gram):
        if len(gram) == 1:
            return max(seen[gram] - 1, 1) / total
        return (seen[gram] - 1) / (seen[gram[:-1]] - 1) if seen[gram] > 1 else backoff_model.BACKOFF * chance(gram[1:])

    def score(text):
        return sum(math.log(chance(tuple(text[max(0, i - 2):i + 1]))) for i in range(len(text)))

    got = by_row(backoff_model.score_documents(spark, docs), ["doc_id", "n_words", "log_score"])
    expected = sorted(((i, len(t), score(t)) for i, t in words), key=repr)
    assert sorted((g[:2] for g in got), key=repr) == sorted((e[:2] for e in expected), key=repr)
    assert sum(g[2] for g in got) == pytest.approx(sum(e[2] for e in expected))
    known = {g[0]: g[2] for g in got if g[0] and g[0] >= 2000}
    assert all(known[i] == pytest.approx(s) for i, _, s in expected if i in known)


def test_counts_beyond_32_bits():
    asked = pa.table({"bucket": [0, 0], "block": [0, 1], "keys": [key_counts.pack(np.array([7], dtype=np.uint64))] * 2,
                      "counts": [key_counts.shrink(np.array([3_000_000_000], dtype="<u4"))] * 2})
    assert key_counts.read_totals(key_counts.answer_long_counts(asked).slice(0, 1), key_counts.LONG).tolist() == [6_000_000_000]


@pytest.mark.parametrize("keys", [[0], [5, 6, 300], [2**64 - 1], [0, 2**63, 2**64 - 1]])
def test_packed_keys(keys):
    assert key_counts.unpack(key_counts.pack(np.array(keys, dtype=np.uint64))).tolist() == keys


@pytest.mark.parametrize("block_bytes", [1 << 24, 20_000])
def test_repeated_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(rows, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (9, 12, 15, 60)]
    made = [t for t in texts() if not t or len(t) < 20_000] + [
        f"{sentence(rng, rng.randrange(9))} {rng.choice(shared)[rng.randrange(9):]}{sentence(rng, 5)} {rng.choice(shared)}" for _ in range(80)]
    made += ["ab" * 400, "ba" * 300 + "x", "a" * 49, "a" * 50, "a" * 51, "é" * 25, "é" * 26]
    table = [(i * 7 % 1009, t) for i, t in enumerate(made)] + [(5, made[0]), (5, made[0]), (None, made[3])]
    key = lambda i: math.inf if i is None else i
    first: dict[bytes, float] = {}
    for i, t in table:
        for p in range(len(b := (t or "").encode()) - 49):
            first[b[p:p + 50]] = min(key(i), first.get(b[p:p + 50], math.inf))
    expected = []
    for i, t in table:
        gone = bytearray(len(b := (t or "").encode()))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < key(i):
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((i, len(b), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    got = repeated_text.without_repeats(write_table(spark, spark.createDataFrame(table, "doc_id long, text string"), "repeats"))
    assert by_row(got, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]) == sorted(expected, key=repr)
    assert sum(e[2] > 0 for e in expected) > 50


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    rest = empty.select("doc_id", "text")
    assert secrets.with_secrets(rest).count() == 0
    assert personal_data.personal_data(spark, rest).count() == 0
    assert language.with_language(rest, language.fit(empty)).count() == 0
    assert backoff_model.score_documents(spark, rest).count() == 0
    assert repeated_text.without_repeats(rest).count() == 0

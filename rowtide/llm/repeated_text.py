"""Cutting passages that an earlier document has, by sorting suffixes.

A passage repeats if 50 bytes of it also stand in a document with a smaller
id. Of all suffixes only those at anchors travel: the place in each 50 bytes
whose 16 bytes have the smallest hash, which is the same wherever those 50
bytes stand. Anchors that occur once are dropped after counting. The rest are
range-partitioned by their leading bytes at sampled splitters, and each range
sorts its suffixes to bring equal ones together. Equal suffixes have equal
leading bytes, so none are parted by a boundary.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.key_counts import ANSWERED, ASKED, answer_counts, ask_counts, read_totals, runs
from rowtide.llm.rows import as_bytes, deal, scramble

MATCH = 50
GRAM = 16
#: Documents whose anchors set the splitters.
SPLITTER_SAMPLE = 2000
#: Bytes whose anchors are sought at a time; their arrays fit a processor's cache.
_SLICE = 1 << 16
_LAST = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as a number that sorts like them."""
    return np.ndarray(max(0, len(data) - 7), dtype=">u8", buffer=data, strides=(1,))


class Block:
    """The documents of a block, by id, with the anchors of all their 50-byte strings."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].combine_chunks()
        self.ids = ids
        self.docs = ids.fill_null(_LAST).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = as_bytes(table["text"].combine_chunks())
        self.ends = np.cumsum([len(t) for t in texts])
        self.data = np.frombuffer(b"".join(texts) + bytes(16), dtype=np.uint8)
        self._find_anchors()

    def _find_anchors(self) -> None:
        """``anchor``, and ``first`` and ``last``: the strings, by where they begin, that share it."""
        whole = np.ones(len(self.data), dtype=bool)
        for end in self.ends.tolist():
            whole[max(0, end - MATCH + 1):end] = False
        whole[self.ends[-1]:] = False
        words, spread, found = _words(self.data), MATCH - GRAM + 1, []
        for begin in range(0, int(self.ends[-1]), _SLICE):
            end = min(begin + _SLICE + spread - 1, len(words) - 8)
            low, high = words[begin:end].astype(np.uint64), words[begin + 8:end + 8].astype(np.uint64)
            # Hash above, place below: the smallest is the leftmost of the smallest hashes.
            least = scramble(low * np.uint64(0x9E3779B97F4A7C15) + high) & ~np.uint64((1 << 22) - 1) | np.arange(len(low), dtype=np.uint64)
            width = 1
            while width < spread:
                step = min(width, spread - width)
                least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
                width += step
            least = least[:_SLICE]
            starts = np.flatnonzero(whole[begin:begin + len(least)])
            if len(starts):
                # Only what strings share an anchor is kept of a slice.
                anchors = (least[starts] & np.uint64((1 << 22) - 1)).astype(np.int64)
                new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
                found.append(np.stack([anchors[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]]) + begin)
        anchor, first, last = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        # Strings at the border of two slices may share theirs.
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (first[1:] != last[:-1] + 1)]) if len(anchor) else np.zeros(0, dtype=bool)
        self.anchor, self.first = anchor[new], first[new]
        self.last = last[np.append(new[1:], True)] if len(anchor) else last

    def keys(self) -> np.ndarray:
        words = _words(self.data)
        return scramble(scramble(words[self.anchor].astype(np.uint64)) + words[self.anchor + 8].astype(np.uint64))

    def suffixes(self, totals: np.ndarray, splitters: np.ndarray) -> dict:
        """The suffixes at anchors that occur elsewhere too, each distinct text once.

        ``of`` tells which distinct suffix each of them (``place``, ``size``)
        equals, ``whole`` that a smaller document of the block has all of it.
        """
        keys = self.keys()
        distinct = np.sort(keys)
        distinct = distinct[runs(distinct)]
        shared = np.flatnonzero(totals[np.searchsorted(distinct, keys)] > 1)
        row = np.searchsorted(self.ends, self.first[shared], side="right")
        shared = shared[np.argsort(self.docs[row], kind="stable")]
        docs = self.docs[np.searchsorted(self.ends, self.first[shared], side="right")]
        place, size = self.first[shared], self.last[shared] - self.first[shared] + MATCH
        data, known = self.data.tobytes(), {}
        of = np.array([known.setdefault(data[a:a + n], len(known)) for a, n in zip(place.tolist(), size.tolist())], dtype=np.int64)
        first = np.zeros(len(known), dtype=np.int64)
        first[of[::-1]] = np.arange(len(of))[::-1]
        bucket = np.searchsorted(splitters, _words(self.data)[self.anchor[shared[first]]].astype(np.uint64), side="right")
        return {"place": place, "size": size, "of": of, "whole": docs > docs[first][of] if len(of) else np.zeros(0, dtype=bool),
                "texts": list(known), "docs": docs[first], "bucket": bucket}


def equal_strings(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose 50 bytes occur at least twice, equal ones together, and a number for each group.

    Multikey sort with eight bytes as one character: sort by the first, then
    only what is still tied by the next, until the strings end.
    """
    words, group = _words(data), np.zeros(len(places), dtype=np.int64)
    for offset in [*range(0, MATCH - 8, 8), MATCH - 8]:
        key = words[places + offset].astype(np.uint64)
        order = np.lexsort((key, group)) if offset else np.argsort(key)
        places, key, group = places[order], key[order], group[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])]) if len(key) else np.zeros(0, dtype=bool)
        group = np.cumsum(new)
        tied = np.bincount(group, minlength=1)[group] > 1
        places, group = places[tied], group[tied]
    return places, group


def judge_range(table: pa.Table) -> pa.Table:
    """For each suffix sent to a range, a bit for each of its 50-byte strings that a smaller document has."""
    sizes = [np.frombuffer(x, dtype="<u1").astype(np.int64) for x in table["sizes"].to_pylist()]
    size, docs = np.concatenate(sizes), np.frombuffer(b"".join(table["docs"].to_pylist()), dtype="<i8")
    data = b"".join(zlib.decompress(x) for x in table["texts"].to_pylist()) + bytes(8)
    begin = np.cumsum(size) - size
    least: dict[bytes, int] = {}
    texts = [data[a:a + n] for a, n in zip(begin.tolist(), size.tolist())]
    for i, text in enumerate(texts):
        if text not in least or docs[i] < docs[least[text]]:
            least[text] = i
    of = np.array([least[text] for text in texts], dtype=np.int64)
    bits = np.zeros(len(size), dtype=np.uint64)
    one = np.unique(of)
    count = size[one] - MATCH + 1
    owner = np.repeat(one, count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at, group = equal_strings(np.frombuffer(data, dtype=np.uint8), begin[owner] + place)
    if len(at):
        own = np.searchsorted(begin, at, side="right") - 1
        first = runs(group)
        smallest = np.repeat(np.minimum.reduceat(docs[own], first), np.diff(first, append=len(group)))
        late = docs[own] > smallest
        np.bitwise_or.at(bits, own[late], np.uint64(1) << (at - begin[own])[late].astype(np.uint64))
    bits = np.where(docs > docs[of], np.uint64(2**64 - 1), bits[of])
    parts = np.split(bits, np.cumsum([len(x) for x in sizes])[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "totals": pa.array([zlib.compress(x.astype("<u8").tobytes(), 1) for x in parts], pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document with ``doc_id`` (a number) and ``text`` after the cut.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of bytes
    cut), ``kept_sha256`` and ``kept``, the bytes left, which may split a
    character. Strings are compared as the input has them. A null text is
    empty; a null id counts as larger than all others.
    """
    dealt, blocks = deal(docs)
    bits = blocks.bit_length()
    n_docs = max(1, docs.count())
    sample = dealt.filter(F.pmod(F.xxhash64("text"), F.lit(n_docs)) < SPLITTER_SAMPLE)

    def leading(table: pa.Table) -> pa.Table:
        block = Block(table)
        return pa.table({"leading": pa.array(_words(block.data)[block.anchor].astype(np.uint64).view(np.int64), pa.int64())})

    # Every hundredth anchor or so of about two thousand documents: a few thousand numbers.
    first = sample.groupBy("block").applyInArrow(leading, "leading long").filter(F.pmod(F.xxhash64("leading"), F.lit(50)) == 0)
    found = np.sort(np.array([r[0] for r in first.collect()], dtype=np.int64).view(np.uint64))
    splitters = found[np.linspace(0, len(found) - 1, min(len(found), 4 * blocks)).astype(np.int64)] if len(found) else found

    def ask(table: pa.Table) -> pa.Table:
        return ask_counts(table["block"][0].as_py(), np.sort(Block(table).keys()), bits)

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Block(left).suffixes(read_totals(right), splitters)
        rows = [(int(b), np.flatnonzero(found["bucket"] == b)) for b in np.unique(found["bucket"])]
        return pa.table({
            "bucket": pa.array([b for b, _ in rows], pa.int64()), "block": pa.array([left["block"][0].as_py()] * len(rows), pa.int64()),
            "docs": pa.array([found["docs"][i].astype("<i8").tobytes() for _, i in rows], pa.binary()),
            "sizes": pa.array([bytes(len(found["texts"][k]) for k in i) for _, i in rows], pa.binary()),
            "texts": pa.array([zlib.compress(b"".join([found["texts"][k] for k in i]), 1) for _, i in rows], pa.binary())})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left)
        is_count = right["counts"].to_numpy()
        found = block.suffixes(read_totals(right.filter(pa.array(is_count))), splitters)
        judged = np.zeros(len(found["texts"]), dtype=np.uint64)
        answers = right.filter(pa.array(~is_count))
        for bucket, data in zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()):
            judged[found["bucket"] == bucket] = np.frombuffer(zlib.decompress(data), dtype="<u8")
        repeated = np.where(found["whole"], np.uint64(2**64 - 1), judged[found["of"]]) if len(judged) else judged
        strings = found["size"] - MATCH + 1
        wanted = (np.uint64(1) << strings.astype(np.uint64)) - np.uint64(1)
        whole = repeated & wanted == wanted
        begins, ends = [found["place"][whole]], [(found["place"] + found["size"])[whole]]
        part, bits = found["place"][~whole], (repeated & wanted)[~whole]
        for k in range(MATCH - GRAM + 1):
            at = part[(bits >> np.uint64(k) & np.uint64(1)).astype(bool)] + k
            begins.append(at)
            ends.append(at + MATCH)
        change = np.bincount(np.concatenate(begins), minlength=len(block.data) + 1) - np.bincount(np.concatenate(ends), minlength=len(block.data) + 1)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for begin, end in zip([0, *block.ends[:-1].tolist()], block.ends.tolist()):
            cut_here = gone[begin:end]
            kept = block.data[begin:end][~cut_here].tobytes()
            spans = int(np.count_nonzero(cut_here[1:] & ~cut_here[:-1])) + int(end > begin and cut_here[0])
            out.append((end - begin, end - begin - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out))
        return pa.table({"doc_id": block.ids, **{n: pa.array(c, t) for n, c, t in zip(
            ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))}})

    by_block = dealt.groupBy("block")
    counted = by_block.applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(answer_counts, ANSWERED)
    sent = by_block.cogroup(counted.groupBy("block")).applyInArrow(send, "bucket long, block long, docs binary, sizes binary, texts binary")
    judged = sent.groupBy("bucket").applyInArrow(judge_range, ANSWERED)
    answers = counted.withColumn("counts", F.lit(True)).union(judged.withColumn("counts", F.lit(False)))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

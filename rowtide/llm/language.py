"""Language of a text by cross-parsing.

A suffix automaton of some labelled text in each language accepts exactly the
strings that occur in it. A text is cut greedily into the longest phrases the
automaton accepts; the language that needs the fewest, weighted by what it
costs to point at a phrase, describes the text best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.rows import in_parts

#: Labelled documents read for each language, on average, and the characters of them that its automaton holds.
SAMPLE_DOCS = 60
SAMPLE_CHARS = 20_000
#: Texts are parsed in pieces of this many characters side by side; a phrase ends with its piece.
PIECE = 256
PART = 1 << 21


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, as a table [state, symbol].

    A missing transition holds ``-1 - s``, s being the state of the one-symbol
    phrase that starts anew. The last symbol is padding and keeps the state.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    anew = np.array([moves[0].get(c, 0) for c in range(size)], dtype=np.int32)
    table = np.tile(-1 - anew, (len(moves), 1))
    for state, found in enumerate(moves):
        table[state, list(found)] = list(found.values())
    table[:, size - 1] = np.arange(len(moves))
    return table


class Model:
    """Automata of all languages over one alphabet of lower-case letters, a gap and padding."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        letters = sorted({c for t in texts.values() for c in t.lower() if c.isalpha()})
        self.letters = np.array([ord(c) for c in letters], dtype=np.uint32)
        self.size = len(letters) + 3
        self.tables, self.costs = [], []
        for name in self.languages:
            symbols = self.symbols(texts[name])
            self.tables.append(suffix_automaton(symbols.tolist(), self.size).reshape(-1))
            self.costs.append(np.log2(len(symbols) + 2))

    def symbols(self, text: str) -> np.ndarray:
        """0 for what is no letter, 1 for unknown letters, then the alphabet."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
        table = self._lookup()
        return table[np.minimum(codes, len(table) - 1)]

    def _lookup(self) -> np.ndarray:
        if not hasattr(self, "_codes"):
            codes = np.array([int(chr(c).isalpha()) if not 0xD800 <= c < 0xE000 else 0 for c in range(1 << 16)] + [1], dtype=np.int32)
            codes[self.letters[self.letters < 1 << 16]] = np.flatnonzero(self.letters < 1 << 16) + 2
            self._codes = codes
        return self._codes

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs, by language."""
        codes = [self.symbols(t) for t in texts]
        pieces = [-(-len(c) // PIECE) for c in codes]
        grid = np.full((sum(pieces), PIECE), self.size - 1, dtype=np.int32)
        row = 0
        for c, n in zip(codes, pieces):
            grid[row:row + n].reshape(-1)[:len(c)] = c
            row += n
        columns = np.ascontiguousarray(grid.T)
        ends = np.cumsum(pieces)
        out = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(grid), dtype=np.int32), np.ones(len(grid), dtype=np.int64)
            for column in columns:
                state = table[state * self.size + column]
                anew = state >> 31
                count -= anew
                state ^= anew
            total = np.concatenate([[0], np.cumsum(count)])
            out[:, k] = total[ends] - total[ends - pieces]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text: how far the next best language is behind, from 0 to 1."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        if known:
            costs = self.phrases([texts[i] for i in known]) * self.costs
            best = costs.argmin(axis=1)
            ordered = np.sort(costs, axis=1)
            behind = 1 - ordered[:, 0] / ordered[:, 1] if len(self.languages) > 1 else np.ones(len(known))
            for i, b, s in zip(known, best.tolist(), behind.tolist()):
                names[i], scores[i] = self.languages[b], s
        return names, scores


def fit(labelled: DataFrame) -> Model:
    """Learn from about `SAMPLE_DOCS` different texts of each ``lang``, chosen by their hash.

    Each gives a stretch from anywhere in it, an equal part of its language's
    `SAMPLE_CHARS` characters; so the sample is as small as the number of
    languages, whatever the table holds, copies and missing ids included.
    """
    counts = {r["lang"]: r["n"] for r in labelled.filter("lang is not null").groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    texts: dict[str, str] = {}
    if any(counts.values()):
        share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCS / max(n, 1)))])
        first = F.pmod(F.xxhash64(F.lit("stretch"), "text"), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1
        part = F.substring("text", first.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
        rows: dict[str, list[str]] = {}
        chosen = labelled.filter("lang is not null and text is not null").filter(place < share[F.col("lang")])
        for r in chosen.select("lang", part).distinct().collect():
            rows.setdefault(r["lang"], []).append(r["text"])
        for lang, found in rows.items():
            found.sort(key=lambda text: (len(text), text))
            taken, left = [], SAMPLE_CHARS
            for i, text in enumerate(found):
                taken.append(text[:left // (len(found) - i)])
                left -= len(taken[-1])
            texts[lang] = " ".join(taken)
    return Model({lang: text for lang, text in texts.items() if any(map(str.isalpha, text))})


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``lang_pred`` and ``score``; ``und`` for a null text or one without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, text, PART):
            names, scores = shared.value.predict(part.column(text).to_pylist())
            others = [c for c in part.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*others, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.drop(text).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of their id; no model learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))

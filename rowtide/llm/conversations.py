"""Repairing conversations whose turns are lost, blank, repeated, cut short or under the wrong role.

A repaired conversation is empty, or may open with a system turn and then
alternates user and assistant, ending with the assistant. Of all edits that
lead there, the cheapest are found by iterative-deepening A*: a depth-first
search that tries edits in the order of their letters below a rising bound on
cost. What a failed state needs at least is remembered, so the first path that
is accepted is the cheapest, and the first in alphabetical order among equals.

Long conversations are searched in segments, in any task: the cheapest way
from each state before a segment to each state after it. One pass back over
the segments adds up what is left to pay, one pass forward follows the
cheapest ways. Neither holds more than one segment at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.numbering import number_rows
from rowtide.storage import write_table

#: Different turns in a segment.
SEGMENT = 24
#: What each edit costs: delete, insert, keep, rerole. A truncated turn that stays costs one more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
SPACE = " \t\n\x0b\x0c\r"
#: Roles, by initial, that may follow each other or open a conversation. A state of the search is the initial it has reached.
FITS = frozenset(["s", "u", "su", "ua", "au"])
STATES = ("", "s", "u", "a")
#: States in which a conversation may end.
DONE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: str, ends: tuple[str, ...], closing: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits from ``start`` to one of ``ends``; null if there are none.

    ``turns`` has a letter for each turn: its role's initial (``o`` for other
    roles), in upper case if it is truncated, or ``x`` if it must go. Only the
    ``closing`` segment of a conversation may insert turns after its last one.
    """
    size = len(turns)
    # At least to pay from each turn on: what is certain, and one for each pair of neighbours that do not fit, as an edit mends two at most.
    certain, following = [0] * (size + 1), [""] * (size + 1)
    for i in range(size - 1, -1, -1):
        turn = turns[i].lower()
        if turn == "x":
            certain[i], following[i] = certain[i + 1] + COSTS["D"], following[i + 1]
        else:
            unfit = turn + following[i + 1] not in FITS if following[i + 1] else turn not in ends
            certain[i], following[i] = certain[i + 1] + (turn != turns[i]) + unfit, turn
    known = {}

    def search(at: int, state: str, left: int) -> tuple[str | None, float]:
        """The letters of a path that costs ``left`` at most, or else what a path costs at least."""
        need = known.get((at, state))
        if need is None:
            need = certain[at] + (state + following[at] not in FITS if following[at] else state not in ends)
        if need > left:
            return None, need
        if at == size and state in ends:
            return "", 0
        edits = []
        wanted = "a" if state == "u" else "u"
        if at < size:
            edits.append(("D", COSTS["D"], at + 1, state))
        if at < size or closing:
            edits.append(("I", COSTS["I"], at, wanted))
        if at < size and turns[at] != "x":
            turn = turns[at].lower()
            more = int(turn != turns[at])
            if state + turn in FITS:
                edits.append(("K", COSTS["K"] + more, at + 1, turn))
            edits.append(("R", COSTS["R"] + more, at + 1, wanted))
        least = float("inf")
        for letter, cost, then, reached in edits:
            path, need = search(then, reached, left - cost)
            if path is not None:
                return letter + path, 0
            least = min(least, cost + need)
        known[at, state] = least
        return None, least

    bound, most = 0, COSTS["D"] * size + 2 * COSTS["I"]
    while bound <= most:
        path, need = search(0, start, bound)
        if path is not None:
            return bound, path
        bound = need
    return None


def _ways(turns: str, opening: bool, closing: bool) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a segment from each state to each other: start, end, cost and letters."""
    found = []
    for start in ("",) if opening else STATES:
        for end in (DONE,) if closing else [(s,) for s in STATES]:
            # No edit leads back to the opening, and only a kept system turn reaches its state.
            if closing or end[0] in ("u", "a") or end[0] == start or end == ("s",) and start == "" and "s" in turns.lower():
                edits = cheapest_edits(turns, start, end, closing)
                if edits:
                    found.append((start, "" if closing else end[0], *edits))
    return found


def _each_row(change: Callable[[dict], dict], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            yield pa.RecordBatch.from_pylist([change(row) for row in batch.slice(first, 1000).to_pylist()], schema)


_TURN = pa.struct([("index", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("digest", pa.string()), ("letter", pa.string()),
                   ("fault", pa.string()), ("copies", pa.int64())])
_WAY = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the ways through each segment."""
    def ways(row: dict) -> dict:
        letters = "".join("x" if t["fault"] in ("blank", "duplicate") else t["letter"].upper() if t["fault"] else t["letter"] for t in row["turns"])
        found = _ways(letters, row["segment"] == 0, row["closing"])
        return {**row, "ways": [dict(zip(("start", "end", "cost", "edits"), way)) for way in found]}

    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("closing", pa.bool_()), ("turns", pa.list_(_TURN)), ("ways", pa.list_(_WAY))])
    return _each_row(ways, schema, batches)


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From last to first segment, keep the cheapest way to the end of the conversation from each state."""
    to_pay: dict[str, int] = {}

    def choose(row: dict) -> dict:
        nonlocal to_pay
        if row["closing"]:
            to_pay = {"": 0}
        best = {}
        for way in row["ways"]:
            if way["end"] in to_pay:
                key = (way["cost"] + to_pay[way["end"]], way["edits"])
                if way["start"] not in best or key < best[way["start"]][0]:
                    best[way["start"]] = key, way
        to_pay = {start: key[0] for start, (key, _) in best.items()}
        return {**row, "ways": [way for _, way in best.values()]}

    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("closing", pa.bool_()), ("turns", pa.list_(_TURN)), ("ways", pa.list_(_WAY))])
    return _each_row(choose, schema, batches)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPAIRED = pa.struct([("role", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("digest", pa.string())])


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From first to last segment, follow the chosen ways, apply their edits and count faults."""
    state, last_turn, last_letter = "", None, None

    def follow(row: dict) -> dict:
        nonlocal state, last_turn, last_letter
        if row["segment"] == 0:
            state, last_turn, last_letter = "", None, None
        way = next(w for w in row["ways"] if w["start"] == state)
        counts = dict.fromkeys(_COUNTS, 0) | {"cost": way["cost"]}
        for t in row["turns"]:
            if t["turn"] is not None:
                counts["gaps"] += max(0, t["turn"] - last_turn - 1) if last_turn is not None else 0
                last_turn = t["turn"]
            again = t["copies"] - 1
            counts["illegal"] += again + (last_letter is not None and last_letter + t["letter"] not in ("su", "ua", "au"))
            last_letter = t["letter"]
            if t["fault"]:
                counts[t["fault"]] += 1
            counts["blank" if t["fault"] == "blank" else "duplicate"] += again
            counts["cost"] += again * COSTS["D"]
        turns, letters, repaired = iter(row["turns"]), [], []
        for letter in way["edits"]:
            letters.append(letter)
            if letter in "IR":
                state = "a" if state == "u" else "u"
            if letter == "I":
                repaired.append({"role": ROLES[state]})
                continue
            t = next(turns)
            letters.append("D" * (t["copies"] - 1))
            if letter == "K":
                state = t["letter"]
            if letter != "D":
                repaired.append({"role": t["role"] if letter == "K" else ROLES[state], "turn": t["turn"], "old_role": t["role"], "digest": t["digest"]})
        return {"conv_id": row["conv_id"], "segment": row["segment"], "audit": "".join(letters), "repaired": repaired, **counts}

    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()),
                        ("repaired", pa.list_(_REPAIRED))])
    return _each_row(follow, schema, batches)


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def plan_repairs(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation well formed, a row for each segment of it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns stand in the order of ``turn``, nulls first, then role
    and text (by its first 32 characters and its hash). A null role or text is
    empty, an empty role fits nowhere, and turns without ``conv_id`` form one conversation. A turn that is
    blank, or has the role and text of an earlier one, must go. Columns:
    ``conv_id``, ``segment``, counts of faults, ``cost``, ``audit`` (the
    letters of all edits in order) and ``repaired``, the turns that result
    (without a ``digest`` if inserted).
    """
    keyed = _keyed(turns)
    ending = F.rtrim(keyed["text"], F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    # Equal rows are counted before they are shuffled, so copies of one turn weigh no more than the turn itself.
    rows = keyed.select("conv_id", "turn", "role", F.left("text", F.lit(32)).alias("head"), "digest", (ending == "").alias("blank"),
                        (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    rows = write_table(spark, rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), "turns")
    rows = number_rows(spark, rows, ["conv_id"], ["turn", "role", "head", "digest"])
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(F.min("index").alias("_first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")))
    fault = F.when(F.col("blank"), "blank").when(F.col("index") > F.col("_first"), "duplicate").when(F.col("truncated"), "truncated")
    turn = F.struct("index", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("letter"), fault.alias("fault"), "copies")
    segments = rows.groupBy("conv_id", F.expr(f"index div {SEGMENT}").alias("segment"),
                            F.expr(f"index div {SEGMENT} = (total - 1) div {SEGMENT}").alias("closing")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    one = "index long, turn long, role string, digest string, letter string, fault string, copies long"
    found = f"conv_id long, segment long, closing boolean, turns array<struct<{one}>>, ways array<struct<start string, end string, cost long, edits string>>"
    ways = segments.mapInArrow(_search, found).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("segment")).mapInArrow(_backward, found)
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    plan = ways.sortWithinPartitions("conv_id", "segment").mapInArrow(
        _forward, f"conv_id long, segment long, {counts}, audit string, repaired array<struct<role string, turn long, old_role string, digest string>>")
    return write_table(spark, plan, "repairs")


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``segment`` and ``place``, which order the turns, ``role`` and ``text`` (empty if inserted)."""
    rows = plan.select("conv_id", "segment", F.posexplode("repaired").alias("place", "new")).select("conv_id", "segment", "place", "new.*")
    texts = _keyed(turns).groupBy(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "turn", "role", "digest")]).agg(F.any_value("text").alias("text"))
    same = (F.col("conv_id").eqNullSafe(F.col("_conv_id")) & F.col("turn").eqNullSafe(F.col("_turn")) & (F.col("old_role") == F.col("_role"))
            & (F.col("digest") == F.col("_digest")))
    return rows.join(texts, same, "left").select("conv_id", "segment", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the turns of each conversation as they pass."""
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv != current:
                if digest:
                    ids.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.record_batch({"_conv": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(hashes, pa.string())})
    if digest:
        yield pa.record_batch({"_conv": pa.array([current], pa.int64()), "repaired_sha256": [digest.hexdigest()]})


def repair_report(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and the hash of the repaired ``role:text`` lines.

    A hash reads its conversation in order, so one task passes over it, holding one batch at a time.
    """
    plan = plan_repairs(spark, turns)
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "audit"))), lambda s: s["audit"]), "")
    report = plan.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in _COUNTS], letters.alias("audit"))
    hashes = apply_repairs(turns, plan).repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place").mapInArrow(
        _hash_conversations, "_conv long, repaired_sha256 string")
    return report.join(hashes, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", *_COUNTS[:-1], "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

"""Conversation repair against a plain search over all edits of whole conversations."""

import hashlib
import random
from functools import lru_cache

import pytest

from rowtide.llm import conversations

ROLES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Faults and cheapest edits of one conversation: (turn, role, text) rows in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    fits = ("s", "u", "su", "ua", "au")

    @lru_cache(maxsize=None)
    def best(at, state, inserts):
        found = [(0, "", ())] if at == len(turns) and state in ("", "a") else []
        wanted = "a" if state == "u" else "u"

        def more(letter, cost, then, row):
            found.extend((cost + c, letter + edits, (row, *rows) if row else rows) for c, edits, rows in [then] if c is not None)
        if inserts < 3:
            more("I", 2, best(at, wanted, inserts + 1), (ROLES[wanted], ""))
        if at < len(turns):
            _, role, text = turns[at]
            more("D", 3, best(at + 1, state, 0), None)
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                if role and state + role[0] in fits:
                    more("K", extra, best(at + 1, role[:1], 0), (role, text))
                more("R", 2 + extra, best(at + 1, wanted, 0), (ROLES[wanted], text))
        return min(found, default=(None, "", ()))

    cost, edits, rows = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[1][:1] or "-") + (b[1][:1] or "-") not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rows).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def made_up_turns(rng, size):
    """Invented chat turns, some of them damaged."""
    turns, role = [], rng.choice(["system", "user"])
    for i in range(size):
        text = rng.choice(["", " \t"] + [f"text {rng.randrange(40)}{end}" for end in ("", ".", "?", "! \n") for _ in range(3)])
        turns.append((rng.choice([i, i, i, i, i + 1, None]), rng.choice([role] * 5 + ["system", "user", "tool", "", "assistant"]), text))
        role = "assistant" if role == "user" else "user"
    return turns


def ordered(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("segment", [3, 24])
def test_repair(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    made = {c: made_up_turns(rng, rng.choice([1, 2, 3, 5, 8, 8, 30])) for c in range(120)}
    made[500] = [(i, "system", "be kind.") for i in range(40)] + [(40, "user", "hello?")] * 30
    made[501] = [(None, "user", "")] * 3
    made[None] = [(0, "user", "who?"), (1, "user", "who are you?")]
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(spark, df).collect()}
    assert got == {c: plain_repair(ordered(turns)) for c, turns in made.items()}


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, 0, None, "a."), (1, 1, "assistant", None), (1, 2, "assistant", "b.")], schema)
    assert [r["audit"] for r in conversations.repair_report(spark, df).collect()] == ["RDK"]
    assert conversations.repair_report(spark, df.filter("false")).count() == 0


def test_impossible_ends():
    assert conversations.cheapest_edits("uu", "u", ("",), False) is None
    assert conversations.cheapest_edits("", "u", ("a",), False) is None
    assert conversations.cheapest_edits("", "u", ("a",), True) == (2, "I")

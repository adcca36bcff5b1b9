"""Conversation repair against a plain search over edits, on small made-up turns."""

import hashlib
import random
from functools import lru_cache

import pytest

from clicklake.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, start int, letters string"  # the last two clash with inner names
BLANKS = " \t\n\x0b\x0c\r"


def plain_repair(turns):
    """The same report for one conversation, by comparing every way to edit it."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.rstrip(BLANKS)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    full = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        new = after[state].get("a") or "u"
        if inserted < 3:
            cost, audit, rest = best(i, new, inserted + 1)
            ways.append((cost + 3, "I" + audit, (full[new] + ":", *rest)))
        if i < len(turns):
            cost, audit, rest = best(i + 1, state, 0)
            ways.append((cost + 4, "D" + audit, rest))
            if faults[i] in ("", "truncated"):
                extra, (_, role, text) = 3 * (faults[i] == "truncated"), turns[i]
                if role[:1] in after[state]:
                    cost, audit, rest = best(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, (f"{role}:{text}", *rest)))
                cost, audit, rest = best(i + 1, new, 0)
                ways.append((cost + extra + 3, "R" + audit, (f"{full[new]}:{text}", *rest)))
        return min(ways, default=(10**9, "", ()))

    for i in range(len(turns), 0, -1):  # from the end, so that no call goes deep
        for state in after:
            best(i, state, 0)
    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: every mix of roles and faults, null values, odd roles, repeated rows and one long conversation."""
    rng = random.Random(3)
    texts = ["Hello.", "Why? ", "no end", "", " \n", None, "Well!\t", "été.", "x" * 70 + ".", "x" * 70 + "!"]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "tool"]
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.randrange(1, 9)):
            turn = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2])
            rows += [(conv, turn, rng.choice(roles), rng.choice(texts))] * rng.choice([1, 1, 1, 2])
    rows += [(900, t, ["user", "assistant"][t % 2 ^ (t % 17 == 0)], f"Turn {t}{'.' * (t % 5)}") for t in range(300)]
    return rows


@pytest.mark.parametrize("piece_bits", [16, 2])
def test_repair_matches_plain_search(spark, turns, piece_bits):
    """Also with pieces of four turns, so that most conversations are cut."""
    df = spark.createDataFrame([(*r, 1, "x") for r in turns], SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repair_report(df, piece_bits=piece_bits).collect()}
    want = {}
    for conv, *rest in turns:
        want.setdefault(conv, []).append(rest)
    assert got == {conv: plain_repair(rows) for conv, rows in want.items()}


def test_repaired_turns_and_conversations_without_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Again."), (2, 0, "assistant", "")]  # made-up turns
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    repaired, report = repair_conversations(df)
    found = [(r["conv_id"], r["turn"], r["role"], r["text"]) for r in repaired.orderBy("conv_id", "place").collect()]
    assert found == [(1, 0, "user", "Hi."), (1, 3, "assistant", "Again.")]
    assert {r["conv_id"]: (r["gaps"], r["cost"], r["audit"]) for r in report.collect()} == {1: (2, 3, "KR"), 2: (0, 4, "D")}
    named = spark.createDataFrame([(1,), (2,), (7,), (7,)], "conv_id long")
    last = {r["conv_id"]: tuple(r) for r in repair_report(df, named).collect()}
    assert last[7] == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) and len(last) == 3


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

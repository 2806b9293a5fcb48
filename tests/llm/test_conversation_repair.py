"""Conversation repair against trying all edits in turn, on turns made up here."""

import hashlib
import heapq
import random
import re

import pytest

from trendlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, seq int, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """The cheapest and then ASCII-least edits of (role, text, must go, short) rows, by a search over whole repairs."""
    todo, seen = [(0, "", 0, ())], set()
    while todo:
        cost, audit, n, out = heapq.heappop(todo)
        initials = "".join((r or " ")[0] for r, _ in out)
        if n == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, out
        if (n, initials[-1:], bool(out)) in seen or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        seen.add((n, initials[-1:], bool(out)))
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 3, audit + "I", n, (*out, (role, ""))))
        if n < len(rows):
            role, text, gone, short = rows[n]
            heapq.heappush(todo, (cost + 4, audit + "D", n + 1, out))
            if not gone:
                heapq.heappush(todo, (cost + 3 * short, audit + "K", n + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 3 + 3 * short, audit + "R", n + 1, (*out, (new, text))))


def expected(turns):
    rows, seen, counts = [], set(), [0, 0, 0]
    turns = sorted(((-1 if t is None else t, r or "", x or "") for t, r, x in turns))
    for _, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        rows.append((role, text, fault in (0, 1), fault == 2))
    cost, audit, out = cheapest(rows)
    known = {t for t, _, _ in turns if t >= 0}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system"] * 2 + ["tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and so", "\n", "", None, "Fine. \t", "é 日本.", "x" * 70 + "a.", "x" * 70 + "b."] + [f"Line {n}." for n in range(20)]
    made = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(150)}
    made[900] = [(n, "user", "Again.") for n in range(3)] * 30      # copies of a few rows
    made[901] = [(n, ["user", "assistant"][n % 2], f"Turn {n}" + "." * (n % 7 > 0)) for n in range(60)]
    made[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    return made


@pytest.mark.parametrize("block_bits", [cr.BLOCK_BITS, 2])
def test_repair_equals_trying_all_edits(spark, conversations, monkeypatch, block_bits):
    monkeypatch.setattr(cr, "BLOCK_BITS", block_bits)    # blocks of four rows split most conversations
    rows = [(c, t, r, x, 1, "a") for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repair = cr.Repair(turns)
    ids = spark.createDataFrame([(0,), (5000,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.report(ids).collect()}
    want = {c: expected(t) for c, t in conversations.items()}
    want[5000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {c: (got[c], w) for c, w in want.items() if got[c] != w} == {} and len(got) == len(want)
    left = {}
    for r in repair.turns().orderBy("conv_id", "seq", "nth").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(left.get(c, [])).encode()).hexdigest() == w[-1] for c, w in want.items())


def test_empty_table(spark):
    repair = cr.Repair(spark.createDataFrame([], SCHEMA))
    assert repair.turns().count() == repair.report().count() == 0

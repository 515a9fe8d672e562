"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from copurchase.llm import conversations
from copurchase.llm.conversations import repair_conversations, summarize_repairs

TURNS = "conv_id bigint, turn bigint, role string, text string, edit string, place int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def ordered(turns):
    mark = lambda role, text: hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
    filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    return sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, mark(*t[1:])))


def cheapest(turns):
    """Faults, and the least cost, edits and remaining turns by a shortest-path search."""
    faults, seen = [], set()
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    open_, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, left = heapq.heappop(open_)
        if (at, last) in closed:
            continue
        closed.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, left
        roles = [r for r in ("user", "assistant") if r[0] in NEXT[last]]
        steps = [(2, "I", at, r, "") for r in roles]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                steps += [(2 + cut, "R", at + 1, r, text) for r in roles]
                steps += [(cut, "K", at + 1, role, text)] if role[:1] and role[0] in NEXT[last] else []
        for more, edit, then, role, text in steps:
            state = (last, left) if role is None else (role[0], (*left, f"{role}:{text}"))
            heapq.heappush(open_, (cost + more, audit + edit, then, *state))


def conversation(draw, length):
    texts = ["Yes.", "No!", "cut off", "", None, " \n", "Why? ", "é.", "."]
    turns = [(draw.choice([k, k, k, None, k + 2]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
              draw.choice(texts) if draw.random() < 0.4 else f"Line {draw.random()}.") for k in range(length)]
    return turns + turns[:length // 4]


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repairs_are_the_cheapest(spark, batch):
    draw = random.Random(batch)
    talks = {k: conversation(draw, draw.randrange(1, 12)) for k in range(150)} | {None: conversation(draw, 9), 900: conversation(draw, 600)}
    rows = [(k, *turn, "clash", 0) for k, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        repaired = repair_conversations(spark.createDataFrame(rows, TURNS))
        summaries = {r.conv_id: r for r in summarize_repairs(repaired).collect()}
        edits = repaired.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(summaries) == len(talks)
    for conv_id, turns in talks.items():
        turns = ordered(turns)
        faults, cost, audit, left = cheapest(turns)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [t[1][:1] or " " for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        got = summaries[conv_id]
        assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal, got.cost, got.audit) == (
            gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit)
        own = sorted((r for r in edits if r.conv_id == conv_id), key=lambda r: r.place)
        assert "".join(r.edit for r in own) == audit
        assert tuple(f"{r.role}:{r.text}" for r in own if r.edit != "D") == left
        assert got.transcript_sha256 == hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_long_plans_leave_memory(monkeypatch):
    monkeypatch.setattr(conversations, "PLAN_BYTES", 8)
    plan = conversations.Plan()
    part = {"number": list(range(99, -1, -1)), "initial": ["a", "u"] * 50, "blank": [False] * 100, "again": [False] * 100, "cut": [False] * 100}
    for at in range(0, 100, 10):
        plan.read({name: values[at:at + 10] for name, values in part.items()})
    assert plan.steps._rolled
    plan.finish()
    texts = {"number": list(range(100)), "role": ["user", "assistant"] * 50, "text": ["Hello."] * 100}
    assert "".join(edit[0] for edit in plan.edit(texts)) == "K" * 100 and plan.report == dict.fromkeys(conversations.REPORT, 0)


def test_an_empty_table_gives_no_rows(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0

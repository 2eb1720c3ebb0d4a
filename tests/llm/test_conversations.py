"""Conversation repair against a plain search over all repairs."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import defaultdict

import pytest

from cohortcraft.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """Summary and repaired messages of one conversation's (turn, role, text), by trying all edits."""
    said = lambda r: hashlib.sha256(json.dumps({"role": r[1], "text": r[2]}, separators=(",", ":")).encode()).digest()
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], said(r)))
    seen, faults = set(), []
    for _, role, text in rows:
        fault = "blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen else \
            "truncated" if text.rstrip(" \t\n\r\x0b\x0c")[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    # Cheapest (cost, audit, messages) for each written role sequence's end, over messages and inserts.
    best = {"": (0, "", ())}

    def inserts(ways):
        todo = list(ways)
        while todo:
            last = todo.pop()
            role = "assistant" if last == "u" else "user"
            cost, audit, out = ways[last]
            new = (cost + 3, audit + "I", (*out, (role, "")))
            if new < ways.get(role[0], (1e9,)):
                ways[role[0]] = new
                todo.append(role[0])
        return ways

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in inserts(dict(best)).items():
            ways = [(last, cost + 4, audit + "D", out)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                new = "assistant" if last == "u" else "user"
                ways.append((new[0], cost + 3 + more, audit + "R", (*out, (new, text))))
                if (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    ways.append((role[0], cost + more, audit + "K", (*out, (role, text))))
            for end, *way in ways:
                after[end] = min(tuple(way), after.get(end, (1e9,)))
        best = after
    cost, audit, out = min(way for last, way in inserts(best).items() if last in ("", "a"))
    initials = "".join(role[:1] or "-" for _, role, _ in rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), out


def made_up(rng, conv_id, n):
    """A made-up conversation with blank, repeated and cut-off texts, odd roles, gaps and repeated turns."""
    texts = ["fine.", "also fine!", "cut off", "really? ", "", " \n", *[f"number {i}." for i in range(20)]]
    roles = ["user", "assistant"] * 5 + ["system", "tool", ""]
    return [(conv_id, rng.choice([None, *range(2 * n)]), rng.choice(roles), rng.choice(texts), "x") for _ in range(n)]


@pytest.mark.parametrize("segment", [256, 1, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_MESSAGES", segment)
    rng = random.Random(segment)
    rows = [row for i in range(300) for row in made_up(rng, i or None, rng.randint(1, 9))]
    rows += made_up(rng, 1000, 700) + [(1001, 5, "user", "again.", "x")] * 500
    by_id = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_id[conv_id].append((turn, role, text))
    want = {conv_id: plain_repair(found) for conv_id, found in by_id.items()}
    repaired = conversations.RepairedConversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string"))
    got = {r.conv_id: r for r in repaired.summaries(hashlib.sha256).collect()}
    assert got.keys() == want.keys()
    messages = defaultdict(list)
    for r in sorted(repaired.messages().collect(), key=lambda r: r.position):
        messages[r.conv_id].append((r.role, r.text))
    for conv_id, (summary, out) in want.items():
        assert tuple(got[conv_id])[1:-1] == summary, by_id[conv_id]
        assert tuple(messages[conv_id]) == out
        assert SOUND.fullmatch("".join(role[0] for role, _ in out))
        assert got[conv_id].digest == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_null_texts_are_blank_and_no_messages_give_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = conversations.RepairedConversations(spark.createDataFrame([(1, None, None, None)], schema))
    assert [tuple(r) for r in one.summaries().collect()] == [(1, 0, 1, 0, 0, 0, 4, "D")] and one.messages().count() == 0
    assert conversations.RepairedConversations(spark.createDataFrame([], schema)).summaries().count() == 0

"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

from trendmill.llm.conversation_repair import cheapest_edits, diagnose, repair, transcript_digests

ROWS = "conv_id long, turn long, role string, text string"


def best_by_search(shape: str) -> tuple[int, str]:
    """Cheapest edits by trying every edit of every row, from the left.

    ``ready`` says what may follow: 0 at the start, 1 after a system turn, 2 after a user, 3 after an assistant.
    """
    moves = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    @lru_cache(None)
    def rest(at: int, ready: int, inserted: int):
        found = [(0, "")] if at == len(shape) and ready in (0, 3) else []
        steps = []
        if inserted < 3:
            steps += [(2, "I", at, moves[ready].get(r), inserted + 1) for r in "ua"]
        if at < len(shape):
            steps.append((3, "D", at + 1, ready, 0))
            mark = shape[at]
            if mark != "-":
                steps += [(2 + mark.isupper(), "R", at + 1, moves[ready].get(r), 0) for r in "ua"]
                steps.append((int(mark.isupper()), "K", at + 1, moves[ready].get(mark.lower()), 0))
        for cost, edit, then, state, count in steps:
            if state is not None and (tail := rest(then, state, count)):
                found.append((cost + tail[0], edit + tail[1]))
        return min(found, default=None)

    return rest(0, 0, 0)


def test_parser_finds_the_cheapest_edits():
    draw = random.Random(31)
    shapes = ["", "-", "s", "u", "a", "ua", "sua", "S", "xx", "ss", "suauas"] + ["".join(draw.choices("suaUAx-", k=draw.randrange(1, 12))) for _ in range(400)]
    assert [cheapest_edits(s) for s in shapes] == [best_by_search(s) for s in shapes]


def test_long_conversations_are_cut_into_spans():
    draw = random.Random(32)
    for size in (33, 64, 150):
        shape = "".join(draw.choices("sua-UA", [1, 8, 8, 1, 1, 1], k=size))
        assert cheapest_edits(shape) == best_by_search(shape)


def expected_report(rows):
    """All that the operator says about one conversation, from its rows in order."""
    seen, shape, counts = set(), "", dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    roles = [role for _, role, _ in rows]
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        shape += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = best_by_search(shape)
    source, left, speaks = iter(rows), [], 0
    for edit in audit:
        _, role, text = next(source) if edit != "I" else (None, None, "")
        if edit != "D":
            role = role if edit == "K" else ("user", "assistant")[speaks % 2]
            speaks += role[0] != "s"
            left.append((role, text))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit), left


def test_repair_matches_the_rules_row_by_row(spark):
    draw = random.Random(33)
    # Invented turns; no two of a conversation share a turn number unless they are equal.
    said = ["Yes.", "No", "Why?", "", " \n", "One moment!  ", "Ünd\n.", "then…", "a" * 70_000 + "."]
    conversations = {}
    for conv_id in range(120):
        rows, turn = [], None if draw.random() < 0.1 else draw.randrange(3)
        for _ in range(draw.randrange(1, 9)):
            row = (turn, draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""]), draw.choice([*said, None]))
            rows += [row] * draw.choice([1, 1, 1, 2])
            turn = (turn if turn is not None else -1) + draw.choice([1, 1, 1, 3])
        conversations[conv_id] = rows
    table = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    draw.shuffle(table)
    docs = spark.createDataFrame(table, ROWS).selectExpr("*", "'x' as mark", "'y' as digest", "1 as position")
    repaired, faults = repair(docs)
    lines, digests = {}, {r.conv_id: r.digest for r in transcript_digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    assert found == {r.conv_id: tuple(r)[1:] for r in diagnose(docs).collect()}
    for conv_id, rows in conversations.items():
        report, left = expected_report([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows])
        assert (found[conv_id], lines.get(conv_id, [])) == (report, left)
        assert digests.get(conv_id) == (sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None)


def test_empty_table(spark):
    repaired, faults = repair(spark.createDataFrame([], ROWS))
    assert repaired.count() == faults.count() == 0

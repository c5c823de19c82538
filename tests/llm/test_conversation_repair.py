"""Repairs against a search through all edits, in one chunk and in many.

All turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import heapq
import random

from tripflow.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    with_missing_conversations,
)

BLANKS = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple[str, str, int]]) -> tuple[int, str, str]:
    """Cost, edits and result of the best repair; fault 0, 1 (cut short) or 2 (to delete)."""
    waiting, closed = [(0, "", 0, "", "")], set()
    while True:
        cost, edits, at, last, text = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, text
        if (at, last) in closed:
            continue
        closed.add((at, last))
        wanted = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[wanted]
        heapq.heappush(waiting, (cost + 3, edits + "I", at, wanted, f"{text}{name}:\n"))
        if at < len(turns):
            role, words, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last, text))
            if fault < 2:
                if role[:1] == wanted or (role[:1] == "s" and not last):
                    heapq.heappush(waiting, (cost + 3 * fault, edits + "K", at + 1, role[:1], f"{text}{role}:{words}\n"))
                heapq.heappush(waiting, (cost + 3 * fault + 3, edits + "R", at + 1, wanted, f"{text}{name}:{words}\n"))


def expected(rows: list[tuple], in_order: bool = False) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *([] if in_order else [r[1].encode(), r[2].encode()])))
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        words = text.strip(BLANKS)
        fault = 1 if not words else 2 if (role, text) in seen else 3 if words[-1] not in ".!?" else 0
        seen.add((role, text))
        if fault:
            counts[fault - 1] += 1
        turns.append((role, text, {0: 0, 3: 1}.get(fault, 2)))
    numbers = [turn for turn, *_ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for role, *_ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, text = cheapest(turns)
    return gaps, *counts, illegal, cost, edits, hashlib.sha256(text[:-1].encode()).hexdigest()


def conversations(rng: random.Random) -> list[tuple]:
    texts = ["Hello.", "What now?", "no end", "", " \n", None, "Yes!", *(f"Line {i}." for i in range(30))]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            rows.append((conv, rng.choice([turn, turn, turn, None, turn + 2]), role, rng.choice(texts)))
    return rows


def test_repairs_equal_a_search_through_all_edits(spark):
    rows = conversations(random.Random(3))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    for chunk_turns in (4096, 3):
        report = repair_report(repair_conversations(table, chunk_turns=chunk_turns)).collect()
        assert {r.conv_id: tuple(r)[1:] for r in report} == want, chunk_turns
        assert len(report) == len(want)


def test_a_long_conversation_is_spread_out_and_repaired_whole(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(9000)]
    rows[4000] = (1, 4000, "assistant", "Turn 4000.")
    rows[8999] = (1, 8999, "assistant", "Turn 17.")
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)
    parts = repair_conversations(table, chunk_turns=500)
    assert parts.count() >= 18
    row = repair_report(parts).first()
    # The repeated last turn goes, and an empty one takes its place.
    assert row.audit == "K" * 4000 + "R" + "K" * 4998 + "DI"
    assert (row.gaps, row.duplicate, row.illegal, row.cost) == (0, 1, 2, 10)


def test_emptied_conversations_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (2, 0, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    report = repair_report(repair_conversations(table.where("conv_id = 1")))
    rows = {r.conv_id: r for r in with_missing_conversations(report, table).collect()}
    assert (rows[1].audit, rows[1].cost) == ("KI", 3)
    assert (rows[2].audit, rows[2].cost, rows[2].repaired_sha256) == ("", 0, hashlib.sha256().hexdigest())
    assert repair_report(repair_conversations(table.where("false"))).count() == 0

"""Conversation repair against trying out every edit."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests


def brute_edits(letters: str) -> tuple[int, str]:
    """The least (cost, initials) over all edits with at most three inserted turns in a row."""
    best: list[tuple[int, str]] = [(10**9, "")]

    def go(i: int, last: str, cost: int, edits: str, inserted: int) -> None:
        if cost > best[0][0]:
            return
        follows = "a" if last == "u" else "u"
        if i == len(letters) and last in ("", "a"):
            best[0] = min(best[0], (cost, edits))
        if inserted < 3:
            go(i, follows, cost + 2, edits + "I", inserted + 1)
        if i < len(letters):
            go(i + 1, last, cost + 3, edits + "D", 0)
            role, cut = letters[i].lower(), letters[i].isupper()
            if role != "-":
                go(i + 1, follows, cost + 2 + cut, edits + "R", 0)
                if role == follows or (role == "s" and last == ""):
                    go(i + 1, role, cost + cut, edits + "K", 0)

    go(0, "", 0, "", 0)
    return best[0]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(1)
    for _ in range(2000):
        letters = "".join(draw.choices("suaxSUAX-", k=draw.randint(0, 5)))
        assert cheapest_edits(letters) == brute_edits(letters), letters
    cost, edits = cheapest_edits("ua" * 3000)
    assert cost == 0 and edits == "K" * 6000


def brute_row(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """Every column of a repaired conversation, in plain Python."""
    rows = sorted((t is not None, t or 0, role or "", text or "") for t, role, text in turns)
    letters, faults, seen = "", [], set()
    for _, _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        known = role[:1] if role[:1] and role[0] in "sua" else "x"
        letters += "-" if fault in ("blank", "duplicate") else known.upper() if fault else known
    cost, edits = brute_edits(letters)
    lines, last, left = [], "", iter(rows)
    for edit in edits:
        row = next(left) if edit != "I" else None
        if edit == "D":
            continue
        role = row[2] if edit == "K" else "assistant" if last == "u" else "user"
        lines.append(f"{role}:{row[3] if row else ''}")
        last = role[0]
    numbers = [r[1] for r in rows if r[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_whole_conversations_match_brute_force(spark):
    draw = random.Random(2)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "and then", "", " \n", " ", "Why? \t", "é.", None]  # made up for the test
    talks = {i: [(draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for i in range(200)}
    rows = [(i, *turn, "other") for i, turns in talks.items() for turn in turns]
    # The further column has the name of a result.
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in [*talks, *talks, 999]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_digests(repair_conversations(turns, ids)).collect()}
    assert found.pop(999) == brute_row([]) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: brute_row(t) for i, t in talks.items()}


def test_null_ids_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi.")], "conv_id long, turn int, role string, text string")
    row = repair_conversations(turns).first()
    assert row.conv_id is None and (row.cost, row.audit) == (0, "KK") and [t.role for t in row.repaired] == ["user", "assistant"]
    assert repair_conversations(turns.limit(0)).count() == 0

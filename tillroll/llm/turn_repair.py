"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and
an assistant's turn.  Each turn may be kept, given to another role or deleted,
and empty turns may be inserted; the cheapest such edits are made.  Of equally
cheap ones those win whose initials (D, I, K and R for delete, insert, keep and
rerole) come first in the alphabet, so the result is always the same.

Cost and initials are one integer.  The high digits hold the cost.  The low
digits, as many as there can be edits, hold the initials from the left, and
zeros follow the last one.  Putting an edit before others adds its cost, shifts
their initials and adds its own in front, which keeps the order of any two
numbers.  So the least integer per role at each turn, worked out from the last
turn to the first, decides everything.

Spark sorts each conversation into a row and finds the faults.  Python sees one
letter per turn and returns the edits; the texts stay where they are.  A
conversation must fit in a row, as its result does.

* A turn's fault is the first that holds: ``blank`` (no character but white
  space), ``duplicate`` (an earlier turn has its role and text), ``truncated``
  (the last character that isn't white space is none of ``.!?``).
* Blank and duplicate turns are always deleted; a truncated one that stays costs 1.
* A null role or text counts as an empty one.
* Null turn numbers come first.  Turns with equal numbers go by role, then text.
* A null conversation id is a conversation of its own.
* An empty table gives an empty result.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of a truncated turn that stays.
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: The initials in their order, as digits; zero stands after the last edit.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_INITIALS = {digit: initial for initial, digit in DIGITS.items()}
_DIGIT_BITS = 3

#: The role before a turn: none, system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

#: A turn that must go, as Python sees it.
MUST_GO = "-"

REPAIR = "cost bigint, audit string, turns array<struct<turn:int,role:string>>"

_BLANK = r"^[\x20\x09-\x0D]*\z"
_COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost and the edits' initials, the first in the alphabet among equally cheap ones.

    Each letter is a turn: its role's initial (s, u, a or anything else), in
    upper case if the text is truncated, or ``-`` if the turn must go.

    >>> cheapest_edits("uU")
    (3, 'KR')
    >>> cheapest_edits("-a")
    (5, 'DIK')
    """
    places = _DIGIT_BITS * (3 * len(letters) + 2)  # at most two inserted turns beside each one
    first, audit = places - _DIGIT_BITS, (1 << places) - 1

    def before(initial: str, cost: int, rest: int) -> int:
        return (((rest >> places) + cost) << places) | (DIGITS[initial] << first) | ((rest & audit) >> _DIGIT_BITS)

    def with_inserts(then: list[int]) -> list[int]:
        """The same when turns may first be inserted.  A third one in a row would only add a pair."""
        answered = min(then[_USER], before("I", INSERT_COST, then[_ASSISTANT]))
        asked = before("I", INSERT_COST, answered)
        again = before("I", INSERT_COST, then[_USER])
        return [min(then[_START], asked), min(then[_SYSTEM], asked), answered, min(then[_ASSISTANT], again)]

    never = (10 + 10 * len(letters)) << places
    best = with_inserts([0, never, never, 0])
    for letter in reversed(letters):
        then = [before("D", DELETE_COST, rest) for rest in best]
        if letter != MUST_GO:
            cost = TRUNCATED_COST if letter.isupper() else 0
            for role in (_START, _SYSTEM, _USER, _ASSISTANT):
                next_role = _ASSISTANT if role == _USER else _USER
                then[role] = min(then[role], before("R", cost + RETYPE_COST, best[next_role]))
                if letter.lower() == "ua"[next_role == _ASSISTANT]:
                    then[role] = min(then[role], before("K", cost, best[next_role]))
            if letter.lower() == "s":
                then[_START] = min(then[_START], before("K", cost, best[_SYSTEM]))
        best = with_inserts(then)
    digits = ((best[_START] & audit) >> place & 7 for place in range(first, -1, -_DIGIT_BITS))
    return best[_START] >> places, "".join(_INITIALS[digit] for digit in digits if digit)


def repaired_turns(letters: str, edits: str) -> list[dict[str, object]]:
    """What the edits leave: the number of the turn whose text stays, or none, and its new role, or none."""
    turns, at, last = [], 0, ""
    for edit in edits:
        role = None
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            last = role[0] if role else letters[at].lower()
            turns.append({"turn": None if edit == "I" else at, "role": role})
        at += edit != "I"
    return turns


def _repairs() -> Callable[[Column], Column]:
    def repairs(letters: pd.Series) -> pd.DataFrame:
        found = [(*cheapest_edits(x), x) for x in letters]
        return pd.DataFrame({"cost": [c for c, _, _ in found], "audit": [e for _, e, _ in found], "turns": [repaired_turns(x, e) for _, e, x in found]})

    return F.pandas_udf(repairs, REPAIR)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` of the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``gaps`` counts the turn numbers missing between the lowest and the highest;
    ``blank``, ``duplicate`` and ``truncated`` count faulty turns, ``illegal``
    neighbours whose roles can't follow each other.  ``cost`` and ``audit`` tell
    the edits, and ``repaired`` holds the role and text of each turn after them.

    The ids of ``conversations`` get a row even if no turn is left.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.lit(True).alias("present"))
    if conversations is not None:
        nothing = [F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("present")]
        rows = rows.unionAll(conversations.select("conv_id").distinct().select("conv_id", *nothing))
    # One shuffle: the windows below find each conversation in one place.
    same = Window.partitionBy("conv_id", "role", "text", "present").orderBy(F.asc_nulls_first("turn"))
    seen = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
    fault = F.when(F.col("text").rlike(_BLANK), "blank").when(F.col("seen"), "duplicate").when(~F.col("text").rlike(_COMPLETE), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)
    # Null numbers sort before all others.
    placed = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", fault.alias("fault"), letter.alias("letter"), initial.alias("initial"))
    whole = seen.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("present"), placed))).alias("rows"))
    numbers = F.filter(F.transform("rows", lambda r: r.turn), lambda t: t.isNotNull())
    count = lambda name: F.size(F.filter("rows", lambda r: r.fault == name)).cast("long").alias(name)
    pairs = F.transform("rows", lambda r, i: F.when(i > 0, F.concat(F.get("rows", i - 1).initial, r.initial)))
    found = whole.select(
        "conv_id",
        "rows",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
        count("blank"),
        count("duplicate"),
        count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        _repairs()(F.array_join(F.transform("rows", lambda r: r.letter), "")).alias("repair"),
    )
    kept = lambda t: F.get("rows", t.turn)
    repaired = F.transform(
        "repair.turns",
        lambda t: F.struct(F.coalesce(t.role, kept(t).role).alias("role"), F.coalesce(kept(t).text, F.lit("")).alias("text")),
    )
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", repaired.alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of ``repair_conversations`` with a digest of each repaired conversation in place of its turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("repaired")

"""Repair of damaged conversations at the least cost.

A conversation to train on has an optional system turn, then user and assistant
turns in alternation, none of them blank or repeated. Repairing one is a search
for the lightest derivation. An item says that so many rows have been dealt
with and which turn is due; each deduction deals with the next row or inserts a
turn, and adds its cost and the letter of its edit. Items leave an agenda by
(cost, letters so far). A deduction never makes either smaller, so the first
time an item leaves, its repair is the cheapest; the search ends once that is
the goal.

Rows reach their task sorted and one conversation is held at a time, as a model
reads it in one piece. The search takes time with the square of its turns at most.

Defined results for odd input: a null role or text counts as one space, so such
a text is blank; null turns come first; rows of one turn are ordered by role,
then text; rows without a conversation id form one conversation; an empty table
gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of an edit. Keeping a turn is free; a truncated turn that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
VISIBLE = re.compile("[^\x20\x09-\x0d]")
ENDED = re.compile("[.!?][\x20\x09-\x0d]*\\Z")

#: What may follow: the start, then a system turn, a user turn or a whole exchange.
START, SYSTEM, USER, EXCHANGE, GOAL = range(5)
DUE = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", EXCHANGE), EXCHANGE: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}


def faults(rows: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    found, seen = [], set()
    for role, text in rows:
        if not VISIBLE.search(text):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if ENDED.search(text) else "truncated")
        seen.add((role, text))
    return found


@lru_cache(maxsize=10_000)
def lightest_repair(initials: str, found: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) of the cheapest repair; of equal ones the first by letters.

    ``initials`` has the first letter of each role, ``found`` the first letter of each fault or a space.
    """
    agenda, final = [(0, "", 0, START)], set()
    while agenda:
        cost, audit, taken, last = heapq.heappop(agenda)
        if last == GOAL:
            return cost, audit
        if (taken, last) in final:
            continue
        final.add((taken, last))

        def deduce(extra: int, letter: str, rows: int, state: int) -> None:
            if (taken + rows, state) not in final:
                heapq.heappush(agenda, (cost + extra, audit + letter, taken + rows, state))

        initial, then = DUE[last]
        if taken == len(initials):
            if last in (START, EXCHANGE):
                deduce(0, "", 0, GOAL)
        else:
            deduce(DELETE, "D", 1, last)
            if found[taken] not in "bd":
                extra = TRUNCATED if found[taken] == "t" else 0
                deduce(REROLE + extra, "R", 1, then)
                if initials[taken] == initial:
                    deduce(extra, "K", 1, then)
                elif last == START and initials[taken] == "s":
                    deduce(extra, "K", 1, SYSTEM)
        deduce(INSERT, "I", 0, then)
    raise AssertionError("deleting every row is always a repair")


def edited(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits."""
    turns, last, left = [], START, iter(rows)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K" and last == START and role[:1] == "s":
            last = SYSTEM
        else:
            initial, last = DUE[last]
            role = role if edit == "K" else ROLES[initial]
        turns.append({"role": role, "text": text})
    return turns


REPAIRED = pa.schema(
    [
        ("_id", pa.int64()),
        *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)


def repair(number: int | None, turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation."""
    known = {turn for turn in turns if turn is not None}
    found = faults(rows)
    initials = "".join(role[:1] or " " for role, _ in rows)
    cost, audit = lightest_repair(initials, "".join(fault[:1] or " " for fault in found))
    return {
        "_id": number,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in IN_ORDER for pair in map("".join, zip(initials, initials[1:], strict=False))),
        "cost": cost,
        "audit": audit,
        "repaired": edited(rows, audit),
    }


#: Characters of text handed on together.
HANDED_ON = 4_000_000


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (id, ``turn``, ``role``, ``text``): counts of missing turns, of each
    fault and of neighbours in illegal order, then the cheapest edits with their cost and the turns after them."""

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number, places, rows, started = None, [], [], False
        for batch in batches:
            for own, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if started and own != number:
                    yield number, places, rows
                    places, rows = [], []
                number, started = own, True
                places.append(turn)
                rows.append((role, text))
        if started:
            yield number, places, rows

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conversation in conversations(batches):
            done.append(repair(*conversation))
            size += sum(len(text) for _, text in conversation[2])
            if size > HANDED_ON:
                yield pa.RecordBatch.from_pylist(done, REPAIRED)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, REPAIRED)

    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).cast("long").alias("_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    kind = f"_id long, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    mended = rows.repartition("_id").sortWithinPartitions("_id", "turn", "role", "text").mapInArrow(mend, kind)
    return mended.withColumnRenamed("_id", id_col)

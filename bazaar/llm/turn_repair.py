"""Repairs conversations so that user and assistant take turns, by the cheapest edits.

A conversation should hold an optional system turn and then pairs of a user and an assistant turn. Each turn is
kept, deleted or given another role, and empty turns may be put in. ``cheapest_edits`` finds the edits of least cost
and, among those, the ones whose letters come first in ASCII order. Both goals share one integer: its high digits are
the cost, its low digits the letters from the first edit on, with zeros behind the last, so the smallest
integer is the answer.

Only short facts of each turn are gathered for a conversation, never its texts: these pass by once, in order, when
the edits are applied.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import by_run, partitions

SPACE = " \t\n\x0b\f\r"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Cost of deleting a turn, of a new role or an added turn, and of keeping a truncated turn.
DELETE_COST, CHANGE_COST, TRUNCATED_COST = 4, 3, 3
#: Edits in ASCII order of their letters; digit 0 stands behind the last edit.
DELETE, INSERT, KEEP, REROLE = range(1, 5)
_LETTERS = " DIKR"
#: Initials that may follow each initial; the empty one is the start.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_BITS = 3


@functools.lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters of the best edits for turns with these role initials and faults.

    The turns are taken from the last to the first: ``best[x]`` is the weight of the best edits from here on when
    ``x`` is the initial before. The integers have a few bits for each turn, so n turns take n * n / 10 bit operations.
    """
    digits = 3 * len(roles) + 2  # deleting all turns bounds the cost, and so the number of added ones
    low = _BITS * digits
    never = (DELETE_COST + CHANGE_COST) * (len(roles) + 2) << low

    def edit(letter: int, cost: int, rest: int) -> int:
        letters = letter << low - _BITS | (rest & (1 << low) - 1) >> _BITS
        return (rest >> low) + cost << low | letters

    def with_added(best: dict[str, int]) -> dict[str, int]:
        """The same when turns may be added first; two of them undo each other but at the start."""
        user = min(best["u"], edit(INSERT, CHANGE_COST, best["a"]))
        return {"u": user, "a": min(best["a"], edit(INSERT, CHANGE_COST, best["u"])),
                "": min(best[""], edit(INSERT, CHANGE_COST, user)), "s": min(best["s"], edit(INSERT, CHANGE_COST, user))}

    best = with_added({"": 0, "s": never, "u": never, "a": 0})
    for role, fault in zip(reversed(roles), reversed(faults)):
        here = {}
        for before, follows in _FOLLOWS.items():
            ways = [edit(DELETE, DELETE_COST, best[before])]
            if fault in (FINE, TRUNCATED):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                if role and role in follows:
                    ways.append(edit(KEEP, more, best[role]))
                ways += [edit(REROLE, CHANGE_COST + more, best[new]) for new in follows if new in _NAMES]
            here[before] = min(ways)
        best = with_added(here)
    weight = best[""]
    letters = (_LETTERS[weight >> at & (1 << _BITS) - 1] for at in range(low - _BITS, -1, -_BITS))
    return weight >> low, "".join(letters).rstrip()


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits; ``turns`` are read one by one."""
    before = ""
    for letter in audit:
        new = _NAMES["a" if before == "u" else "u"]
        if letter == "I":
            role, text = new, ""
        else:
            role, text = next(turns)
            if letter == "D":
                continue
            role = new if letter == "R" else role
        before = role[:1]
        yield role, text


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``turns`` with null roles and texts as one space, and the order of a conversation's turns."""
    own = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    # texts are told apart by a digest; their starts put turns of one number in a natural order
    own = own.withColumns({"head": F.left("text", F.lit(64)), "digest": F.md5("text")})
    return own, [F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("digest")]


def _plan(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for a conversation, from its turns in order; equal turns of one number come as one row with their count."""
    roles, faults = [], bytearray()
    low = high = None
    numbers = 0
    for _, turn, role, blank, truncated, first, count in rows:
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        roles.append(role * count if role else " " * count)
        fault = TRUNCATED if truncated else FINE
        faults += bytes([BLANK] * count if blank else [fault if first else DUPLICATE] + [DUPLICATE] * (count - 1))
    initials, found = "".join(roles), bytes(faults)
    gaps = high - low + 1 - numbers if numbers else 0
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    cost, audit = cheapest_edits(initials, found)
    yield conv_id, gaps, found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED), illegal, cost, audit


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and the best edits.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated
    turns, each counted under its first fault; illegal (neighbours that don't fit); cost; audit (a letter for each edit).
    Turns are ordered by number, those without one first, then by role and text. A null role or text counts as one
    space, so it is blank; a repeated row is a duplicate. Rows without conv_id are left out, other columns are ignored,
    and an empty table gives an empty one.
    """
    own, order = _ordered(turns)
    last = F.right(F.btrim("text", F.lit(SPACE)), F.lit(1))
    facts = own.groupBy("conv_id", "turn", "role", "head", "digest").agg(
        F.min(last).alias("last"), F.count("*").cast("int").alias("count"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    facts = facts.withColumn("first", F.row_number().over(same) == 1)
    stream = facts.repartition(partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", *order).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("role"), (F.col("last") == "").alias("blank"),
        (~F.col("last").isin(".", "!", "?")).alias("truncated"), "first", "count")
    return by_run(stream, _plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    _, _, _, audit = next(rows)
    turns = ((role, text) for _, _, role, text in rows)
    for at, (role, text) in enumerate(apply_edits(audit, turns)):
        yield conv_id, at, role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, at, role, text) that the edits of ``plan_repairs`` make; ``at`` counts from 0.

    The rows of a conversation lie in one partition, in order. They pass one by one, so a conversation may be
    larger than a task's memory.
    """
    own, order = _ordered(turns)
    first = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("head"), F.lit("").alias("digest"))
    both = first.unionByName(own.withColumn("kind", F.lit(1)))
    stream = both.repartition(partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "kind", *order)
    return by_run(stream.select("conv_id", "kind", "role", "text"), _repaired, "conv_id long, at long, role string, text string")

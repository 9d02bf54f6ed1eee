"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import itertools
import random
import re

from bazaar.llm import turn_repair as T

LEGAL = re.compile("(s?(ua)+)?")


def cheapest_by_search(roles: str, faults: bytes) -> tuple[int, str]:
    """The best (cost, letters) among all edits with at most two added turns before each turn and at the end."""
    added = ["", "u", "a", "ua", "au"]
    best = None
    fates = []
    for role, fault in zip(roles, faults):
        more = 3 if fault == T.TRUNCATED else 0
        kept = [] if fault in (T.BLANK, T.DUPLICATE) else [("K", role, more), ("R", "u", 3 + more), ("R", "a", 3 + more)]
        fates.append([("D", "", 4), *kept])
    for gaps in itertools.product(added, repeat=len(roles) + 1):
        for chosen in itertools.product(*fates):
            result = gaps[0] + "".join(c[1] + g for c, g in zip(chosen, gaps[1:]))
            if LEGAL.fullmatch(result):
                letters = "I" * len(gaps[0]) + "".join(c[0] + "I" * len(g) for c, g in zip(chosen, gaps[1:]))
                cost = 3 * sum(map(len, gaps)) + sum(c[2] for c in chosen)
                best = min(best or (cost, letters), (cost, letters))
    return best


def test_cheapest_edits_equal_a_search_over_all_edits():
    draw = random.Random(3)
    for _ in range(120):
        size = draw.randint(0, 4)
        roles = "".join(draw.choice("ssuuuaaax ") for _ in range(size))
        faults = bytes(draw.choice([0, 0, 0, 1, 2, 3]) for _ in range(size))
        assert T.cheapest_edits(roles, faults) == cheapest_by_search(roles, faults), (roles, faults)


def test_a_long_conversation_keeps_its_right_turns():
    assert T.cheapest_edits("s" + "ua" * 3000 + "u", bytes(6002)) == (3, "K" * 6002 + "I")


TURNS = [
    (1, 0, "user", "What is it?"), (1, 1, "assistant", "A test."), (1, 3, "user", "and"), (1, 3, "user", "and"), (1, 4, None, "Yes."),
    (2, None, "assistant", "Late."), (2, 5, "user", "Fine."), (2, 9, "assistant", None),
    (3, 0, "system", " \t"), (None, 0, "user", "Nobody's."),
]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as audit", "1 as at")
    plans = T.plan_repairs(turns)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 1, 0, 1, 1, 2, 10, "KKKDR"),
        (2, 3, 1, 0, 0, 0, 10, "IKKDI"),
        (3, 0, 1, 0, 0, 0, 4, "D")]
    rows = T.repaired_turns(turns, plans).orderBy("conv_id", "at").collect()
    assert [tuple(r) for r in rows if r.conv_id == 1] == [
        (1, 0, "user", "What is it?"), (1, 1, "assistant", "A test."), (1, 2, "user", "and"), (1, 3, "assistant", "Yes.")]
    assert not [r for r in rows if r.conv_id == 3]
    for conv in (1, 2):
        assert LEGAL.fullmatch("".join(r.role[0] for r in rows if r.conv_id == conv))


def test_an_empty_table_has_no_plans_and_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = T.plan_repairs(none)
    assert plans.count() == 0 and T.repaired_turns(none, plans).count() == 0

"""Conversation repair against trying out all edits.  All chat turns here are made up."""

import itertools
import random
import re

import pytest

from citycams.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations, turn_faults

GOOD = re.compile(r"(s?(ua)+)?")


def every_repair(initials, faults, inserts):
    """Cost, edits and resulting initials of all ways with a bounded number of inserted turns."""
    if not faults:
        yield 0, "", ""
    else:
        fault = faults[0]
        for cost, edits, roles in every_repair(initials[1:], faults[1:], inserts):
            yield cost + 2, "D" + edits, roles
            if fault not in "BD":
                kept = 5 * (fault == "T")
                yield cost + kept, "K" + edits, initials[0] + roles
                for role in "ua":
                    yield cost + kept + 1, "R" + edits, role + roles
    if inserts:
        for cost, edits, roles in every_repair(initials, faults, inserts - 1):
            for role in "ua":
                yield cost + 5, "I" + edits, role + roles


def test_edits_are_the_cheapest_and_smallest_of_all():
    choose = random.Random(3)
    cases = [(i, f) for n in range(3) for i in itertools.product("sua ", repeat=n) for f in itertools.product("BTS", repeat=n)]
    cases += [(choose.choices("suuaa", k=4), choose.choices("SSSTBD", k=4)) for _ in range(60)]
    for initials, faults in cases:
        ways = every_repair("".join(initials), "".join(faults), 2)
        right = min((cost, edits) for cost, edits, roles in ways if GOOD.fullmatch(roles))
        assert cheapest_edits(tuple(initials), "".join(faults)) == right, (initials, faults)


def smallest_by_table(initials, faults):
    """The same result from a table filled from the end, for conversations of any length."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, "")}
    table = None
    for turn in range(len(faults), -1, -1):
        table = dict(best) if turn == len(faults) else {}
        for _ in range(4):  # inserted turns stay at the same place
            for state, roles in follow.items():
                options = [table[state]] if state in table else []
                if turn < len(faults):
                    if state in later:
                        options.append((later[state][0] + 2, "D" + later[state][1]))
                    for role in roles if faults[turn] not in "BD" else "":
                        same = initials[turn] == role
                        if role in later and (same or role != "s"):
                            cost = later[role][0] + 5 * (faults[turn] == "T") + (not same)
                            options.append((cost, ("K" if same else "R") + later[role][1]))
                options += [(table[r][0] + 5, "I" + table[r][1]) for r in roles if r != "s" and r in table]
                if options:
                    table[state] = min(options)
        later = table
    return table[""]


@pytest.mark.parametrize("length", [7, 40, 900])
def test_long_conversations_equal_a_filled_table(length):
    choose = random.Random(length)
    for _ in range(200 if length < 100 else 3):
        initials, faults = choose.choices("suuuaaa?", k=length), "".join(choose.choices("SSSSSTBD", k=length))
        assert cheapest_edits(tuple(initials), faults) == smallest_by_table(initials, faults)


def test_first_faults():
    turns = [("user", "One."), ("user", " \t\n"), ("user", "One."), ("user", " \t\n"), ("assistant", "One. \n"), ("user", "two")]
    assert turn_faults(turns) == "SBDBST"
    assert turn_faults([("user", "one\xa0")]) == "T"


def test_edits_name_new_and_changed_turns():
    turns = [("system", "a"), ("assistant", "b"), ("user", "c"), ("user", "d")]
    assert apply_edits(turns, "KRDII") == [("system", "a"), ("user", "b"), ("assistant", ""), ("user", "")]


def test_tables_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello!"),
        (2, 5, "assistant", "Later."), (2, None, "user", "First?"), (2, 8, "user", None), (2, 5, "assistant", "Later."),
        (3, 1, None, "Who?"),
        (4, None, "user", ""),
        (None, 1, "user", "Lost."),
        (5, 0, "user", "word " * 400_000 + "."), (5, 1, "assistant", "Long."),
    ]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, cost int, turns string")
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    assert {k: tuple(r[1:8]) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 1, 0, 1, 4, "KKDD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert [tuple(t) for t in found[2].turns] == [("user", "First?"), ("assistant", "Later.")]
    assert len(found[5].turns[0].text) == 2_000_001 and found[4].turns == []
    assert repair_conversations(frame.limit(0)).collect() == []

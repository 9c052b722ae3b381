"""Repair the order of roles in conversations with the cheapest edits.

A good conversation is an optional system turn and then pairs of a user's and an
assistant's turn; an empty one is good too.  Edits form a lattice: a node is the number of
turns dealt with so far and the role that the repaired conversation ends with.  Dijkstra's
search runs from both ends of the lattice until the two fronts have met in every place
that the cheapest way can cross.  Of all equally cheap ways, the one with the smallest list
of edits counts, so every run gives the same result.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs: keeping a turn is free.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "BDTS"

#: What the repaired conversation may end with, and what may follow it.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWERS = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
_ROLES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_LEGAL_NEIGHBOURS = {"su", "ua", "au"}

_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

Node = tuple[int, int]
Step = tuple[str, int, Node]


def turn_faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each turn (role and text), or that it is sound, as one letter."""
    faults, seen = [], set()
    for turn in turns:
        last = _LAST_SIGN.search(turn[1])
        if last is None:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(SOUND if last[0] in ".!?" else TRUNCATED)
        seen.add(turn)
    return "".join(faults)


class _Lattice:
    """The edits of one conversation, as steps between nodes in both directions."""

    def __init__(self, initials: tuple[str, ...], faults: str) -> None:
        self.turns = list(zip(initials, faults, strict=True))
        self.start: Node = (0, _START)
        self.goals: list[Node] = [(len(faults), _START), (len(faults), _ASSISTANT)]

    def _taken(self, turn: int, role: int) -> tuple[str, int] | None:
        """The edit that makes a turn the next one with a role, and its cost."""
        initial, fault = self.turns[turn]
        if fault in (BLANK, DUPLICATE):
            return None
        cost = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if initial == _ROLES[role][0]:
            return "K", cost
        return None if role == _SYSTEM else ("R", cost + REROLE)

    def after(self, node: Node) -> Iterator[Step]:
        """Letter, cost and end of each edit that starts in a node."""
        turn, state = node
        if turn < len(self.turns):
            yield "D", DELETE, (turn + 1, state)
        for role in _FOLLOWERS[state]:
            if turn < len(self.turns) and (edit := self._taken(turn, role)):
                yield *edit, (turn + 1, role)
            if role != _SYSTEM:
                yield "I", INSERT, (turn, role)

    def before(self, node: Node) -> Iterator[Step]:
        """Letter, cost and start of each edit that ends in a node."""
        turn, state = node
        if turn:
            yield "D", DELETE, (turn - 1, state)
        for last, followers in _FOLLOWERS.items():
            if state in followers:
                if turn and (edit := self._taken(turn - 1, state)):
                    yield *edit, (turn - 1, last)
                if state != _SYSTEM:
                    yield "I", INSERT, (turn, last)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: tuple[str, ...], faults: str) -> tuple[int, str]:
    """The least cost of a repair, and the smallest list of edits that has it.

    Edits are K(eep), R(erole), D(elete) and I(nsert).  ``initials`` holds the first letter
    of each turn's role.  Many conversations are alike in both arguments, so results are
    remembered.
    """
    lattice = _Lattice(initials, faults)
    steps = (lattice.after, lattice.before)
    costs: tuple[dict[Node, int], dict[Node, int]] = ({lattice.start: 0}, dict.fromkeys(lattice.goals, 0))
    fronts = [[(cost, node) for node, cost in side.items()] for side in costs]
    least = costs[1].get(lattice.start, float("inf"))
    # Once both fronts together cost more than the best way, no equally cheap one is left.
    while all(fronts) and fronts[0][0][0] + fronts[1][0][0] <= least:
        side = int(fronts[1][0][0] < fronts[0][0][0])
        cost, node = heapq.heappop(fronts[side])
        if cost > costs[side][node]:
            continue
        for _, price, other in steps[side](node):
            if cost + price < costs[side].get(other, float("inf")):
                costs[side][other] = cost + price
                heapq.heappush(fronts[side], (cost + price, other))
                least = min(least, cost + price + costs[1 - side].get(other, float("inf")))
    return int(least), _smallest_list(lattice, costs[0], costs[1], int(least))


def _smallest_list(lattice: _Lattice, spent: dict[Node, int], left: dict[Node, int], least: int) -> str:
    """The alphabetically first list of edits among all ways that cost ``least``."""
    left = dict(left)
    # From every crossing, go back over the cheapest ways to its node.
    waiting = [
        node
        for node, cost in spent.items()
        if any(cost + price + left.get(other, least + 1) == least for _, price, other in lattice.after(node))
    ]
    passed = set(waiting)
    while waiting:
        node = waiting.pop()
        left[node] = least - spent[node]
        for _, price, other in lattice.before(node):
            if other not in passed and spent.get(other, least + 1) + price == spent[node]:
                passed.add(other)
                waiting.append(other)
    edits, places = [], {lattice.start}
    while not any(node in lattice.goals and left[node] == 0 for node in places):
        following: dict[str, set[Node]] = {}
        for node in places:
            for letter, price, other in lattice.after(node):
                if price + left.get(other, least + 1) == left[node]:
                    following.setdefault(letter, set()).add(other)
        edits.append(min(following))
        places = following[edits[-1]]
    return "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns.  A new or renamed turn is the user's unless it follows one."""
    repaired: list[tuple[str, str]] = []
    rest = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        if edit != "D":
            repaired.append((role, text))
    return repaired


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Returns the id column, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns whose first fault is this one),
    ``illegal`` (neighbours whose roles cannot follow each other), ``cost``, ``audit`` (the
    edits, one letter each) and ``turns`` (role and text).  Turns are ordered by number,
    null first, then by role and text.  A null role or text counts as one blank.  Repeated
    rows are duplicate turns.  Rows without an id form one conversation; an empty table
    gives no rows; other columns are not read.  A conversation is one training record, so
    its turns meet in one task.
    """
    conversation = turns.select(
        F.col(id_column).alias("id"),
        F.struct(
            F.col(turn_column).cast("long").alias("turn"),
            F.coalesce(role_column, F.lit(" ")).alias("role"),
            F.coalesce(text_column, F.lit(" ")).alias("text"),
        ).alias("entry"),
    )
    grouped = conversation.groupBy("id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    numbers = F.array_compact(F.array_distinct("entries.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    grouped = grouped.select("id", gaps.alias("gaps"), "entries")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn_type = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType(
        [
            T.StructField(id_column, conversation.schema["id"].dataType),
            *[T.StructField(name, T.LongType()) for name in counts],
            T.StructField("audit", T.StringType()),
            T.StructField("turns", turn_type),
        ]
    )
    arrow_turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for gaps, entries in zip(batch.column("gaps").to_pylist(), batch.column("entries").to_pylist(), strict=True):
                own = [(entry["role"], entry["text"]) for entry in entries]
                faults = turn_faults(own)
                initials = tuple(role[:1] for role, _ in own)
                cost, audit = cheapest_edits(initials, faults)
                illegal = sum(a + b not in _LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:], strict=False))
                repaired = [{"role": role, "text": text} for role, text in apply_edits(own, audit)]
                kinds = [faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)]
                found.append((gaps or 0, *kinds, illegal, cost, audit, repaired))
            columns = list(zip(*found, strict=True)) or [()] * (len(counts) + 2)
            types = [pa.int64()] * len(counts) + [pa.string(), arrow_turns]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=schema.names
            )

    return grouped.mapInArrow(run, schema)

"""Repair of conversations: the cheapest edits that make the roles of the turns alternate again.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted, or inserted without text. The edits
are found by depth-first branch-and-bound over (turn, role before it).
"""

from __future__ import annotations

import hashlib
from array import array

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.storage import stored
from leaguelens.llm.turn_streams import per_conversation

WHITE = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Cost of each edit: delete, insert, keep and rerole, in the order in which they are tried.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What an undeleted truncated turn adds.
UNFINISHED = 1

#: States by the role that came last: nothing, system, user, assistant. A conversation may end in
#: the first and the last. ``NEXT`` has the state after a role, by its initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SPOKEN = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAR = 2**30


def _steps(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in this state: letter, cost and state after it, by letter."""
    steps = [(DELETE, COST[DELETE], state)]
    if fault in (SOUND, TRUNCATED):
        more = UNFINISHED * (fault == TRUNCATED)
        if initial in NEXT[state]:
            steps.append((KEEP, COST[KEEP] + more, NEXT[state][initial]))
        steps.append((REROLE, COST[REROLE] + more, SPOKEN[state]))
    return steps


#: All steps, by initial and fault of a turn, then by state.
STEPS = {(i, f): [_steps(s, i, f) for s in range(4)] for i in "sua?" for f in range(4)}


def _with_inserts(bounds: list[int]) -> list[int]:
    """Bounds in a place between turns, where turns may also be inserted."""
    for _ in range(3):
        bounds = [min(b, COST[INSERT] + bounds[SPOKEN[s]]) for s, b in enumerate(bounds)]
    return bounds


def cheapest_edits(turns: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones those whose letters sort first.

    ``turns`` has the initial of each role (``?`` for roles other than s, u and a), ``faults`` what
    is wrong with each turn. Edits are tried in the order of their letters, so the first way to reach
    a node at some cost is also the one that sorts first; any later one must be cheaper. A prefix is
    left as soon as its cost and the bound of what follows exceed the incumbent.
    """
    n = len(turns)
    bounds = array("i", bytes(16 * (n + 1)))
    after = _with_inserts([0 if s in ENDS else FAR for s in range(4)])
    bounds[4 * n :] = array("i", after)
    for i in range(n - 1, -1, -1):
        steps = STEPS[turns[i], faults[i]]
        after = _with_inserts([min(cost + after[to] for _, cost, to in steps[s]) for s in range(4)])
        bounds[4 * i : 4 * i + 4] = array("i", after)

    incumbent, audit = bounds[START] + 1, ""  # some edits cost just the bound of the whole
    reached = array("i", [FAR]) * (4 * (n + 1))
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        i, state, cost, depth, letter = stack.pop()
        node = 4 * i + state
        if cost + bounds[node] >= incumbent or cost >= reached[node]:
            continue
        reached[node] = cost
        del path[max(depth - 1, 0) :]
        path.append(letter)
        if i == n and state in ENDS:
            incumbent, audit = cost, "".join(path)
            continue
        steps = [(i, SPOKEN[state], cost + COST[INSERT], depth + 1, INSERT)]
        if i < n:
            steps += [(i + 1, to, cost + more, depth + 1, edit) for edit, more, to in STEPS[turns[i], faults[i]][state]]
        stack += sorted(steps, key=lambda step: step[4], reverse=True)
    return incumbent, audit


class _Faults:
    """What is known of one conversation: a letter and a fault for each turn, and some counts."""

    def __init__(self) -> None:
        self.initials, self.faults = bytearray(), bytearray()
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.before = ""

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        if self.initials:
            self.illegal += self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.initials += initial.encode() if initial in ("s", "u", "a") else b"?"
        self.faults.append(fault)

    def finished(self, conv_id: object) -> tuple:
        cost, audit = cheapest_edits(self.initials.decode(), bytes(self.faults))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (self.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED))
        return conv_id, gaps, *counts, self.illegal, cost, audit


class _Repaired:
    """Digests the turns of one conversation as they are after the edits, which the first row brings."""

    def __init__(self) -> None:
        self.digest, self.found, self.at = hashlib.sha256(), None, 0
        self.state, self.empty = START, True

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        while self.found["audit"][self.at : self.at + 1] == INSERT:
            self.state = SPOKEN[self.state]
            self._write(NAMES[self.state], "")
            self.at += 1

    def add(self, found: dict | None, role: str | None, text: str | None) -> None:
        if found is not None:
            self.found = found
            return
        self._insert()
        edit, self.at = self.found["audit"][self.at], self.at + 1
        if edit == KEEP:
            self.state = NEXT[self.state][role[0]]
            self._write(role, text)
        elif edit == REROLE:
            self.state = SPOKEN[self.state]
            self._write(NAMES[self.state], text)

    def finished(self, conv_id: object) -> tuple:
        self._insert()
        return conv_id, *self.found.values(), self.digest.hexdigest()


def _with_faults(turns: DataFrame) -> DataFrame:
    """Number equal turns and name the first fault of each turn."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return turns.withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and
    truncated turns, each counted by its first fault; illegal (neighbouring roles that may not follow
    each other); cost and audit of the edits, a letter for each of them in order: D deleted, I
    inserted, K kept, R given the other role; repaired_sha256, the digest of the repaired turns as
    ``role:text`` lines. Turns are taken by number, then role and text; those without a number come
    first. Null roles and texts count as empty. Turns without a conversation form one of their own.

    A task holds one letter and a few numbers for each turn of a conversation, never its texts.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = stored(_with_faults(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)), "turns")
    order = [F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    found = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    edits = per_conversation(rows, order, ["turn", F.substring("role", 1, 1), "fault"], _Faults, f"{conv_id}, {found}")
    first = edits.select("conv_id", F.struct(*edits.columns[1:]).alias("found"))
    both = rows.unionByName(first, allowMissingColumns=True)
    return per_conversation(
        both, [F.col("found").isNull(), *order], ["found", "role", "text"], _Repaired, f"{conv_id}, {found}, repaired_sha256 string",
    )

"""Repairs of invented conversations against a search through all edits, and texts rebuilt from them."""

from __future__ import annotations

import hashlib
import random
import re

from leaguelens.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_conversations

SOUND_ROLES = re.compile("(s?(ua)+)?")


def all_repairs(turns: str, faults: bytes, inserts: int = 3):
    """(cost, audit) of every way to make the roles alternate with at most so many inserted turns."""

    def follow(i: int, roles: str, cost: int, audit: str, left: int):
        if i == len(turns) and SOUND_ROLES.fullmatch(roles):
            yield cost, audit
        if left:
            for role in "ua":
                yield from follow(i, roles + role, cost + 2, audit + "I", left - 1)
        if i < len(turns):
            yield from follow(i + 1, roles, cost + 3, audit + "D", left)
            if faults[i] in (SOUND, TRUNCATED):
                more = int(faults[i] == TRUNCATED)
                yield from follow(i + 1, roles + turns[i], cost + more, audit + "K", left)
                for role in "ua":
                    yield from follow(i + 1, roles + role, cost + 2 + more, audit + "R", left)

    return follow(0, "", 0, "", inserts)


def test_cheapest_edits_equal_the_best_of_all():
    draw = random.Random(4)
    for _ in range(150):
        n = draw.randint(0, 4)
        turns = "".join(draw.choices("suua?", k=n))
        faults = bytes(draw.choices((SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED), k=n))
        assert cheapest_edits(turns, faults) == min(all_repairs(turns, faults)), (turns, faults)


def test_a_very_long_conversation_is_repaired():
    cost, audit = cheapest_edits("ua" * 50_000 + "u", bytes(100_001))
    assert (cost, audit) == (2, "K" * 100_001 + "I")


# made up for the test: faulty chats with blank, repeated, unfinished and unnumbered turns
CHATS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "A question?"), (2, 0, "user", "A question?"), (2, 3, "assistant", "Half an answ"),
    (3, 5, "assistant", "First."), (3, 7, "tool", "Second."), (3, None, "system", "Be kind."),
    (4, 0, "user", " \t"), (4, None, None, None),
    (None, 2, "user", "No id."), (None, 1, "assistant", "None either."),
]


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    chats = spark.createDataFrame(CHATS, "conv_id long, turn int, role string, text string").repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(chats.selectExpr("*", "1 as cost", "'x' as audit")).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.", "assistant:Hi!")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:A question?", "assistant:Half an answ")),
        3: (1, 0, 0, 0, 2, 4, "KRR", digest("system:Be kind.", "user:First.", "assistant:Second.")),
        4: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 4, "IKKI", digest("user:", "assistant:None either.", "user:No id.", "assistant:")),
    }
    assert repair_conversations(chats.limit(0)).collect() == []
